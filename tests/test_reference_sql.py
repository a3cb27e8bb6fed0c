"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

import pytest

from cardwise import jobs
from oracle import compare, reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, SQL[name])
    assert not problems, problems
