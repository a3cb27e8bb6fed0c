"""Raw JSON exports of branches, customers and transactions.

Exports come either as JSON Lines (one record per line, split across many
tasks) or as one multi-line JSON document per file (one task per file). The
layout is an explicit argument because reading one layout as the other silently
returns wrong rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwise import schemas


def read_json_records(spark: SparkSession, paths, schema: StructType,
                      multi_line: bool = False) -> DataFrame:
    """Read JSON records with a declared schema; bad fields become NULL."""
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .json(paths))


def read_branches(spark, paths, multi_line: bool = False) -> DataFrame:
    return read_json_records(spark, paths, schemas.BRANCH, multi_line)


def read_customers(spark, paths, multi_line: bool = False) -> DataFrame:
    return read_json_records(spark, paths, schemas.CUSTOMER, multi_line)


def read_transactions(spark, paths, multi_line: bool = False) -> DataFrame:
    return read_json_records(spark, paths, schemas.TRANSACTION, multi_line)
