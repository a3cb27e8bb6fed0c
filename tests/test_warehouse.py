"""Writes that stop half-way, repeat or meet, and tables stored in buckets."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwise.sources.warehouse import Snapshots, Warehouse


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch), database="cardwise_versions_test")


def ids(df):
    return sorted(r[0] for r in df.collect())


def failing(spark):
    """Rows of which the last cannot be computed, so that a write stops after some files."""
    return spark.range(0, 8, 1, 8).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))


def test_stopped_write_leaves_the_old_table(spark, wh):
    with pytest.raises(Exception, match="stop"):
        wh.overwrite(failing(spark), "t")
    assert not wh.exists("t")
    wh.overwrite(spark.range(3), "t")
    for write in (wh.overwrite, wh.append):
        with pytest.raises(Exception, match="stop"):
            write(failing(spark), "t")
        assert ids(wh.read("t")) == [0, 1, 2]
    snapshots = os.path.join(wh.path("t"), "_snapshots")
    with open(os.path.join(snapshots, f"{99:012d}"), "w") as fh:
        fh.write('[{"folder": "_wri')  # a snapshot whose writer stopped
    assert ids(wh.read("t")) == [0, 1, 2]
    wh.append(spark.range(3, 5), "t")
    assert ids(wh.read("t")) == [0, 1, 2, 3, 4]


def test_readers_keep_the_rows_they_started_with(spark, wh):
    old = wh.overwrite(spark.range(3), "t")
    assert ids(wh.overwrite(old.where("id > 0"), "t")) == [1, 2]
    assert ids(old) == [0, 1, 2]


def test_batches_are_added_once(spark, wh):
    wh.ensure_namespace()
    batch = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    assert wh.append(batch, "t", batch="monday")
    assert not wh.append(batch, "t", batch="monday")
    assert wh.append(batch, "t", batch="tuesday") and wh.append(batch, "t")
    assert ids(wh.read("t")) == ids(spark.table("cardwise_versions_test.t")) == [1] * 6 + [2] * 3
    wh.compact("t")
    assert len(wh.folders("t")) == 1 and ids(wh.read("t")) == [1] * 6 + [2] * 3
    assert not wh.append(batch, "t", batch="tuesday")


def test_writers_that_meet_both_count(spark, wh):
    wh.overwrite(spark.range(1), "t")
    calls = []

    def change(parts):
        if not calls:
            wh.append(spark.range(1, 2), "t")  # another writer takes the next number
        calls.append(len(parts))
        return parts
    assert Snapshots(spark, wh.path("t")).commit(change)
    assert calls == [1, 2] and ids(wh.read("t")) == [0, 1]


def test_partitions_and_nulls_survive(spark, wh):
    rows = [(1, None), (2, 5), (3, 6)]
    wh.overwrite(spark.createDataFrame(rows, "id long, part int"), "t", partition_by=["part"])
    wh.append(spark.createDataFrame([(4, 5)], "id long, part int"), "t", partition_by=["part"])
    assert sorted(map(tuple, wh.read("t").select("id", "part").collect())) == [*rows, (4, 5)]


def test_buckets_join_without_a_shuffle(spark, wh):
    for name in ("a", "b"):
        wh.overwrite(spark.range(500).withColumn("x", F.col("id") * 2).repartition(4, "id"), name, bucket_by="id", buckets=4)
    again = Warehouse(spark, wh.root, wh.database)
    joined = again.read("a").hint("merge").join(again.read("b"), "id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 500
