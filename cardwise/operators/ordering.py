"""Order statistics over a whole table without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task. Here the ordering
column is cut into ranges at approximate quantiles instead: each range is
ranked in its own task, and a small table with one row per range (bounded by
the number of ranges) carries the offsets between ranges. The cut points are
fixed values, so a re-run task puts every row in the same range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return n_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_ranges(df: DataFrame, col: str, n_ranges: int | None = None,
                out: str = "_range") -> DataFrame:
    """Add ``out``, the index of the quantile range ``col`` falls in (NULL for a
    NULL value). Equal values always share a range."""
    n = _range_count(df, n_ranges)
    probs = [i / n for i in range(1, n)]
    cuts = df.select(F.col(col).cast("double").alias("_v")).approxQuantile("_v", probs, min(0.001, 0.25 / n)) if probs else []
    splits = [float("-inf")] + sorted({c for c in cuts if c is not None}) + [float("inf")]
    tmp = df.withColumn("_rv", F.col(col).cast("double"))
    if len(splits) < 3:
        return tmp.withColumn(out, F.when(F.col("_rv").isNotNull(), F.lit(0))).drop("_rv")
    bucketed = Bucketizer(splits=splits, inputCol="_rv", outputCol="_rb", handleInvalid="keep").transform(tmp)
    return (bucketed.withColumn(out, F.when(F.col("_rv").isNotNull(), F.col("_rb").cast("int")))
            .drop("_rv", "_rb"))


def rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
              total_col: str = "_total", n_ranges: int | None = None) -> DataFrame:
    """SQL ``rank()`` by ``value_col`` descending over all non-NULL rows
    (equal values share a rank, the next one skips), plus the row count.
    """
    data = with_ranges(df.where(F.col(value_col).isNotNull()), value_col, n_ranges)
    per_range = data.groupBy("_range").agg(F.count("*").alias("_cnt"))
    # Rows in ranges above this one; the window spans one row per range only.
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", F.coalesce(F.sum("_cnt").over(above), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy()).alias(total_col))
    inner = Window.partitionBy("_range").orderBy(F.col(value_col).desc())
    ranked = data.withColumn("_inner", F.rank().over(inner))
    return (ranked.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_before") + F.col("_inner")).cast("int"))
            .drop("_range", "_inner", "_before"))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str,
                          out: str = "_prior_max", n_ranges: int | None = None) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a smaller
    ``order_col`` (NULL for none). ``order_col`` must be unique and non-NULL."""
    data = with_ranges(df, order_col, n_ranges)
    per_range = data.groupBy("_range").agg(F.max(value_col).alias("_rmax"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_range", F.max("_rmax").over(before).alias("_outer"))
    inner = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (data.withColumn("_inner", F.max(value_col).over(inner))
            .join(F.broadcast(offsets), "_range")
            .withColumn(out, F.greatest("_inner", "_outer"))
            .drop("_range", "_inner", "_outer"))
