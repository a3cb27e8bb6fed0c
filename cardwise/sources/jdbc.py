"""Relational stores over JDBC.

A query result is read as a ``dbtable`` subquery so that it can be split into
parallel range reads on a numeric column; Spark's ``query`` option cannot be
combined with ``partitionColumn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None,
                    push_down_predicate: bool = True) -> DataFrame:
    """Read the result of ``query``; with ``partition_column`` and bounds, the
    read is split into ``num_partitions`` range queries run by the executors."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q")
              .option("pushDownPredicate", str(push_down_predicate).lower()))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; ``mode`` is ``append`` or ``overwrite``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
