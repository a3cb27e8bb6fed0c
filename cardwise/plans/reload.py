"""Reload of the whole warehouse from raw exports and the loan feed.

Every step replaces a whole table from its inputs, so a run stopped part-way
and started again ends with the same tables as an uninterrupted run, and two
runs equal one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import loading, loans
from cardwise.session import cut_lineage
from cardwise.sources.tables import read_table
from cardwise.sources.warehouse import Warehouse


def run_etl(extract: Callable[[], DataFrame], transform: Callable[[DataFrame], DataFrame],
            warehouse: Warehouse, table: str, partition_by=None,
            files_per_partition: int | None = None) -> DataFrame:
    """Extract, transform and replace one stored table; returns the stored rows."""
    return warehouse.overwrite(extract().transform(transform), table, partition_by=partition_by,
                               files_per_partition=files_per_partition)


def reload_warehouse(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                     files_per_partition: int | None = None) -> DataFrame:
    """Create the store when missing, reload branches, transactions and
    customers, then replace the loan table with the feed's good records (an
    empty feed leaves the stored loans untouched). Returns ``table_name,
    row_count`` for the four stored tables."""
    warehouse.ensure_namespace()
    run_etl(lambda: read_table(spark, data_dir, "bank_branches"), loading.clean_branches,
            warehouse, "branches")
    run_etl(lambda: read_table(spark, data_dir, "card_transactions"), loading.clean_transactions,
            warehouse, "transactions", partition_by=["YEAR", "MONTH"], files_per_partition=files_per_partition)
    run_etl(lambda: read_table(spark, data_dir, "card_customers"), loading.clean_customers,
            warehouse, "customers")
    good, _ = loans.ingest_loan_feed(read_table(spark, data_dir, "loan_feed_pages"))
    good = cut_lineage(good)
    if not good.isEmpty():
        warehouse.overwrite(good, "loan_applications")
    elif not warehouse.exists("loan_applications"):
        warehouse.overwrite(read_table(spark, data_dir, "loan_applications"), "loan_applications")
    counts = [warehouse.read(t).agg(F.count("*").alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count")
        for t in ("branches", "transactions", "customers", "loan_applications")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
