"""Dated customer history, event-time daily windows and the warehouse reload."""

import datetime as dt
import os
import tempfile

from cardwise import jobs, schemas
from cardwise.operators import edits
from cardwise.operators.loading import clean_customers
from cardwise.plans.reload import reload_warehouse
from cardwise.sources.tables import stream_table
from cardwise.sources.warehouse import Warehouse
from cardwise.streaming import transactions as st
from cardwise.streaming.common import run_to_end
from rows import branch, branches_df, customer, customers_df, txn

T0 = dt.datetime(2020, 1, 1)


def test_history_has_one_version_per_applied_edit(spark):
    cust = clean_customers(customers_df(spark, [customer(), customer(first="Bo", card="9999000000000002")]))
    rows = [(1, T0, "Ada", "Lee", "01824", "9999000000000001", "CUST_CITY", "Alpha"),
            (2, T0 + dt.timedelta(days=1), "Ada", "Lee", "01824", "9999000000000001", "APT_NO", "9"),
            (3, T0 + dt.timedelta(days=2), "Ada", "Lee", "01824", "9999000000000001", "CUST_ZIP", "1824"),
            (4, T0 + dt.timedelta(days=3), "Ada", "Lee", "01824", "9999000000000001", "CUST_CITY", "Beta")]
    hist = edits.customer_history_versions(cust, spark.createDataFrame(rows, schemas.CUSTOMER_EDIT))
    ada = sorted((r for r in hist.collect() if r.CREDIT_CARD_NO == "9999000000000001"), key=lambda r: r.version)
    assert [r.version for r in ada] == [0, 1, 2, 3]
    assert [r.CUST_CITY for r in ada] == ["City 1", "Alpha", "Alpha", "Beta"]
    assert [r.APT_NO for r in ada] == ["12", "12", "9", "9"]
    assert [r.is_current for r in ada] == [False, False, False, True]
    assert ada[1].valid_to == ada[2].valid_from and ada[-1].valid_to is None
    assert ada[2].FULL_STREET_ADDRESS == "9, Elm Road"
    bo = [r for r in hist.collect() if r.CREDIT_CARD_NO == "9999000000000002"]
    assert len(bo) == 1 and bo[0].is_current


def test_daily_windows_drop_rows_after_the_allowance(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        _windows_case(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _windows_case(spark, scratch):
    src = tempfile.mkdtemp(prefix="win-", dir=scratch)
    out = tempfile.mkdtemp(prefix="winout-", dir=scratch)
    table = os.path.join(src, "card_transactions.parquet")
    early = [txn(1, month=10, day=1, value=1.0), txn(2, month=10, day=10, value=2.0)]
    late = [txn(3, month=10, day=9, value=4.0),    # within 3 days of Oct 10: kept
            txn(4, month=10, day=1, value=8.0),    # Oct 1 closed once Oct 10 was seen: dropped
            txn(2, month=10, day=10, value=2.0)]   # redelivery: counted once
    spark.createDataFrame(early, schemas.TRANSACTION).coalesce(1).write.mode("append").parquet(table)
    br = branches_df(spark, [branch(1)])

    def run():
        windows = st.branch_daily_windows(stream_table(spark, src, "card_transactions", 1), br, "3 days")
        run_to_end(windows.writeStream.outputMode("update").foreachBatch(st.window_sink(os.path.join(out, "w"))),
                   os.path.join(out, "_progress"))

    run()
    spark.createDataFrame(late, schemas.TRANSACTION).coalesce(1).write.mode("append").parquet(table)
    run()
    got = {(r.txn_date.day, r.transaction_count, r.total_value) for r in st.latest_windows(spark, os.path.join(out, "w")).collect()}
    assert got == {(1, 1, 1.0), (9, 1, 4.0), (10, 1, 2.0)}


def test_reload_twice_equals_once(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="reload-", dir=scratch), database="cardwise_reload_test")
    first = {r.table_name: r.row_count for r in reload_warehouse(spark, d, wh).collect()}
    snap = {t: sorted(map(str, wh.read(t).collect())) for t in first}
    second = {r.table_name: r.row_count for r in reload_warehouse(spark, d, wh).collect()}
    assert first == second
    assert {t: sorted(map(str, wh.read(t).collect())) for t in first} == snap
    raw = spark.read.parquet(f"{d}/card_transactions.parquet").count()
    assert first["transactions"] == raw
    assert spark.table("cardwise_reload_test.transactions").count() == raw
    good, _ = jobs.loans.ingest_loan_feed(spark.read.parquet(f"{d}/loan_feed_pages.parquet"))
    assert first["loan_applications"] == good.count()
