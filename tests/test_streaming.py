"""Streams fed in several files, out of order, with a stop and restart, end in
the same state as the batch operators over the whole input."""

import os
import tempfile

import pytest
import rows
from pyspark.sql import functions as F

from cardwise import jobs, schemas
from cardwise.operators import edits, loans, quality, spend
from cardwise.operators.loading import clean_customers, clean_transactions, distinct_transactions
from cardwise.sources.tables import read_table, stream_table
from cardwise.sources.warehouse import Warehouse
from cardwise.streaming import common
from cardwise.streaming import transactions as st
from cardwise.streaming.common import read_epochs, write_epoch
from cardwise.streaming.edits import CustomerEditStream
from cardwise.streaming.loans import LoanFeedStream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _split(df, key, parts):
    """Row groups by a hash of ``key``, so each group mixes early and late rows."""
    return [df.where(F.abs(F.xxhash64(key)) % parts == i) for i in range(parts)]


@pytest.fixture()
def src(scratch):
    return tempfile.mkdtemp(prefix="src-", dir=scratch)


def _feed(spark, src, name, groups, first):
    """Write groups ``first`` as files of table ``name`` under ``src``."""
    for i in first:
        groups[i].coalesce(1).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))


def _run_in_two_rounds(spark, src, name, groups, start):
    _feed(spark, src, name, groups, range(0, len(groups) // 2))
    start(stream_table(spark, src, name, max_files_per_trigger=1))
    _feed(spark, src, name, groups, range(len(groups) // 2, len(groups)))
    start(stream_table(spark, src, name, max_files_per_trigger=1))


def test_transaction_log_and_listeners(spark, data_root, scratch, src):
    data = f"{data_root}/odd"
    raw = read_table(spark, data, "card_transactions")
    cust = read_table(spark, data, "card_customers")
    groups = _split(raw, "CUST_SSN", 4)
    # the same deliveries again, as a late redelivery
    groups.append(raw.where(F.col("TRANSACTION_ID") % 5 == 0))
    wh = tempfile.mkdtemp(prefix="log-", dir=scratch)
    log = st.TransactionLog(os.path.join(wh, "transactions"), [
        st.monthly_type_deltas(os.path.join(wh, "types")),
        st.customer_spend_deltas(os.path.join(wh, "spend"), cust),
        st.late_arrival_alerts(os.path.join(wh, "late"), 7)])
    ckpt = os.path.join(wh, "_progress")
    _run_in_two_rounds(spark, src, "card_transactions", groups, lambda s: log.start(s, ckpt))

    clean = clean_transactions(raw)
    assert _rows(log.table(spark)) == _rows(distinct_transactions(clean))
    assert _rows(st.monthly_type_totals(spark, os.path.join(wh, "types"))) == _rows(spend.monthly_spend_by_type(clean))
    summary = spend.customer_spend_summary(clean, clean_customers(cust)).select("SSN", "transaction_count", "total_value")
    assert _rows(st.customer_spend_totals(spark, os.path.join(wh, "spend"), cust)) == _rows(summary)
    alerts = st.read_latest_alerts(spark, os.path.join(wh, "late"))
    assert alerts.groupBy("TRANSACTION_ID").count().where("count > 1").count() == 0
    assert _rows(alerts.select("TRANSACTION_ID", "txn_date", "high_date", "days_late")) == \
        _rows(quality.late_transactions(clean, 7))


def test_edit_stream_matches_batch(spark, data_root, scratch, src):
    data = f"{data_root}/odd"
    e = read_table(spark, data, "customer_edits")
    base = clean_customers(read_table(spark, data, "card_customers"))
    groups = _split(e, "change_id", 4) + [e.where(F.col("change_id") % 7 == 0)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edits-", dir=scratch))
    job = CustomerEditStream(wh, base)
    _run_in_two_rounds(spark, src, "customer_edits", groups, lambda s: job.start(s, wh.path("_progress")))
    patches = edits.fold_edits(edits.accepted_edits(e), with_versions=True)
    expected = edits.apply_patches(base, patches)
    assert _rows(job.customers(spark).select(*schemas.CLEAN_CUSTOMER.fieldNames())) == _rows(expected)
    rejected = read_epochs(spark, wh.path("rejected_edits"), "change_id long")
    assert rejected.groupBy("change_id").count().where("count > 1").count() == 0


def test_loan_stream_matches_upsert(spark, data_root, scratch, src):
    data = f"{data_root}/odd"
    pages = read_table(spark, data, "loan_feed_pages")
    stored = read_table(spark, data, "loan_applications")
    groups = _split(pages, "url", 4)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="loans-", dir=scratch))
    job = LoanFeedStream(wh, stored)
    _run_in_two_rounds(spark, src, "loan_feed_pages", groups, lambda s: job.start(s, wh.path("_progress")))
    assert _rows(job.loans(spark)) == \
        _rows(loans.upsert_loan_feed(stored, pages))
    _, rejects = loans.ingest_loan_feed(pages)
    assert _rows(read_epochs(spark, wh.path("loan_feed_rejects"), rejects.schema).drop("_epoch")) == _rows(rejects)


def _edits(spark, data, accepted):
    """The edits of the table that pass validation, or those that fail it."""
    e = read_table(spark, data, "customer_edits")
    good = edits.accepted_edits(e).select("change_id").distinct()
    return e.join(good, "change_id", "left_semi" if accepted else "left_anti")


def test_edit_stream_survives_a_stopped_first_write_and_one_sided_batches(spark, data_root, scratch):
    data = f"{data_root}/odd"
    base = clean_customers(read_table(spark, data, "card_customers"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="edits-", dir=scratch))
    job = CustomerEditStream(wh, base)
    assert job.customers(spark).count() == base.count()
    os.makedirs(wh.path("customers"))  # a write that stopped leaves an empty folder
    job.process(_edits(spark, data, accepted=False), 0)
    assert job.customers(spark).count() == base.count()
    job.process(_edits(spark, data, accepted=True), 1)
    patches = edits.fold_edits(edits.accepted_edits(read_table(spark, data, "customer_edits")), with_versions=True)
    columns = schemas.CLEAN_CUSTOMER.fieldNames()
    assert _rows(job.customers(spark).select(*columns)) == _rows(edits.apply_patches(base, patches).select(*columns))


def test_loan_stream_survives_a_stopped_first_write_and_empty_batches(spark, data_root, scratch):
    data = f"{data_root}/odd"
    pages, stored = (read_table(spark, data, n) for n in ("loan_feed_pages", "loan_applications"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="loans-", dir=scratch))
    job = LoanFeedStream(wh, stored)
    os.makedirs(wh.path("loan_applications"))
    job.process(pages.limit(0), 0)
    assert _rows(job.loans(spark)) == _rows(stored.distinct())
    job.process(pages, 1)
    assert _rows(job.loans(spark)) == _rows(loans.upsert_loan_feed(stored, pages))


def test_transaction_streams_without_alerts_and_after_a_stopped_first_write(spark, scratch):
    wh = tempfile.mkdtemp(prefix="log-", dir=scratch)
    path, late, orphans = (os.path.join(wh, name) for name in ("transactions", "late", "orphans"))
    os.makedirs(path)
    log = st.TransactionLog(path, [st.late_arrival_alerts(late, 7), st.orphan_alerts(
        orphans, rows.customers_df(spark, [rows.customer()]), rows.branches_df(spark, [rows.branch()]))])
    log.process(rows.transactions_df(spark, [rows.txn(10, day=3), rows.txn(11, day=4)]), 0)
    log.process(rows.transactions_df(spark, [rows.txn(11, day=4)]), 1)
    assert log.table(spark).count() == 2
    assert st.read_latest_alerts(spark, late).count() == st.read_alerts(spark, orphans, st.ORPHANS).count() == 0


def test_a_late_transaction_is_alerted_once_while_its_high_date_rises(spark, scratch):
    wh = tempfile.mkdtemp(prefix="log-", dir=scratch)
    late = os.path.join(wh, "late")
    log = st.TransactionLog(os.path.join(wh, "transactions"), [st.late_arrival_alerts(late, 7)])
    log.process(rows.transactions_df(spark, [rows.txn(10, day=20), rows.txn(11, day=3)]), 0)
    log.process(rows.transactions_df(spark, [rows.txn(9, day=25)]), 1)
    assert [r.TRANSACTION_ID for r in st.read_alerts(spark, late, st.LATE).collect()] == [11]
    assert [(r.TRANSACTION_ID, r.days_late) for r in st.read_latest_alerts(spark, late).collect()] == [(11, 22)]


def test_folders_of_one_name_keep_their_own_state(spark):
    assert jobs.warehouse_for(spark, "load", "/a/data").root != jobs.warehouse_for(spark, "load", "/b/data").root


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_merges_keep_few_files_and_all_rows_over_100_batches(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-", dir=scratch), "t")
    most = 0
    for epoch in range(101):
        write_epoch(spark.range(epoch, epoch + 2, 1, 1).selectExpr("id", "id % 2 AS half"), path, epoch, ["half"])
        most = max(most, len(_files(os.path.dirname(path))))
    found = read_epochs(spark, path, "id long, half long")
    assert _rows(found.select("_epoch", "id")) == sorted([(e, e + k) for e in range(101) for k in (0, 1)], key=lambda t: (str(t[0]), str(t[1])))
    assert read_epochs(spark, path, "id long, half long", before=37).count() == 74
    assert most < 90  # 202 without merges


def test_a_stop_during_a_merge_loses_nothing(spark, scratch, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-", dir=scratch), "t")
    monkeypatch.setattr(common, "MERGED_AT_ONCE", 3)
    one = spark.range(1)
    for epoch in range(3):
        write_epoch(one, path, epoch)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped
    with monkeypatch.context() as m:
        m.setattr(common.Snapshots, "commit", stop)  # the merged rows are written, but not yet named
        with pytest.raises(Stopped):
            write_epoch(one, path, 3)
    assert read_epochs(spark, path, "id long").count() == 4
    for epoch in range(3, 12):  # the stopped batch comes again
        write_epoch(one, path, epoch)
        assert _rows(read_epochs(spark, path, "id long").select("_epoch")) == sorted([(e,) for e in range(epoch + 1)], key=lambda t: str(t[0]))
