"""Physical plans: the shapes that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cardwise import jobs
from cardwise.__main__ import job_names
from cardwise.operators import loading, quality, records, spend
from cardwise.operators.loading import clean_transactions
from cardwise.streaming.transactions import TransactionLog
from rows import branch, branches_df, customer, customers_df, transactions_df, txn

STREAMING_OR_WRITING = {"load_branches", "load_customers", "load_transactions", "ingest_loan_feed",
                        "upsert_loan_feed", "reload_warehouse", "apply_customer_edits",
                        "customer_history_versions", "incremental_transaction_load", "stream_loan_feed_ingest",
                        "stream_customer_edits", "stream_monthly_type_totals", "stream_customer_spend_totals",
                        "stream_orphan_alerts", "stream_late_arrival_alerts", "stream_branch_daily_windows",
                        "identity_clusters", "loan_approval_model", "customer_spend_segments", "transaction_mart",
                        "consolidate_customers", "deidentify_warehouse", "card_churn_scores"}
READ_ONLY = sorted(n for n in job_names() if n not in STREAMING_OR_WRITING)
PYTHON_ALLOWED = {"monthly_spend_forecast"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_nested_loop_cartesian_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_k_is_a_single_ordered_take(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (jobs.top_customers_by_spend(spark, d), jobs.top_states_by_customers(spark, d),
               jobs.top_months_by_volume(spark, d), jobs.top_branch_locations(spark, d)):
        df.collect()
        assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString() or \
            "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_top_per_state_limits_before_the_shuffle(spark, data_root):
    df = jobs.top_customers_per_state(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(jobs.top_branch_locations(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<BRANCH_CODE:bigint,TRANSACTION_TYPE:string,TRANSACTION_VALUE:double>" in plan or \
        "struct<BRANCH_CODE:bigint,TRANSACTION_TYPE:string,TRANSACTION_VALUE:double>" in plan
    plan = _plan(jobs.monthly_bills(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(YEAR), IsNotNull(MONTH), EqualTo(YEAR,2018), EqualTo(MONTH,10)" in plan


def test_spend_rank_uses_no_single_partition_window(spark, data_root):
    df = jobs.customer_spend_rank(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # the only unpartitioned windows run over one row per range
    for line in plan.splitlines():
        if "Window [" in line and "rank(total_value" in line:
            assert "_range" in line


def test_range_lookup_joins_once_on_card_and_month(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = _plan(jobs.transactions_between_dates(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"SortMergeJoin \[card_no#\d+, month_key#\d+\]", plan), plan
    assert plan.count("card_transactions.parquet") == plan.count("card_customers.parquet") == 1


def _many_transactions(spark):
    """3000 made-up transactions on 50 cards and 28 days, each delivered twice."""
    rows = [txn(i, card=f"{i % 50:016d}", day=i % 28 + 1, value=float(i)) for i in range(3000)]
    return clean_transactions(transactions_df(spark, rows * 2))


def test_large_tables_are_deduplicated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    once = loading.distinct_transactions(_many_transactions(spark))
    sizes = [n for _, n in once.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 200 and sum(sizes) == once.select("TRANSACTION_ID").distinct().count() == 3000


def test_running_balance_of_a_large_table_uses_more_tasks(spark, monkeypatch):
    rows = _many_transactions(spark)
    expected = sorted(spend.card_running_balance(rows).collect())
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    balance = spend.card_running_balance(rows)
    assert sorted(balance.collect()) == expected
    assert balance.select(F.spark_partition_id()).distinct().count() > 20


@pytest.mark.parametrize("name", ["transactions_between_dates", "transactions_by_zip_month"])
def test_answers_of_lookups_are_spelled_out_after_the_last_shuffle(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert 0 < plan.index("Generate inline") < plan.index("Exchange"), plan


def _one_card(spark):
    """1000 made-up transactions of one card, which nobody holds, and 1000 without an SSN."""
    return clean_transactions(transactions_df(spark, [txn(i, card="9999000000000009") for i in range(1000)]
                                              + [txn(1000 + i, ssn=None, card=f"{i:016d}") for i in range(1000)]))


def _largest_task(rows):
    return max(n for _, n in rows.groupBy(F.spark_partition_id()).count().collect())


def test_frequent_cards_are_joined_in_several_tasks(spark, monkeypatch):
    rows = _one_card(spark)
    keyed = spark.createDataFrame([("9999000000000009", "a"), ("9999000000000009", "b")], "CUST_CC_NO string, mark string")
    expected = sorted(map(str, rows.join(keyed, "CUST_CC_NO", "left").collect()))
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    joined = loading.join_evenly(rows, keyed, "CUST_CC_NO", rows)
    assert sorted(map(str, joined.collect())) == expected and len(expected) == 3000
    unknown = loading.join_evenly(rows, spark.createDataFrame([(1, "a")], "CUST_SSN long, mark string"), "CUST_SSN", rows)
    assert _largest_task(joined) < 1000 and unknown.where("CUST_SSN is null").count() == 1000
    assert _largest_task(unknown.where("CUST_SSN is null")) < 300


def test_orphans_of_a_frequent_card_are_found_in_several_tasks(spark, monkeypatch):
    known = customers_df(spark, [customer()]), branches_df(spark, [branch()])
    expected = sorted(quality.orphan_transactions(_one_card(spark), *known).collect())
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    orphans = quality.orphan_transactions(_one_card(spark), *known)
    assert sorted(orphans.collect()) == expected and len(expected) == 2000
    assert _largest_task(orphans) < 300


def test_large_batches_of_a_stream_are_deduplicated_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    batch = transactions_df(spark, [txn(i) for i in range(3000)] * 2)
    fresh = TransactionLog(f"{scratch}/large_batch").new_rows(batch, 0)
    assert fresh.count() == 3000 and _largest_task(fresh) < 200


def test_mart_of_a_large_table_gets_more_buckets(spark, monkeypatch):
    rows = _many_transactions(spark)
    known = customers_df(spark, [customer()]), branches_df(spark, [branch()])
    expected = sorted(map(str, records.transaction_mart(rows, *known, 8).collect()))
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    buckets = jobs.mart_buckets(spark, rows)
    mart = records.transaction_mart(rows, *known, buckets)
    assert buckets > 50 and sorted(map(str, mart.collect())) == expected and _largest_task(mart) < 200


@pytest.mark.parametrize("summary, keys", [
    (spend.branch_customer_reach, "BRANCH_CODE#[^,]+, is_card#[^,]+, holder#[^,]+"),
    (lambda rows: spend.zip_month_activity(rows, customers_df(rows.sparkSession, [customer(card=f"{7:016d}")])),
     "CUST_CC_NO#[^,]+, YEAR#[^,]+, MONTH#[^,]+")])
def test_long_summaries_are_made_in_more_tasks(spark, monkeypatch, summary, keys):
    rows = _many_transactions(spark)
    expected = sorted(map(str, summary(rows).collect()))
    monkeypatch.setattr(loading, "TASK_ROWS", 100)
    large = summary(rows)
    assert sorted(map(str, large.collect())) == expected
    assert int(re.search(rf"hashpartitioning\({keys}, (\d+)\)", _plan(large))[1]) > 50
