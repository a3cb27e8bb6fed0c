"""Jobs over a data folder: each reads the stored tables it needs from
``data_dir`` (one Parquet file or folder per table), runs one operator and
returns the result as a DataFrame.

Jobs that write keep their tables under their own folder of the warehouse root
(``spark.cardwise.warehouse``, else a ``cardwise`` folder in the SQL warehouse),
so independent jobs never replace each other's files.
"""

from __future__ import annotations

import functools
import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise import schemas
from cardwise.operators import (approx, churn, edits, erasure, fairness, identity, loading, loans, lookups, models,
                                publishing, quality, records, repairs, reports, spend, statements, validation)
from cardwise.session import cut_lineage
from cardwise.sources.tables import read_table
from cardwise.sources.warehouse import ROOT_CONF, Warehouse


def warehouse_for(spark: SparkSession, job: str, data_dir: str) -> Warehouse:
    """The warehouse folder of one job over one data folder. A hash of the whole path
    tells folders of the same name apart."""
    base = spark.conf.get(ROOT_CONF, None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cardwise")
    tag = os.path.basename(data_dir.rstrip("/")).replace(".", "_")
    tag += "_" + hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{base}/{job}/{tag}", database=f"cardwise_{job}")


def raw(spark, d, name) -> DataFrame:
    return read_table(spark, d, name)


def customers(spark, d) -> DataFrame:
    """Cleaned customer rows."""
    return loading.clean_customers(raw(spark, d, "card_customers"))


def transactions(spark, d) -> DataFrame:
    """Cleaned transaction rows, repeated deliveries kept."""
    return loading.clean_transactions(raw(spark, d, "card_transactions"))


def branches(spark, d) -> DataFrame:
    return loading.clean_branches(raw(spark, d, "bank_branches"))


# ---------------------------------------------------------------------------------- loads

def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, "load_branches", data_dir)
    return wh.overwrite(branches(spark, data_dir), "branches")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, "load_customers", data_dir)
    return wh.overwrite(customers(spark, data_dir), "customers")


def files_per_partition(spark: SparkSession) -> int | None:
    """``spark.cardwise.filesPerPartition``: the most files a stored partition
    gets; unset keeps one file per writing task and partition."""
    value = int(spark.conf.get("spark.cardwise.filesPerPartition", "0") or 0)
    return value or None


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, "load_transactions", data_dir)
    wh.overwrite(transactions(spark, data_dir), "transactions", partition_by=["YEAR", "MONTH"],
                 files_per_partition=files_per_partition(spark))
    return wh.read("transactions", schemas.CLEAN_TRANSACTION).select(*schemas.CLEAN_TRANSACTION.fieldNames())


def ingest_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed records; the stored loan table (a copy of the given one) gains
    exactly these rows, and rejects are kept in their own table."""
    wh = warehouse_for(spark, "ingest_loan_feed", data_dir)
    good, rejects = loans.ingest_loan_feed(raw(spark, data_dir, "loan_feed_pages"))
    good = cut_lineage(good)
    wh.overwrite(raw(spark, data_dir, "loan_applications"), "loan_applications")
    wh.append(good, "loan_applications")
    wh.overwrite(rejects, "loan_feed_rejects")
    return good


def upsert_loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored loan table merged with the feed, written in place."""
    wh = warehouse_for(spark, "upsert_loan_feed", data_dir)
    merged = cut_lineage(loans.upsert_loan_feed(raw(spark, data_dir, "loan_applications"),
                                                raw(spark, data_dir, "loan_feed_pages")))
    wh.overwrite(merged, "loan_applications")
    return merged


def reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.plans.reload import reload_warehouse as run
    return run(spark, data_dir, warehouse_for(spark, "reload_warehouse", data_dir), files_per_partition(spark))


# ---------------------------------------------------------------------------------- validation

def validate_identity_requests(spark, data_dir):
    return validation.validate_identity_requests(raw(spark, data_dir, "identity_requests"))


def validate_period_requests(spark, data_dir):
    return validation.validate_period_requests(raw(spark, data_dir, "period_requests"))


def validate_customer_edits(spark, data_dir):
    return validation.validate_customer_edits(raw(spark, data_dir, "customer_edits")).select(
        "change_id", "changed_at", "card_no", "field", "new_value", "accepted", "errors")


# ---------------------------------------------------------------------------------- lookups

def match_customers(spark, data_dir):
    return lookups.match_customers(raw(spark, data_dir, "identity_requests"), customers(spark, data_dir),
                                   transactions(spark, data_dir))


def customer_login(spark, data_dir):
    """Matches of the accepted requests; the rejected ones are stored with their
    errors in the job's ``rejected_requests`` table."""
    results, rejected = lookups.customer_login(raw(spark, data_dir, "identity_requests"),
                                               customers(spark, data_dir), transactions(spark, data_dir))
    warehouse_for(spark, "customer_login", data_dir).overwrite(rejected, "rejected_requests")
    return results


def login_profiles(spark, data_dir):
    return lookups.login_profiles(raw(spark, data_dir, "identity_requests"), customers(spark, data_dir),
                                  transactions(spark, data_dir))


def customer_profiles(spark, data_dir):
    return lookups.customer_profiles(customers(spark, data_dir))


def transactions_by_zip_month(spark, data_dir):
    return lookups.transactions_by_zip_month(raw(spark, data_dir, "period_requests"),
                                             customers(spark, data_dir), transactions(spark, data_dir))


def monthly_bills(spark, data_dir):
    return lookups.monthly_bills(customers(spark, data_dir), transactions(spark, data_dir), 2018, 10)


def transactions_between_dates(spark, data_dir):
    return lookups.transactions_between_dates(raw(spark, data_dir, "range_requests"),
                                              customers(spark, data_dir), transactions(spark, data_dir))


# ---------------------------------------------------------------------------------- edits

def fold_customer_edits(spark, data_dir):
    return edits.fold_customer_edits(raw(spark, data_dir, "customer_edits"))


def preview_customer_edits(spark, data_dir):
    return edits.preview_customer_edits(customers(spark, data_dir), raw(spark, data_dir, "customer_edits"))


def unmatched_customer_edits(spark, data_dir):
    e = raw(spark, data_dir, "customer_edits")
    return edits.unmatched_patches(customers(spark, data_dir), edits.fold_customer_edits(e)).select(
        *edits.PATCH_KEY, "edit_count")


def apply_customer_edits(spark, data_dir):
    """Apply all edits as of the latest change time of the batch and write the
    new customer snapshot, the rejected edits and the unmatched patches."""
    wh = warehouse_for(spark, "apply_customer_edits", data_dir)
    e = raw(spark, data_dir, "customer_edits")
    latest = e.agg(F.unix_micros(F.max("changed_at"))).first()[0]
    as_of = F.timestamp_micros(F.lit(latest)) if latest is not None else F.current_timestamp()
    batch = edits.apply_customer_edits(customers(spark, data_dir), e, as_of)
    wh.overwrite(batch.rejected, "rejected_edits")
    wh.overwrite(batch.unmatched, "unmatched_edits")
    return wh.overwrite(batch.customers, "customers")


def customer_edit_activity(spark, data_dir):
    return edits.customer_edit_activity(raw(spark, data_dir, "customer_edits"))


def customer_history_versions(spark, data_dir):
    wh = warehouse_for(spark, "customer_history_versions", data_dir)
    hist = edits.customer_history_versions(customers(spark, data_dir), raw(spark, data_dir, "customer_edits"))
    return wh.overwrite(hist, "customer_history")


# ---------------------------------------------------------------------------------- reports

def transaction_counts_by_type(spark, data_dir):
    return reports.transaction_counts_by_type(transactions(spark, data_dir))


def top_states_by_customers(spark, data_dir):
    return reports.top_states_by_customers(customers(spark, data_dir))


def top_customers_by_spend(spark, data_dir):
    return reports.top_customers_by_spend(transactions(spark, data_dir), customers(spark, data_dir))


def top_months_by_volume(spark, data_dir):
    return reports.top_months_by_volume(transactions(spark, data_dir))


def top_branch_locations(spark, data_dir):
    return reports.top_branch_locations(transactions(spark, data_dir), branches(spark, data_dir))


def self_employed_approval_rate(spark, data_dir):
    return reports.self_employed_approval_rate(raw(spark, data_dir, "loan_applications"))


def married_male_rejection_rate(spark, data_dir):
    return reports.married_male_rejection_rate(raw(spark, data_dir, "loan_applications"))


def loan_outcome_shares(spark, data_dir):
    return reports.loan_outcome_shares(raw(spark, data_dir, "loan_applications"))


# ---------------------------------------------------------------------------------- spending

def customer_spend_summary(spark, data_dir):
    return spend.customer_spend_summary(transactions(spark, data_dir), customers(spark, data_dir))


def customer_spend_rank(spark, data_dir):
    return spend.customer_spend_rank(transactions(spark, data_dir), customers(spark, data_dir))


def customer_type_pivot(spark, data_dir):
    return spend.customer_type_pivot(transactions(spark, data_dir), customers(spark, data_dir))


def monthly_spend_by_type(spark, data_dir):
    return spend.monthly_spend_by_type(transactions(spark, data_dir))


def monthly_bill_totals(spark, data_dir):
    return spend.monthly_bill_totals(transactions(spark, data_dir))


def branch_monthly_totals(spark, data_dir):
    return spend.branch_monthly_totals(transactions(spark, data_dir))


def state_spend_by_type(spark, data_dir):
    return spend.state_spend_by_type(transactions(spark, data_dir), customers(spark, data_dir))


def out_of_state_spend(spark, data_dir):
    return spend.out_of_state_spend(transactions(spark, data_dir), customers(spark, data_dir),
                                    raw(spark, data_dir, "bank_branches"))


def yearly_type_growth(spark, data_dir):
    return spend.yearly_type_growth(transactions(spark, data_dir))


def top_customers_per_state(spark, data_dir):
    return spend.top_customers_per_state(transactions(spark, data_dir), customers(spark, data_dir))


def card_running_balance(spark, data_dir):
    return spend.card_running_balance(transactions(spark, data_dir))


def monthly_active_cards(spark, data_dir):
    return spend.monthly_active_cards(transactions(spark, data_dir), customers(spark, data_dir))


def zip_month_activity(spark, data_dir):
    return spend.zip_month_activity(transactions(spark, data_dir), customers(spark, data_dir))


def branch_customer_reach(spark, data_dir):
    return spend.branch_customer_reach(transactions(spark, data_dir))


def branch_rollup_totals(spark, data_dir):
    return spend.branch_rollup_totals(transactions(spark, data_dir), raw(spark, data_dir, "bank_branches"))


def daily_totals_filled(spark, data_dir):
    return spend.daily_totals_filled(transactions(spark, data_dir))


def card_cohort_retention(spark, data_dir):
    return spend.card_cohort_retention(transactions(spark, data_dir))


# ---------------------------------------------------------------------------------- quality

def orphan_transactions(spark, data_dir):
    return quality.orphan_transactions(transactions(spark, data_dir), raw(spark, data_dir, "card_customers"),
                                       raw(spark, data_dir, "bank_branches"))


def card_ssn_conflicts(spark, data_dir):
    return quality.card_ssn_conflicts(transactions(spark, data_dir), raw(spark, data_dir, "card_customers"))


def duplicate_customer_records(spark, data_dir):
    return quality.duplicate_customer_records(raw(spark, data_dir, "card_customers"))


def duplicate_transaction_deliveries(spark, data_dir):
    return quality.duplicate_transaction_deliveries(raw(spark, data_dir, "card_transactions"))


def invalid_transaction_dates(spark, data_dir):
    return quality.invalid_transaction_dates(transactions(spark, data_dir))


def customer_field_quality(spark, data_dir):
    return quality.customer_field_quality(raw(spark, data_dir, "card_customers"))


def branch_field_quality(spark, data_dir):
    return quality.branch_field_quality(raw(spark, data_dir, "bank_branches"))


def late_transactions(spark, data_dir):
    return quality.late_transactions(transactions(spark, data_dir), 7)


def transaction_value_outliers(spark, data_dir):
    return quality.transaction_value_outliers(transactions(spark, data_dir))


def inactive_customers(spark, data_dir):
    return quality.inactive_customers(raw(spark, data_dir, "card_customers"), transactions(spark, data_dir))


# ---------------------------------------------------------------------------------- loans

def duplicate_loan_applications(spark, data_dir):
    return loans.duplicate_loan_applications(raw(spark, data_dir, "loan_applications"))


def loan_feed_rejects(spark, data_dir):
    return loans.loan_feed_rejects(raw(spark, data_dir, "loan_feed_pages"))


def loan_segment_cube(spark, data_dir):
    return loans.loan_segment_cube(raw(spark, data_dir, "loan_applications"))


def loan_rates_by_credit_history(spark, data_dir):
    return loans.loan_rates_by_credit_history(raw(spark, data_dir, "loan_applications"))


def preview_loan_revisions(spark, data_dir):
    return loans.preview_loan_revisions(raw(spark, data_dir, "loan_applications"),
                                        raw(spark, data_dir, "loan_feed_pages"))


def loan_approval_model(spark, data_dir):
    return models.loan_approval_model(raw(spark, data_dir, "loan_applications"),
                                      raw(spark, data_dir, "loan_feed_pages"))


# ---------------------------------------------------------------------------------- approximate, identity, models

def approx_distinct_cards_by_branch(spark, data_dir):
    return approx.approx_distinct_cards_by_branch(transactions(spark, data_dir))


def approx_value_quantiles_by_type(spark, data_dir):
    return approx.approx_value_quantiles_by_type(transactions(spark, data_dir))


def approx_heavy_cards(spark, data_dir):
    return approx.approx_heavy_cards(transactions(spark, data_dir), 0.001)


def stratified_transaction_sample(spark, data_dir):
    return approx.stratified_transaction_sample(transactions(spark, data_dir), 0.01, 42)


def identity_clusters(spark, data_dir):
    return identity.identity_clusters(raw(spark, data_dir, "card_customers"))


def fuzzy_identity_match(spark, data_dir):
    return identity.fuzzy_identity_match(raw(spark, data_dir, "identity_requests"), customers(spark, data_dir))


def customer_spend_segments(spark, data_dir):
    return models.customer_spend_segments(transactions(spark, data_dir), customers(spark, data_dir))


def monthly_spend_forecast(spark, data_dir):
    return models.monthly_spend_forecast(transactions(spark, data_dir))


# ---------------------------------------------------------------------------------- streams
# Each stream reads its table as files, processes everything available, and
# keeps its progress (checkpoint) beside its output tables, so a rerun resumes
# where the last run stopped.

# Version of the streams' stored layout; a new layout starts new state instead
# of resuming from state written in an older one.
STREAM_LAYOUT = "v5"


def stream_buckets(spark: SparkSession) -> int:
    """``spark.cardwise.streamBuckets``: hash buckets of streamed customer and
    loan tables (default 16); a batch rewrites only the buckets it touches. The
    count is part of a store's layout: keep it fixed for the store's lifetime
    and raise it with the table (for example one bucket per million rows)."""
    return int(spark.conf.get("spark.cardwise.streamBuckets", "16"))


def _stream_setup(spark, job, data_dir):
    wh = warehouse_for(spark, job, data_dir)
    wh = Warehouse(spark, f"{wh.root}/{STREAM_LAYOUT}", database=wh.database)
    return wh, wh.path("_progress")


def incremental_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming.transactions import TransactionLog
    wh, progress = _stream_setup(spark, "incremental_transaction_load", data_dir)
    log = TransactionLog(wh.path("transactions"))
    log.start(stream_table(spark, data_dir, "card_transactions"), progress)
    return log.table(spark)


def stream_monthly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming import transactions as st
    wh, progress = _stream_setup(spark, "stream_monthly_type_totals", data_dir)
    log = st.TransactionLog(wh.path("transactions"), [st.monthly_type_deltas(wh.path("type_deltas"))])
    log.start(stream_table(spark, data_dir, "card_transactions"), progress)
    return st.monthly_type_totals(spark, wh.path("type_deltas"))


def stream_customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming import transactions as st
    wh, progress = _stream_setup(spark, "stream_customer_spend_totals", data_dir)
    cust = raw(spark, data_dir, "card_customers")
    log = st.TransactionLog(wh.path("transactions"), [st.customer_spend_deltas(wh.path("spend_deltas"), cust)])
    log.start(stream_table(spark, data_dir, "card_transactions"), progress)
    return st.customer_spend_totals(spark, wh.path("spend_deltas"), cust)


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming import transactions as st
    wh, progress = _stream_setup(spark, "stream_orphan_alerts", data_dir)
    alerts = wh.path("orphan_alerts")
    log = st.TransactionLog(wh.path("transactions"), [st.orphan_alerts(
        alerts, raw(spark, data_dir, "card_customers"), raw(spark, data_dir, "bank_branches"))])
    log.start(stream_table(spark, data_dir, "card_transactions"), progress)
    return st.read_alerts(spark, alerts, st.ORPHANS)


def stream_late_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming import transactions as st
    wh, progress = _stream_setup(spark, "stream_late_arrival_alerts", data_dir)
    alerts = wh.path("late_alerts")
    log = st.TransactionLog(wh.path("transactions"), [st.late_arrival_alerts(alerts, 7)])
    log.start(stream_table(spark, data_dir, "card_transactions"), progress)
    return st.read_latest_alerts(spark, alerts)


def stream_branch_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming import transactions as st
    from cardwise.streaming.common import run_to_end
    wh, progress = _stream_setup(spark, "stream_branch_daily_windows", data_dir)
    windows = st.branch_daily_windows(stream_table(spark, data_dir, "card_transactions"),
                                      raw(spark, data_dir, "bank_branches"), "3 days")
    run_to_end(windows.writeStream.outputMode("update").foreachBatch(st.window_sink(wh.path("windows"))),
               progress)
    return st.latest_windows(spark, wh.path("windows"))


def stream_customer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming.edits import CustomerEditStream
    wh, progress = _stream_setup(spark, "stream_customer_edits", data_dir)
    job = CustomerEditStream(wh, customers(spark, data_dir), stream_buckets(spark))
    job.start(stream_table(spark, data_dir, "customer_edits"), progress)
    return job.customers(spark).select(*schemas.CLEAN_CUSTOMER.fieldNames())


def stream_loan_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwise.sources.tables import stream_table
    from cardwise.streaming.loans import LoanFeedStream
    wh, progress = _stream_setup(spark, "stream_loan_feed_ingest", data_dir)
    job = LoanFeedStream(wh, raw(spark, data_dir, "loan_applications"), stream_buckets(spark))
    job.start(stream_table(spark, data_dir, "loan_feed_pages"), progress)
    return job.loans(spark)


# ---------------------------------------------------------------------------------- operations views

def loan_feed_fetch_summary(spark, data_dir):
    return loans.loan_feed_fetch_summary(raw(spark, data_dir, "loan_feed_pages"))


def customer_contact_issues(spark, data_dir):
    return quality.customer_contact_issues(raw(spark, data_dir, "card_customers"))


def transaction_type_spellings(spark, data_dir):
    return quality.transaction_type_spellings(transactions(spark, data_dir))


# ---------------------------------------------------------------------------------- current records, publishing

def consolidate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the master customer table, one row per person."""
    wh = warehouse_for(spark, "consolidate_customers", data_dir)
    return wh.overwrite(records.consolidate_customers(customers(spark, data_dir)), "master_customers")


def mart_buckets(spark: SparkSession, txn: DataFrame) -> int:
    """``spark.cardwise.martBuckets``: files of the transaction mart, by default as many as
    the session's shuffles have partitions, or more if ``txn`` is large."""
    return int(spark.conf.get("spark.cardwise.martBuckets", None) or loading.tasks_needed(txn)
               or spark.conf.get("spark.sql.shuffle.partitions"))


def transaction_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide transaction table, stored in buckets by TRANSACTION_ID."""
    wh = warehouse_for(spark, "transaction_mart", data_dir)
    txn = transactions(spark, data_dir)
    buckets = mart_buckets(spark, txn)
    mart = records.transaction_mart(txn, raw(spark, data_dir, "card_customers"),
                                    raw(spark, data_dir, "bank_branches"), buckets)
    return wh.overwrite(mart, "transaction_mart", bucket_by="TRANSACTION_ID", buckets=buckets)


def multi_state_card_days(spark, data_dir):
    return records.multi_state_card_days(transactions(spark, data_dir), raw(spark, data_dir, "bank_branches"))


def card_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return churn scores."""
    wh = warehouse_for(spark, "card_churn_scores", data_dir)
    return wh.overwrite(churn.card_churn_scores(transactions(spark, data_dir)), "card_churn_scores")


@functools.cache
def _drawn_secret() -> str:
    return secrets.token_hex(32)


def deidentify_warehouse(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write transactions and customers with tokens for card and social security numbers;
    returns the transactions.

    The secret comes from ``secret`` or ``spark.cardwise.tokenSecret`` and is stored
    nowhere. Without either, one is drawn for the life of this process, so that nobody can
    trace the tokens of its tables afterwards.
    """
    secret = secret or spark.conf.get("spark.cardwise.tokenSecret", None) or _drawn_secret()
    tokens = publishing.Tokens(spark, secret)
    wh = warehouse_for(spark, "deidentify_warehouse", data_dir)
    wh.overwrite(publishing.deidentified_customers(raw(spark, data_dir, "card_customers"), tokens), "customers")
    return wh.overwrite(publishing.deidentified_transactions(transactions(spark, data_dir), tokens), "transactions")


# ---------------------------------------------------------------------------------- statements, repairs, erasure, audits

def card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the statement lines of all cards."""
    wh = warehouse_for(spark, "card_statements", data_dir)
    return wh.overwrite(statements.card_statements(transactions(spark, data_dir)), "card_statements")


def repair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the transaction table with recovered dates and SSNs."""
    wh = warehouse_for(spark, "repair_transactions", data_dir)
    repaired = repairs.repair_transactions(raw(spark, data_dir, "card_transactions"), raw(spark, data_dir, "card_customers"))
    return wh.overwrite(repaired, "transactions")


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions, customers, edits and range requests without the people that the
    requests identify; returns the transactions.

    Requests that fit nobody or several people are stored in ``unresolved_requests``. The
    given tables are read only and each written table is replaced as a whole, so a run that
    stopped part-way can start again.
    """
    wh = warehouse_for(spark, "erase_customers", data_dir)
    stored, txns = customers(spark, data_dir), transactions(spark, data_dir)
    identified = cut_lineage(erasure.identified_people(raw(spark, data_dir, "identity_requests"), stored, txns))
    people = erasure.erased_people(identified)
    cards = cut_lineage(erasure.erased_cards(stored, people))
    wh.overwrite(identified.where("people <> 1").select("request_id", "people"), "unresolved_requests")
    wh.overwrite(raw(spark, data_dir, "card_customers").join(people, "SSN", "left_anti")
                 .select(*schemas.CUSTOMER.fieldNames()), "customers")
    for name in ("customer_edits", "range_requests"):
        rows = raw(spark, data_dir, name)
        wh.overwrite(rows.join(cards, rows["card_no"] == cards["CREDIT_CARD_NO"], "left_anti"), name)
    return wh.overwrite(erasure.without_people(txns, people, cards), "transactions")


def loan_fairness_audit(spark, data_dir):
    return fairness.loan_fairness_audit(raw(spark, data_dir, "loan_applications"))
