"""Streaming loads and running totals over arriving transaction files.

:class:`TransactionLog` is the exactly-once core: each micro-batch is cleaned,
de-duplicated by ``TRANSACTION_ID`` within itself and against earlier epochs,
and the rows never seen before are appended under ``YEAR/MONTH/_epoch``. The
check against earlier epochs reads only ids between the batch's smallest and
largest, which Parquet statistics let the scan skip to.
Listeners then turn each epoch's new rows into their own epoch outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.functions import sql_fragments as _q
from cardwise.functions.calendar import date_problem
from cardwise.functions.money import as_money, cents, exact_sum
from cardwise.operators.loading import clean_transactions, distinct_transactions
from cardwise.operators.quality import LATE_TRANSACTIONS_SQL, ORPHAN_TRANSACTIONS_SQL, late_from_dated
from cardwise.operators.spend import (CUSTOMER_SPEND_SUMMARY_SQL, MONTHLY_SPEND_BY_TYPE_SQL, card_holders,
                                      type_key)
from cardwise.schemas import CLEAN_TRANSACTION
from cardwise.streaming.common import EPOCH, read_epochs, run_to_end, write_epoch

Listener = Callable[[DataFrame, int, "TransactionLog"], None]

# What the listeners store.
TYPE_DELTAS = "Y int, M int, type string, n long, s decimal(38,6)"
SPEND_DELTAS = "SSN long, n long, s decimal(38,6)"
ORPHANS = "TRANSACTION_ID long, card_known boolean, ssn_known boolean, branch_known boolean"
LATE = "TRANSACTION_ID long, txn_date date, high_date date, days_late int"
BLOCKS = "block long, max_date date"
WINDOWS = ("txn_date date, BRANCH_CODE long, transaction_count long, total_value double, "
           "BRANCH_CITY string, BRANCH_STATE string")

class TransactionLog:
    """A de-duplicated transaction table maintained from a stream."""

    def __init__(self, path: str, listeners: list[Listener] | None = None):
        self.path = path
        self.listeners = list(listeners or [])

    def stored(self, spark: SparkSession, before: int | None = None, upto: int | None = None):
        return read_epochs(spark, self.path, CLEAN_TRANSACTION, before=before, upto=upto)

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored rows, one per transaction id, in the cleaned layout."""
        return self.stored(spark).select(*CLEAN_TRANSACTION.fieldNames())

    def new_rows(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Rows of ``batch`` whose id no earlier epoch stored."""
        spark = batch.sparkSession
        rows = distinct_transactions(clean_transactions(batch))
        low, high = batch.agg(F.min("TRANSACTION_ID"), F.max("TRANSACTION_ID")).first()
        seen = (self.stored(spark, before=epoch_id).where(F.col("TRANSACTION_ID").between(low, high))
                .select("TRANSACTION_ID"))
        return rows.join(seen, "TRANSACTION_ID", "left_anti")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.new_rows(batch, epoch_id).select(
            *[F.col(f.name).cast(f.dataType) for f in CLEAN_TRANSACTION.fields])
        # One file per month, more for months with many rows.
        fresh = fresh.hint("rebalance", "YEAR", "MONTH")
        write_epoch(fresh, self.path, epoch_id, partition_by=["YEAR", "MONTH"])
        written = self.stored(spark, upto=epoch_id).where(F.col(EPOCH) == epoch_id).drop(EPOCH)
        for listener in self.listeners:
            listener(written, epoch_id, self)

    def start(self, stream: DataFrame, checkpoint: str, trigger_once: bool = True):
        return run_to_end(stream.writeStream.foreachBatch(self.process), checkpoint, trigger_once)


# ---------------------------------------------------------------------------------- listeners

def monthly_type_deltas(path: str) -> Listener:
    """Per epoch: count and exact value of the new rows per (year, month, type)."""
    def listen(new: DataFrame, epoch_id: int, log: TransactionLog) -> None:
        delta = (new.groupBy(F.col("YEAR").alias("Y"), F.col("MONTH").alias("M"), type_key().alias("type"))
                 .agg(F.count("*").alias("n"), exact_sum("TRANSACTION_VALUE").alias("s")))
        write_epoch(delta, path, epoch_id)
    return listen


def monthly_type_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals from the epoch deltas (NULL value when every value was NULL)."""
    d = read_epochs(spark, path, TYPE_DELTAS)
    return (d.groupBy("Y", "M", "type").agg(F.sum("n").alias("transaction_count"), F.sum("s").alias("s"))
            .select(F.col("Y").cast("int").alias("YEAR"), F.col("M").cast("int").alias("MONTH"), "type",
                    F.col("transaction_count").cast("bigint"), cents("s").alias("total_value")))


def customer_spend_deltas(path: str, customers: DataFrame) -> Listener:
    """Per epoch: count and exact value of the new rows per holder SSN of the card."""
    holders = card_holders(customers)

    def listen(new: DataFrame, epoch_id: int, log: TransactionLog) -> None:
        per_card = new.groupBy("CUST_CC_NO").agg(F.count("*").alias("n"),
                                                 F.sum(as_money("TRANSACTION_VALUE")).alias("s"))
        delta = holders.join(per_card, "CUST_CC_NO").groupBy("SSN").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        write_epoch(delta, path, epoch_id)
    return listen


def customer_spend_totals(spark: SparkSession, path: str, customers: DataFrame) -> DataFrame:
    """Every SSN of the customer table with its running count and exact total."""
    ssns = customers.select("SSN").distinct()
    d = read_epochs(spark, path, SPEND_DELTAS)
    sums = d.groupBy("SSN").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return (ssns.join(sums, "SSN", "left")
            .select("SSN", F.coalesce("n", F.lit(0)).cast("bigint").alias("transaction_count"),
                    cents("s").alias("total_value")))


def orphan_alerts(path: str, customers: DataFrame, branches: DataFrame) -> Listener:
    """Per epoch: one alert per new transaction with an unknown card, SSN or branch."""
    from cardwise.operators.quality import orphan_transactions

    def listen(new: DataFrame, epoch_id: int, log: TransactionLog) -> None:
        write_epoch(orphan_transactions(new, customers, branches), path, epoch_id)
    return listen


_BLOCK_BITS = 20


def late_arrival_alerts(path: str, lateness_days: int = 7) -> Listener:
    """Per epoch: one alert for each transaction that became late with it.

    Lateness only grows as rows with smaller ids arrive (the running maximum
    can only rise), so a transaction once late stays late and is alerted once.
    Its ``high_date`` can still rise; the values are kept apart from the alerts,
    in ``<path>_values``, and :func:`read_latest_alerts` reads the newest.

    Only rows with an id at or above the smallest new id can change. The rows
    below it are summarised by their greatest date: whole blocks of 2^20 ids
    come from a small summary table kept per epoch, and only the block holding
    the smallest new id is scanned, with a filter on the id that Parquet
    statistics can skip row groups with.
    """
    summary_path, values_path = path.rstrip("/") + "_blocks", path.rstrip("/") + "_values"

    def listen(new: DataFrame, epoch_id: int, log: TransactionLog) -> None:
        spark = new.sparkSession
        valid = date_problem("YEAR", "MONTH", "DAY").isNull()
        dated = new.where(valid).select("TRANSACTION_ID", F.make_date("YEAR", "MONTH", "DAY").alias("txn_date"))
        block = F.shiftright("TRANSACTION_ID", _BLOCK_BITS)
        write_epoch(dated.groupBy(block.alias("block")).agg(F.max("txn_date").alias("max_date")),
                    summary_path, epoch_id)
        lowest = dated.agg(F.min("TRANSACTION_ID")).first()[0]
        if lowest is None:
            return
        low_block = lowest >> _BLOCK_BITS
        stored = log.stored(spark, upto=epoch_id).where(valid).select(
            "TRANSACTION_ID", F.make_date("YEAR", "MONTH", "DAY").alias("txn_date"))
        blocks_below = (read_epochs(spark, summary_path, BLOCKS, upto=epoch_id)
                        .where(F.col("block") < low_block).agg(F.max("max_date")).first()[0])
        in_block = (stored.where((F.col("TRANSACTION_ID") >= (low_block << _BLOCK_BITS))
                                 & (F.col("TRANSACTION_ID") < lowest))
                    .agg(F.max("txn_date")).first()[0])
        below = max([d for d in (blocks_below, in_block) if d is not None], default=None)
        suffix = stored.where(F.col("TRANSACTION_ID") >= lowest)
        if below is not None:
            # A sentinel row carries the greatest earlier date into the suffix.
            sentinel = spark.createDataFrame([(lowest - 1, below)], "TRANSACTION_ID bigint, txn_date date")
            suffix = suffix.unionByName(sentinel)
        late = late_from_dated(suffix, lateness_days).where(F.col("TRANSACTION_ID") >= lowest)
        earlier = read_epochs(spark, values_path, LATE, before=epoch_id)
        known = latest_per_key(earlier, "TRANSACTION_ID").select(
            "TRANSACTION_ID", F.col("high_date").alias("_known_high"))
        write_epoch(late.join(known, "TRANSACTION_ID", "left")
                    .where(~F.col("high_date").eqNullSafe(F.col("_known_high"))).drop("_known_high"),
                    values_path, epoch_id)
        changed = read_epochs(spark, values_path, LATE).where(F.col(EPOCH) == epoch_id).drop(EPOCH)
        alerted = read_epochs(spark, path, LATE, before=epoch_id).select("TRANSACTION_ID")
        write_epoch(changed.join(alerted, "TRANSACTION_ID", "left_anti"), path, epoch_id)
    return listen


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of the newest epoch for every key."""
    w = Window.partitionBy(key).orderBy(F.col(EPOCH).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def read_alerts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All alerts of all epochs."""
    return read_epochs(spark, path, schema).drop(EPOCH)


def read_latest_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The late-arrival alerts, each with its newest ``high_date`` and ``days_late``."""
    return latest_per_key(read_epochs(spark, path.rstrip("/") + "_values", LATE), "TRANSACTION_ID").drop(EPOCH)


# ---------------------------------------------------------------------------------- event-time windows

def branch_daily_windows(stream: DataFrame, branches: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily value per branch from a transaction stream with a watermark.

    Event time is the transaction's calendar date (rows without a real date
    cannot be placed in a day and are left out). A day closes once the
    watermark, the latest date seen minus ``lateness``, passes its end; rows
    for a closed day are dropped. Redeliveries are dropped within the same
    watermark, so state stays bounded.
    """
    txn = clean_transactions(stream).where(date_problem("YEAR", "MONTH", "DAY").isNull())
    # Midnight UTC of the date: one-day windows align to UTC midnights, whatever
    # the session's time zone.
    midnight = F.timestamp_seconds(F.unix_date(F.make_date("YEAR", "MONTH", "DAY")).cast("bigint") * 86400)
    timed = (txn.withColumn("event_time", midnight)
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["TRANSACTION_ID"]))
    agg = (timed.groupBy(F.window("event_time", "1 day").alias("w"), "BRANCH_CODE")
           .agg(F.count("*").alias("transaction_count"), exact_sum("TRANSACTION_VALUE").alias("_s")))
    # A code exported twice is labelled by its latest export.
    names = (branches.groupBy("BRANCH_CODE")
             .agg(F.max_by(F.struct("BRANCH_CITY", "BRANCH_STATE"), "LAST_UPDATED").alias("_b"))
             .select("BRANCH_CODE", "_b.BRANCH_CITY", "_b.BRANCH_STATE"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return (agg.select(day.alias("txn_date"), "BRANCH_CODE", "transaction_count",
                       cents("_s").alias("total_value"))
            .join(names, "BRANCH_CODE", "left"))


def window_sink(path: str):
    """``foreachBatch`` writer for update-mode window rows: each epoch stores the
    windows it updated; the latest epoch's row of a window is its value."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, path, epoch_id)
    return write


def latest_windows(spark: SparkSession, path: str) -> DataFrame:
    d = read_epochs(spark, path, WINDOWS)
    w = Window.partitionBy("txn_date", "BRANCH_CODE").orderBy(F.col(EPOCH).desc())
    return (d.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("txn_date", "BRANCH_CODE", "transaction_count", "total_value", "BRANCH_CITY", "BRANCH_STATE"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB): once the whole input is consumed, each stream equals
# its batch counterpart over the whole table.


INCREMENTAL_TRANSACTION_LOAD_SQL = (f"WITH {_q.CLEAN_TRANSACTIONS}, {_q.DISTINCT_TRANSACTIONS} "
                                    "SELECT * FROM distinct_transactions")
STREAM_MONTHLY_TYPE_TOTALS_SQL = MONTHLY_SPEND_BY_TYPE_SQL
STREAM_CUSTOMER_SPEND_TOTALS_SQL = (f"SELECT SSN, transaction_count, total_value FROM ({CUSTOMER_SPEND_SUMMARY_SQL})")
STREAM_ORPHAN_ALERTS_SQL = ORPHAN_TRANSACTIONS_SQL
STREAM_LATE_ARRIVAL_ALERTS_SQL = LATE_TRANSACTIONS_SQL
