"""Loan-feed pages ingested continuously into a merged loan table.

Each micro-batch parses its pages, quarantines failed fetches and bad records
(each once, keyed by url, fetch time and element), and stores the newest record
per application id among its good records. The current winner of an id is the
greatest (fetched_at, url, element) over all epochs, so arrival order and
batching never change the result. The loan table (the winners plus the stored
applications the feed never mentions) is bucketed by a hash of the application
id, and a batch rewrites only the buckets of the ids it brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.loans import newest_feed_records
from cardwise.schemas import LOAN_APPLICATION, LOAN_FIELDS
from cardwise.sources.feed import parse_feed
from cardwise.sources.warehouse import Warehouse
from cardwise.streaming.common import (BUCKET, EPOCH, bucket_of, is_complete, mark_complete, read_epochs,
                                       rewrite_buckets, run_to_end, touched_buckets, write_epoch)
from cardwise.operators.loans import UPSERT_LOAN_FEED_SQL

_REJECT_KEY = ["url", "fetched_at", "element"]


class LoanFeedStream:
    def __init__(self, warehouse: Warehouse, stored_loans: DataFrame, buckets: int = 16):
        self.wh = warehouse
        self.stored = stored_loans
        self.buckets = buckets

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        records, rejects = parse_feed(batch)
        rejects = rejects.dropDuplicates(_REJECT_KEY)
        prior = read_epochs(spark, self.wh.path("loan_feed_rejects"), rejects.schema, before=epoch_id)
        rejects = rejects.join(prior.select(*_REJECT_KEY), [
            rejects[k].eqNullSafe(prior[k]) for k in _REJECT_KEY], "left_anti")
        write_epoch(rejects, self.wh.path("loan_feed_rejects"), epoch_id)
        order = F.struct("fetched_at", "url", "element")
        newest = (records.where(F.col("Application_ID").isNotNull()).groupBy("Application_ID")
                  .agg(F.max_by(F.struct(*records.columns), order).alias("_r")).select("_r.*"))
        newest = newest.withColumn(BUCKET, bucket_of("Application_ID", self.buckets))
        write_epoch(newest, self.wh.path("feed_winners"), epoch_id, partition_by=[BUCKET])
        winners = read_epochs(spark, self.wh.path("feed_winners"), newest.schema)
        first = not is_complete(spark, self.wh.path("loan_applications"))
        touched = None if first else touched_buckets(winners.where(F.col(EPOCH) == epoch_id))
        if touched == []:
            return
        merged = merged_loans(winners, self.stored, self.buckets, touched)
        rewrite_buckets(merged, self.wh.path("loan_applications"), touched)
        if first:
            mark_complete(spark, self.wh.path("loan_applications"))

    def loans(self, spark: SparkSession) -> DataFrame:
        """The current merged loan table; the given one, without repeats, before the
        first batch."""
        if not is_complete(spark, self.wh.path("loan_applications")):
            return self.stored.select(*LOAN_FIELDS).distinct()
        return spark.read.schema(LOAN_APPLICATION).parquet(self.wh.path("loan_applications")).select(*LOAN_FIELDS)

    def start(self, stream: DataFrame, checkpoint: str, trigger_once: bool = True):
        return run_to_end(stream.writeStream.foreachBatch(self.process), checkpoint, trigger_once)


def merged_loans(winners: DataFrame, stored: DataFrame, buckets: int,
                 touched: list[int] | None = None) -> DataFrame:
    """Newest feed record per id plus distinct stored rows of ids not in the
    feed, with their bucket; with ``touched``, only those buckets."""
    w, s = winners, stored.withColumn(BUCKET, bucket_of("Application_ID", buckets))
    if touched is not None:
        w = w.where(F.col(BUCKET).isin(touched))
        s = s.where(F.col(BUCKET).isin(touched))
    newest = newest_feed_records(w)
    kept = s.drop(BUCKET).distinct().join(newest.select("Application_ID"), "Application_ID", "left_anti")
    out = newest.select(*LOAN_FIELDS).unionByName(kept.select(*LOAN_FIELDS))
    return out.withColumn(BUCKET, bucket_of("Application_ID", buckets))


# Reference SQL (DuckDB): the final table equals merging all pages at once.

STREAM_LOAN_FEED_INGEST_SQL = UPSERT_LOAN_FEED_SQL
