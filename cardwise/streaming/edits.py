"""Customer edits applied continuously.

Each micro-batch quarantines its rejected edits (each ``change_id`` once),
stores its new accepted edits, and folds them into patch deltas. The current
patch of a customer merges all deltas field by field, keeping the value with
the greatest (changed_at, change_id), so the result does not depend on arrival
order or batching. Patches always apply to the customers as they stood before
the stream. The stored customer table is bucketed by a hash of the card, and a
batch rewrites only the buckets whose patches it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.edits import PATCH_KEY, accepted_edits, apply_patches, fold_edits
from cardwise.operators.validation import validate_customer_edits
from cardwise.schemas import EDITABLE_FIELDS
from cardwise.sources.warehouse import Warehouse
from cardwise.streaming.common import (BUCKET, EPOCH, bucket_of, is_complete, mark_complete, read_epochs,
                                       rewrite_buckets, run_to_end, touched_buckets, write_epoch)
from cardwise.operators.edits import apply_edits_sql


class CustomerEditStream:
    """Applies an edit stream to a base customer table stored in ``warehouse``."""

    def __init__(self, warehouse: Warehouse, base_customers: DataFrame, buckets: int = 16):
        self.wh = warehouse
        self.base = base_customers.withColumn(BUCKET, bucket_of("CREDIT_CARD_NO", buckets))
        self.buckets = buckets

    def _write_unseen(self, rows: DataFrame, name: str, epoch_id: int) -> DataFrame:
        """Store the rows whose ``change_id`` no earlier epoch of the table has."""
        spark, path = rows.sparkSession, self.wh.path(name)
        seen = read_epochs(spark, path, rows.schema, before=epoch_id).select("change_id")
        write_epoch(rows.join(seen, "change_id", "left_anti"), path, epoch_id)
        return read_epochs(spark, path, rows.schema).where(F.col(EPOCH) == epoch_id)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_customer_edits(batch).dropDuplicates(["change_id"])
        self._write_unseen(checked.where(~F.col("accepted")), "rejected_edits", epoch_id)
        accepted = self._write_unseen(
            accepted_edits(batch).select("change_id", "changed_at", "card_no", "field", "new_value",
                                         "first_key", "last_key", "zip_key"), "accepted_edits", epoch_id)
        delta = fold_edits(accepted, with_versions=True).withColumn(BUCKET, bucket_of("card_no", self.buckets))
        write_epoch(delta, self.wh.path("patch_deltas"), epoch_id, partition_by=[BUCKET])
        deltas = read_epochs(spark, self.wh.path("patch_deltas"), delta.schema)
        first = not is_complete(spark, self.wh.path("customers"))
        touched = None if first else touched_buckets(deltas.where(F.col(EPOCH) == epoch_id))
        if touched == []:
            return
        base = self.base if touched is None else self.base.where(F.col(BUCKET).isin(touched))
        patches = current_patches(deltas, touched)
        patched = apply_patches(base.drop(BUCKET), patches).withColumn(BUCKET, bucket_of("CREDIT_CARD_NO", self.buckets))
        rewrite_buckets(patched, self.wh.path("customers"), touched)
        if first:
            mark_complete(spark, self.wh.path("customers"))

    def start(self, stream: DataFrame, checkpoint: str, trigger_once: bool = True):
        return run_to_end(stream.writeStream.foreachBatch(self.process), checkpoint, trigger_once)

    def customers(self, spark: SparkSession) -> DataFrame:
        """The current customer table; the given one before the first batch."""
        if not is_complete(spark, self.wh.path("customers")):
            return self.base.drop(BUCKET)
        return spark.read.schema(self.base.schema).parquet(self.wh.path("customers")).drop(BUCKET)


def current_patches(deltas: DataFrame, buckets: list[int] | None = None) -> DataFrame:
    """Merge patch deltas: for each field the value with the greatest version.
    With ``buckets``, only the patches of those card buckets are read."""
    if buckets is not None:
        deltas = deltas.where(F.col(BUCKET).isin(buckets))
    aggs = [F.max_by(F.col(f), F.col(f + "__at")).alias(f) for f in EDITABLE_FIELDS]
    aggs += [F.sum("edit_count").alias("edit_count"), F.max("last_changed_at").alias("last_changed_at")]
    return deltas.groupBy(*PATCH_KEY).agg(*aggs)


# Reference SQL (DuckDB): the final table equals applying all edits at once,
# each matched row stamped with the latest change folded into its patch.

STREAM_CUSTOMER_EDITS_SQL = apply_edits_sql("p.last_changed_at")
