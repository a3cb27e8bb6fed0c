"""Storage shared by the streaming jobs: a folder for each micro-batch, merged as they age."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cardwise.sources.warehouse import Snapshots

EPOCH = "_epoch"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Record that the table at ``path`` was written in full once. Spark creates a
    table's folder as soon as a write begins, so the folder alone proves nothing."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_complete")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_complete")


#: So many epochs become one merged folder, and so many merged folders of one size the next larger.
MERGED_AT_ONCE = 10
_PART = "_part"

#: Folders that this process wrote, and those of them that a merge has replaced since.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by=()) -> None:
    """Write ``df`` as epoch ``epoch_id`` of the table at ``path``, replacing whatever an
    earlier attempt of the same epoch wrote. Earlier epochs are merged now and then, so
    that a long-running stream keeps few files."""
    path = path.rstrip("/")
    folder = f"{path}/{EPOCH}={int(epoch_id)}"
    df.drop(EPOCH).write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    _written.add(folder)
    _merge_epochs(df.sparkSession, path, df.drop(EPOCH).schema, int(epoch_id), list(partition_by))


def _merged_parts(spark: SparkSession, path: str) -> list[dict]:
    """The merged folders of a table, each with its ``level`` and last epoch (``upto``)."""
    return Snapshots(spark, f"{path}_merged").latest()[1] or []


def _open_epochs(spark: SparkSession, path: str, parts: list[dict]) -> list[int]:
    """The epochs that no merge has taken in yet."""
    if not path_exists(spark, path):
        return []
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    names = [status.getPath().getName() for status in found]
    done = max((part["upto"] for part in parts), default=-1)
    return sorted(e for e in (int(n.split("=")[1]) for n in names if n.startswith(f"{EPOCH}=")) if e > done)


def _merge_epochs(spark: SparkSession, path: str, schema: StructType, before: int, partition_by: list[str]) -> None:
    """Merge the epochs below ``before``, which the stream will not write again.

    The merged rows are complete before the table's snapshot names them, and only then do
    the old folders count as replaced, so a stop at any point loses nothing. Replaced
    folders are removed at the next merge, when queries that still read them have ended,
    and only if this process wrote them.
    """
    parts = _merged_parts(spark, path)
    epochs = [e for e in _open_epochs(spark, path, parts) if e < before]
    if len(epochs) < MERGED_AT_ONCE:
        return
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in _replaced.pop(path, []):
        files.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder), True)
        _written.discard(folder)

    def merged(rows: DataFrame, old: list[str], gone: list[dict], level: int, upto: int) -> list[dict]:
        part = {"folder": f"{_PART}=p{uuid.uuid4().hex}", "level": level, "upto": upto}
        folder = f"{path}_merged/{part['folder']}"
        rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
        _written.add(folder)
        Snapshots(spark, f"{path}_merged").commit(lambda now: [p for p in now if p not in gone] + [part])
        _replaced.setdefault(path, []).extend(f for f in old if f in _written)
        return _merged_parts(spark, path)

    parts = merged(_read_epochs(spark, path, epochs, _with_epoch(schema)), [f"{path}/{EPOCH}={e}" for e in epochs],
                   [], 0, epochs[-1])
    level = 0
    while len(group := [part for part in parts if part["level"] == level]) >= MERGED_AT_ONCE:
        level += 1
        parts = merged(_read_parts(spark, path, group, _with_epoch(schema)),
                       [f"{path}_merged/{part['folder']}" for part in group], group, level, max(p["upto"] for p in group))


def _with_epoch(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != EPOCH]).add(EPOCH, IntegerType())


def _read_epochs(spark: SparkSession, path: str, epochs: list[int], schema: StructType) -> DataFrame:
    return (spark.read.option("basePath", path).schema(schema).parquet(*[f"{path}/{EPOCH}={e}" for e in epochs])
            .select(*schema.fieldNames()))


def _read_parts(spark: SparkSession, path: str, parts: list[dict], schema: StructType) -> DataFrame:
    return (spark.read.option("basePath", f"{path}_merged").schema(schema)
            .parquet(*[f"{path}_merged/{part['folder']}" for part in parts]).select(*schema.fieldNames()))


def read_epochs(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None,
                upto: int | None = None) -> DataFrame:
    """The rows of all epochs (or those before / up to an epoch) with their
    ``_epoch``, merged or not. The schema is declared because a table can lack data
    files: it has no rows before its first write, after a write without rows or a
    stopped one."""
    path = path.rstrip("/")
    declared = _with_epoch(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    last = min([e for e in (None if before is None else before - 1, upto) if e is not None], default=None)
    parts = _merged_parts(spark, path)
    epochs = [e for e in _open_epochs(spark, path, parts) if last is None or e <= last]
    rows = _read_epochs(spark, path, epochs, declared) if epochs else spark.createDataFrame([], declared)
    if parts:
        merged = _read_parts(spark, path, parts, declared)
        rows = rows.unionByName(merged if last is None else merged.where(F.col(EPOCH) <= last))
    return rows


def run_to_end(writer, checkpoint: str, trigger_once: bool = True):
    """Start ``writer`` with its checkpoint and, with ``trigger_once``, process
    everything available now and wait for the end."""
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    query = q.start()
    if trigger_once:
        query.awaitTermination()
    return query


BUCKET = "_bucket"


def bucket_of(col, buckets: int) -> Column:
    """Stable hash bucket of a key column, 0 to ``buckets - 1``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def rewrite_buckets(df: DataFrame, path: str, touched: list[int] | None) -> None:
    """Replace the ``_bucket`` partitions of the table at ``path`` that ``df``
    covers. With ``touched`` given, only those buckets are kept from ``df``,
    so one micro-batch rewrites the part of the table it changed, not all."""
    if touched is not None:
        df = df.where(F.col(BUCKET).isin(touched))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct buckets of ``df``; bounded by the bucket count."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())
