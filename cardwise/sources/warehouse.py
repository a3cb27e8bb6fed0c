"""The warehouse the loaders write: Parquet tables under a root folder, each registered
as a view in the session catalog.

Every write goes to a new folder inside the table's own. What the table holds is told by
small numbered files in ``_snapshots``: the last complete one lists the folders and, for
appends, the batches in them. It is written after the data, so a write that stops half-way
leaves the table as it was, and readers never see part of a write. Folders that no snapshot
names any more stay until the storage's own clean-up removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROOT_CONF = "spark.cardwise.warehouse"
#: The folders of a table's writes are named like those of a partition column.
WRITE = "_write"


class Snapshots:
    """The numbered list of states of one table. Each state is a list of parts, and a part
    tells a write's ``folder`` and ``batches`` and how its rows are laid out."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._jvm = spark.sparkContext._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(f"{table_path}/_snapshots")
        self._fs = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        if not self._fs.exists(self._folder):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._folder)]
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def _path(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, f"{number:012d}")

    def latest(self) -> tuple[int, list[dict] | None]:
        """The last number used, and the parts of the last complete state, if any."""
        numbers = self._numbers()
        for number in numbers:
            stream = self._fs.open(self._path(number))
            try:
                return numbers[0], json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:
                continue  # its writer stopped half-way
            finally:
                stream.close()
        return (numbers or [0])[0], None

    def commit(self, change: Callable[[list[dict]], list[dict] | None]) -> bool:
        """Store ``change(current parts)`` as the next state, unless it is None. If another
        writer takes the number first, the change is made again on top of that writer's."""
        while True:
            number, parts = self.latest()
            parts = change(parts or [])
            if parts is None:
                return False
            try:
                stream = self._fs.create(self._path(number + 1), False)
            except Py4JJavaError as error:
                if self._fs.exists(self._path(number + 1)):
                    continue
                raise error
            stream.write(json.dumps(parts).encode())
            stream.close()
            return True


class Warehouse:
    """Stored tables under ``root``, in the catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "cardwise"):
        self.spark = spark
        if root is None:
            root = spark.conf.get(ROOT_CONF, None) or (
                spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cardwise")
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure_namespace(self) -> None:
        """Create the database (and its folder) when missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def parts(self, name: str) -> list[dict] | None:
        """What table ``name`` consists of; None before its first complete write."""
        return Snapshots(self.spark, self.path(name)).latest()[1]

    def exists(self, name: str) -> bool:
        return self.parts(name) is not None

    def folders(self, name: str) -> list[str]:
        """The folders that hold the table's rows."""
        return [f"{self.path(name)}/{part['folder']}" for part in self.parts(name) or []]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The rows of table ``name`` as they are now; later writes do not change them.
        A table stored in buckets keeps them, so that joins on their column need no shuffle."""
        parts = self.parts(name)
        if not parts:
            raise ValueError(f"table {name} was never written to {self.root}")
        if len(parts) == 1 and parts[0].get("bucket_by"):
            return self.spark.table(self._bucketed(name, parts[0]))
        reader = self.spark.read.option("basePath", self.path(name))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*self.folders(name)).drop(WRITE)

    def overwrite(self, df: DataFrame, name: str, partition_by=None, files_per_partition: int | None = None,
                  bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
        """Replace table ``name`` with ``df``, which may read the table itself, and return
        the stored rows.

        With ``partition_by``, rows are first clustered by those columns, so that
        not every task writes a file for every partition; ``files_per_partition``
        fixes the most files a partition gets. With ``bucket_by``, rows are stored
        in ``buckets`` buckets by a hash of that column, sorted by it. They should come
        in as many partitions by it, or every task writes a file for every bucket.
        """
        part = self._write(df, name, partition_by, files_per_partition, bucket_by, buckets)
        Snapshots(self.spark, self.path(name)).commit(lambda parts: [part])
        self._register(name, df.columns)
        return self.read(name).select(*df.columns)

    def append(self, df: DataFrame, name: str, partition_by=None, batch: str | None = None) -> bool:
        """Add ``df`` to table ``name``; existing rows and repeats are kept. A ``batch``
        that the table already has is not added again; returns whether rows were added."""
        def known(parts):
            return batch is not None and any(batch in part["batches"] for part in parts)

        if known(self.parts(name) or []):
            return False
        part = self._write(df, name, partition_by) | {"batches": [] if batch is None else [batch]}
        added = Snapshots(self.spark, self.path(name)).commit(lambda parts: None if known(parts) else [*parts, part])
        self._register(name, df.columns)
        return added

    def compact(self, name: str, partition_by=None) -> None:
        """Rewrite the folders of all appends so far as one. Appends that end in the
        meantime stay as they are, and the table remembers every batch."""
        old = self.parts(name) or []
        if len(old) < 2:
            return
        rows = self.read(name)
        merged = self._write(rows if partition_by else rows.hint("rebalance"), name, partition_by)
        merged["batches"] = [batch for part in old for batch in part["batches"]]
        gone = {part["folder"] for part in old}

        def change(parts):
            if not gone <= {part["folder"] for part in parts}:
                return None  # the table was replaced
            return [merged, *(part for part in parts if part["folder"] not in gone)]
        Snapshots(self.spark, self.path(name)).commit(change)
        self._register(name, rows.columns)

    def _write(self, df: DataFrame, name: str, partition_by=None, files_per_partition: int | None = None,
               bucket_by: str | None = None, buckets: int | None = None) -> dict:
        part = {"folder": f"{WRITE}=w{uuid.uuid4().hex}", "batches": []}
        if bucket_by:
            part |= {"bucket_by": bucket_by, "buckets": buckets, "columns": df.schema.toDDL()}
            df.write.insertInto(self._bucketed(name, part))
            return part
        writer = clustered(df, partition_by, files_per_partition).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{part['folder']}")
        return part

    def _bucketed(self, name: str, part: dict) -> str:
        """The catalog's entry for one bucketed write, made anew in a new session."""
        table = f"`{self.database}`.`{name}_{part['folder'].removeprefix(WRITE + '=')}`"
        self.ensure_namespace()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({part['columns']}) USING parquet "
                       f"CLUSTERED BY (`{part['bucket_by']}`) SORTED BY (`{part['bucket_by']}`) INTO {part['buckets']} BUCKETS "
                       f"LOCATION '{self.path(name)}/{part['folder']}'")
        return table

    def _register(self, name: str, columns: list[str]) -> None:
        """Point the catalog's view of the table to its current folders, when the
        database exists."""
        if not self.spark.catalog.databaseExists(self.database):
            return
        table = f"`{self.database}`.`{name}`"
        if (self.spark.catalog.tableExists(f"{self.database}.{name}")
                and self.spark.catalog.getTable(f"{self.database}.{name}").tableType != "VIEW"):
            self.spark.sql(f"DROP TABLE {table}")  # an entry for a plain folder; its files stay
        listed = ", ".join(f"`{c}`" for c in columns)
        parts = self.parts(name)
        sources = [self._bucketed(name, part) if part.get("bucket_by") else f"parquet.`{self.path(name)}/{part['folder']}`"
                   for part in parts]
        self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS "
                       + " UNION ALL ".join(f"SELECT {listed} FROM {source}" for source in sources))


def clustered(df: DataFrame, partition_by, files_per_partition: int | None) -> DataFrame:
    """Shuffle rows by the partition columns plus a deterministic hash bucket of
    the whole row, so a partition's rows are written by at most
    ``files_per_partition`` tasks (a hot partition still spreads over that
    many). Without that number, adaptive execution gives each partition as many
    tasks as its size needs. A no-op without ``partition_by``."""
    if not partition_by:
        return df
    if not files_per_partition:
        return df.hint("rebalance", *partition_by)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.repartition(*[F.col(c) for c in partition_by], bucket)
