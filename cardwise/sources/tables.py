"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; tables with a declared schema are
    read with it, so a stray column type fails loudly instead of drifting."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files.

    ``data_dir`` may hold the table as one file (``name.parquet``) or as a
    folder of files that keep arriving; both are matched by one glob.
    """
    reader = spark.readStream.format("parquet").schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = table_path(data_dir, name)
    # A glob whose last character is a class makes the file source accept a
    # single file as well as a folder of part files.
    return reader.load(base[:-1] + "[" + base[-1] + "]")
