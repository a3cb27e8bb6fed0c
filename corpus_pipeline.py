"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the rows that it keeps; its result
is written as Parquet and read again as the next stage's documents. All stages but the
last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import byte_pairs, decontamination, jobs, near_duplicates, pseudonyms, quality
from cardwise.llm.storage import stored
from cardwise.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and the character count that goes with it."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others."""
    kept = quality.judge_documents(docs).where("kept")
    return _with_text(kept, F.col("clean_text")).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def pseudonymisation(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    replaced = pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))
    return _with_text(replaced, F.col("text")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id, n_tokens, token_ids`` (packed little-endian 32-bit)."""
    coded = byte_pairs.encode_texts(docs, byte_pairs.read_vocabulary())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("pseudonyms", pseudonymisation),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
