"""The corpus operators bound to the tables of a data folder."""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import (byte_pairs, collocations, decontamination, infilling, language_model, licenses,
                          near_duplicates, near_vectors, page_archives, pseudonyms, quality, repeated_passages, repeated_strings)
from cardwise.llm.storage import shared_path
from cardwise.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    vocabulary = byte_pairs.read_vocabulary()
    coded = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_pairs.decode_tokens(coded, vocabulary).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items found."""
    return decontamination.benchmark_matches(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has; digests of the rest."""
    return repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "n_repeats")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them. The other tenth is
    held out, chosen by a checksum of the doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and read the archives back, payloads included."""
    path = shared_path(spark, "page-archives")
    page_archives.archive_pages(read_table(spark, data_dir, "pages"), path)
    return page_archives.archived_pages(spark, path).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long strings that occur earlier; digests of the rest."""
    return repeated_strings.without_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents and whether the quality rules keep them."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate_words")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


@functools.cache
def _drawn_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret under which pseudonyms are made: ``spark.cardwise.pseudonymKey``. Without
    it one is drawn for the life of this process; set it to link tables made at different times."""
    return spark.conf.get("spark.cardwise.pseudonymKey", None) or _drawn_key()


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or name on a line, a known licence."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents; digests of the outputs and of the texts
    restored from them."""
    return infilling.round_trip(read_table(spark, data_dir, "documents")).withColumnRenamed("n_chars", "n")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors, whatever their labels."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest word combinations of each language over all documents."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
