"""Rules that reject low-quality documents, with a cross-document line frequency check.

A line that many documents of a host share is boilerplate: menus, notices, banners.
Such lines are removed, except from the first document that has them, and a document
that keeps too little of its text is rejected. All steps are built-in Spark
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents with fewer words fail.
LEAST_WORDS = 50
#: Documents fail if more than this share of their words lies in repeated windows.
REPEATED_PERCENT = 50
#: A line is boilerplate if at least so many different texts of its host have it,
#: however large the host is.
LINE_TEXTS = 10
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACES = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _GAP), lambda word: word != "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def _computed(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with ``names`` as the output of a generator. Spark would otherwise move a
    later filter on them below the steps that compute them, by copying each step into the
    next one's loops, which takes a power of the text's length."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*others, F.inline(F.array(F.struct(*names))))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each
    ``text``; a null text counts as empty.

    Repeated three-word windows are found by sorting the text's window hashes, each
    with its position, and comparing neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def window_hash(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))

    def repeated(item: Column, i: Column) -> Column:
        after, before = F.get("_sorted", i + 1), F.get("_sorted", F.when(i > 0, i - 1))
        return F.coalesce(item["hash"] == after["hash"], F.lit(False)) | F.coalesce(item["hash"] == before["hash"], F.lit(False))

    counted = (docs.withColumn("_words", _words(text))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("_windows", F.slice(F.transform("_words", window_hash), F.lit(1), F.greatest(F.col("n_words").cast("int") - 2, F.lit(0))))
            .drop("_words")
            .withColumn("_sorted", F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))))
            .withColumn("_found", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda window: window["at"])))
            .withColumn("n_repeat_words", _sum(F.transform("_found", lambda at, i: F.least(
                F.lit(3).cast("long"), F.coalesce(F.get("_found", i + 1) - at, F.lit(3).cast("long"))))))
            .drop("_windows", "_sorted", "_found")
            .withColumn("word_chars", F.length(F.translate(text, _SPACES, "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")))
    return _computed(counted, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _line_key(line: Column) -> Column:
    """Hash of a line with case and white space normalised; null without words."""
    plain = F.trim(F.regexp_replace(F.lower(line), _GAP, " "))
    return F.when(plain != "", F.xxhash64(plain))


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``n_boilerplate_words``,
    ``clean_text`` (without boilerplate lines) and ``kept``.

    ``docs`` needs ``doc_id, text, source``; the source is the host. Copies of a text
    count once towards a line's frequency. A null text counts as empty and fails; a null
    source is a host of its own. Repeated rows are judged alike, and the other columns
    pass through unless they bear one of the names above, which are replaced.
    """
    own = ["base_failed", "n_boilerplate_words", "clean_text", "kept"]
    host = F.coalesce("source", F.lit(""))
    keyed = docs.drop(*own).withColumn("_row", F.xxhash64("doc_id", "text"))
    lines = (docs.select("doc_id", host.alias("host"), F.xxhash64("text").alias("text_key"),
                         F.xxhash64("doc_id", "text").alias("row"),
                         F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line"))
             .where("line is not null"))
    # Copies fold into one row per text before texts are counted per line.
    frequent = (lines.groupBy("host", "line", "text_key").agg(F.min("doc_id").alias("first_id"))
                .groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("first_id").alias("first_id"))
                .where(F.col("texts") >= LINE_TEXTS).select("host", "line", "first_id"))
    boilerplate = (lines.join(frequent, ["host", "line"]).where("doc_id is null or doc_id > first_id")
                   .groupBy("row").agg(F.collect_set("line").alias("_boilerplate")))
    known = F.coalesce("_boilerplate", F.array().cast("array<bigint>"))

    def is_boilerplate(line: Column) -> Column:
        return F.coalesce(F.array_contains(known, _line_key(line)), F.lit(False))

    # Only texts with such lines are split again, after the exchange.
    text_lines = F.split("text", "\n")
    removed = F.when(F.size(known) == 0, F.lit(0).cast("long")).otherwise(_sum(F.transform(
        F.filter(text_lines, is_boilerplate), lambda line: F.size(_words(line)).cast("long"))))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    judged = (with_text_statistics(keyed)
            .join(boilerplate.withColumnRenamed("row", "_row"), "_row", "left")
            .withColumn("n_boilerplate_words", removed)
            .withColumn("clean_text", F.when(F.size(known) == 0, F.col("text")).otherwise(
                F.array_join(F.filter(text_lines, lambda line: ~is_boilerplate(line)), "\n")))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words")))
            .drop("_row", "_boilerplate"))
    return _computed(judged, *own)
