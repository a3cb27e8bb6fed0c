"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in line breaks, quotes, capitals, the copyright line and
a few spellings. Without these they are equal, so one hash join finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.license_texts import LICENSES

#: Spellings that mean the same, after punctuation has become spaces.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "organisation": "organization", "favour": "favor", "whilst": "while",
    "http": "https", "per cent": "percent",
}
#: A line that names the holder of the copyright.
COPYRIGHT_LINE = r"^\W*(?:copyright\s*(?:\(c\)|©|\d|<|\[|by\b)|©|\(c\)\s*\d)"


def _spelled(text: Column) -> Column:
    padded = F.concat(F.lit(" "), F.replace(text, F.lit(" "), F.lit("  ")), F.lit(" "))
    for other, usual in EQUIVALENT.items():
        padded = F.replace(padded, F.lit(f" {other.replace(' ', '  ')} "), F.lit(f" {usual.replace(' ', '  ')} "))
    return F.trim(F.replace(padded, F.lit("  "), F.lit(" ")))


def canonical_lines(text: Column) -> Column:
    """The lines of a text without copyright lines, in lower case, with runs of
    anything but letters and digits as single spaces; blank lines are left out."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    plain = F.regexp_replace(F.array_join(lines, "\n"), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def license_digests(licenses: DataFrame) -> DataFrame:
    """``license_id, digest`` of ``license_id, license_text`` rows."""
    return licenses.select("license_id", F.sha2(_spelled(F.array_join(canonical_lines(F.col("license_text")), " ")), 256)
                           .alias("digest")).distinct()


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Documents that are a known licence text, or have a line that is one.

    ``licenses`` holds ``license_id, license_text``; by default the library's own list.
    Returns ``doc_id, license_id, whole_text``: true if the entire text is the licence
    or notice, false if a single line of a longer text is. Texts match as wholes: a
    licence with other words around it on its lines is none. Null and empty texts have
    no row, and repeated rows have one each. No step shuffles documents.
    """
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame(LICENSES, "license_id string, license_text string")
    whole = F.array_join("_lines", " ")
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole_text"), whole.alias("unit"))),
                     F.transform(F.array_distinct("_lines"), lambda line: F.struct(F.lit(False).alias("whole_text"), line.alias("unit"))))
    scanned = (docs.select("doc_id", canonical_lines(F.col("text")).alias("_lines")).where(F.size("_lines") > 0)
               .select("doc_id", F.size("_lines").alias("_n"), F.inline(units)).where("whole_text or _n > 1")
               .withColumn("digest", F.sha2(_spelled(F.col("unit")), 256)))
    return scanned.join(license_digests(licenses), "digest").select("doc_id", "license_id", "whole_text")
