"""Loan applications: feed ingestion and merging, revision previews, and the
approval tables behind the loan reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.schemas import LOAN_FIELDS
from cardwise.sources.feed import parse_feed

DIMENSIONS = ["Gender", "Married", "Education", "Self_Employed", "Property_Area"]


def ingest_loan_feed(pages: DataFrame):
    """Good records of the fetched pages, in the ten loan columns (repeats
    kept), and the rejects (failed fetches and bad records) with their url."""
    records, rejects = parse_feed(pages)
    return records.select(*LOAN_FIELDS), rejects


def newest_feed_records(records: DataFrame) -> DataFrame:
    """One record per Application_ID: the latest ``fetched_at``, then the larger
    url, then the later element of a page. NULL ids are never merged."""
    order = F.struct("fetched_at", "url", "element")
    return (records.where(F.col("Application_ID").isNotNull())
            .groupBy("Application_ID")
            .agg(F.max_by(F.struct(*LOAN_FIELDS[1:]), order).alias("_r"))
            .select("Application_ID", *[F.col("_r." + f).alias(f) for f in LOAN_FIELDS[1:]]))


def upsert_loans(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The merged loan table: the newest feed record of every feed id, plus the
    distinct stored rows of ids the feed does not mention."""
    newest = newest_feed_records(records)
    kept = stored.distinct().join(newest.select("Application_ID"), "Application_ID", "left_anti")
    return newest.select(*LOAN_FIELDS).unionByName(kept.select(*LOAN_FIELDS))


def upsert_loan_feed(stored: DataFrame, pages: DataFrame) -> DataFrame:
    records, _ = parse_feed(pages)
    return upsert_loans(stored, records)


def preview_loan_revisions(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Field-by-field differences a merge would make to stored applications."""
    records, _ = parse_feed(pages)
    newest = newest_feed_records(records)
    fields = LOAN_FIELDS[1:]
    s = stored.distinct().select("Application_ID", *[F.col(f).alias("_s_" + f) for f in fields])
    j = s.join(newest, "Application_ID")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("_s_" + f).cast("string").alias("stored_value"),
                               F.col(f).cast("string").alias("feed_value")) for f in fields])
    return (j.select("Application_ID", F.inline(pairs))
            .where(~F.col("stored_value").eqNullSafe(F.col("feed_value"))))


def loan_feed_rejects(pages: DataFrame) -> DataFrame:
    _, rejects = parse_feed(pages)
    return rejects


def _rate(num, den):
    return F.when(den != 0, (F.lit(100.0) * num / den).cast("double"))


def loan_segment_cube(loans: DataFrame) -> DataFrame:
    """Approval counts and rates for every subset of the five applicant
    dimensions (a ``CUBE``), over distinct stored rows. ``rolled_up`` is the
    bitmask of dimensions rolled up: Gender 16 ... Property_Area 1."""
    cube = (loans.distinct().cube(*DIMENSIONS)
            .agg(F.grouping_id().alias("rolled_up"), F.count("*").alias("application_count"),
                 F.count_if(F.col("Application_Status") == "Y").alias("approved_count")))
    return cube.select(*DIMENSIONS, F.col("rolled_up").cast("int"), "application_count", "approved_count",
                       _rate(F.col("approved_count"), F.col("application_count")).alias("approval_rate"))


def loan_rates_by_credit_history(loans: DataFrame) -> DataFrame:
    """Approved, rejected and unknown counts per (credit history, income band)."""
    status = F.col("Application_Status")
    agg = (loans.distinct().groupBy("Credit_History", "Income")
           .agg(F.count("*").alias("application_count"),
                F.count_if(status == "Y").alias("approved_count"),
                F.count_if(status == "N").alias("rejected_count"),
                F.count_if(status.isNull() | ~status.isin("Y", "N")).alias("unknown_count")))
    decided = F.col("approved_count") + F.col("rejected_count")
    return agg.withColumn("approval_rate", _rate(F.col("approved_count"), decided))


def duplicate_loan_applications(loans: DataFrame) -> DataFrame:
    """Application ids stored more than once and whether their rows differ."""
    counts = loans.groupBy("Application_ID").agg(F.count("*").alias("row_count")).where(F.col("row_count") >= 2)
    versions = loans.distinct().groupBy("Application_ID").agg(F.count("*").alias("distinct_rows"))
    return (counts.join(versions, "Application_ID")
            .select("Application_ID", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DUPLICATE_LOAN_APPLICATIONS_SQL = """
WITH n AS (SELECT Application_ID, count(*) AS row_count FROM loan_applications GROUP BY 1 HAVING count(*) >= 2),
d AS (SELECT Application_ID, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY 1)
SELECT Application_ID, row_count, distinct_rows, distinct_rows > 1 AS conflicting FROM n JOIN d USING (Application_ID)
"""

LOAN_SEGMENT_CUBE_SQL = """
SELECT Gender, Married, Education, Self_Employed, Property_Area,
       CAST(grouping(Gender, Married, Education, Self_Employed, Property_Area) AS INT) AS rolled_up,
       count(*) AS application_count, count(*) FILTER (WHERE Application_Status = 'Y') AS approved_count,
       CAST(100.0 * approved_count / count(*) AS DOUBLE) AS approval_rate
FROM (SELECT DISTINCT * FROM loan_applications)
GROUP BY CUBE (Gender, Married, Education, Self_Employed, Property_Area)
"""

LOAN_RATES_BY_CREDIT_HISTORY_SQL = """
SELECT Credit_History, Income, count(*) AS application_count,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved_count,
       count(*) FILTER (WHERE Application_Status = 'N') AS rejected_count,
       count(*) FILTER (WHERE Application_Status IS NULL OR Application_Status NOT IN ('Y', 'N')) AS unknown_count,
       CASE WHEN approved_count + rejected_count > 0
            THEN CAST(100.0 * approved_count / (approved_count + rejected_count) AS DOUBLE) END AS approval_rate
FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY ALL
"""

_STRING_FIELDS = [f for f in LOAN_FIELDS if f != "Credit_History"]
_ELEMENTS = """pages AS (
  SELECT url, fetched_at, status, body,
         coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END,
                  false) AS page_ok
  FROM loan_feed_pages),
elems AS (
  SELECT url, fetched_at, CAST(i + 1 AS INT) AS element, json_extract(body, '$[' || i || ']') AS e
  FROM pages, range(CASE WHEN page_ok THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END) t(i)),
typed AS (
  SELECT *, json_type(e) = 'OBJECT' AND """ + " AND ".join(
    f"coalesce(json_type(e, '$.{f}'), 'NULL') IN ('VARCHAR', 'NULL')" for f in _STRING_FIELDS) + """
    AND (coalesce(json_type(e, '$.Credit_History'), 'NULL') = 'NULL'
         OR (json_type(e, '$.Credit_History') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(e->>'$.Credit_History' AS INT) IS NOT NULL)) AS record_ok
  FROM elems),
good AS (
  SELECT url, fetched_at, element, """ + ", ".join(
    f"e->>'$.{f}' AS {f}" if f != "Credit_History" else "CAST(e->>'$.Credit_History' AS INT) AS Credit_History"
    for f in LOAN_FIELDS) + """
  FROM typed WHERE record_ok)"""

INGEST_LOAN_FEED_SQL = f"WITH {_ELEMENTS}\nSELECT {', '.join(LOAN_FIELDS)} FROM good"

LOAN_FEED_REJECTS_SQL = f"""WITH {_ELEMENTS}
SELECT url, fetched_at, status, NULL::INT AS element,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status' ELSE 'parse' END AS reason
FROM pages WHERE NOT coalesce(page_ok, false)
UNION ALL
SELECT t.url, t.fetched_at, 200, t.element, 'record' FROM typed t WHERE NOT t.record_ok
"""

_NEWEST = """newest AS (
  SELECT * FROM good WHERE Application_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Application_ID ORDER BY fetched_at DESC, url DESC, element DESC) = 1)"""

UPSERT_LOAN_FEED_SQL = f"""WITH {_ELEMENTS}, {_NEWEST}
SELECT {', '.join(LOAN_FIELDS)} FROM newest
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM loan_applications) s
WHERE s.Application_ID NOT IN (SELECT Application_ID FROM newest)
"""

PREVIEW_LOAN_REVISIONS_SQL = f"""WITH {_ELEMENTS}, {_NEWEST},
s AS (SELECT DISTINCT * FROM loan_applications)
""" + "\nUNION ALL\n".join(
    f"SELECT s.Application_ID, '{f}' AS field, CAST(s.{f} AS VARCHAR) AS stored_value, "
    f"CAST(n.{f} AS VARCHAR) AS feed_value FROM s JOIN newest n USING (Application_ID) "
    f"WHERE s.{f} IS DISTINCT FROM n.{f}" for f in LOAN_FIELDS[1:])


def loan_feed_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per feed url: fetch attempts, failed attempts, the status and time of
    the latest attempt, and the records and rejects its good pages gave."""
    records, rejects = parse_feed(pages)
    per_url = (pages.groupBy("url")
               .agg(F.count("*").alias("attempts"),
                    F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failed_attempts"),
                    F.max("fetched_at").alias("last_fetched_at"),
                    F.max_by("status", "fetched_at").alias("last_status")))
    good = records.groupBy("url").agg(F.count("*").alias("good_records"))
    bad = (rejects.where(F.col("reason") == "record").groupBy("url")
           .agg(F.count("*").alias("bad_records")))
    return (per_url.join(good, "url", "left").join(bad, "url", "left")
            .select("url", "attempts", "failed_attempts", "last_status", "last_fetched_at",
                    F.coalesce("good_records", F.lit(0)).alias("good_records"),
                    F.coalesce("bad_records", F.lit(0)).alias("bad_records")))


LOAN_FEED_FETCH_SUMMARY_SQL = f"""WITH {_ELEMENTS},
per_url AS (SELECT url, count(*) AS attempts,
                   count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed_attempts,
                   max(fetched_at) AS last_fetched_at, arg_max(status, fetched_at) AS last_status
            FROM loan_feed_pages GROUP BY url)
SELECT p.url, p.attempts, p.failed_attempts, p.last_status, p.last_fetched_at,
       (SELECT count(*) FROM good g WHERE g.url = p.url) AS good_records,
       (SELECT count(*) FROM typed t WHERE t.url = p.url AND NOT t.record_ok) AS bad_records
FROM per_url p
"""
