"""Store web pages as WARC archives in which equal payloads are kept once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.storage import stored
from cardwise.llm.web_archives import WarcSource, read_archives

_URN = "urn:page:"


def _digest() -> Column:
    return F.sha2(F.coalesce("html", F.lit("")), 256)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Add a record for each row of ``pages`` (``page_id, url, html``) to the folder
    ``path``. Of equal payloads, that with the largest page_id is a response, the others
    revisit it. A null html is an empty payload. A null page_id comes before all others;
    rows that repeat the largest page_id are all responses.
    """
    keyed = pages.select("page_id", _digest().alias("digest"))
    groups = (keyed.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
              .where("pages > 1 and response is not null"))
    # Written first, so that Spark knows its size and moves the pages only if it is large.
    revisits = stored(keyed.join(groups, "digest").where("page_id is null or page_id < response")
                      .select("page_id", "digest", "response").distinct(), "revisits")
    rows = pages.select("page_id", "url", "html", _digest().alias("digest")).alias("rows")
    linked = (rows.join(revisits.alias("known"), F.col("rows.page_id").eqNullSafe(F.col("known.page_id"))
                        & (F.col("rows.digest") == F.col("known.digest")), "left")
              .select("rows.page_id", "url", "html", "response"))
    linked.sparkSession.dataSource.register(WarcSource)
    (linked.select(F.concat(F.lit(f"<{_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
                   F.when(F.col("response").isNull(), F.lit("response")).otherwise(F.lit("revisit")).alias("record_type"),
                   F.col("url").alias("target_uri"), F.concat(F.lit(f"<{_URN}"), F.col("response").cast("string"), F.lit(">")).alias("refers_to"),
                   F.col("html").cast("binary").alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Read archived pages back: ``page_id, url, record_type, refers_to`` (a page_id),
    ``payload_digest, payload_bytes`` and, unless left out, ``payload``."""
    records = read_archives(spark, path, payload)

    def page(name: str) -> Column:
        return F.regexp_extract(name, rf"^<{_URN}(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), F.col("target_uri").alias("url"), "record_type",
                          page("refers_to").alias("refers_to"), *records.columns[4:])
