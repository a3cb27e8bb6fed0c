"""The loan-application feed: fetching pages on the executors and turning page
bodies into typed application rows.

A fetch never raises: any status but 200, or any error, is recorded on the row.
Parsing keeps every element of a good page: it becomes either a good record or
a rejected one, so nothing is dropped silently.
"""

from __future__ import annotations

import datetime as _dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.schemas import LOAN_APPLICATION, LOAN_FIELDS

FETCH_SCHEMA = "url string, fetched_at timestamp, status int, body string, error string"

# The fetch functions run in Python workers; shipping them by value means the
# workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float = 30.0) -> tuple[int | None, str | None, str | None]:
    """GET ``url`` and return (status, body, error). Works for http(s) and file URLs."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, str(exc)
    except urllib.error.URLError as exc:
        reason = exc.reason
        if isinstance(reason, FileNotFoundError):
            return 404, None, str(reason)
        return None, None, str(exc)
    except Exception as exc:  # a failed fetch is data, not a crash
        return None, None, f"{type(exc).__name__}: {exc}"


def _fetcher(transport: Callable, url_col: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url in pdf[url_col]:
                status, body, error = transport(url)
                rows.append((url, _dt.datetime.now(_dt.timezone.utc), status, body, error))
            yield pd.DataFrame(rows, columns=["url", "fetched_at", "status", "body", "error"])
    return fetch


def fetch_pages(urls: DataFrame, url_col: str = "url", transport: Callable = http_get,
                partitions: int | None = None) -> DataFrame:
    """Fetch every URL of ``urls`` on the executors, one row per URL with
    ``url, fetched_at, status, body, error``.

    ``transport(url) -> (status, body, error)`` is injectable and must be
    importable on the workers. A URL list is usually one small file, so it is
    spread round-robin over ``partitions`` tasks (default: the cluster's
    parallelism) to fetch in parallel. Callers should store the result before
    parsing it, since Spark may run a task twice.
    """
    src = urls.select(url_col)
    src = src.repartition(partitions or urls.sparkSession.sparkContext.defaultParallelism)
    return src.mapInPandas(_fetcher(transport, url_col), FETCH_SCHEMA)


# ----------------------------------------------------------------------------------
# Parsing

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _field(elem: Column, name: str) -> Column:
    return F.variant_get(elem, f"$.{name}", "variant")


def _field_kind(elem: Column, name: str) -> Column:
    return F.schema_of_variant(_field(elem, name))


def _field_ok(elem: Column, name: str, dtype) -> Column:
    kind = _field_kind(elem, name)
    if dtype.typeName() == "integer":
        as_long = F.try_variant_get(elem, f"$.{name}", "bigint")
        ok = kind.isin(*_INT_KINDS) & as_long.between(-(2 ** 31), 2 ** 31 - 1)
    else:
        ok = kind == "STRING"
    return kind.isNull() | (kind == "VOID") | F.coalesce(ok, F.lit(False))


def explode_feed(pages: DataFrame) -> DataFrame:
    """One row per fetch with ``page_ok`` and, for good pages, one row per array
    element (``element`` is its 1-based position, ``elem`` the variant value).
    Where a record repeats a field name, its last value counts."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    arr = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    # The parser stops after the first value; text behind it breaks one of these wrappers.
    whole = (F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<array<string>>", strict).isNotNull()
             & F.from_json(F.concat(F.lit('{"a":'), "body", F.lit("}")), "a array<string>", strict)["a"].isNotNull())
    page_ok = (F.col("status") == 200) & F.col("_arr").isNotNull() & whole
    return (pages
            .withColumn("_arr", F.when(F.col("status") == 200, arr))
            .withColumn("page_ok", F.coalesce(page_ok, F.lit(False)))
            .withColumn("_arr", F.when(F.col("page_ok"), F.col("_arr")))
            .select("*", F.posexplode_outer("_arr").alias("_pos", "elem"))
            .withColumn("element", (F.col("_pos") + 1).cast("int"))
            .drop("_arr", "_pos"))


def classify_records(elements: DataFrame) -> DataFrame:
    """Add ``record_ok`` (an object whose fields have the right JSON types) and
    the ten typed loan columns to the element rows of good pages."""
    elem = F.col("elem")
    is_object = F.coalesce(F.schema_of_variant(elem).startswith("OBJECT"), F.lit(False))
    ok = is_object
    for f in LOAN_APPLICATION.fields:
        ok = ok & _field_ok(elem, f.name, f.dataType)
    typed = [F.when(F.col("record_ok"),
                    F.try_variant_get(elem, f"$.{f.name}", f.dataType.simpleString())).alias(f.name)
             for f in LOAN_APPLICATION.fields]
    return elements.withColumn("record_ok", ok).select("*", *typed)


def parse_feed(pages: DataFrame):
    """Split fetched pages into good records, failed fetches and bad records.

    Returns ``(records, rejects)``. ``records`` has ``url, fetched_at, element``
    and the ten loan columns, one row per good record, repeats kept.
    ``rejects`` has ``url, fetched_at, status, element, reason``: ``status`` for
    a fetch that did not return 200, ``parse`` for a 200 whose body is not a
    complete JSON array, ``record`` for an element that is not an object or has
    a field of the wrong JSON type. Good plus bad records equal all elements of
    good pages.
    """
    elements = classify_records(explode_feed(pages))
    records = (elements.where(F.col("page_ok") & F.col("element").isNotNull() & F.col("record_ok"))
               .select("url", "fetched_at", "element", *LOAN_FIELDS))
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
              .when(~F.col("page_ok"), F.lit("parse"))
              .when(~F.col("record_ok"), F.lit("record")))
    rejects = (elements
               .where(~F.col("page_ok") | (F.col("element").isNotNull() & ~F.col("record_ok")))
               .select("url", "fetched_at", "status",
                       F.when(F.col("page_ok"), F.col("element")).alias("element"),
                       reason.alias("reason")))
    return records, rejects
