"""Comparison of Spark query results with DuckDB reference SQL over the same
stored tables."""

from __future__ import annotations

import importlib
import math
import os
import pkgutil

import duckdb

import cardwise.operators as ops_pkg
import cardwise.streaming as streams_pkg

TABLES = ["bank_branches", "card_customers", "card_transactions", "loan_applications", "loan_feed_pages",
          "customer_edits", "identity_requests", "period_requests", "range_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def reference_sql() -> dict[str, str]:
    """Every ``<NAME>_SQL`` constant of the operator modules, keyed by query name."""
    out = {}
    mods = [f"cardwise.operators.{m.name}" for m in pkgutil.iter_modules(ops_pkg.__path__)]
    mods += [f"cardwise.streaming.{m.name}" for m in pkgutil.iter_modules(streams_pkg.__path__)]
    for name in mods:
        m = importlib.import_module(name)
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def compare(spark_df, data_dir: str, sql: str, float_tol: float = 1e-9):
    """Return a list of differences (empty when the multisets of rows agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect() if cols else spark_df.collect()
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    problems = []
    if len(g) != len(e):
        problems.append(f"row count spark={len(g)} duckdb={len(e)}")
    for a, b in zip(g, e):
        if not _rows_close(a, b, float_tol):
            problems.append(f"spark={a} duckdb={b}")
            if len(problems) > 5:
                break
    return problems


def _rows_close(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=1e-12):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            try:
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return False
            except (TypeError, ValueError):
                return False
        elif x != y:
            return False
    return True
