"""Cleaning rules applied when raw card data is loaded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def slice_phone(col) -> Column:
    """``(XXX)XXX-XXXX`` from characters 1-3, 4-6 and 7-10 of the raw text.

    Nothing is cleaned first, so short or punctuated input gives short or odd
    pieces (``5550123`` gives ``(555)012-3``); NULL stays NULL.
    """
    c = _c(col)
    return F.concat(F.lit("("), F.substring(c, 1, 3), F.lit(")"),
                    F.substring(c, 4, 3), F.lit("-"), F.substring(c, 7, 4))


def normalize_branch_zip(col) -> Column:
    """NULL becomes ``99999``; exactly four characters gain a leading zero."""
    c = _c(col)
    return (F.when(c.isNull(), F.lit("99999"))
            .when(F.length(c) == 4, F.concat(F.lit("0"), c))
            .otherwise(c))


def title_case(col) -> Column:
    """Lower-case every letter, then upper-case the first character and each one
    after a space (``mary-ANN`` gives ``Mary-ann``). Surrounding spaces stay."""
    return F.initcap(F.lower(_c(col)))


def customer_phone(col) -> Column:
    """Keep ASCII digits, left-pad with zeros to 10 (or keep the first 10),
    then format as ``(ddd)ddd-dddd``; NULL stays NULL."""
    digits = F.lpad(F.regexp_replace(_c(col), r"[^0-9]", ""), 10, "0")
    return slice_phone(digits)


def street_address(apt, street) -> Column:
    """``APT_NO, STREET_NAME``; NULL when either part is NULL."""
    return F.concat(_c(apt), F.lit(", "), _c(street))


def _pad2(col: Column) -> Column:
    text = col.cast("string")
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)


def time_id(year="YEAR", month="MONTH", day="DAY") -> Column:
    """Date key ``YYYYMMDD`` rebuilt from the integer parts, without a calendar
    check (2018, 2, 30 gives ``20180230``). NULL when any part is NULL."""
    y, m, d = _c(year), _c(month), _c(day)
    return F.concat(y.cast("string"), _pad2(m), _pad2(d))
