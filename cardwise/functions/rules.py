"""Validation rules for typed-in values: names, ZIP codes, months, phones and
e-mail addresses. Each rule is NULL-safe: a NULL value fails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space in the Unicode sense (spaces, tabs, line breaks, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

LETTERS = r"\A\p{L}+\z"
ZIP5 = r"\A[0-9]{5}\z"
DIGITS4 = r"\A[0-9]{4}\z"
DIGITS10 = r"\A[0-9]{10}\z"
DIGITS = r"\A[0-9]+\z"
STATE2 = r"\A[A-Za-z]{2}\z"
STATE2_UPPER = r"\A[A-Z]{2}\z"
# One or more of letters, digits and ._%+-, '@', one or more of letters, digits
# and .-, then a dot and at least two letters; the whole value must match.
EMAIL = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Remove surrounding white space (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def matches(col, pattern: str) -> Column:
    """True when the value matches ``pattern``; False for NULL."""
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))


def valid_month(col) -> Column:
    """One or more ASCII digits worth 1 to 12 (``7`` and ``07`` pass)."""
    c = _c(col)
    core = F.regexp_replace(c, r"^0+", "")
    return (matches(c, DIGITS) & (F.length(core).between(1, 2))
            & F.coalesce(core.try_cast("int").between(1, 12), F.lit(False)))


def month_number(col) -> Column:
    """Integer month when :func:`valid_month` holds, else NULL."""
    c = _c(col)
    return F.when(valid_month(c), F.regexp_replace(c, r"^0+", "").cast("int"))


def error_list(*checks: tuple[str, Column]) -> Column:
    """``array<string>`` of the names whose check failed, in the given order."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
