"""Calendar helpers: validity of (year, month, day) parts and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_leap(year) -> Column:
    y = _c(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def month_length(year, month) -> Column:
    m = _c(month)
    return (F.when(m == 2, F.when(is_leap(year), 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))


def date_problem(year="YEAR", month="MONTH", day="DAY") -> Column:
    """``missing``, ``month`` or ``day`` for parts that do not form a proleptic
    Gregorian date; NULL for a valid date."""
    y, m, d = _c(year), _c(month), _c(day)
    return (F.when(y.isNull() | m.isNull() | d.isNull(), F.lit("missing"))
            .when(~m.between(1, 12), F.lit("month"))
            .when((d < 1) | (d > month_length(y, m)), F.lit("day")))


def valid_date(year="YEAR", month="MONTH", day="DAY") -> Column:
    """The date, or NULL when the parts are missing or not a real date."""
    y, m, d = _c(year), _c(month), _c(day)
    return F.when(date_problem(y, m, d).isNull(), F.make_date(y, m, d))


def month_name(month) -> Column:
    """Full English name for months 1 to 12, else NULL."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = _c(month)
    return F.when(m.between(1, 12), F.element_at(names, m))
