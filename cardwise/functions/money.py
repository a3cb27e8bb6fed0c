"""Exact money arithmetic.

Values arrive as doubles. Summing doubles depends on the order of addition and
so on partitioning; summing them as decimals does not. Totals are rounded to
cents half away from zero and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 6)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_money(col) -> Column:
    return _c(col).cast(MONEY)


def exact_sum(col) -> Column:
    """Decimal sum of the non-NULL values; NULL when there are none."""
    return F.sum(as_money(col))


def cents(col) -> Column:
    """Round a decimal to 2 places, half away from zero, as a double."""
    return F.round(_c(col), 2).cast("double")


def money_total(col) -> Column:
    """Aggregate: exact sum of a double column rounded to cents."""
    return cents(exact_sum(col))
