"""Deterministic ratios and means that do not depend on row order or partitioning.

Sums stay exact and are divided once. Division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, nullif, try_divide

from martwright.functions import ColumnOrName, as_column

# Represents cents and microseconds exactly, with headroom to scale by 200 without precision loss.
_EXACT_DECIMAL_TYPE = "decimal(32,6)"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100, total)


def mean(values: ColumnOrName) -> Column:
    """Aggregate: the mean of the non-null values. ``avg`` would lose precision on decimals."""
    return ratio(F.sum(values), count(values))


def percent_true(condition: ColumnOrName) -> Column:
    """Aggregate: the percentage of non-null values that are true."""
    return percent(count_if(condition), count(condition))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact quotient, rounded half away from zero to ``scale`` decimal places.

    ``round(a / b)`` would round twice, first to the precision of the division. Instead, truncate to
    a multiple of half a unit in the last place, which is exact and preserves the rounding result.
    """
    divisor = nullif(as_column(denominator).cast(_EXACT_DECIMAL_TYPE), lit(0))
    scaled_numerator = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * (2 * 10**scale)
    half_units = ((scaled_numerator - scaled_numerator % divisor) / divisor).cast(
        "decimal(30,0)"
    )
    return (F.round(half_units / 2) / 10**scale).cast(f"decimal(30,{scale})")


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a percentage rounded to one decimal place."""
    return rounded_ratio(as_column(part) * 100, total, 1)


def rounded_mean(values: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate: the rounded mean of the non-null values."""
    return rounded_ratio(F.sum(values), count(values), scale)
