"""Ratios and means. Every ratio is null when its denominator is null or zero.

The rounded variants round half away from zero. They avoid binary floating point, which would
round some exact ties in the wrong direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import ColumnOrName, as_column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage."""
    return F.try_divide(as_column(numerator).cast("double") * 100, denominator)


def share_pct(value: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return each row's percentage of its window total. Pre-aggregate, as one task sums it."""
    return percent(value, F.sum(value).over(Window.partitionBy(*within)))


def cumulative_share_pct(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the running total as a percentage of the total. Pre-aggregate, as for `share_pct`."""
    running_total = F.sum(value).over(Window.orderBy(order))
    return percent(running_total, F.sum(value).over(Window.partitionBy()))


def exact_mean(column: ColumnOrName) -> Column:
    """Return the unrounded mean of non-null values, using an exact, order-independent sum."""
    return ratio(F.sum(column), F.count(column))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if positive, otherwise null, for ratios that need a positive denominator."""
    value = as_column(value)
    return F.when(value > 0, value)


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 2,
    digits: int = 20,
) -> Column:
    """Divide two 64-bit integers or decimals, rounding to `decimal(digits, places)`."""
    # Truncating to one extra decimal place is enough for the cast to round correctly.
    # The decimal factor widens the product, which could otherwise overflow 64 bits.
    scale = places + 1
    truncated = integer_divide(
        as_column(numerator) * Decimal(10**scale), F.nullifzero(denominator)
    )
    return (truncated * Decimal(1).scaleb(-scale)).cast(f"decimal({digits},{places})")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage rounded to two decimal places."""
    return rounded_ratio(as_column(numerator) * Decimal(100), denominator)


def rounded_mean(column: ColumnOrName) -> Column:
    """Return the mean of non-null values to two decimals, avoiding the double rounding of `avg`."""
    return rounded_ratio(F.sum(column), F.count(column))
