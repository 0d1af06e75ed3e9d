"""Monetary amounts are stored and reported as decimal dollars but aggregated as integer cents.

A decimal sum exceeds 18 digits of precision, so Spark stores it as an object and rewrites it for
every row. A sum of cents is a primitive 64-bit integer, which is equally exact and much cheaper.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgemart.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(20,2)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents. Exact for decimals of up to 15 digits."""
    return F.rint(as_column(amount).cast("double") * 100).cast("bigint")


def to_dollars_or_null(amount_cents: ColumnOrName) -> Column:
    """Convert cents to dollars as `MONEY_TYPE`, preserving nulls."""
    return (as_column(amount_cents) * Decimal("0.01")).cast(MONEY_TYPE)


def to_dollars(amount_cents: ColumnOrName) -> Column:
    """Convert cents to dollars as `MONEY_TYPE`, treating null as 0."""
    return to_dollars_or_null(F.zeroifnull(amount_cents))


def sum_usd(amount: ColumnOrName) -> Column:
    """Sum a dollar column, returning 0 if it has no non-null values."""
    return to_dollars(F.sum(to_cents(amount)))
