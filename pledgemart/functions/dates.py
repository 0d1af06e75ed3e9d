"""Calendar arithmetic in the session's time zone, which the library sets to UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgemart.functions.columns import ColumnOrName, as_column
from pledgemart.functions.ratios import integer_divide
from pledgemart.periods import MonthRange


def in_month_range(ts: ColumnOrName, months: MonthRange) -> Column:
    """Check whether a timestamp is in a month range, in a form that allows predicate pushdown."""
    ts = as_column(ts)
    return (ts >= month_date(F.lit(months.first))) & (
        ts < month_date(F.lit(months.last + 1))
    )


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_number(ts: ColumnOrName) -> Column:
    """Convert a timestamp to a month number, consistent with `periods.month_number_of`."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_date(month: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    month = as_column(month)
    return F.make_date(integer_divide(month, 12).cast("int"), month % 12 + 1, F.lit(1))


def time_bucket(ts: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    micros = F.unix_micros(ts)
    bucket_micros = interval // timedelta(microseconds=1)
    return integer_divide(micros - F.pmod(micros, bucket_micros), bucket_micros)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour periods, truncated toward zero, rather than calendar days."""
    return F.timestamp_diff("DAY", start, end)
