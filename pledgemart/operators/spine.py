"""Expanding rows over a month spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.dates import month_start


def expand_by_month(df: DataFrame, timestamps: DataFrame, month_col: str) -> DataFrame:
    """Repeat each row once per distinct month in `timestamps`, a single-column DataFrame.

    A scalar subquery supplies the months as one small array, so no join is needed.
    """
    (time_col,) = timestamps.columns
    months = timestamps.select(F.collect_set(month_start(time_col))).scalar()
    # A plain explode would make the optimizer duplicate the subquery in an inferred filter.
    exploded = df.withColumn(month_col, months).withColumn(
        month_col, F.explode_outer(month_col)
    )
    return exploded.filter(F.isnotnull(month_col))
