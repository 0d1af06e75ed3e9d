"""Merging time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_columns


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta = timedelta(0),
    added_up: Sequence[str] = (),
) -> DataFrame:
    """Merge the intervals in each group that overlap or are at most `max_gap` apart.

    The `added_up` columns are summed over the merged intervals. Each group is sorted in one task,
    so pre-aggregate to one interval per time bucket to bound its size by the number of buckets.
    """
    window = Window.partitionBy(*by).orderBy(start_col)
    cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn(
            "_opens", F.when(F.col(start_col) <= cutoff, 0).otherwise(1)
        )
        .withColumn("_interval", F.sum("_opens").over(window))
        .groupBy(*by, "_interval")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *sum_columns(*added_up),
        )
        .drop("_interval")
    )
