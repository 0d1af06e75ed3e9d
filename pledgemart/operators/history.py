"""SCD Type 2 history: convert a state log into numbered versions with validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgemart.operators.joins import join_null_safe


def build_scd2_history(
    states: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per state whose `tracked_cols` differ from the key's previous state.

    `states` has one row per key and `valid_from`, where null means an unbounded start. The result
    adds a 1-based `version`, `valid_to` and `is_current`.

    No window partition holds all states of a key. Changes are detected within each hour, then a
    second window over one summary row per key and hour reconciles them across hour boundaries.
    """
    hour_window = Window.partitionBy(key, "hour").orderBy("valid_from")
    changes = (
        states.select(key, "valid_from", F.struct(*tracked_cols).alias("state"))
        .withColumn("hour", F.date_trunc("hour", "valid_from"))
        .withColumn("differs", ~F.equal_null("state", F.lag("state").over(hour_window)))
        .filter("differs")
        .withColumn("place", F.row_number().over(hour_window))
        .withColumn("until", F.lead("valid_from").over(hour_window))
    )
    version_in_hour = F.col("place") - F.col("continued")
    valid_to = F.coalesce("until", "later_start")
    return (
        join_null_safe(
            changes,
            _compute_hourly_boundary_state(changes, key),
            [key, "hour"],
            "inner",
        )
        .filter(version_in_hour > 0)
        .select(
            key,
            (F.col("earlier_versions") + version_in_hour).cast("int").alias("version"),
            "state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _compute_hourly_boundary_state(changes: DataFrame, key: str) -> DataFrame:
    """Compute the values needed to reconcile versions across hours, per key and hour.

    `continued` is 1 if the hour's first state equals the previous state, else 0. `earlier_versions`
    counts the versions in prior hours. `later_start` is the start of the first version after it.
    """
    hourly_summary = changes.groupBy(key, "hour").agg(
        F.count("*").alias("changes"),
        F.min_by("state", "place").alias("first_state"),
        F.max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("until").alias("second_start"),
    )
    key_window = Window.partitionBy(key).orderBy("hour")
    preceding_hours = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_hours = preceding_hours.orderBy(F.desc("hour"))

    is_continuation = F.equal_null("first_state", F.lag("last_state").over(key_window))
    new_versions = F.col("changes") - F.col("continued")
    start = F.when(F.col("continued") == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return hourly_summary.withColumn("continued", is_continuation.cast("int")).select(
        key,
        "hour",
        "continued",
        F.zeroifnull(F.sum(new_versions).over(preceding_hours)).alias(
            "earlier_versions"
        ),
        F.min(start).over(following_hours).alias("later_start"),
    )
