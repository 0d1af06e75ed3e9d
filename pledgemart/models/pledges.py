"""The current state of each pledge and the SCD Type 2 history of its terms.

Both start from the `pledges` export and apply the `pledge_updates` change feed. Changes are ordered
by effective time and then by feed position, never by merge time, so late or duplicate deliveries
produce the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.operators.history import build_scd2_history
from pledgemart.operators.ranking import latest_per_key
from pledgemart.sources.schemas import PLEDGES

RECENCY_COLUMNS = ["changed_at", "update_id"]
TRACKED_COLUMNS = ["tier_id", "pledge_amount_usd", "pledge_status"]


def states_from_export(pledges: DataFrame) -> DataFrame:
    """Convert exported pledges to state rows that sort before any update."""
    return pledges.select(
        *PLEDGES.columns,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("update_id"),
    )


def states_from_updates(updates: DataFrame) -> DataFrame:
    """Convert updates to state rows with the same schema as `states_from_export`."""
    return updates.select(*PLEDGES.columns, *RECENCY_COLUMNS)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each pledge."""
    return latest_per_key(states, ["pledge_id"], RECENCY_COLUMNS)


def build_initial_versions(pledges: DataFrame) -> DataFrame:
    """Return the rows that `build_term_history` would produce for pledges with no updates."""
    null_timestamp = F.lit(None).cast("timestamp")
    return pledges.select(
        "pledge_id",
        F.lit(1).alias("version"),
        *TRACKED_COLUMNS,
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def build_term_history(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one version per change of tier, amount or status.

    A pledge's states with the same `changed_at` are deduplicated, keeping the highest `update_id`.
    """
    deduplicated = latest_per_key(states, ["pledge_id", "changed_at"], ["update_id"])
    return build_scd2_history(
        deduplicated.withColumnRenamed("changed_at", "valid_from"),
        "pledge_id",
        TRACKED_COLUMNS,
    )
