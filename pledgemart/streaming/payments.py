"""Streaming jobs for payment transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import (
    RECOVERY_PERIOD,
    has_failed,
    has_succeeded,
    is_attempt,
    is_payment,
)
from pledgemart.functions.columns import alias_columns
from pledgemart.functions.dates import time_bucket
from pledgemart.functions.money import sum_usd
from pledgemart.functions.ratios import rounded_percent
from pledgemart.models.activity import CREATOR_MONTH_KEYS, aggregate_monthly_payments
from pledgemart.models.mart import MART_PARTITIONING, payment_measures
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.upsert import upsert_latest
from pledgemart.reports.health import DECLINE_BANDS
from pledgemart.sources.schemas import LOADED_AT, TRANSACTIONS
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import (
    MonthPartitioning,
    CommitMetadata,
    StoredTable,
    collect_month_partitions,
)
from pledgemart.sources.warehouse import MARTS, Output, Warehouse
from pledgemart.streaming.runner import (
    CATCH_UP,
    Pace,
    run_merge_stream,
    run_aggregation_stream,
    read_raw_stream,
)

MONITOR_WINDOW = "24 hours"
MONITOR_SLIDE = "6 hours"

# The monitor's state has only a few rows per day, regardless of payment volume.
MONITOR_STATE_PARTITIONS = 4

_EVENT_TIME_COLUMN = "latest_payment_at"


def stream_transaction_ingest(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert transactions, keeping the most recently loaded record for each.

    A payment loaded as pending and later as succeeded therefore ends up as succeeded.
    Ties on load time are broken by the other column values, so the result is deterministic.
    """
    partitioning = MonthPartitioning("transaction_at", key=TRANSACTIONS.key)
    table = Warehouse.at(spark, output).table(
        MARTS, "current_transactions", partitioning, "One row per transaction"
    )
    order_columns = [LOADED_AT, *TRANSACTIONS.columns[1:]]

    def upsert_batch(batch: DataFrame, notes: CommitMetadata) -> None:
        upsert_latest(table, batch, TRANSACTIONS.key, order_columns, notes)

    return run_merge_stream(
        table, read_raw_stream(spark, data_dir, TRANSACTIONS, pace), upsert_batch, pace
    )


def stream_creator_revenue(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain monthly revenue and payment health per creator, using the mart's definitions."""
    comment = "Revenue and payment health per creator and month"
    table = Warehouse.at(spark, output).table(
        MARTS, "live_creator_revenue", MART_PARTITIONING, comment
    )
    totals = aggregate_monthly_payments(
        read_raw_stream(spark, data_dir, TRANSACTIONS, pace)
    )
    return run_aggregation_stream(
        table,
        totals.select(*CREATOR_MONTH_KEYS, *alias_columns(payment_measures())),
        CREATOR_MONTH_KEYS,
        pace,
    )


def stream_decline_monitor(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Classify each payment method's decline rate over sliding windows to detect outages early.

    Windows span 24 hours and slide every six hours from midnight, so each attempt falls in four.
    """
    table = Warehouse.at(spark, output).table(
        MARTS,
        "live_decline_windows",
        comment="Decline rate per payment method and window",
    )
    aggregations = {
        "attempts": F.count("*"),
        "failed": F.count_if(has_failed()),
        "declined_amount_usd": sum_usd(F.when(has_failed(), F.col("gross_amount_usd"))),
    }
    windows = (
        read_raw_stream(spark, data_dir, TRANSACTIONS, pace)
        .filter(is_attempt())
        .groupBy(
            F.window("transaction_at", MONITOR_WINDOW, MONITOR_SLIDE), "payment_method"
        )
        .agg(*alias_columns(aggregations))
        .select(
            F.col("window.start").alias("window_start"), "payment_method", *aggregations
        )
        .withColumn("decline_rate_pct", rounded_percent("failed", "attempts"))
        .withColumn("decline_band", DECLINE_BANDS.grade(F.col("decline_rate_pct")))
    )
    key_columns = ["window_start", "payment_method"]
    return run_aggregation_stream(
        table, windows, key_columns, pace, MONITOR_STATE_PARTITIONS
    )


def stream_unrecovered_payments(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Track failed payments with no successful payment for the same pledge in the next seven days.

    A failure is `waiting` until the latest payment seen is more than seven days after it, and then
    `expired`. A late-arriving successful payment removes it in either state.
    """
    warehouse = Warehouse.at(spark, output)
    failures = warehouse.table(
        MARTS,
        "unrecovered_payments",
        MonthPartitioning("failed_at"),
        "Failed payments still to be chased",
    )
    successes = warehouse.state_table(
        "successful_payments", MonthPartitioning("paid_at")
    )
    payments = read_raw_stream(spark, data_dir, TRANSACTIONS, pace).filter(is_payment())
    payments = payments.select(
        "pledge_id",
        "transaction_id",
        "transaction_status",
        "gross_amount_usd",
        "transaction_at",
    )
    return run_merge_stream(
        failures, payments, partial(_merge_failures, failures, successes), pace
    )


def find_unrecovered_failures(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Return distinct failures (`failed_at`) not recovered by a same-pledge success (`paid_at`).

    Timestamps are bucketed by `RECOVERY_PERIOD`. Only the last success in a failure's bucket and
    the first in the next need checking, which limits the join fan-out to two rows per failure.
    """
    failed_at = F.col("failed_at")
    failure_bucket = time_bucket(failed_at, RECOVERY_PERIOD)
    bucketed_failures = failures.withColumn(
        "slot", F.explode(F.array(failure_bucket, failure_bucket + 1))
    )
    success_bucket = time_bucket("paid_at", RECOVERY_PERIOD).alias("slot")
    success_bounds = successes.groupBy("pledge_id", success_bucket).agg(
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last")
    )

    def is_in_recovery_period(paid_at: Column) -> Column:
        return (paid_at > failed_at) & (paid_at <= failed_at + RECOVERY_PERIOD)

    recovery_count = F.count_if(
        is_in_recovery_period(F.col("first")) | is_in_recovery_period(F.col("last"))
    )
    return (
        join_lookup(bucketed_failures, success_bounds, ["pledge_id", "slot"], "left")
        .groupBy("pledge_id", "transaction_id", "failed_at")
        .agg(
            F.max("amount_usd").alias("amount_usd"), recovery_count.alias("recoveries")
        )
        .filter(F.col("recoveries") == 0)
        .drop("recoveries")
    )


def _merge_failures(
    failures: StoredTable,
    successes: StoredTable,
    batch: DataFrame,
    notes: CommitMetadata,
) -> None:
    """Overwrite the month partitions in which a failure may have been added, recovered or expired.

    Stored failures only need checking against the batch's successes. Earlier successes are retained
    because a failure may arrive after the success that recovers it; duplicates are harmless.
    """
    event_time = F.col("transaction_at")
    deadline = F.col("failed_at") + RECOVERY_PERIOD
    previous_max_time = F.lit(failures.notes().get(_EVENT_TIME_COLUMN)).cast(
        "timestamp"
    )
    (max_time,) = batch.select(
        F.greatest(F.max(event_time), previous_max_time).cast("string")
    ).first()
    new_successes = batch.filter(has_succeeded()).select(
        "pledge_id", event_time.alias("paid_at")
    )
    column_renames = {"transaction_at": "failed_at", "gross_amount_usd": "amount_usd"}
    new_failures = (
        batch.filter(has_failed())
        .withColumnsRenamed(column_renames)
        .drop("transaction_status")
    )

    with ScratchSpace(failures.spark) as scratch:
        affected_months, candidates, known_successes = (
            set(),
            scratch.materialize(new_failures),
            new_successes,
        )
        if failures.exists():
            timestamps = [
                event_time,
                event_time - RECOVERY_PERIOD,
                previous_max_time,
                previous_max_time - RECOVERY_PERIOD,
            ]
            affected_months = collect_month_partitions(batch, *timestamps)
            stored_successes = successes.read(
                collect_month_partitions(candidates, "failed_at", deadline)
            )
            failed_pledge_ids = candidates.select("pledge_id").distinct()
            known_successes = new_successes.unionByName(
                join_lookup(
                    stored_successes, failed_pledge_ids, ["pledge_id"], "left_semi"
                )
            )
            candidates = candidates.unionByName(
                failures.read(affected_months).drop("state")
            )
        successes.append(new_successes)

        has_expired = F.lit(max_time).cast("timestamp") > deadline
        state = F.when(has_expired, "expired").otherwise("waiting")
        unrecovered = find_unrecovered_failures(candidates, known_successes).withColumn(
            "state", state
        )
        failures.replace_months(
            unrecovered, affected_months, {**notes, _EVENT_TIME_COLUMN: max_time}
        )
