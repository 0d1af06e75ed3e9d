"""Point-in-time features of active pledges for churn prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import has_failed, is_payment
from pledgemart.functions.dates import (
    in_month_range,
    month_date,
    month_number,
    elapsed_days,
)
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.balances import month_spans
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.month_maps import build_month_maps, get_month_value
from pledgemart.periods import AS_OF, REPORTING_MONTHS, MonthRange
from pledgemart.sources.raw import Tables
from pledgemart.sources.stored import MonthPartitioning
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

FEATURES = [
    "tenure_days",
    "engagement_score",
    "failed_payments",
    "creator_posts",
    "days_since_event",
]

_PATRON_CREATOR_KEYS = ["patron_id", "creator_id"]


def churn_features(
    spark: SparkSession, data_dir: str, output: Output = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the feature table, with one labeled row per active pledge at the start of each month.

    Patron engagement, failed payments and creator posts come from the previous month. Only the
    `churned` label, whether the pledge ended in the snapshot month, uses future data. The first
    reporting month has no snapshot because the logs don't cover the month before it.
    """
    snapshot_months = MonthRange.before(as_of, REPORTING_MONTHS - 1)
    features_df = build_pledge_snapshots(
        load_staged_tables(spark, data_dir), snapshot_months
    ).select(
        "pledge_id",
        F.to_date("snapshot_at").alias("snapshot_date"),
        *FEATURES,
        (F.col("end_month") == F.col("month")).alias("churned"),
    )
    table = Warehouse.at(spark, output).table(
        MARTS,
        "churn_features",
        MonthPartitioning("snapshot_date", column="snapshot_date"),
        "What was known of each running pledge at the start of each month, and its outcome",
    )
    table.replace(features_df)
    return table.read()


def build_pledge_snapshots(staged: Tables, snapshot_months: MonthRange) -> DataFrame:
    """Build one row of `FEATURES` per pledge active at the start of each `month` (a month number).

    Features use only data from before the month's start, `snapshot_at`. History is joined once per
    pledge, and pledges are exploded into monthly rows only after the last shuffle.
    """
    prior_months = MonthRange(snapshot_months.first - 1, snapshot_months.last - 1)
    spans_df = month_spans(staged["pledges"], snapshot_months)
    posts_df = _aggregate_posts(staged["posts"], prior_months)
    events_df = _aggregate_events(staged["engagement_events"], prior_months)
    pledges_df = spans_df.join(
        _aggregate_failed_payments(staged["payment_transactions"], prior_months),
        "pledge_id",
        "left",
    )
    pledges_df = join_lookup(
        pledges_df, posts_df, ["creator_id"], "left", keyed_like=spans_df
    )
    pledges_df = join_lookup(
        pledges_df, events_df, _PATRON_CREATOR_KEYS, "left", keyed_like=spans_df
    )

    month = F.col("month")
    snapshot_at = F.col("snapshot_at")
    last_event_at = F.array_max(
        F.filter(F.map_values("last_events"), lambda ts: ts < snapshot_at)
    )
    features = {
        "tenure_days": elapsed_days("started_at", snapshot_at),
        "engagement_score": get_month_value("scores", month - 1),
        "failed_payments": get_month_value("failures", month - 1),
        "creator_posts": get_month_value("posts", month - 1),
        "days_since_event": elapsed_days(last_event_at, snapshot_at),
    }
    return (
        pledges_df.withColumn(
            "month", F.explode(F.sequence(F.col("start_month") + 1, "end_month"))
        )
        .filter(month <= snapshot_months.last)
        .withColumn("snapshot_at", month_date(month).cast("timestamp"))
        .withColumns(features)
    )


def _aggregate_posts(posts_df: DataFrame, months: MonthRange) -> DataFrame:
    published_df = posts_df.filter(in_month_range("published_at", months))
    month = month_number("published_at")
    return build_month_maps(
        published_df, ["creator_id"], month, posts=F.count_distinct("post_id")
    )


def _aggregate_events(events_df: DataFrame, months: MonthRange) -> DataFrame:
    # Only the latest timestamp is needed from older events, so group them into one map entry.
    month = F.greatest(month_number("event_at"), F.lit(months.first - 1))
    history_df = events_df.filter(F.col("event_at") < months.close)
    return build_month_maps(
        history_df,
        _PATRON_CREATOR_KEYS,
        month,
        scores=F.sum("engagement_weight"),
        last_events=F.max("event_at"),
    )


def _aggregate_failed_payments(
    transactions_df: DataFrame, months: MonthRange
) -> DataFrame:
    failed_df = transactions_df.filter(
        is_payment() & has_failed() & in_month_range("transaction_at", months)
    )
    month = month_number("transaction_at")
    return build_month_maps(
        failed_df, ["pledge_id"], month, failures=F.count_distinct("transaction_id")
    )
