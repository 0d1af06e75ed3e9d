"""The staging layer: one view per raw table, with one output row per input row.

Staging fills nulls in columns that have a declared default and adds derived columns. It never
filters, merges or normalizes rows, so duplicates and unknown values stay visible to the data tests.

The views are defined in SQL so that DataFrames, streams and the catalog share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.periods import AS_OF
from pledgemart.sources import schemas
from pledgemart.sources.raw import LazyTables, Tables, raw_tables, read_raw
from pledgemart.sources.schemas import Field, RawTable

# Engagement score weight by event type. Other types, including `unlike`, are weighted like a view.
ENGAGEMENT_WEIGHTS = {"view": 1, "like": 3, "comment": 5, "share": 7}

# Maps a post's access level to its content access type.
ACCESS_TYPES = {
    "public": "free",
    "patrons_only": "paywalled",
    "tier_specific": "premium",
}

# Inclusive dollar thresholds: minimum lifetime spend per patron value tier, and maximum monthly
# price per tier price bucket. Each has a default category for all remaining amounts.
VALUE_TIER_FLOORS = {1000: "whale", 500: "high_value", 100: "regular"}
PRICE_BUCKET_CEILINGS = {5: "micro", 15: "standard", 30: "premium"}


@dataclass(frozen=True)
class StagingView:
    """A staging view definition. `derived` expressions may contain an `{as_of}` placeholder."""

    name: str
    source: RawTable
    derived: Mapping[str, str]

    def expressions(self, as_of: datetime) -> list[str]:
        """Return the view's SELECT expressions."""
        as_of_literal = f"TIMESTAMP '{as_of.isoformat()}'"
        derived = {**self.derived, "_stg_loaded_at": "{as_of}"}
        return [
            *map(_with_default, self.source.fields),
            *(
                f"{sql.format(as_of=as_of_literal)} AS {name}"
                for name, sql in derived.items()
            ),
        ]

    def apply(self, raw: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
        """Apply the staging expressions to a raw batch or streaming DataFrame."""
        return raw.selectExpr(*self.expressions(as_of))

    def query(self, raw_table_name: str, as_of: datetime) -> str:
        """Return the view's SQL query over a catalog table."""
        return f"SELECT {', '.join(self.expressions(as_of))} FROM {raw_table_name}"

    def publish(self, spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
        """Stage the raw table and register it as a temporary view under this view's name."""
        staged = self.apply(read_raw(spark, data_dir, self.source), as_of)
        staged.createOrReplaceTempView(self.name)
        return staged


def value_tier(spend: str) -> Column:
    """Return the patron value tier for the dollar amount in the given column."""
    return F.expr(_value_tier(spend))


def price_bucket(price: str) -> Column:
    """Return the price bucket for the dollar amount in the given column."""
    return F.expr(_price_bucket(price))


def _classify(
    column: str, operator: str, labels: Mapping[Any, Any], otherwise: Any
) -> str:
    """Build a CASE expression that returns the label of the first matching key, or `otherwise`."""
    cases = [
        f"WHEN {column} {operator} {key!r} THEN {label!r}"
        for key, label in labels.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {otherwise!r} END"


def _value_tier(spend: str) -> str:
    return _classify(spend, ">=", VALUE_TIER_FLOORS, otherwise="casual")


def _price_bucket(price: str) -> str:
    return _classify(price, "<=", PRICE_BUCKET_CEILINGS, otherwise="whale")


def _with_default(field: Field) -> str:
    if field.default is None:
        return field.name
    return f"coalesce({field.name}, {field.default!r}) AS {field.name}"


def _month_and_day(prefix: str, timestamp_column: str) -> dict[str, str]:
    return {
        f"{prefix}_month": f"date_trunc('month', {timestamp_column})",
        f"{prefix}_date": f"date_trunc('day', {timestamp_column})",
    }


def _fee_rate(fee_column: str) -> str:
    """Build SQL for a fee's percentage of a successful charge, as in `ratios.rounded_percent`."""
    fee_cents, gross_cents = (
        f"bigint(rint(100 * double({name})))"
        for name in (fee_column, "gross_amount_usd")
    )
    rate = f"CAST((100000 * {fee_cents} DIV {gross_cents}) * 0.001 AS DECIMAL(17,2))"
    return f"if({_SUCCEEDED} AND gross_amount_usd > 0, {rate}, NULL)"


def _days_elapsed(start_column: str, end_column: str) -> str:
    return f"timestampdiff(DAY, {start_column}, coalesce({end_column}, {{as_of}}))"


_ACCOUNT_AGE = "timestampdiff(MONTH, created_at, {as_of})"
_ACTIVE = "pledge_status = 'active'"
IS_CURRENTLY_ACTIVE = f"({_ACTIVE} AND pause_started_at IS NULL) IS TRUE"
_SUCCEEDED = "transaction_status = 'succeeded'"

CREATORS = StagingView(
    "stg_creators",
    schemas.CREATORS,
    {
        "days_to_first_pledge": _days_elapsed("created_at", "first_pledge_received_at"),
        "account_age_months": _ACCOUNT_AGE,
    },
)
PATRONS = StagingView(
    "stg_patrons",
    schemas.PATRONS,
    {
        "account_age_months": _ACCOUNT_AGE,
        "patron_value_tier": _value_tier("lifetime_spend_usd"),
    },
)
TIERS = StagingView(
    "stg_tiers", schemas.TIERS, {"price_bucket": _price_bucket("price_usd")}
)
PLEDGES = StagingView(
    "stg_pledges",
    schemas.PLEDGES,
    {
        "pledge_month": "date_trunc('month', started_at)",
        "pledge_duration_days": f"if({_ACTIVE}, NULL, {_days_elapsed('started_at', 'ended_at')})",
        "is_currently_active": IS_CURRENTLY_ACTIVE,
    },
)
TRANSACTIONS = StagingView(
    "stg_transactions",
    schemas.TRANSACTIONS,
    {
        **_month_and_day("transaction", "transaction_at"),
        "platform_fee_rate_pct": _fee_rate("platform_fee_usd"),
        "processing_fee_rate_pct": _fee_rate("processing_fee_usd"),
        "is_successful": f"if({_SUCCEEDED}, 1, 0)",
    },
)
POSTS = StagingView(
    "stg_posts",
    schemas.POSTS,
    {
        **_month_and_day("published", "published_at"),
        "content_access_type": _classify(
            "access_level", "=", ACCESS_TYPES, otherwise="unknown"
        ),
    },
)
EVENTS = StagingView(
    "stg_engagement_events",
    schemas.EVENTS,
    {
        **_month_and_day("event", "event_at"),
        "engagement_weight": _classify(
            "event_type", "=", ENGAGEMENT_WEIGHTS, otherwise=1
        ),
    },
)

STAGING_VIEWS = (CREATORS, PATRONS, TIERS, PLEDGES, TRANSACTIONS, POSTS, EVENTS)
VIEWS_BY_SOURCE = {view.source.name: view for view in STAGING_VIEWS}


def stage_tables(raw: Tables, as_of: datetime = AS_OF) -> Tables:
    """Return the staged tables, keyed by raw table name."""
    return LazyTables(lambda name: VIEWS_BY_SOURCE[name].apply(raw[name], as_of))


def load_staged_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> Tables:
    """Read and stage the raw tables in `data_dir`."""
    return stage_tables(raw_tables(spark, data_dir), as_of)


def stg_creators(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage creators with account age and days to first pledge (or to `as_of` if there is none)."""
    return CREATORS.publish(spark, data_dir, as_of)


def stg_patrons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage patrons with account age and a value tier based on lifetime spend."""
    return PATRONS.publish(spark, data_dir, as_of)


def stg_tiers(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stage membership tiers with a price bucket."""
    return TIERS.publish(spark, data_dir, as_of)


def stg_pledges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage pledges with start month, duration (inactive pledges only) and an active flag."""
    return PLEDGES.publish(spark, data_dir, as_of)


def stg_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage transactions with month, day, a success flag and fee rates for successful charges."""
    return TRANSACTIONS.publish(spark, data_dir, as_of)


def stg_posts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Stage posts with publication month, publication day and content access type."""
    return POSTS.publish(spark, data_dir, as_of)


def stg_engagement_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stage engagement events with month, day and engagement score weight."""
    return EVENTS.publish(spark, data_dir, as_of)
