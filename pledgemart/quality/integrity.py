"""Row-level and referential integrity checks for the raw tables. IDs are compared exactly."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import any_of, explode_rows, sum_if
from pledgemart.operators.intervals import merge_intervals
from pledgemart.operators.joins import HotKeys, join_lookup, union_all
from pledgemart.periods import AS_OF
from pledgemart.quality.column_tests import (
    NOT_NULL,
    RELATIONSHIPS,
    ColumnTest,
    count_values,
    run_tests,
)
from pledgemart.sources.local import create_local_df
from pledgemart.sources.raw import raw_tables
from pledgemart.sources.schemas import (
    CREATORS,
    PATRONS,
    PLEDGES,
    POSTS,
    RAW_TABLES,
    TIERS,
    TIME,
    RawTable,
)

MAX_TIERS = 8

_PARENT_BY_COLUMN = {
    "creator_id": CREATORS,
    "patron_id": PATRONS,
    "tier_id": TIERS,
    "minimum_tier_id": TIERS,
    "pledge_id": PLEDGES,
    "post_id": POSTS,
}
FOREIGN_KEYS = tuple(
    ColumnTest(table.name, column, RELATIONSHIPS, parent=_PARENT_BY_COLUMN[column])
    for table in RAW_TABLES
    for column in table.columns[1:]
    if column in _PARENT_BY_COLUMN
)

# Per table: the amount that must be positive, and timestamps that must not precede the first one.
_POSITIVE_AMOUNTS = {
    "tiers": "price_usd",
    "pledges": "pledge_amount_usd",
    "payment_transactions": "gross_amount_usd",
}
_ORDERED_TIMES = {
    "creators": ("created_at", "first_pledge_received_at"),
    "patrons": ("created_at", "first_pledge_at"),
    "tiers": ("created_at", "archived_at"),
    "pledges": ("started_at", "ended_at", "pause_started_at"),
}

_PATRON_CREATOR_KEY = ["patron_id", "creator_id"]
_MAX_DATE = "99999-01-01"


def orphaned_pledges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pledges with no matching creator. Soft-deleted creators still count as a match."""
    raw = raw_tables(spark, data_dir)
    pledges = raw["pledges"].select("pledge_id", "creator_id")
    creator_ids = raw["creators"].select("creator_id")
    return join_lookup(pledges, creator_ids, ["creator_id"], "left_anti").select(
        *pledges.columns
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null references and orphaned rows for each of the twelve foreign keys.

    Keys with no violations are included. `orphan_values` distinguishes one missing parent with
    many children from many missing parents.
    """
    is_orphan = ~F.col("has_parent")
    value_counts = count_values(raw_tables(spark, data_dir), FOREIGN_KEYS)
    totals = value_counts.groupBy("test_no").agg(
        F.sum("row_count").alias("checked_rows"),
        sum_if(is_orphan, "row_count").alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )
    keys = [
        (i, key.model, key.column, key.parent.name)
        for i, key in enumerate(FOREIGN_KEYS)
    ]
    labels = create_local_df(
        spark, keys, "test_no", "child_table", "child_column", "parent_table"
    )
    return labels.join(totals, "test_no", "left").drop("test_no").fillna(0)


def required_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the raw schemas. A load would reject these nulls."""
    tests = [
        ColumnTest(table.name, column, NOT_NULL)
        for table in RAW_TABLES
        for column in table.required_columns
    ]
    return run_tests(raw_tables(spark, data_dir), tests).select(
        F.col("model").alias("table_name"),
        "column_name",
        F.col("failures").alias("null_rows"),
    )


def first_pledge_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose first-pledge timestamp is inconsistent with their earliest pledge.

    For creators the two must match, since the timestamp determines their first month in the mart.
    For patrons it may be earlier, since old pledges can be missing.
    """
    raw = raw_tables(spark, data_dir)
    recorded = F.col("recorded_at")
    earliest = F.col("earliest_started_at")

    def join_earliest_pledge(
        entity: str, accounts: RawTable, timestamp_col: str
    ) -> DataFrame:
        starts = (
            raw["pledges"]
            .groupBy(accounts.key)
            .agg(F.min("started_at").alias("started_at"))
        )
        joined = raw[accounts.name].join(starts, accounts.key, "left")
        return joined.select(
            F.lit(entity).alias("entity"),
            F.col(accounts.key).alias("entity_id"),
            F.col(timestamp_col).alias("recorded_at"),
            F.col("started_at").alias("earliest_started_at"),
        )

    creators = join_earliest_pledge("creator", CREATORS, "first_pledge_received_at")
    patrons = join_earliest_pledge("patron", PATRONS, "first_pledge_at")
    is_too_late = earliest.isNotNull() & (recorded.isNull() | (recorded > earliest))
    return creators.filter(~recorded.eqNullSafe(earliest)).unionByName(
        patrons.filter(is_too_late)
    )


def row_rule_violations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find future dates, non-positive amounts, out-of-order timestamps and excess tiers.

    Returns one row per record and violated rule, even if the record is duplicated. Null timestamps
    and posts with an unknown creator are not violations.
    """
    raw = raw_tables(spark, data_dir)
    violations = [
        _find_rule_violations(raw[table.name], table, _row_rules(table, as_of))
        for table in RAW_TABLES
    ]

    creators = raw["creators"].select("creator_id", "created_at")
    posts = join_lookup(raw["posts"], creators, ["creator_id"])
    predates_creator = F.col("published_at") <= F.col("created_at")
    violations.append(
        _find_rule_violations(posts, POSTS, {"post_before_creator": predates_creator})
    )

    tier_counts = creators.join(
        raw["tiers"].groupBy("creator_id").count(), "creator_id"
    )
    violations.append(
        _find_rule_violations(
            tier_counts, CREATORS, {"too_many_tiers": F.col("count") > MAX_TIERS}
        )
    )
    return union_all(violations).distinct()


def events_outside_pledges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement events that occurred while the patron had no pledge to the creator.

    Pledge periods include both endpoints, regardless of status. `reason` is `never_pledged` if the
    patron-creator pair has no pledges, and `outside_period` otherwise.
    """
    raw = raw_tables(spark, data_dir)
    return find_uncovered_events(raw["engagement_events"], raw["pledges"])


def find_uncovered_events(events: DataFrame, pledges: DataFrame) -> DataFrame:
    """Return events that fall outside every pledge period of their patron-creator pair.

    Avoids joining events to individual pledges, which is quadratic for hot keys. Multi-day pledges
    with the same start date overlap at midnight, so they are pre-aggregated to at most one period
    per pair and day, then merged. Same-day pledges are merged per day instead, and checked only
    against the remaining unmatched events.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    day = F.col("day")
    periods = pledges.withColumns(
        {
            "day": F.to_date(start),
            "ended_at": F.coalesce(end, F.lit(_MAX_DATE).cast("timestamp")),
        }
    )
    multi_day_periods = (
        periods.filter(F.to_date(end) > day)
        .groupBy(*_PATRON_CREATOR_KEY, day)
        .agg(F.min(start).alias("started_at"), F.max(end).alias("ended_at"))
    )
    same_day_periods = (
        periods.filter((F.to_date(end) == day) & (end >= start))
        .groupBy(*_PATRON_CREATOR_KEY, day, start)
        .agg(F.max(end).alias("ended_at"))
    )

    columns = ["event_id", *_PATRON_CREATOR_KEY, "event_at"]
    hot_keys = HotKeys(events, _PATRON_CREATOR_KEY)
    candidates = _events_outside_periods(
        events.select(*columns), multi_day_periods, _PATRON_CREATOR_KEY, hot_keys
    )
    with_day = candidates.withColumn("day", F.to_date("event_at"))
    unmatched = _events_outside_periods(
        with_day, same_day_periods, [*_PATRON_CREATOR_KEY, "day"], hot_keys
    )
    pairs = (
        pledges.select(*_PATRON_CREATOR_KEY)
        .distinct()
        .withColumn("reason", F.lit("outside_period"))
    )
    with_reason = join_lookup(
        unmatched, pairs, _PATRON_CREATOR_KEY, "left", keyed_like=hot_keys
    )
    return with_reason.select(
        *columns, F.coalesce("reason", F.lit("never_pledged")).alias("reason")
    )


def _events_outside_periods(
    events: DataFrame, periods: DataFrame, keys: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Return events that fall outside every period with the same join keys."""
    merged = merge_intervals(periods, keys, "started_at", "ended_at")
    is_covered = F.col("event_at").between(F.col("started_at"), F.col("ended_at"))
    return join_lookup(events, merged, keys, "left_anti", hot_keys, is_covered)


def _row_rules(table: RawTable, as_of: datetime) -> dict[str, Column]:
    """Map each of the table's row-level rules to a predicate that matches violating rows."""
    timestamp_cols = [field.name for field in table.fields if field.type == TIME]
    rules = {"future_date": any_of(F.col(column) > as_of for column in timestamp_cols)}
    if table.name in _POSITIVE_AMOUNTS:
        rules["non_positive_amount"] = F.col(_POSITIVE_AMOUNTS[table.name]) <= 0
    if table.name in _ORDERED_TIMES:
        start_col, *later_cols = _ORDERED_TIMES[table.name]
        rules["time_order"] = any_of(
            F.col(column) < F.col(start_col) for column in later_cols
        )
    return rules


def _find_rule_violations(
    df: DataFrame, table: RawTable, rules: Mapping[str, Column]
) -> DataFrame:
    results = explode_rows(
        *({"rule": rule, "is_broken": check} for rule, check in rules.items())
    )
    id_cols = [
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("record_id"),
    ]
    # The first filter is pushed down to the scan, so files with no violations can be skipped.
    invalid_rows = df.filter(any_of(rules.values()))
    return invalid_rows.select(*id_cols, results).filter("is_broken").drop("is_broken")
