"""Streaming jobs for engagement events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import any_of
from pledgemart.functions.dates import time_bucket
from pledgemart.models import staging
from pledgemart.operators.intervals import merge_intervals
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.upsert import upsert
from pledgemart.sources.schemas import EVENTS
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import (
    MonthPartitioning,
    CommitMetadata,
    StoredTable,
    month_partition,
)
from pledgemart.sources.warehouse import MARTS, Output, Warehouse
from pledgemart.streaming.runner import (
    CATCH_UP,
    Pace,
    run_merge_stream,
    read_raw_stream,
)

SESSION_GAP = timedelta(minutes=30)

_CREATOR_DAY_KEY = ["creator_id", "event_date"]
_PATRON_CREATOR_KEY = ["patron_id", "creator_id"]


def stream_creator_engagement(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain daily engagement metrics per creator, deduplicating redelivered events.

    Rows that differ only in load time are duplicates, however far apart they arrive.
    """
    warehouse = Warehouse.at(spark, output)
    partitioning = MonthPartitioning("event_date", key="creator_id")
    comment = "Engagement per creator and day"
    totals = warehouse.table(MARTS, "live_creator_engagement", partitioning, comment)
    received = warehouse.state_table("received_events", MonthPartitioning("event_at"))
    events = read_raw_stream(spark, data_dir, EVENTS, pace).select(*EVENTS.columns)
    return run_merge_stream(
        totals, events, partial(_merge_engagement, totals, received), pace
    )


def stream_engagement_sessions(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain scored sessions per patron and creator, grouping events up to 30 minutes apart.

    A session is never final, since a late event may extend it or merge it with the next one.
    """
    sessions = Warehouse.at(spark, output).table(
        MARTS,
        "engagement_sessions",
        MonthPartitioning("session_start", key="patron_id"),
        "One row per visit",
    )
    events = staging.EVENTS.apply(read_raw_stream(spark, data_dir, EVENTS, pace))
    events = events.select(*_PATRON_CREATOR_KEY, "event_at", "engagement_weight")
    return run_merge_stream(sessions, events, partial(_merge_sessions, sessions), pace)


def daily_engagement(events: DataFrame) -> DataFrame:
    """Deduplicate raw events and compute counts by type, patrons and score per creator and day."""
    event_type = F.col("event_type")
    deduplicated = staging.EVENTS.apply(events.select(*EVENTS.columns).distinct())
    return deduplicated.groupBy(
        "creator_id", F.to_date("event_at").alias("event_date")
    ).agg(
        F.count_if(event_type == "view").alias("total_views"),
        F.count_if(event_type == "like").alias("total_likes"),
        F.count_if(event_type == "comment").alias("total_comments"),
        F.count_if(event_type == "share").alias("total_shares"),
        F.count_distinct("patron_id").alias("engaged_patrons"),
        F.sum("engagement_weight").alias("total_engagement_score"),
    )


def sessionize(events: DataFrame) -> DataFrame:
    """Group staged events into sessions.

    A patron-creator pair's events in one `SESSION_GAP` time bucket share a session, so they are
    pre-aggregated before the shuffle. Even a hot key then has at most one row per bucket.
    """
    buckets = events.groupBy(
        *_PATRON_CREATOR_KEY, time_bucket("event_at", SESSION_GAP)
    ).agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("session_end"),
        F.count("*").alias("event_count"),
        F.sum("engagement_weight").alias("engagement_score"),
    )
    return _merge_session_intervals(buckets)


def _merge_session_intervals(intervals: DataFrame) -> DataFrame:
    metric_columns = ["event_count", "engagement_score"]
    return merge_intervals(
        intervals,
        _PATRON_CREATOR_KEY,
        "session_start",
        "session_end",
        SESSION_GAP,
        metric_columns,
    )


def _merge_engagement(
    totals: StoredTable, received: StoredTable, batch: DataFrame, notes: CommitMetadata
) -> None:
    """Append the batch to `received`, which is safe to replay, and recompute the affected days."""
    received.append(batch)
    if not totals.exists():
        totals.replace(daily_engagement(received.read()), notes)
        return
    event_date = F.to_date("event_at").alias("event_date")
    with ScratchSpace(totals.spark) as scratch:
        affected_keys = scratch.materialize(
            batch.select("creator_id", event_date).distinct()
        )
        events_in_range = _filter_events_by_date_range(received, affected_keys).select(
            "*", event_date
        )
        recomputed = daily_engagement(
            join_lookup(events_in_range, affected_keys, _CREATOR_DAY_KEY, "left_semi")
        )
        upsert(totals, recomputed, _CREATOR_DAY_KEY, notes=notes)


def _filter_events_by_date_range(received: StoredTable, dates: DataFrame) -> DataFrame:
    """Read events in each month's `event_date` range, using literal bounds for file skipping."""
    bounds = F.min("event_date").cast("string"), (F.max("event_date") + 1).cast(
        "string"
    )
    date_ranges = (
        dates.groupBy(month_partition("event_date").cast("string"))
        .agg(*bounds)
        .collect()
    )
    event_at = F.col("event_at")
    in_range = any_of(
        [
            F.lit(False),
            *((event_at >= start) & (event_at < end) for _, start, end in date_ranges),
        ]
    )
    return received.read([month for month, _, _ in date_ranges]).filter(in_range)


def _merge_sessions(
    sessions: StoredTable, batch: DataFrame, notes: CommitMetadata
) -> None:
    """Merge the batch's sessions with stored sessions that overlap or are within `SESSION_GAP`."""
    if not sessions.exists():
        sessions.replace(sessionize(batch), notes)
        return
    start = F.col("session_start")
    end = F.col("session_end")
    lower_bound = F.min(start) - SESSION_GAP
    upper_bound = F.max(end) + SESSION_GAP
    with ScratchSpace(sessions.spark) as scratch:
        incoming = scratch.materialize(sessionize(batch))
        # Use a literal bound so that files containing only older sessions are skipped.
        (cutoff_micros,) = incoming.select(F.unix_micros(lower_bound)).first()
        recent = sessions.read().filter(
            end >= F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
        )

        key_bounds = incoming.groupBy(*_PATRON_CREATOR_KEY).agg(
            lower_bound.alias("since"), upper_bound.alias("until")
        )
        candidates = scratch.materialize(
            join_lookup(recent, key_bounds, _PATRON_CREATOR_KEY)
            .filter((end >= F.col("since")) & (start <= F.col("until")))
            .drop("since", "until")
        )
        merged = _merge_session_intervals(candidates.unionByName(incoming))
        upsert(
            sessions,
            merged,
            [*_PATRON_CREATOR_KEY, "session_start"],
            superseded=candidates,
            notes=notes,
        )
