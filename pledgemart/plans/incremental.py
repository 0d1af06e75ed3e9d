"""Incremental refresh of the stored mart.

A state table holds activity aggregated by creator and month. A refresh finds the creator-months
affected by newly loaded rows, however late they arrive, and recomputes only those aggregates. It
then upserts the dependent mart rows: the affected creator-months, the billed months that use them
as a comparison baseline, and all rows of any month that has received its first transaction.

Creators, tiers and pledges are snapshots that apply to all months. A second state table holds
per-creator digests of the columns the mart uses. If a digest changes, all months are recomputed
for that creator.

The mart's commit metadata records a watermark for each log. Watermarks are committed with the data
and recomputation is idempotent, so an interrupted or repeated refresh never applies a change twice.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.dates import month_start
from pledgemart.models.activity import (
    ACTIVITY_TIMESTAMP_COLUMNS,
    CREATOR_MONTH_KEYS,
    aggregate_all_activity,
)
from pledgemart.models.mart import (
    MART_PARTITIONING,
    expand_creator_months,
    has_received_first_pledge,
    build_mart_rows,
    get_mart_table,
)
from pledgemart.models.staging import stage_tables
from pledgemart.operators.joins import fits_broadcast, join_lookup, union_all
from pledgemart.operators.spine import expand_by_month
from pledgemart.operators.upsert import upsert, with_merge_action
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.plans.progress import (
    SNAPSHOT_COLUMNS,
    Progress,
    creator_digests,
    measure_progress,
    summarize_loads,
    transaction_months,
)
from pledgemart.sources.raw import Tables, raw_tables
from pledgemart.sources.schemas import LOADED_AT
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import collect_month_partitions
from pledgemart.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)

_REPORTED_COLUMNS = [
    "gross_mrr_usd",
    "mrr_change_usd",
    "gross_revenue_usd",
    "posts_published",
    "engaged_patrons",
]


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge newly loaded rows into the stored mart and report the merge action for each mart row.

    If the mart does not exist, it is first built as of one month before `as_of`, so the result
    shows the changes from the last month's loads.
    """
    raw = raw_tables(spark, data_dir)
    target = IncrementalMart(Warehouse.at(spark, output))
    if not target.mart.exists():
        target.refresh(filter_loaded_before(raw, MonthRange.before(as_of, 1).opening))
    previous_mart = target.mart.read()
    target.refresh(raw, full_refresh)
    return with_merge_action(
        target.mart.read().select(*CREATOR_MONTH_KEYS, *_REPORTED_COLUMNS),
        previous_mart,
        CREATOR_MONTH_KEYS,
        _REPORTED_COLUMNS,
    )


def filter_loaded_before(raw: Tables, cutoff: datetime) -> Tables:
    """Filter the log tables to rows loaded before `cutoff`, excluding null load timestamps."""
    logs = {
        name: raw[name].filter(F.col(LOADED_AT) < cutoff)
        for name in ACTIVITY_TIMESTAMP_COLUMNS
    }
    return ChainMap(logs, raw)


class IncrementalMart:
    """A warehouse's mart and the state tables needed to refresh it incrementally."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.mart = get_mart_table(warehouse)
        self._activity = warehouse.state_table(
            "creator_month_activity", MART_PARTITIONING
        )
        self._digests = warehouse.state_table("creator_digests")

    def refresh(self, raw: Tables, full: bool = False) -> None:
        """Update the mart to match a full rebuild from `raw`.

        Rebuild if `full` is set or an incremental merge would be incorrect: log rows were deleted
        or arrived at or below the watermark, or an interrupted refresh left state from other inputs.
        """
        checkpoint = None if full else Progress.from_notes(self.mart.notes())
        with ScratchSpace(self.mart.spark) as scratch:
            load_summary = scratch.materialize(summarize_loads(raw, checkpoint))
            progress, can_merge = measure_progress(raw, load_summary, checkpoint)
            if not can_merge or not self._is_in_step(checkpoint, progress):
                log.info("Rebuilding %s in full", self.mart.path)
                self._rebuild(stage_tables(raw), load_summary, progress)
            elif progress != checkpoint:
                self._merge(raw, load_summary, checkpoint, progress)
            else:
                self.mart.sync_catalog()
        if self._digests.notes() != progress.digests:
            self._digests.replace(creator_digests(raw), progress.digests)

    def _is_in_step(self, checkpoint: Progress, progress: Progress) -> bool:
        has_usable_activity = self._activity.notes() in (
            checkpoint.digests,
            progress.digests,
        )
        return has_usable_activity and self._digests.notes() == checkpoint.digests

    def _rebuild(
        self, staged: Tables, load_summary: DataFrame, progress: Progress
    ) -> None:
        self._activity.replace(aggregate_all_activity(staged), progress.digests)
        spine = expand_creator_months(
            staged["creators"], transaction_months(load_summary)
        )
        self.mart.replace(
            build_mart_rows(spine, [self._activity.read()]), asdict(progress)
        )

    def _merge(
        self,
        raw: Tables,
        load_summary: DataFrame,
        checkpoint: Progress,
        progress: Progress,
    ) -> None:
        staged = stage_tables(raw)
        new_loads = progress.rows_since(checkpoint, load_summary)
        with ScratchSpace(self.mart.spark) as scratch:
            affected_keys = _affected_creator_months(new_loads, staged["pledges"])
            backfill_keys = affected_keys.limit(0)
            if progress.digests != checkpoint.digests:
                backfill_keys = scratch.materialize(
                    self._cells_of_changed_creators(raw, load_summary)
                )
            affected_keys = scratch.materialize(
                affected_keys.union(backfill_keys).distinct()
            )
            recomputed = aggregate_all_activity(
                _prune_staged_tables(staged, affected_keys, scratch)
            )
            recomputed = recomputed.join(affected_keys, CREATOR_MONTH_KEYS, "left_semi")
            superseded = self._activity.read().join(
                backfill_keys, CREATOR_MONTH_KEYS, "left_semi"
            )
            upsert(
                self._activity,
                recomputed,
                CREATOR_MONTH_KEYS,
                superseded,
                progress.digests,
            )

            activity = self._activity.read()
            stale_spine = self._outdated_cells(
                staged["creators"], activity, new_loads, affected_keys
            )
            backfill_spine = (
                staged["creators"]
                .join(backfill_keys, "creator_id")
                .filter(has_received_first_pledge())
            )
            spine = stale_spine.join(
                backfill_keys, CREATOR_MONTH_KEYS, "left_anti"
            ).unionByName(backfill_spine)
            spine = scratch.materialize(
                spine.select(*SNAPSHOT_COLUMNS["creators"], "month_start_date")
            )
            activity = activity.join(spine, "creator_id", "left_semi")
            superseded = self.mart.read().join(
                backfill_keys, CREATOR_MONTH_KEYS, "left_semi"
            )
            upsert(
                self.mart,
                build_mart_rows(spine, [activity]),
                CREATOR_MONTH_KEYS,
                superseded,
                asdict(progress),
            )

    def _cells_of_changed_creators(
        self, raw: Tables, load_summary: DataFrame
    ) -> DataFrame:
        all_digests = creator_digests(raw).unionByName(self._digests.read())
        unmatched = (
            all_digests.groupBy("creator_id", "digest")
            .count()
            .filter(F.col("count") == 1)
        )
        changed_creators = unmatched.select("creator_id").distinct()
        return expand_by_month(
            changed_creators, transaction_months(load_summary), "month_start_date"
        )

    def _outdated_cells(
        self,
        creators: DataFrame,
        activity: DataFrame,
        new_loads: DataFrame,
        affected_keys: DataFrame,
    ) -> DataFrame:
        """Return the creator-months whose mart rows are stale or missing."""
        is_stored = F.col("month_start_date").cast("string").isin(self.mart.months())
        activity = activity.join(affected_keys, "creator_id", "left_semi")
        stale_keys = _with_dependent_months(affected_keys, activity).filter(is_stored)
        new_month_spine = expand_creator_months(
            creators, transaction_months(new_loads).filter(~is_stored)
        )
        return new_month_spine.unionByName(
            creators.join(stale_keys, "creator_id").filter(has_received_first_pledge())
        )


def _with_month(table_name: str, df: DataFrame) -> DataFrame:
    return df.withColumn(
        "month_start_date", month_start(ACTIVITY_TIMESTAMP_COLUMNS[table_name])
    )


def _affected_creator_months(new_loads: DataFrame, pledges: DataFrame) -> DataFrame:
    """Return creator-months affected by new rows; a transaction also affects its pledge's creator."""
    pledge_months = new_loads.select("pledge_id", "month_start_date").distinct()
    sources = [new_loads, pledge_months.join(pledges, "pledge_id")]
    return (
        union_all(df.select(*CREATOR_MONTH_KEYS) for df in sources).dropna().distinct()
    )


def _with_dependent_months(affected_keys: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each affected creator-month and the next billed month, which uses it as a baseline."""
    month = F.col("month_start_date")
    descending_window = Window.partitionBy("creator_id").orderBy(month.desc())
    later_months_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_billed = F.min(F.when(F.isnotnull("billings"), month)).over(
        later_months_window
    )
    return (
        activity.withColumn("next_billed", next_billed)
        .join(affected_keys, CREATOR_MONTH_KEYS, "left_semi")
        .select(
            "creator_id",
            F.explode(F.array(month, "next_billed")).alias("month_start_date"),
        )
        .dropna()
        .distinct()
    )


def _prune_staged_tables(
    staged: Tables, affected_keys: DataFrame, scratch: ScratchSpace
) -> Tables:
    """Prune the staged tables, keeping at least the rows needed by the affected creator-months."""
    months = collect_month_partitions(affected_keys, "month_start_date")
    range_start = F.lit(min(months, default=None)).cast("timestamp")
    range_end = F.add_months(F.lit(max(months, default=None)), 1).cast("timestamp")

    def filter_to_time_range(table_name: str) -> DataFrame:
        event_time = F.col(ACTIVITY_TIMESTAMP_COLUMNS[table_name])
        return staged[table_name].filter(
            (event_time >= range_start) & (event_time < range_end)
        )

    def filter_to_affected_keys(table_name: str) -> DataFrame:
        df = join_lookup(
            _with_month(table_name, filter_to_time_range(table_name)),
            affected_keys,
            CREATOR_MONTH_KEYS,
            "left_semi",
        )
        return df.drop("month_start_date")

    creator_ids = affected_keys.select("creator_id").distinct()
    pledges = join_lookup(staged["pledges"], creator_ids, ["creator_id"], "left_semi")
    pledges = scratch.materialize(pledges.select(SNAPSHOT_COLUMNS["pledges"]))
    transactions = filter_to_time_range("payment_transactions")
    pledge_ids = pledges.select("pledge_id")
    # Filter only if the ids can be broadcast: a shuffle join moves more data than a full aggregation.
    if fits_broadcast(creator_ids) and fits_broadcast(pledge_ids):
        is_affected = F.col("creator_id").isin(creator_ids) | F.col("pledge_id").isin(
            pledge_ids
        )
        transactions = transactions.filter(is_affected)
    pruned = {
        "pledges": pledges,
        "payment_transactions": transactions,
        "posts": filter_to_affected_keys("posts"),
        "engagement_events": filter_to_affected_keys("engagement_events"),
    }
    return ChainMap(pruned, staged)
