"""Apply the pledge change feed (CDC) to the current and history tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import fingerprint
from pledgemart.models.pledges import (
    RECENCY_COLUMNS,
    TRACKED_COLUMNS,
    states_from_export,
    build_initial_versions,
    build_term_history,
    states_from_updates,
)
from pledgemart.operators.joins import join_null_safe, filter_by_keys
from pledgemart.operators.upsert import upsert, upsert_latest, with_merge_action
from pledgemart.sources.raw import raw_tables
from pledgemart.sources.schemas import PLEDGES
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import MonthPartitioning, CommitMetadata, StoredTable
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

# Commit metadata keys: last applied update id, digest of the ids up to it, and digest of the export.
_POSITION = "feed_position"
_FEED = "feed_digest"
_EXPORT = "export_digest"


def pledge_upsert(
    spark: SparkSession, data_dir: str, output: Output = None, loads: int = 2
) -> DataFrame:
    """Upsert pending updates into the current pledges and compare each pledge with the export.

    All values come from a pledge's latest update, so a late-arriving older change has no effect.
    The backlog is committed in up to `loads` batches; an interruption loses at most one batch.
    """
    raw = raw_tables(spark, data_dir)
    table = current_table(Warehouse.at(spark, output))
    exported = states_from_export(raw["pledges"])
    if metadata := _pending_export_metadata(table, exported):
        _merge_export(table, exported, metadata)
    for updates, metadata in pending_loads(table, raw["pledge_updates"], loads):
        upsert_latest(
            table, states_from_updates(updates), "pledge_id", RECENCY_COLUMNS, metadata
        )
    current = table.read().select(
        *PLEDGES.columns, F.col("update_id").alias("last_update_id")
    )
    return with_merge_action(current, raw["pledges"], ["pledge_id"], PLEDGES.columns)


def pledge_history(
    spark: SparkSession, data_dir: str, output: Output = None, loads: int = 2
) -> DataFrame:
    """Maintain an SCD Type 2 pledge history with one version per tier, amount or status change.

    Each of the `loads` batches replays its affected pledges from the export and the feed so far.
    This orders late-arriving changes correctly and restores changes previously treated as no-ops.
    Pledges that are new or changed in the export are replayed the same way.
    """
    raw = raw_tables(spark, data_dir)
    table = history_table(Warehouse.at(spark, output))
    exported = states_from_export(raw["pledges"])
    feed = raw["pledge_updates"]

    def replay_history(pledges: DataFrame, metadata: CommitMetadata) -> None:
        update_states = states_from_updates(
            feed.filter(F.col("update_id") <= metadata.get(_POSITION))
        )
        states = exported.unionByName(update_states).select(
            "pledge_id", *TRACKED_COLUMNS, *RECENCY_COLUMNS
        )
        with ScratchSpace(spark) as scratch:
            affected_keys = scratch.materialize(pledges.select("pledge_id").distinct())
            affected_states = scratch.materialize(filter_by_keys(states, affected_keys))
            superseded = filter_by_keys(table.read(), affected_keys)
            upsert(
                table,
                build_term_history(affected_states),
                ["pledge_id", "version"],
                superseded,
                metadata,
            )

    if metadata := _pending_export_metadata(table, exported):
        initial_versions = build_initial_versions(exported)
        join_keys = ["pledge_id", "valid_from", *TRACKED_COLUMNS]
        if table.exists():
            replay_history(
                join_null_safe(initial_versions, table.read(), join_keys, "left_anti"),
                metadata,
            )
        else:
            table.replace(initial_versions, metadata)
    for updates, metadata in pending_loads(table, feed, loads):
        replay_history(updates, metadata)
    return table.read()


def current_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of current pledges, each with the timestamp and id of its source update."""
    comment = "Each pledge with all changes applied"
    return warehouse.table(
        MARTS, "current_pledges", MonthPartitioning("started_at"), comment
    )


def history_table(warehouse: Warehouse) -> StoredTable:
    """Return the history table, partitioned by `valid_to` month, or by pledge for open versions."""
    comment = "One version per change of a pledge's tier, amount or status"
    return warehouse.table(
        MARTS, "pledge_history", MonthPartitioning("valid_to", key="pledge_id"), comment
    )


def pending_loads(
    table: StoredTable, feed: DataFrame, loads: int
) -> Iterator[tuple[DataFrame, CommitMetadata]]:
    """Yield a table's unapplied updates in arrival order, split into at most `loads` batches.

    Each batch is paired with its commit metadata. If an update has arrived below the checkpointed
    position, the feed is replayed from the start. This is safe because merges are idempotent.
    """
    update_id = F.col("update_id")
    checkpoint = table.notes()
    pending = feed

    def compute_feed_digest(position: int) -> str:
        return (
            feed.filter(update_id <= position)
            .select(fingerprint(["update_id"]))
            .first()[0]
        )

    if _POSITION in checkpoint and compute_feed_digest(
        checkpoint[_POSITION]
    ) == checkpoint.get(_FEED):
        pending = feed.filter(update_id > checkpoint[_POSITION])
    min_id, max_id = pending.select(F.min(update_id), F.max(update_id)).first()
    if min_id is None:
        return
    boundaries = {min_id + (max_id - min_id + 1) * i // loads for i in range(loads + 1)}
    for start, stop in pairwise(sorted(boundaries)):
        metadata = {
            **checkpoint,
            _POSITION: stop - 1,
            _FEED: compute_feed_digest(stop - 1),
        }
        yield feed.filter(update_id.between(start, stop - 1)), metadata


def _pending_export_metadata(
    table: StoredTable, exported: DataFrame
) -> CommitMetadata | None:
    """Return the metadata to commit with this export, or None if it has already been merged."""
    (digest,), checkpoint = (
        exported.select(fingerprint(PLEDGES.columns)).first(),
        table.notes(),
    )
    return (
        None if digest == checkpoint.get(_EXPORT) else {**checkpoint, _EXPORT: digest}
    )


def _merge_export(
    table: StoredTable, exported: DataFrame, metadata: CommitMetadata
) -> None:
    """Upsert new or changed pledges from the export, skipping those already updated by the feed."""
    if not table.exists():
        table.replace(exported, metadata)
        return
    existing = table.read()
    without_updates = exported.join(
        existing.filter(F.isnotnull("update_id")), "pledge_id", "left_anti"
    )
    changes = join_null_safe(without_updates, existing, PLEDGES.columns, "left_anti")
    upsert(
        table,
        changes,
        ["pledge_id"],
        existing.join(changes, "pledge_id", "left_semi"),
        metadata,
    )
