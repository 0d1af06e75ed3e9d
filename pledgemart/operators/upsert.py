"""Upserts into stored tables. Only folders that contain changed rows are rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.columns import first_match
from pledgemart.operators.joins import join_null_safe
from pledgemart.operators.ranking import latest_per_key
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import (
    CommitMetadata,
    StoredTable,
    collect_month_partitions,
)


def upsert(
    table: StoredTable,
    updates: DataFrame,
    keys: Sequence[str],
    superseded: DataFrame | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert `updates` into a table by key, committing a single new version.

    Existing rows are matched only in the partitions that `updates` touches. If a key may move to
    another month or be deleted, pass its existing row in `superseded`. `updates` is evaluated once.
    """
    changes = updates.withColumn("_stays", F.lit(True))
    if superseded is not None:
        changes = changes.unionByName(superseded.withColumn("_stays", F.lit(False)))

    with ScratchSpace(table.spark) as scratch:
        changes = scratch.materialize(changes)
        upserts = changes.filter("_stays").drop("_stays")
        if not table.exists():
            table.replace(upserts, notes)
            return
        join_changed_keys = partial(
            join_null_safe, right=changes.select(*keys), keys=keys
        )
        folders = table.folders(months := _affected_partitions(table, changes))
        if table.is_keyed:
            folders = table.folders_with(
                partial(join_changed_keys, how="left_semi"), months
            )
        unchanged = join_changed_keys(table.read_folders(folders), how="left_anti")
        table.replace_folders(unchanged.unionByName(upserts), folders, notes)


def upsert_latest(
    table: StoredTable,
    updates: DataFrame,
    key: str,
    recency_cols: Sequence[str],
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert `updates`, keeping the latest row per key across existing and incoming rows.

    The operation is idempotent and independent of delivery order.
    """
    latest = latest_per_key(updates, [key], recency_cols)
    if not table.exists():
        table.replace(latest, notes)
        return
    with ScratchSpace(table.spark) as scratch:
        latest = scratch.materialize(latest)
        min_key, max_key = latest.select(F.min(key), F.max(key)).first()

        def find_matches(df: DataFrame) -> DataFrame:
            return df.filter(F.col(key).between(min_key, max_key)).join(
                latest, key, "left_semi"
            )

        # Keys can move between months, so search all partitions; the key range prunes old files.
        if table.is_keyed:
            folders = table.folders_with(find_matches)
        else:
            folders = table.folders(
                _affected_partitions(
                    table, latest.unionByName(find_matches(table.read()))
                )
            )
        existing = table.read_folders(folders)
        upserts = latest_per_key(
            latest.unionByName(find_matches(existing)), [key], recency_cols
        )
        unchanged = existing.join(latest, key, "left_anti")
        table.replace_folders(upserts.unionByName(unchanged), folders, notes)


def with_merge_action(
    after: DataFrame,
    before: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add `merge_action`: `inserted`, `updated` if any of `compare_cols` differ, or `unchanged`."""
    new = F.struct(*compare_cols)
    old = F.col("_before")
    action = first_match(
        {"inserted": old.isNull(), "unchanged": old == new}, otherwise="updated"
    )
    joined = after.join(before.select(*keys, new.alias("_before")), list(keys), "left")
    return joined.select(*after.columns, action.alias("merge_action"))


def _affected_partitions(table: StoredTable, df: DataFrame) -> set[str]:
    return (
        collect_month_partitions(df, table.partitioning.time)
        if table.partitioning
        else set()
    )
