"""Streaming job for pledge updates.

The job maintains two append-only state tables, each clustered by its key: pledge states, and paying
pledge counts per creator and patron. Each micro-batch looks up the affected keys, appends to both
tables and applies the resulting deltas to the creator totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_columns
from pledgemart.functions.money import MONEY_TYPE, sum_usd
from pledgemart.models import staging
from pledgemart.models.pledges import (
    RECENCY_COLUMNS,
    get_latest_states,
    states_from_export,
    states_from_updates,
)
from pledgemart.operators.joins import filter_by_keys, union_all
from pledgemart.operators.ranking import latest_per_key
from pledgemart.operators.upsert import upsert
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import PLEDGE_UPDATES, PLEDGES
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import MonthPartitioning, CommitMetadata, StoredTable
from pledgemart.sources.warehouse import MARTS, Output, Warehouse
from pledgemart.streaming.runner import (
    BATCH_ID,
    CATCH_UP,
    Pace,
    run_merge_stream,
    read_raw_stream,
)

_MEMBER_KEY = ["creator_id", "patron_id"]
_MRR = "current_mrr_usd"

# Processing time at which a batch wrote the row; null for rows from the initial load.
_MERGED_AT = "merged_at"


def stream_current_mrr(
    spark: SparkSession, data_dir: str, output: Output = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain each creator's current MRR and active patron count as pledges change.

    Each row has the total pledge count, plus the count, patrons and MRR of active, unpaused
    pledges. The pledge export is the initial snapshot, and only the first batch reads it.
    """
    warehouse = Warehouse.at(spark, output)
    partitioning = MonthPartitioning(_MERGED_AT, key="creator_id")
    tables = _LiveMrrTables(
        states_from_export(read_raw(spark, data_dir, PLEDGES)),
        warehouse.state_table(
            "pledge_states", MonthPartitioning(_MERGED_AT, cluster_by=["pledge_id"])
        ),
        warehouse.state_table(
            "paying_members", MonthPartitioning(_MERGED_AT, cluster_by=_MEMBER_KEY)
        ),
        warehouse.table(
            MARTS, "live_creator_mrr", partitioning, "Current MRR per creator"
        ),
    )
    updates = states_from_updates(
        read_raw_stream(spark, data_dir, PLEDGE_UPDATES, pace)
    )
    return run_merge_stream(tables.totals, updates, tables.merge, pace).drop(_MERGED_AT)


@dataclass(frozen=True)
class _LiveMrrTables:
    """The MRR stream's tables. Totals are committed last, and a replay may append a batch twice."""

    exported: DataFrame
    pledges: StoredTable
    members: StoredTable
    totals: StoredTable

    def merge(self, batch: DataFrame, notes: CommitMetadata) -> None:
        """Merge one micro-batch of pledge updates."""
        with ScratchSpace(self.totals.spark) as scratch:
            process_batch = self._move if self.totals.exists() else self._load
            process_batch(_select_state_columns(batch), notes, scratch)

    def _load(
        self, batch: DataFrame, notes: CommitMetadata, scratch: ScratchSpace
    ) -> None:
        audit_columns = _stamp(notes, F.lit(None))
        current_states = scratch.materialize(
            get_latest_states(_select_state_columns(self.exported).unionByName(batch))
        )
        members = scratch.materialize(
            _aggregate_by_member(current_states.withColumn("sign", F.lit(1)))
        )
        paying_count = F.col("active_pledges").alias("paying")
        self.pledges.replace(current_states.withColumns(audit_columns))
        self.members.replace(
            members.filter(paying_count > 0)
            .select(*_MEMBER_KEY, paying_count)
            .withColumns(audit_columns)
        )
        totals = _aggregate_by_creator(
            members.withColumn("active_patrons", _paying_patron_flag(paying_count))
        )
        self.totals.replace(
            totals.withColumn(_MERGED_AT, audit_columns[_MERGED_AT]), notes
        )

    def _move(
        self, batch: DataFrame, notes: CommitMetadata, scratch: ScratchSpace
    ) -> None:
        def read_prior_rows(table: StoredTable, keys: DataFrame) -> DataFrame:
            return filter_by_keys(
                table.read().filter(F.col(BATCH_ID) < notes[BATCH_ID]), keys
            )

        incoming = scratch.materialize(get_latest_states(batch))
        history = read_prior_rows(self.pledges, incoming.select("pledge_id")).select(
            *incoming.columns
        )
        old_states = scratch.materialize(get_latest_states(history))
        new_states = get_latest_states(old_states.unionByName(incoming))
        signed_states = [
            new_states.withColumn("sign", F.lit(1)),
            old_states.withColumn("sign", F.lit(-1)),
        ]
        member_deltas = scratch.materialize(
            _aggregate_by_member(union_all(signed_states))
        )

        stored_members = latest_per_key(
            read_prior_rows(self.members, member_deltas.select(*_MEMBER_KEY)),
            _MEMBER_KEY,
            [BATCH_ID],
        )
        old_count = F.zeroifnull("paying")
        new_count = old_count + F.col("active_pledges")
        count_columns = {
            "paying": new_count,
            "active_patrons": _paying_patron_flag(new_count)
            - _paying_patron_flag(old_count),
        }
        member_deltas = member_deltas.join(
            stored_members.select(*_MEMBER_KEY, "paying"), _MEMBER_KEY, "left"
        ).withColumns(count_columns)
        member_deltas = scratch.materialize(member_deltas)

        audit_columns = _stamp(notes, F.current_timestamp())
        changed_members = member_deltas.filter(F.col("active_pledges") != 0).select(
            *_MEMBER_KEY, "paying"
        )
        self.pledges.append(incoming.withColumns(audit_columns))
        self.members.append(changed_members.withColumns(audit_columns))

        creator_deltas = scratch.materialize(_aggregate_by_creator(member_deltas))
        old_totals = filter_by_keys(
            self.totals.read(), creator_deltas.select("creator_id")
        )
        new_totals = _aggregate_by_creator(
            union_all([old_totals, creator_deltas])
        ).filter(F.col("pledge_count") > 0)
        new_totals = new_totals.withColumn(_MERGED_AT, audit_columns[_MERGED_AT])
        upsert(self.totals, new_totals, ["creator_id"], old_totals, notes)


def _select_state_columns(states: DataFrame) -> DataFrame:
    is_paying = F.expr(staging.IS_CURRENTLY_ACTIVE).alias("is_paying")
    return states.select(
        "pledge_id", *_MEMBER_KEY, "pledge_amount_usd", is_paying, *RECENCY_COLUMNS
    )


def _stamp(notes: CommitMetadata, merged_at: Column) -> dict[str, Column]:
    return {
        BATCH_ID: F.lit(notes[BATCH_ID]).cast("bigint"),
        _MERGED_AT: merged_at.cast("timestamp"),
    }


def _paying_patron_flag(paying_pledges: Column) -> Column:
    return (paying_pledges > 0).cast("bigint")


def _aggregate_by_member(states: DataFrame) -> DataFrame:
    """Aggregate pledge states per creator and patron; `sign` is 1 to add a row, -1 to retract it."""
    paying_sign = F.when(F.col("is_paying"), F.col("sign")).otherwise(0)
    return states.groupBy(*_MEMBER_KEY).agg(
        F.sum("sign").alias("pledge_count"),
        F.sum(paying_sign).alias("active_pledges"),
        sum_usd(paying_sign * F.col("pledge_amount_usd")).alias(_MRR),
    )


def _aggregate_by_creator(partial_totals: DataFrame) -> DataFrame:
    counts = sum_columns("pledge_count", "active_pledges", "active_patrons")
    return partial_totals.groupBy("creator_id").agg(
        *counts, F.sum(_MRR).cast(MONEY_TYPE).alias(_MRR)
    )
