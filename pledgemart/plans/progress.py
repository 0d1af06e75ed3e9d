"""Watermarks and digests of the mart's inputs, used to detect changes between refreshes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pledgemart.functions.columns import alias_columns, any_of, fingerprint, sum_if
from pledgemart.functions.dates import month_start
from pledgemart.models.activity import ACTIVITY_TIMESTAMP_COLUMNS
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.sources.raw import Tables
from pledgemart.sources.schemas import LOADED_AT, TRANSACTIONS
from pledgemart.sources.stored import CommitMetadata, month_partition

# Columns the mart reads from the snapshot tables, whose current state applies to all months.
SNAPSHOT_COLUMNS = {
    "creators": [
        "creator_id",
        "creator_name",
        "category",
        "plan_type",
        "country_code",
        "first_pledge_received_at",
    ],
    "tiers": ["tier_id", "tier_rank"],
    "pledges": [
        "pledge_id",
        "patron_id",
        "creator_id",
        "tier_id",
        "pledge_amount_usd",
        "pledge_status",
        "is_first_pledge",
    ],
}


@dataclass(frozen=True)
class LogPosition:
    """The load-time watermark and row counts of an append-only log.

    Rows with a load timestamp are counted in total; rows without one are counted per month.
    """

    loaded_through: str | None = None
    stamped_rows: int = 0
    unstamped_rows: Mapping[str, int] = field(default_factory=dict)

    def is_later(self) -> Column:
        """Return a predicate matching rows loaded after this watermark."""
        if self.loaded_through is None:
            return F.isnotnull(LOADED_AT)
        return F.col(LOADED_AT) > F.lit(self.loaded_through).cast("timestamp")


@dataclass(frozen=True)
class Progress:
    """The state of the inputs: a digest of each snapshot table and the position of each log."""

    digests: Mapping[str, str]
    positions: Mapping[str, LogPosition]

    @classmethod
    def from_notes(cls, metadata: CommitMetadata) -> Progress | None:
        """Parse progress from a table's commit metadata, or return None if it is absent."""
        if "positions" not in metadata:
            return None
        positions = {
            name: LogPosition(**fields)
            for name, fields in metadata["positions"].items()
        }
        return cls(metadata["digests"], positions)

    def rows_since(self, checkpoint: Progress, load_summary: DataFrame) -> DataFrame:
        """Filter `load_summary` to rows that may be new since `checkpoint`.

        If a month gains a row with a null load timestamp, all such rows in that month are included.
        """
        conditions = [F.col("is_later")]
        for name, current in self.positions.items():
            previous = checkpoint.positions[name]
            changed_months = [
                month
                for month, _ in current.unstamped_rows.items()
                - previous.unstamped_rows.items()
            ]
            conditions.append(
                (F.col("name") == name) & _unstamped_month().isin(changed_months)
            )
        return load_summary.filter(any_of(conditions))


def summarize_loads(raw: Tables, checkpoint: Progress | None) -> DataFrame:
    """Count the rows of each log in a single pass, labeled with the log's `name`.

    Rows that may be new since `checkpoint` are grouped by creator, month and pledge, the finest
    grain a refresh needs. Among older rows, only transactions retain their month.
    """
    previous_positions = checkpoint.positions if checkpoint else {}
    return union_all(
        _summarize_log(raw[name], name, previous_positions.get(name))
        for name in ACTIVITY_TIMESTAMP_COLUMNS
    )


def transaction_months(load_summary: DataFrame) -> DataFrame:
    """Return `month_start_date` for the transactions in a load summary, including duplicates."""
    return load_summary.filter(F.col("name") == TRANSACTIONS.name).select(
        "month_start_date"
    )


def measure_progress(
    raw: Tables, load_summary: DataFrame, checkpoint: Progress | None
) -> tuple[Progress, bool]:
    """Return the current input state and whether the logs have had only appends since `checkpoint`.

    Uses `load_summary`, the output of `summarize_loads`, to avoid rescanning the logs.
    """
    previous_positions = (
        checkpoint.positions
        if checkpoint
        else dict.fromkeys(ACTIVITY_TIMESTAMP_COLUMNS, LogPosition())
    )
    log_stats = load_summary.groupBy("name", _unstamped_month().alias("month")).agg(
        F.sum("rows").alias("rows"),
        F.max("through").cast("string").alias("through"),
        sum_if(F.col("is_later"), "rows").alias("later"),
    )
    snapshot_digests = (
        raw[name].select(
            F.lit(name).alias("name"), fingerprint(columns).alias("digest")
        )
        for name, columns in SNAPSHOT_COLUMNS.items()
    )
    stats_by_table = defaultdict(list)
    for row in union_all([log_stats, *snapshot_digests]).collect():
        stats_by_table[row.name].append(row)

    digests = {name: stats_by_table[name][0].digest for name in SNAPSHOT_COLUMNS}
    positions = {
        name: _get_log_position(stats_by_table[name]) for name in previous_positions
    }

    def has_only_appends(table_name: str) -> bool:
        previous = previous_positions[table_name]
        current = positions[table_name]
        count_through_watermark = current.stamped_rows - sum(
            row.later for row in stats_by_table[table_name]
        )
        return count_through_watermark == previous.stamped_rows and all(
            current.unstamped_rows.get(month, 0) >= count
            for month, count in previous.unstamped_rows.items()
        )

    can_merge = checkpoint is not None and all(
        map(has_only_appends, previous_positions)
    )
    return Progress(digests, positions), can_merge


def creator_digests(raw: Tables) -> DataFrame:
    """Compute separate per-creator digests of the account and pledge columns used by the mart."""
    creators, tiers, pledges = (
        raw[name].select(columns) for name, columns in SNAPSHOT_COLUMNS.items()
    )
    sources = creators, join_lookup(pledges, tiers, ["tier_id"], "left")
    return union_all(
        df.groupBy("creator_id").agg(fingerprint(df.columns).alias("digest"))
        for df in sources
    )


def _unstamped_month() -> Column:
    return F.when(
        F.col("is_unstamped"), month_partition("month_start_date").cast("string")
    )


def _summarize_log(
    df: DataFrame, table_name: str, position: LogPosition | None
) -> DataFrame:
    """Summarize one log for `summarize_loads`. If `position` is None, no rows are treated as new."""
    is_unstamped = F.isnull(LOADED_AT)
    month = month_start(ACTIVITY_TIMESTAMP_COLUMNS[table_name])
    is_after_watermark = position.is_later() if position else F.lit(False)
    may_be_new = (is_after_watermark | is_unstamped) if position else F.lit(False)
    group_columns = {
        "is_unstamped": is_unstamped,
        "is_later": is_after_watermark,
        "creator_id": F.when(may_be_new, F.col("creator_id")),
        "month_start_date": F.when(is_after_watermark | is_unstamped, month),
    }
    if table_name == TRANSACTIONS.name:
        group_columns |= {
            "month_start_date": month,
            "pledge_id": F.when(may_be_new, F.col("pledge_id")),
        }
    return df.groupBy(*alias_columns(group_columns)).agg(
        F.lit(table_name).alias("name"),
        F.count("*").alias("rows"),
        F.max(LOADED_AT).alias("through"),
    )


def _get_log_position(summary: Sequence[Row]) -> LogPosition:
    counts = {row.month: row.rows for row in summary}
    watermark = next((row.through for row in summary if row.through), None)
    return LogPosition(watermark, counts.pop(None, 0), counts)
