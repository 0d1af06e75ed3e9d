"""Root cause analysis: find the segments that explain a KPI change between two periods.

Payment attempts are first aggregated into cells, one per combination of all attributes. Each
segment of up to three attributes then gets a z-score: how far its contribution to the change
exceeds its share of volume, relative to payment-level noise. The search greedily selects the top
segment, removes its cells and repeats, so the results are disjoint and their contributions are
additive. It stops when the change is explained or no remaining segment is significant.

MRR and churn use pledges instead of payment attempts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import (
    has_failed,
    has_succeeded,
    is_attempt,
    is_live_at,
)
from pledgemart.functions.columns import (
    all_of,
    any_of,
    first_match,
    map_lookup,
    sum_columns,
)
from pledgemart.functions.dates import in_month_range, month_number
from pledgemart.functions.money import to_cents
from pledgemart.functions.ratios import positive_or_null, percent, ratio, share_pct
from pledgemart.models.staging import price_bucket, load_staged_tables
from pledgemart.operators.balances import platform_balances
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.periods import AS_OF, MonthRange, month_start_utc, month_number_of
from pledgemart.sources.raw import Tables
from pledgemart.sources.scratch import materialize

Period = tuple[datetime, datetime]

CREATOR_ATTRIBUTES = ("category", "plan", "country")
PAYMENT_ATTRIBUTES = ("payment_method", "day_of_month", "price_bucket", "pledge_kind")
ATTRIBUTES = ("creator", *CREATOR_ATTRIBUTES, *PAYMENT_ATTRIBUTES)
MAX_DEPTH = 3
MIN_Z_SCORE = 3.0
EXPLAINED_SHARE_THRESHOLD = 0.9
REMAINDER_LABEL = "everything else"

_SUM_COLUMNS = ("part_before", "part_after", "whole_before", "whole_after")


@dataclass(frozen=True)
class Kpi:
    """A KPI defined as sum(`part`) or, if `whole` is set, as a percentage of sum(`whole`)."""

    part: str
    whole: str | None = None

    def value(self, numerator: Column, denominator: Column) -> Column:
        """Compute the KPI, in dollars or percent, from its aggregated measures."""
        return percent(numerator, denominator) if self.whole else numerator / 100

    def effect(self, totals: Row) -> Column:
        """Return a row's contribution to the overall KPI change, given the grand `totals`.

        For a rate, this is the change in the row's volume-weighted deviation from the overall
        baseline rate, which captures both the rate effect and the mix effect.
        """
        if not self.whole:
            return (F.col("part_after") - F.col("part_before")) / 100
        baseline_rate = ratio(F.lit(totals.part_before), F.lit(totals.whole_before))

        def weighted_deviation(period: str) -> Column:
            excess = F.col(f"part_{period}") - baseline_rate * F.col(f"whole_{period}")
            return percent(excess, F.lit(totals[f"whole_{period}"]))

        return weighted_deviation("after") - weighted_deviation("before")


_PLEDGE_KPIS = {
    "mrr": Kpi("closing_cents"),
    "churn_rate": Kpi("ended_pledges", whole="opening_pledges"),
}

KPIS = {
    "revenue": Kpi("gross"),
    "platform_fees": Kpi("fee"),
    "net_earnings": Kpi("net"),
    "take_rate": Kpi("fee", whole="gross"),
    "decline_rate": Kpi("failed", whole="attempted"),
    **_PLEDGE_KPIS,
}


@dataclass(frozen=True)
class Segment:
    """A segment defined by attribute values, with its z-score at the time it was selected."""

    values: Mapping[str, str]
    z_score: float | None = None

    @property
    def label(self) -> str:
        """Human-readable label for the segment."""
        return (
            ", ".join(f"{name}={value}" for name, value in self.values.items())
            or REMAINDER_LABEL
        )

    def contains(self) -> Column:
        """Return a predicate matching the cells in this segment."""
        return all_of(
            [
                F.lit(True),
                *(F.col(name) == value for name, value in self.values.items()),
            ]
        )


def kpi_root_cause_search(
    spark: SparkSession,
    data_dir: str,
    kpi: str = "revenue",
    before: Period | None = None,
    after: Period | None = None,
    max_segments: int = 5,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the segments that explain a KPI change in rank order, plus a remainder row.

    Periods are half-open: [start, end). By default, the reporting month with the largest KPI change
    is compared with the previous month. Each row excludes records covered by earlier rows.
    """
    if kpi not in KPIS:
        raise ValueError(f"Unknown KPI {kpi!r}; choose from {', '.join(KPIS)}")
    staged = load_staged_tables(spark, data_dir)
    kpi_def = KPIS[kpi]
    after = after or _get_month_period(
        _find_largest_change_month(staged, kpi_def, MonthRange.before(as_of))
    )
    before = before or _get_month_period(month_number_of(after[0]) - 1)

    periods = {"before": before, "after": after}
    if kpi in _PLEDGE_KPIS:
        pivoted = _pivot_pledges_by_period(staged["pledges"], kpi_def, periods)
    else:
        pivoted = _pivot_attempts_by_period(
            _get_attempts_with_kpi_measures(staged["payment_transactions"], kpi_def),
            periods,
        )
    effect = kpi_def.effect(
        pivoted.select(*sum_columns(*_SUM_COLUMNS)).fillna(0).first()
    )
    cells = materialize(_aggregate_by_attributes(pivoted, staged, effect))
    segments_by_rank = dict(
        enumerate(
            [*_select_top_segments(cells, effect, max_segments), Segment({})], start=1
        )
    )

    segment_rank = first_match(
        {rank: segment.contains() for rank, segment in segments_by_rank.items()}
    )
    labels = {rank: segment.label for rank, segment in segments_by_rank.items()}
    z_scores = {rank: segment.z_score for rank, segment in segments_by_rank.items()}
    total_change = F.round(F.sum(effect).over(Window.partitionBy()), 9)
    segment_totals = cells.groupBy(segment_rank.alias("segment_rank")).agg(
        *sum_columns(*_SUM_COLUMNS)
    )
    return segment_totals.select(
        F.lit(kpi).alias("kpi"),
        F.lit(before[0]).alias("before_start"),
        F.lit(after[0]).alias("after_start"),
        "segment_rank",
        map_lookup("segment_rank", labels).alias("segment"),
        kpi_def.value(F.col("part_before"), F.col("whole_before")).alias(
            "value_before"
        ),
        kpi_def.value(F.col("part_after"), F.col("whole_after")).alias("value_after"),
        effect.alias("contribution"),
        percent(effect, total_change).alias("share_of_change_pct"),
        share_pct(_volume()).alias("share_of_volume_pct"),
        map_lookup("segment_rank", z_scores).cast("double").alias("z_score"),
    ).orderBy("segment_rank")


def _get_month_period(month: int) -> Period:
    return month_start_utc(month), month_start_utc(month + 1)


def _get_attempts_with_kpi_measures(transactions: DataFrame, kpi: Kpi) -> DataFrame:
    """Filter to payment attempts and add the KPI's `part` and `whole` columns."""
    measures = {
        "gross": F.when(has_succeeded(), to_cents("gross_amount_usd")),
        "fee": F.when(has_succeeded(), to_cents("platform_fee_usd")),
        "net": F.when(has_succeeded(), to_cents("net_amount_usd")),
        "failed": has_failed().cast("int"),
        "attempted": F.lit(1),
    }
    kpi_columns = {"part": measures[kpi.part], "whole": measures[kpi.whole or kpi.part]}
    return transactions.filter(is_attempt()).withColumns(kpi_columns)


def _find_largest_change_month(staged: Tables, kpi: Kpi, months: MonthRange) -> int:
    if kpi in _PLEDGE_KPIS.values():
        kpi_columns = {"part": F.col(kpi.part), "whole": F.col(kpi.whole or kpi.part)}
        kpi_inputs = platform_balances(staged["pledges"], months).withColumns(
            kpi_columns
        )
    else:
        transactions = staged["payment_transactions"].filter(
            in_month_range("transaction_at", months)
        )
        kpi_inputs = _get_attempts_with_kpi_measures(transactions, kpi)
        kpi_inputs = kpi_inputs.withColumn("month", month_number("transaction_at"))
    prev_month_window = Window.orderBy("month").rangeBetween(-1, -1)
    largest_change = (
        kpi_inputs.groupBy("month")
        .agg(kpi.value(F.sum("part"), F.sum("whole")).alias("value"))
        .withColumn(
            "move", F.abs(F.col("value") - F.sum("value").over(prev_month_window))
        )
        .orderBy(F.desc("move"), F.desc("month"))
        .first()
    )
    return largest_change.month if largest_change else months.last


def _pivot_attempts_by_period(
    attempts: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Filter attempts to the given periods and add `part` and `whole` columns for each period."""
    timestamp = F.col("transaction_at")
    in_period = {
        name: (timestamp >= start) & (timestamp < end)
        for name, (start, end) in periods.items()
    }
    columns = {
        f"{measure}_{period}": F.zeroifnull(F.when(in_period[period], F.col(measure)))
        for measure in ("part", "whole")
        for period in periods
    }
    return attempts.filter(any_of(in_period.values())).withColumns(columns)


def _pivot_pledges_by_period(
    pledges: DataFrame, kpi: Kpi, periods: Mapping[str, Period]
) -> DataFrame:
    """Like `_pivot_attempts_by_period`, but for pledges active at each period's start or end."""
    null = F.lit(None)
    columns = {
        "transaction_at": null.cast("timestamp"),
        "payment_method": null.cast("string"),
    }
    for period, (start, end) in periods.items():
        measures = {
            "closing_cents": is_live_at(end).cast("int")
            * to_cents("pledge_amount_usd"),
            "opening_pledges": is_live_at(start).cast("int"),
            "ended_pledges": (is_live_at(start) & ~is_live_at(end)).cast("int"),
        }
        columns[f"part_{period}"] = measures[kpi.part]
        columns[f"whole_{period}"] = measures[kpi.whole or kpi.part]
    active_at_boundary = any_of(
        is_live_at(boundary) for period in periods.values() for boundary in period
    )
    return pledges.filter(active_at_boundary).withColumns(columns)


def _aggregate_by_attributes(
    df: DataFrame, staged: Tables, effect: Column
) -> DataFrame:
    """Aggregate the measures and the `variance` of their effect by all attributes."""
    pledges = staged["pledges"].select(
        "pledge_id",
        price_bucket("pledge_amount_usd").alias("price_bucket"),
        F.when(F.col("is_first_pledge"), "first")
        .otherwise("returning")
        .alias("pledge_kind"),
    )
    day = F.day("transaction_at").cast("string")
    column_renames = {
        "creator_id": "creator",
        "plan_type": "plan",
        "country_code": "country",
    }
    return (
        join_lookup(df.withColumn("day_of_month", day), pledges, ["pledge_id"], "left")
        .groupBy("creator_id", *PAYMENT_ATTRIBUTES)
        .agg(*sum_columns(*_SUM_COLUMNS), F.sum(effect * effect).alias("variance"))
        .join(staged["creators"], "creator_id", "left")
        .withColumnsRenamed(column_renames)
        .select(*ATTRIBUTES, *_SUM_COLUMNS, "variance")
        .fillna("(unknown)")
    )


def _select_top_segments(
    cells: DataFrame, effect: Column, max_segments: int
) -> list[Segment]:
    """Select segments greedily by z-score, collecting only one row to the driver per iteration.

    Ties are broken by smallest volume, then by fewest attributes.
    """
    metric_columns = [effect.alias("effect"), _volume().alias("volume"), "variance"]
    depth = sum(F.isnotnull(name).cast("int") for name in ATTRIBUTES)
    total_change, volume, variance = (
        cells.select(*sum_columns(*_SUM_COLUMNS, "variance"))
        .select(*metric_columns)
        .first()
    )
    segments, unexplained = [], total_change
    while (
        total_change
        and unexplained / total_change > 1 - EXPLAINED_SHARE_THRESHOLD
        and len(segments) < max_segments
    ):
        share = ratio("volume", F.lit(volume))
        segment_variance = F.col("variance")
        excess = math.copysign(1, total_change) * (
            F.col("effect") - share * unexplained
        )
        std_error = F.sqrt(
            positive_or_null(
                segment_variance * (1 - share) ** 2
                + (variance - segment_variance) * share**2
            )
        )
        best = (
            _build_candidate_segments(cells)
            .select(*ATTRIBUTES, *metric_columns)
            .withColumn("z_score", F.round(excess / std_error, 6))
            .filter(
                (F.col("z_score") >= MIN_Z_SCORE) & (F.col("effect") / total_change > 0)
            )
            .orderBy(
                F.desc("z_score"), "volume", depth, *map(F.asc_nulls_last, ATTRIBUTES)
            )
            .first()
        )
        if best is None:
            break
        values = {name: best[name] for name in ATTRIBUTES if best[name] is not None}
        segments.append(Segment(values, best.z_score))
        cells = cells.filter(~segments[-1].contains())
        unexplained -= best.effect
        volume -= best.volume
        variance -= best.variance
    return segments


def _build_candidate_segments(cells: DataFrame) -> DataFrame:
    """Aggregate the measures for every candidate segment; unused attributes are null.

    Most grouping sets exclude the creator, so they run on a much smaller input pre-aggregated
    across creators. Creator-level sets omit category, plan and country, which the creator determines.
    """
    aggregations = sum_columns(*_SUM_COLUMNS, "variance")

    def aggregate_segments(
        df: DataFrame, required: Sequence[str], optional: Sequence[str]
    ) -> DataFrame:
        sizes = range(1 - len(required), MAX_DEPTH + 1 - len(required))
        grouping_sets = [
            (*required, *names)
            for size in sizes
            for names in combinations(optional, size)
        ]
        return df.groupingSets(grouping_sets, *required, *optional).agg(*aggregations)

    shared_attributes = [*CREATOR_ATTRIBUTES, *PAYMENT_ATTRIBUTES]
    pooled_segments = aggregate_segments(
        cells.groupBy(*shared_attributes).agg(*aggregations), [], shared_attributes
    )
    return union_all(
        [pooled_segments, aggregate_segments(cells, ["creator"], PAYMENT_ATTRIBUTES)]
    )


def _volume() -> Column:
    return F.abs("whole_before") + F.abs("whole_after")
