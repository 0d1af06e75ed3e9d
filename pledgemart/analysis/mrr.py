"""Monthly recurring revenue (MRR) trends and their drivers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import size_band
from pledgemart.functions.columns import explode_rows, sum_columns
from pledgemart.functions.dates import month_date
from pledgemart.functions.money import to_cents, to_dollars
from pledgemart.functions.ratios import positive_or_null, percent
from pledgemart.models.calendar import time_spine
from pledgemart.operators.balances import (
    month_spans,
    monthly_balances,
    monthly_flows,
    running_balances,
    sum_flows,
)
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.operators.ranking import top_per_group, with_position
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import raw_tables, read_raw
from pledgemart.sources.schemas import PLEDGES
from pledgemart.sources.scratch import materialize

# Flag a drop when a category closes a month with at most this percentage of its opening MRR.
DROP_THRESHOLD_PCT = 80

_CREATOR_KEYS = ["creator_id"]
_PATRON_KEYS = ["patron_id"]


def mrr_bridge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down the change from opening to closing MRR per creator and month.

    Movements are classified per member (patron-creator pair), so replacing a pledge with a larger
    one counts as expansion rather than lost plus new MRR. Invariant:
    closing = opening + new + expansion - contraction - lost.
    """
    months = MonthRange.before(as_of)
    member_keys = [*_CREATOR_KEYS, *_PATRON_KEYS]
    flows = monthly_flows(read_raw(spark, data_dir, PLEDGES), member_keys, months)
    change = F.col("change_cents")
    is_new = F.col("opening_pledges") == 0
    is_lost = F.col("closing_pledges") == 0
    movements = {
        "new": F.when(is_new, change),
        "expansion": F.when(~is_new & ~is_lost, positive_or_null(change)),
        "contraction": F.when(~is_new & ~is_lost, positive_or_null(-change)),
        "lost": F.when(is_lost, -change),
    }
    classified = running_balances(flows, member_keys).withColumns(movements)
    balances = monthly_balances(
        sum_flows(classified, _CREATOR_KEYS, also=[*movements]), _CREATOR_KEYS, months
    )
    return balances.select(
        "creator_id",
        month_date("month").alias("month_start_date"),
        to_dollars("opening_cents").alias("opening_mrr_usd"),
        *(to_dollars(name).alias(f"{name}_mrr_usd") for name in movements),
        to_dollars("closing_cents").alias("closing_mrr_usd"),
    )


def growth_by_size_band(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean and standard deviation of monthly creator MRR growth by opening size band."""
    months = MonthRange.before(as_of)
    opening = F.col("opening_cents")
    flows = monthly_flows(read_raw(spark, data_dir, PLEDGES), _CREATOR_KEYS, months)
    positive_balances = monthly_balances(flows, _CREATOR_KEYS, months).filter(
        opening > 0
    )
    growth = percent("change_cents", opening)
    month = month_date("month").alias("month_start_date")
    return positive_balances.groupBy(month, size_band(opening).alias("size_band")).agg(
        F.count("*").alias("creator_count"),
        to_dollars(F.sum(opening)).alias("opening_mrr_usd"),
        to_dollars(F.sum("closing_cents")).alias("closing_mrr_usd"),
        F.avg(growth).alias("avg_growth_pct"),
        F.stddev_samp(growth).alias("stddev_growth_pct"),
    )


def mrr_change_drivers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, top: int = 10
) -> DataFrame:
    """Return each month's top creators by absolute MRR change, with their share of the net total.

    Gains and losses offset each other in the total, so a share may be negative or above 100.
    """
    months = MonthRange.before(as_of)
    change = F.col("change_cents")
    flows = monthly_flows(read_raw(spark, data_dir, PLEDGES), _CREATOR_KEYS, months)
    changes = flows.filter((F.col("month") >= months.first) & (change != 0))
    monthly_totals = changes.groupBy("month").agg(F.sum(change).alias("platform_cents"))
    drivers = top_per_group(
        changes, ["month"], [-F.abs(change), "creator_id"], top, "driver_rank"
    )
    return drivers.join(monthly_totals, "month").select(
        month_date("month").alias("month_start_date"),
        "driver_rank",
        "creator_id",
        to_dollars(change).alias("mrr_change_usd"),
        to_dollars("platform_cents").alias("platform_change_usd"),
        percent(change, "platform_cents").alias("share_of_change_pct"),
    )


def category_mrr_drops(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each category's monthly MRR change with the overall change and flag sharp drops."""
    raw = raw_tables(spark, data_dir)
    months = MonthRange.before(as_of)
    flows = monthly_flows(raw["pledges"], _CREATOR_KEYS, months).join(
        raw["creators"], "creator_id"
    )
    balances = monthly_balances(sum_flows(flows, ["category"]), ["category"], months)
    opening, closing, change = (
        F.col(f"{name}_cents") for name in ("opening", "closing", "change")
    )
    month_window = Window.partitionBy("month")
    overall_pct = percent(
        F.sum(change).over(month_window),
        positive_or_null(F.sum(opening).over(month_window)),
    )
    return balances.select(
        month_date("month").alias("month_start_date"),
        "category",
        to_dollars(opening).alias("opening_mrr_usd"),
        to_dollars(closing).alias("closing_mrr_usd"),
        percent(change, positive_or_null(opening)).alias("change_pct"),
        overall_pct.alias("platform_change_pct"),
        ((opening > 0) & (100 * closing <= DROP_THRESHOLD_PCT * opening)).alias(
            "is_drop"
        ),
    )


def creator_departures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the creators who lost their last live pledge in each month, ranked by lost MRR.

    `patrons_left_platform` counts their lost patrons who had no other live pledge at month end.
    """
    pledges = read_raw(spark, data_dir, PLEDGES)
    months = MonthRange.before(as_of)

    def get_zero_balances(keys: list[str]) -> DataFrame:
        balances = running_balances(monthly_flows(pledges, keys, months), keys)
        return balances.filter(F.col("closing_pledges") == 0)

    ended_pledges = month_spans(pledges, months).filter(
        F.col("end_month") <= months.last
    )
    ended_pledges = ended_pledges.select(
        "creator_id", "patron_id", F.col("end_month").alias("month")
    )
    churned_patrons = get_zero_balances(_PATRON_KEYS).select(
        "patron_id", "month", F.lit(True).alias("has_left")
    )
    patron_losses = (
        join_lookup(ended_pledges, churned_patrons, [*_PATRON_KEYS, "month"], "left")
        .distinct()
        .groupBy("creator_id", "month")
        .agg(
            F.count("*").alias("lost_patrons"),
            F.count("has_left").alias("patrons_left_platform"),
        )
    )
    departures = patron_losses.join(
        get_zero_balances(_CREATOR_KEYS), [*_CREATOR_KEYS, "month"]
    ).select(
        month_date("month").alias("month_start_date"),
        "creator_id",
        to_dollars("opening_cents").alias("lost_mrr_usd"),
        "lost_patrons",
        "patrons_left_platform",
    )
    sort_order = [F.desc("lost_mrr_usd"), "creator_id"]
    ranked = with_position(materialize(departures), sort_order, by=["month_start_date"])
    return ranked.select(
        *departures.columns, F.col("position").cast("int").alias("departure_rank")
    )


def daily_live_pledges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return end-of-day totals for live pledges, paused pledges, paying patrons and MRR.

    Each pledge emits deltas at its start, pause and end instead of being exploded into one row per
    day. A patron counts as paying while they have at least one paying pledge.
    """
    months = MonthRange.before(as_of)
    range_start = months.opening.date()
    range_end = months.close.date()
    start = F.greatest(F.to_date("started_at"), F.lit(range_start))
    end = F.least(F.to_date("ended_at"), F.lit(range_end))
    billing_end = F.greatest(F.least(F.to_date("pause_started_at"), end), start)
    amount = to_cents("pledge_amount_usd")
    delta_rows = explode_rows(
        {"date_day": start, "live": 1, "paying": 1, "mrr_cents": amount},
        {"date_day": billing_end, "live": 0, "paying": -1, "mrr_cents": -amount},
        {"date_day": end, "live": -1, "paying": 0, "mrr_cents": 0},
    )
    pledge_deltas = (
        read_raw(spark, data_dir, PLEDGES)
        .filter(start < end)
        .select("patron_id", delta_rows)
    )

    daily_deltas = (
        union_all(
            [
                time_spine(spark, range_start, range_end),
                pledge_deltas,
                _compute_patron_count_deltas(pledge_deltas),
            ]
        )
        .filter(F.col("date_day") < range_end)
        .groupBy("date_day")
        .agg(*sum_columns("live", "paying", "patrons", "mrr_cents"))
        .fillna(0)
    )
    cumulative_window = Window.orderBy("date_day")
    return daily_deltas.select(
        "date_day",
        F.sum("live").over(cumulative_window).alias("live_pledges"),
        F.sum(F.col("live") - F.col("paying"))
        .over(cumulative_window)
        .alias("paused_pledges"),
        F.sum("patrons").over(cumulative_window).alias("paying_patrons"),
        to_dollars(F.sum("mrr_cents").over(cumulative_window)).alias("mrr_usd"),
    )


def _compute_patron_count_deltas(pledge_deltas: DataFrame) -> DataFrame:
    """Return daily `patrons` deltas: 1 when a patron starts paying, -1 when they stop entirely."""
    by_patron_day = pledge_deltas.filter(F.col("paying") != 0).groupBy(
        "patron_id", "date_day"
    )
    closing_count = F.sum("paying").over(
        Window.partitionBy("patron_id").orderBy("date_day")
    )
    opening_count = closing_count - F.col("paying")
    patron_delta = (closing_count > 0).cast("int") - (opening_count > 0).cast("int")
    return by_patron_day.agg(*sum_columns("paying")).select(
        "date_day", patron_delta.alias("patrons")
    )
