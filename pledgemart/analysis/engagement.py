"""Patron engagement analyses: post types, tiers, correlation with churn and audience reach."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import first_match, map_lookup, explode_rows, sum_if
from pledgemart.functions.dates import (
    in_month_range,
    month_date,
    month_number,
    month_start,
)
from pledgemart.functions.ratios import exact_mean, percent, ratio
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.balances import month_spans
from pledgemart.operators.joins import fits_broadcast, join_lookup, union_all
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import raw_tables
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

# A sketch has 2^14 registers: 16 KB, for a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14

_PATRON_CREATOR_KEYS = ["patron_id", "creator_id"]


def engagement_by_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, engagement score and distinct patrons per post, by post type.

    Posts with no events are included. A post ingested with two types is counted under both.
    """
    staged = load_staged_tables(spark, data_dir)
    events_by_post = staged["engagement_events"].groupBy("post_id")
    post_metrics = events_by_post.agg(
        F.count("*").alias("events"),
        F.sum("engagement_weight").alias("score"),
        F.count_distinct("patron_id").alias("patrons"),
    )
    posts = staged["posts"].select("post_id", "post_type").distinct()
    by_type = posts.join(post_metrics, "post_id", "left").fillna(0).groupBy("post_type")
    return by_type.agg(
        F.count("*").alias("post_count"),
        F.sum("events").alias("event_count"),
        F.sum("score").alias("engagement_score"),
        exact_mean("events").alias("events_per_post"),
        exact_mean("patrons").alias("patrons_per_post"),
    )


def engagement_by_tier_rank(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of month-end members who engaged that month, per month and tier group.

    A member is a patron-creator pair, grouped by the highest tier among its live pledges.
    Members with no known tier are grouped as `custom`.
    """
    raw = raw_tables(spark, data_dir)
    months = MonthRange.before(as_of)
    rank = F.col("rank")
    tier_ranks = raw["tiers"].select("tier_id", "tier_rank")
    closing_months = F.explode(F.sequence("start_month", F.col("end_month") - 1))
    closing_pledges = (
        join_lookup(
            month_spans(raw["pledges"], months), tier_ranks, ["tier_id"], "left"
        )
        .select(
            *_PATRON_CREATOR_KEYS,
            F.zeroifnull("tier_rank").alias("rank"),
            closing_months.alias("month"),
        )
        .filter(F.col("month") >= months.first)
    )
    members = (
        _group_pledges_with_events(closing_pledges, raw["engagement_events"], months)
        .agg(F.max(rank).alias("rank"), F.bool_or("engaged").alias("engaged"))
        .filter(rank.isNotNull())
    )
    tier_conditions = {
        "tier_3_plus": rank >= 3,
        "tier_2": rank == 2,
        "tier_1": rank == 1,
    }
    tier_group = first_match(tier_conditions, otherwise="custom").alias("tier_group")
    return (
        members.groupBy(month_date("month").alias("month_start_date"), tier_group)
        .agg(
            F.count("*").alias("members"),
            F.count_if("engaged").alias("engaged_members"),
        )
        .withColumn("engagement_rate_pct", percent("engaged_members", "members"))
    )


def engagement_churn_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Correlate creators' engagement rates with their same-month and next-month churn rates.

    Both rates are shares of the pledges live at month start: those whose patron had an event for
    the creator, and those that ended. A negative coefficient links more engagement to less churn.
    """
    raw = raw_tables(spark, data_dir)
    months = MonthRange.before(as_of)
    month = F.col("month")
    opening_pledges = (
        month_spans(raw["pledges"], months)
        .withColumn(
            "month", F.explode(F.sequence(F.col("start_month") + 1, "end_month"))
        )
        .filter(month <= months.last)
        .select(
            *_PATRON_CREATOR_KEYS, month, (month == F.col("end_month")).alias("ends")
        )
    )
    members = _group_pledges_with_events(
        opening_pledges, raw["engagement_events"], months
    ).agg(
        F.count("ends").alias("pledges"),
        F.count_if("ends").alias("ended"),
        F.bool_or("engaged").alias("engaged"),
    )
    by_creator = members.filter(F.col("pledges") > 0).groupBy("creator_id", month)
    rates = by_creator.agg(
        ratio(sum_if(F.col("engaged"), "pledges"), F.sum("pledges")).alias(
            "engagement"
        ),
        ratio(F.sum("ended"), F.sum("pledges")).alias("churn"),
    )

    window = Window.partitionBy("creator_id").orderBy(month)
    next_churn = F.when(
        F.lead(month).over(window) == month + 1, F.lead("churn").over(window)
    )
    lag_metrics = [
        {
            "lag_months": lag,
            "pair_count": F.count(y),
            "correlation": _safe_corr("engagement", y),
        }
        for lag, y in enumerate(["churn", "next_churn"])
    ]
    return rates.withColumn("next_churn", next_churn).agg(explode_rows(*lag_metrics))


def approx_audience_reach(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Estimate the distinct engaged patrons by category and month, with all subtotals.

    Subtotals merge sketches instead of summing counts, to avoid double-counting patrons. The
    sketches are stored so that `estimate_reach` can compute other groupings from them.
    """
    raw = raw_tables(spark, data_dir)
    table = get_sketch_table(Warehouse.at(spark, output))
    table.replace(build_audience_sketches(raw["engagement_events"], raw["creators"]))
    levels = dict(enumerate(["category_month", "category", "month", "all"]))
    return (
        table.read()
        .cube("category", "month_start_date")
        .agg(map_lookup(F.grouping_id(), levels).alias("level"), *_sketch_merge_aggs())
        .select(
            "level", "category", "month_start_date", "event_count", "engaged_patrons"
        )
    )


def build_audience_sketches(events: DataFrame, creators: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of patron ids per category and month."""
    categories = creators.select("creator_id", "category")
    monthly_events = events.select(
        *_PATRON_CREATOR_KEYS, month_start("event_at").alias("month_start_date")
    )
    if fits_broadcast(categories):
        event_counts = monthly_events.withColumn("count", F.lit(1))
    else:
        # The join requires a shuffle, so pre-aggregate to one row per patron, creator and month.
        event_counts = monthly_events.groupBy(*monthly_events.columns).count()
    categorized = join_lookup(
        event_counts, categories, ["creator_id"], keyed_like=events
    )
    return categorized.groupBy("category", "month_start_date").agg(
        F.sum("count").alias("event_count"),
        F.hll_sketch_agg("patron_id", HLL_PRECISION_BITS).alias("patron_sketch"),
    )


def get_sketch_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores the output of `build_audience_sketches`."""
    comment = "Mergeable summaries of the engaged patrons per category and month"
    return warehouse.table(MARTS, "audience_sketches", comment=comment)


def estimate_reach(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up sketches into event counts and distinct patron estimates without rereading events."""
    return sketches.groupBy(*by).agg(*_sketch_merge_aggs())


def _sketch_merge_aggs() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patron_sketch")).alias(
            "engaged_patrons"
        ),
    ]


def _group_pledges_with_events(
    pledges: DataFrame, events: DataFrame, months: MonthRange
) -> GroupedData:
    """Union pledges with events flagged as `engaged`, then group by patron, creator and month.

    Unlike a join, this allows map-side aggregation of hot keys on both sides before the shuffle.
    """
    engagement_flags = events.filter(in_month_range("event_at", months)).select(
        *_PATRON_CREATOR_KEYS,
        month_number("event_at").alias("month"),
        F.lit(True).alias("engaged"),
    )
    return union_all([pledges, engagement_flags]).groupBy(
        *_PATRON_CREATOR_KEYS, "month"
    )


def _safe_corr(x: str, y: str) -> Column:
    """Correlate over rows with non-null `y`; return null on zero variance, where `corr` fails."""
    paired_x = F.when(F.isnotnull(y), F.col(x))
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, ratio(F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(y))
    )
