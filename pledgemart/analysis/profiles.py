"""Platform distributions and summary metrics, compared with their expected targets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import (
    has_failed,
    has_succeeded,
    is_active,
    is_attempt,
    is_revenue,
    is_live_at,
    size_band,
)
from pledgemart.functions.columns import map_lookup, explode_rows
from pledgemart.functions.dates import month_start
from pledgemart.functions.money import to_cents, to_dollars, sum_usd
from pledgemart.functions.ratios import (
    cumulative_share_pct,
    percent,
    integer_divide,
    ratio,
    rounded_mean,
    share_pct,
)
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.balances import platform_balances
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.operators.ranking import with_position
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import raw_tables

# Expected percentage shares of creators by category and size band, and of members by tier rank.
CATEGORY_TARGETS = {
    "podcasts": 25,
    "video": 20,
    "visual_art": 18,
    "education": 15,
    "writing": 10,
    "music": 7,
    "games": 5,
}
SIZE_BAND_TARGETS = {"emerging": 60, "established": 30, "top_creator": 10}
TIER_RANK_TARGETS = {1: 50, 2: 35, 3: 12, 4: 3}

# Expected monthly price range per tier rank, as [min, max] in USD.
TIER_PRICE_TARGETS = {1: [2, 5], 2: [7, 15], 3: [20, 50], 4: [75, 150]}

# Expected range of each platform metric, as [min, max] in percent.
COHERENCE_TARGETS = {
    "mrr_growth": [50, 50],
    "monthly_churn": [6, 8],
    "payment_success": [92, 92],
}

# Accuracy for approx_percentile; the relative rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def creator_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distribution of creators by category, size band and tier count.

    Each creator is counted once per dimension. The size band is based on MRR at `as_of`.
    """
    raw = raw_tables(spark, data_dir)
    active_pledges = raw["pledges"].filter(is_live_at(as_of))
    mrr = active_pledges.groupBy("creator_id").agg(
        F.sum(to_cents("pledge_amount_usd")).alias("mrr_cents")
    )
    tier_counts = raw["tiers"].groupBy("creator_id").count()
    creators = (
        raw["creators"]
        .join(mrr, "creator_id", "left")
        .join(tier_counts, "creator_id", "left")
    )

    category = F.col("category")
    band = size_band(F.col("mrr_cents"))
    buckets = explode_rows(
        {
            "dimension": "category",
            "bucket": category,
            "target": map_lookup(category, CATEGORY_TARGETS),
        },
        {
            "dimension": "size_band",
            "bucket": band,
            "target": map_lookup(band, SIZE_BAND_TARGETS),
        },
        {
            "dimension": "tier_count",
            "bucket": F.zeroifnull("count").cast("string"),
            "target": None,
        },
    )
    bucket_counts = (
        creators.select(buckets).groupBy("dimension", "bucket", "target").count()
    )
    return bucket_counts.select(
        "dimension",
        "bucket",
        F.col("count").alias("creator_count"),
        share_pct("count", within=["dimension"]).alias("share_pct"),
        F.col("target").alias("target_pct"),
    )


def tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of active members by tier rank.

    A member is a distinct (patron, creator) pair, counted in every rank where they have a pledge.
    Pledges without a known tier have a null rank.
    """
    raw = raw_tables(spark, data_dir)
    tiers = raw["tiers"].select("tier_id", "tier_rank", "price_usd")
    pledges_with_tier = join_lookup(
        raw["pledges"].filter(is_active()), tiers, ["tier_id"], "left"
    )
    member_count = F.count_distinct("patron_id", "creator_id")
    return pledges_with_tier.groupBy("tier_rank").agg(
        F.count("*").alias("pledge_count"),
        member_count.alias("members"),
        share_pct(member_count).alias("share_pct"),
        sum_usd("pledge_amount_usd").alias("mrr_usd"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        map_lookup("tier_rank", TIER_RANK_TARGETS).alias("target_pct"),
    )


def tier_price_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count available tiers per rank, and those priced outside the rank's expected range.

    A tier is available if it is active and has not been archived by `as_of`.
    """
    price = F.col("price_usd")
    target_range = map_lookup("tier_rank", TIER_PRICE_TARGETS)
    is_archived = F.isnotnull("archived_at") & (F.col("archived_at") <= as_of)
    available_tiers = load_staged_tables(spark, data_dir)["tiers"].filter(
        F.col("is_active") & ~is_archived
    )
    return available_tiers.groupBy("tier_rank").agg(
        target_range[0].alias("target_low_usd"),
        target_range[1].alias("target_high_usd"),
        F.count("*").alias("tier_count"),
        F.sum((price < target_range[0]).cast("int")).alias("priced_below"),
        F.sum((price > target_range[1]).cast("int")).alias("priced_above"),
        rounded_mean(price).alias("avg_price_usd"),
    )


def patron_value_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patron counts, lifetime spend and share of current MRR by patron value tier."""
    staged = load_staged_tables(spark, data_dir)
    active_pledges = staged["pledges"].filter("is_currently_active")
    mrr = active_pledges.groupBy("patron_id").agg(
        F.sum(to_cents("pledge_amount_usd")).alias("mrr_cents")
    )
    tier_mrr = to_dollars(F.sum("mrr_cents"))
    patrons = staged["patrons"].join(mrr, "patron_id", "left")
    return patrons.groupBy("patron_value_tier").agg(
        F.count("*").alias("patron_count"),
        F.count("mrr_cents").alias("paying_patrons"),
        sum_usd("lifetime_spend_usd").alias("lifetime_spend_usd"),
        tier_mrr.alias("mrr_usd"),
        share_pct(tier_mrr).alias("mrr_share_pct"),
    )


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonality of new pledges, new patrons, engagement and expired cards.

    An index of 1 is average. All years are pooled, with no adjustment for month length.
    """
    raw = raw_tables(spark, data_dir)
    is_expired = has_failed() & (F.col("failure_reason") == "card_expired")
    timestamps_by_series = {
        "new_pledges": raw["pledges"].select("started_at"),
        "new_patrons": raw["patrons"].select("first_pledge_at").dropna(),
        "engagement": raw["engagement_events"].select("event_at"),
        "card_expired": raw["payment_transactions"]
        .filter(is_expired)
        .select("transaction_at"),
    }
    events = union_all(
        df.select(F.lit(series).alias("series"), F.month(df[0]).alias("month_of_year"))
        for series, df in timestamps_by_series.items()
    )
    month_spine = spark.range(1, 13, numPartitions=1).select(
        F.explode(F.lit(list(timestamps_by_series))).alias("series"),
        F.col("id").cast("int").alias("month_of_year"),
    )
    counts = events.groupBy(*month_spine.columns).agg(F.count("*").alias("row_count"))
    index = ratio("row_count", F.avg("row_count").over(Window.partitionBy("series")))
    return (
        month_spine.join(counts, month_spine.columns, "left")
        .fillna(0)
        .withColumn("season_index", index)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by creator decile, with the highest earners in decile 1.

    Includes creators with no revenue. The ranking is exact but avoids a single-partition sort.
    """
    raw = raw_tables(spark, data_dir)
    payments = raw["payment_transactions"].filter(is_revenue())
    revenue = payments.groupBy("creator_id").agg(
        F.sum(to_cents("gross_amount_usd")).alias("revenue")
    )
    creators = (
        raw["creators"]
        .select("creator_id")
        .join(revenue, "creator_id", "left")
        .fillna(0)
    )

    ranked = with_position(creators, [F.desc("revenue"), "creator_id"])
    decile = integer_divide(10 * (F.col("position") - 1), F.col("group_size")) + 1
    return (
        ranked.groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("creator_count"),
            to_dollars(F.sum("revenue")).alias("revenue_usd"),
            to_dollars(F.min("revenue")).alias("min_revenue_usd"),
        )
        .withColumn("share_pct", share_pct("revenue_usd"))
        .withColumn(
            "cumulative_share_pct", cumulative_share_pct("revenue_usd", order="decile")
        )
    )


def approx_earnings_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 of creators' monthly net earnings per category.

    Only includes creators who collected a payment that month. The percentiles are observed values,
    but are computed from mergeable sketches to avoid sorting a whole category in one task.
    """
    raw = raw_tables(spark, data_dir)
    earnings = (
        raw["payment_transactions"]
        .filter(is_revenue())
        .groupBy("creator_id", month_start("transaction_at").alias("month_start_date"))
        .agg(F.zeroifnull(F.sum(to_cents("net_amount_usd"))).alias("earned"))
    )
    percentiles = F.approx_percentile("earned", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    grouped = earnings.join(raw["creators"], "creator_id").groupBy(
        "category", "month_start_date"
    )
    return grouped.agg(
        F.count("*").alias("creator_count"),
        to_dollars(percentiles[0]).alias("p50_usd"),
        to_dollars(percentiles[1]).alias("p90_usd"),
        to_dollars(percentiles[2]).alias("p99_usd"),
    )


def platform_coherence_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return overall MRR growth, mean monthly churn and payment success rate with their targets."""
    raw = raw_tables(spark, data_dir)
    pledge_metrics = platform_balances(raw["pledges"], MonthRange.before(as_of)).select(
        percent(F.sum("change_cents"), F.min_by("opening_cents", "month")).alias(
            "mrr_growth"
        ),
        F.avg(percent("ended_pledges", "opening_pledges")).alias("monthly_churn"),
    )
    success_rate = percent(F.count_if(has_succeeded()), F.count("*")).alias(
        "payment_success"
    )
    payment_metrics = (
        raw["payment_transactions"].filter(is_attempt()).select(success_rate)
    )

    checks = union_all(
        df.unpivot([], df.columns, "check_name", "measured_pct")
        for df in (pledge_metrics, payment_metrics)
    )
    target_range = map_lookup("check_name", COHERENCE_TARGETS)
    return checks.withColumns(
        {"target_low": target_range[0], "target_high": target_range[1]}
    )
