"""Standard reports, read from a warehouse's persisted mart or computed from the required measure groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_columns
from pledgemart.functions.money import sum_usd
from pledgemart.functions.ratios import rounded_mean, rounded_percent, rounded_ratio
from pledgemart.models.activity import MeasureGroup
from pledgemart.models.mart import load_latest_month, load_mart
from pledgemart.operators.joins import union_all
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import PLEDGES, RAW_TABLES, TRANSACTIONS


def top_creators_by_revenue(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the top creators by all-time revenue; creators with the same name are grouped together.

    `total_patrons` is summed across months, so it counts patron-months rather than distinct patrons.
    """
    return (
        load_mart(spark, data_dir, MeasureGroup.MRR | MeasureGroup.PAYMENTS)
        .groupBy("creator_name")
        .agg(
            sum_usd("gross_revenue_usd").alias("total_revenue"),
            F.sum("active_patrons").alias("total_patrons"),
        )
        .orderBy(F.desc("total_revenue"), "creator_name")
        .limit(top)
    )


def top_creators_latest_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top creators by MRR in the latest month that has a transaction."""
    return (
        load_latest_month(spark, data_dir, MeasureGroup.MRR | MeasureGroup.ENGAGEMENT)
        .select(
            "creator_id",
            "creator_name",
            "creator_category",
            "plan_type",
            "gross_mrr_usd",
            "active_patrons",
            "patron_engagement_rate_pct",
        )
        .orderBy(F.desc("gross_mrr_usd"), "creator_id")
        .limit(top)
    )


def high_performing_creators(
    spark: SparkSession,
    data_dir: str,
    engagement_above: int = 50,
    mrr_above: int = 1000,
) -> DataFrame:
    """Return creators above both the engagement rate and MRR thresholds in the latest month."""
    return (
        load_latest_month(
            spark,
            data_dir,
            MeasureGroup.MRR | MeasureGroup.CONTENT | MeasureGroup.ENGAGEMENT,
        )
        .filter(F.col("patron_engagement_rate_pct") > engagement_above)
        .filter(F.col("gross_mrr_usd") > mrr_above)
        .select(
            "creator_id",
            "creator_name",
            "creator_category",
            "gross_mrr_usd",
            "patron_engagement_rate_pct",
            "posts_published",
        )
        .orderBy(F.desc("gross_mrr_usd"), "creator_id")
    )


def monthly_platform_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, fees, patrons and creators by month.

    A patron is counted once per creator they support. A creator is counted in every month from
    their first pledge onward, regardless of activity.
    """
    return (
        load_mart(spark, data_dir, MeasureGroup.MRR | MeasureGroup.PAYMENTS)
        .groupBy("month_start_date")
        .agg(
            sum_usd("gross_revenue_usd").alias("total_revenue"),
            sum_usd("platform_fees_usd").alias("total_platform_fees"),
            F.sum("active_patrons").alias("total_patrons"),
            F.count("*").alias("active_creators"),
        )
        .orderBy("month_start_date")
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total churned patrons and average churn and collection rates by category.

    Rates are unweighted averages over creator-months, so small and large creators count equally.
    """
    return (
        load_mart(spark, data_dir, MeasureGroup.PLEDGES | MeasureGroup.PAYMENTS)
        .groupBy("creator_category")
        .agg(
            rounded_mean("patron_churn_rate_pct").alias("avg_churn_rate"),
            rounded_mean("collection_rate_pct").alias("avg_collection_rate"),
            F.sum("churned_patrons").alias("total_churned"),
        )
        .orderBy(F.desc("avg_churn_rate"), "creator_category")
    )


def take_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, platform fees and take rate (fees as a percentage of revenue) by plan."""
    return (
        load_mart(spark, data_dir, MeasureGroup.PAYMENTS)
        .groupBy("plan_type")
        .agg(
            sum_usd("gross_revenue_usd").alias("gross_revenue"),
            sum_usd("platform_fees_usd").alias("platform_fees"),
        )
        .withColumn("take_rate_pct", rounded_percent("platform_fees", "gross_revenue"))
    )


def payment_success_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly successful and failed payment counts and success rate, excluding pending payments."""
    attempts = F.col("successful") + F.col("failed")
    return (
        load_mart(spark, data_dir, MeasureGroup.PAYMENTS)
        .groupBy("month_start_date")
        .agg(
            F.sum("successful_transactions").alias("successful"),
            F.sum("failed_transactions").alias("failed"),
        )
        .withColumn("success_rate_pct", rounded_percent("successful", attempts))
        .orderBy("month_start_date")
    )


def engagement_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, views, likes, comments and average creator-month engagement rate by category."""
    return (
        load_mart(
            spark,
            data_dir,
            MeasureGroup.MRR | MeasureGroup.CONTENT | MeasureGroup.ENGAGEMENT,
        )
        .groupBy("creator_category")
        .agg(
            F.sum("posts_published").alias("total_posts"),
            *sum_columns("total_views", "total_likes", "total_comments"),
            rounded_mean("patron_engagement_rate_pct").alias("avg_engagement_rate"),
        )
        .orderBy(F.desc("total_views"), "creator_category")
    )


def pledge_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pledge count and average amount by raw (unnormalized) status."""
    return (
        read_raw(spark, data_dir, PLEDGES)
        .groupBy("pledge_status")
        .agg(
            F.count("*").alias("pledge_count"),
            rounded_ratio(sum_usd("pledge_amount_usd"), F.count("*")).alias(
                "avg_pledge_amount"
            ),
        )
        .orderBy(F.desc("pledge_count"), "pledge_status")
    )


def transaction_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction row count and total gross amount by raw (unnormalized) status."""
    return (
        read_raw(spark, data_dir, TRANSACTIONS)
        .groupBy("transaction_status")
        .agg(
            F.count("*").alias("tx_count"),
            sum_usd("gross_amount_usd").alias("total_amount"),
        )
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    return union_all(
        read_raw(spark, data_dir, table).select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in RAW_TABLES
    )
