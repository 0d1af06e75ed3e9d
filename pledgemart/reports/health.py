"""Platform health: KPIs, threshold bands and alerts."""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import explode_rows
from pledgemart.functions.money import MONEY_TYPE, sum_usd
from pledgemart.functions.ratios import exact_mean, percent
from pledgemart.models.activity import CREATOR_MONTH_KEYS, MeasureGroup
from pledgemart.models.mart import load_mart
from pledgemart.models.mart_columns import get_column_metadata

KPI_VIEW = "creator_kpis"


@dataclass(frozen=True)
class ThresholdBands:
    """A warning range from `low` to `high` inclusive, with the statuses below and above it."""

    below: str
    low: int
    high: int
    above: str

    def grade(self, rate: Column) -> Column:
        """Classify a rate as `healthy`, `warning` or `critical`. A null rate returns null."""
        return (
            F.when(rate < self.low, self.below)
            .when(rate <= self.high, "warning")
            .when(rate > self.high, self.above)
        )


# Thresholds are percentages.
CHURN_BANDS = ThresholdBands("healthy", 5, 10, "critical")
COLLECTION_BANDS = ThresholdBands("critical", 90, 95, "healthy")
DECLINE_BANDS = ThresholdBands("healthy", 10, 15, "critical")


def health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign health bands to each creator-month's churn, collection and decline rates."""
    return load_mart(
        spark, data_dir, MeasureGroup.PLEDGES | MeasureGroup.PAYMENTS
    ).select(
        *CREATOR_MONTH_KEYS,
        "patron_churn_rate_pct",
        "collection_rate_pct",
        "decline_rate_pct",
        CHURN_BANDS.grade(F.col("patron_churn_rate_pct")).alias("churn_band"),
        COLLECTION_BANDS.grade(F.col("collection_rate_pct")).alias("collection_band"),
        DECLINE_BANDS.grade(F.col("decline_rate_pct")).alias("decline_band"),
    )


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alert threshold breaches. Nulls and rates equal to the threshold do not alert."""
    return find_breaches(
        load_mart(spark, data_dir, MeasureGroup.PLEDGES | MeasureGroup.PAYMENTS)
    )


def creator_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI columns for each creator and month."""
    measure_groups = (
        MeasureGroup.PLEDGES | MeasureGroup.PAYMENTS | MeasureGroup.ENGAGEMENT
    )
    return select_kpis(load_mart(spark, data_dir, measure_groups))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six monthly platform KPIs and register per-creator KPIs as a temporary view.

    Take and collection rates are computed from monthly totals, while the engagement rate is the
    mean of the non-null per-creator rates.
    """
    creator_kpis(spark, data_dir).createOrReplaceTempView(KPI_VIEW)
    mart = load_mart(
        spark,
        data_dir,
        MeasureGroup.MRR | MeasureGroup.PAYMENTS | MeasureGroup.ENGAGEMENT,
    )
    mrr = sum_usd("gross_mrr_usd")
    revenue = sum_usd("gross_revenue_usd")
    return mart.groupBy("month_start_date").agg(
        mrr.alias("gross_mrr_usd"),
        F.sum("active_patrons").alias("active_patrons"),
        sum_usd("net_creator_earnings_usd").alias("net_creator_earnings_usd"),
        percent(sum_usd("platform_fees_usd"), revenue).alias("take_rate_pct"),
        percent(revenue, mrr).alias("collection_rate_pct"),
        exact_mean("patron_engagement_rate_pct").alias("patron_engagement_rate_pct"),
    )


def find_breaches(mart: DataFrame) -> DataFrame:
    """Return one row per mart row and metric that breaches a threshold in its column metadata."""
    checks = [
        {
            "metric": name,
            "metric_value": F.col(name),
            "threshold": F.lit(threshold).cast(MONEY_TYPE),
            "is_breached": compare(F.col(name), threshold),
        }
        for key, compare in {
            "alert_above": operator.gt,
            "alert_below": operator.lt,
        }.items()
        for name, threshold in get_column_metadata(mart, key).items()
    ]
    return (
        mart.select(*CREATOR_MONTH_KEYS, explode_rows(*checks))
        .filter("is_breached")
        .drop("is_breached")
    )


def select_kpis(mart: DataFrame) -> DataFrame:
    """Select the creator-month keys and the columns flagged as KPIs in their metadata."""
    kpi_cols = [
        name for name, is_kpi in get_column_metadata(mart, "kpi").items() if is_kpi
    ]
    return mart.select(*CREATOR_MONTH_KEYS, *kpi_cols)
