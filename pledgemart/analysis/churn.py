"""Pledge churn analyses: reasons, tenure, cohort retention, posting cadence and seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import expected_churn_pct, has_churned
from pledgemart.functions.columns import first_match, map_lookup, sum_if, sum_columns
from pledgemart.functions.dates import (
    in_month_range,
    month_date,
    month_number,
    elapsed_days,
)
from pledgemart.functions.money import to_cents, to_dollars, sum_usd
from pledgemart.functions.ratios import (
    exact_mean,
    percent,
    integer_divide,
    ratio,
    share_pct,
)
from pledgemart.models.staging import load_staged_tables
from pledgemart.operators.balances import (
    monthly_balances,
    monthly_flows,
    platform_balances,
)
from pledgemart.periods import AS_OF, MonthRange
from pledgemart.sources.raw import raw_tables, read_raw
from pledgemart.sources.schemas import PLEDGES

# The expected share of each churn reason, in percent.
REASON_TARGETS = {"voluntary": 55, "payment_failed": 35, "creator_removed": 10}

# Minimum posts per month for each posting cadence; a creator with no posts is labelled "silent".
CADENCE_THRESHOLDS = {"frequent": 4, "occasional": 1}

TENURE_MONTH_DAYS = 30
BASELINE_MONTHS = 6
SPIKE_PCT_OF_BASELINE = 115


def churn_reason_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate churned pledges by reason, with lost MRR, average duration and expected share.

    For a churned pledge with no end timestamp, duration is measured up to the as-of time.
    """
    churned = load_staged_tables(spark, data_dir, as_of)["pledges"].filter(
        has_churned()
    )
    return churned.groupBy("churn_reason").agg(
        F.count("*").alias("pledge_count"),
        share_pct(F.count("*")).alias("share_pct"),
        sum_usd("pledge_amount_usd").alias("lost_mrr_usd"),
        exact_mean("pledge_duration_days").alias("avg_duration_days"),
        map_lookup("churn_reason", REASON_TARGETS).alias("target_pct"),
    )


def churn_by_tenure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a pledge life table with churn and survival rates per 30-day tenure month.

    A pledge is at risk only in months completed by the as-of time, so recent pledges don't bias
    the churn rate downward. Pledges are first aggregated by their last month at risk, so only
    that small aggregate is exploded into tenure months.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    observed_months = integer_divide(
        elapsed_days(start, F.lit(as_of)), TENURE_MONTH_DAYS
    )
    churn_month = integer_divide(elapsed_days(start, end), TENURE_MONTH_DAYS) + 1
    month = F.col("tenure_month")
    last_month = F.col("last_month")
    exit_counts = (
        read_raw(spark, data_dir, PLEDGES)
        .filter(end.isNull() | (end >= start))
        .groupBy(F.least(observed_months, churn_month).cast("int").alias("last_month"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(churn_month <= observed_months).alias("ending"),
        )
        .filter(last_month >= 1)
    )
    life_table = (
        exit_counts.withColumn(
            "at_risk", F.sum("leaving").over(Window.orderBy(last_month.desc()))
        )
        .withColumn(
            "first_month", F.lag(last_month, 1, 0).over(Window.orderBy(last_month)) + 1
        )
        .withColumn("tenure_month", F.explode(F.sequence("first_month", last_month)))
        .withColumn("ended", F.when(month == last_month, F.col("ending")).otherwise(0))
    )
    survival = F.product(1 - ratio("ended", "at_risk")).over(Window.orderBy(month))
    return life_table.select(
        "tenure_month",
        "at_risk",
        "ended",
        percent("ended", "at_risk").alias("churn_pct"),
        (100 * survival).alias("survival_pct"),
        expected_churn_pct(month).alias("target_pct"),
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return retained pledges and MRR at each month end, by start-month cohort.

    `months_since` 0 is the end of the cohort's start month. A returning patron's new pledge
    belongs to a new cohort.
    """
    months = MonthRange.before(as_of)
    cohort = F.col("cohort")
    end_month = F.least(month_number("ended_at"), F.lit(months.last + 1))
    lifetimes = (
        read_raw(spark, data_dir, PLEDGES)
        .filter(F.col("started_at") < months.close)
        .groupBy(
            month_number("started_at").alias("cohort"), end_month.alias("end_month")
        )
        .agg(
            F.count("*").alias("pledges"),
            F.sum(to_cents("pledge_amount_usd")).alias("mrr_cents"),
        )
    )
    month_offsets = F.explode(F.sequence(F.lit(0), months.last - cohort))
    is_retained = F.col("end_month") > cohort + F.col("months_since")
    return (
        lifetimes.withColumn("months_since", month_offsets)
        .groupBy(month_date(cohort).alias("cohort_month"), "months_since")
        .agg(
            F.sum("pledges").alias("cohort_size"),
            sum_if(is_retained, "pledges").alias("retained_pledges"),
            to_dollars(sum_if(is_retained, "mrr_cents")).alias("retained_mrr_usd"),
        )
        .withColumn("retention_pct", percent("retained_pledges", "cohort_size"))
    )


def churn_by_posting_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly churn by the creator's prior-month posting cadence, pooled across months."""
    raw = raw_tables(spark, data_dir)
    months = MonthRange.before(as_of)
    keys = ["creator_id"]
    prior_month_posts = (
        raw["posts"]
        .filter(
            in_month_range(
                "published_at", MonthRange(months.first - 1, months.last - 1)
            )
        )
        .groupBy(*keys, (month_number("published_at") + 1).alias("month"))
        .agg(F.count_distinct("post_id").alias("posts"))
    )
    cadences = {
        cadence: F.col("posts") >= min_posts
        for cadence, min_posts in CADENCE_THRESHOLDS.items()
    }
    return (
        monthly_balances(monthly_flows(raw["pledges"], keys, months), keys, months)
        .filter(F.col("opening_pledges") > 0)
        .join(prior_month_posts, [*keys, "month"], "left")
        .groupBy(first_match(cadences, otherwise="silent").alias("cadence"))
        .agg(
            F.count("*").alias("creator_months"),
            *sum_columns("opening_pledges", "ended_pledges"),
        )
        .withColumn("churn_pct", percent("ended_pledges", "opening_pledges"))
    )


def seasonal_churn_spikes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare monthly churn with a trailing six-month baseline and the same month last year.

    A spike that also appears in the same month last year indicates seasonality, not an incident.
    """
    months = MonthRange.before(as_of)
    opening = F.col("opening_pledges")
    ended = F.col("ended_pledges")
    month_window = Window.orderBy("month")
    baseline_window = month_window.rowsBetween(-BASELINE_MONTHS, -1)
    baseline_opening = F.sum(opening).over(baseline_window).cast("decimal(18,0)")
    baseline_ended = F.sum(ended).over(baseline_window).cast("decimal(18,0)")
    # Cross-multiply the ratios so that rounding can't exclude a month exactly at the threshold.
    meets_threshold = (
        100 * baseline_opening * ended
        >= SPIKE_PCT_OF_BASELINE * baseline_ended * opening
    )

    pledges = read_raw(spark, data_dir, PLEDGES)
    monthly_churn = platform_balances(
        pledges, MonthRange(months.first - 12, months.last)
    ).select(
        month_date("month").alias("month_start_date"),
        opening,
        ended,
        percent(ended, opening).alias("churn_pct"),
        percent(baseline_ended, baseline_opening).alias("baseline_pct"),
        F.lag(percent(ended, opening), 12).over(month_window).alias("last_year_pct"),
        ((ended > 0) & (baseline_ended > 0) & meets_threshold).alias("is_spike"),
    )
    return monthly_churn.filter(in_month_range("month_start_date", months))
