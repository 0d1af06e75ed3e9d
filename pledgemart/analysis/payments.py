"""Payment analyses: billing patterns, declines, recovery, refunds and chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.business import (
    RECOVERY_PERIOD,
    has_failed,
    has_succeeded,
    is_attempt,
    is_payment,
    is_revenue,
)
from pledgemart.functions.columns import sum_if, sum_columns
from pledgemart.functions.dates import month_number, month_start
from pledgemart.functions.money import to_cents, to_dollars, to_dollars_or_null
from pledgemart.functions.ratios import (
    cumulative_share_pct,
    positive_or_null,
    percent,
    ratio,
    share_pct,
)
from pledgemart.models.calendar import dim_date
from pledgemart.reports.health import DECLINE_BANDS
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import TRANSACTIONS

BASELINE_DAYS = 28

# One-sided p = 0.001: about one day in a thousand exceeds this z-score by chance.
ANOMALY_Z_SCORE = 3.09

# Statuses of a completed refund or chargeback.
REVERSED_STATUSES = ("succeeded", "refunded")


def billing_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all transactions by day of month, across months, to show the billing peak."""
    daily_totals = (
        read_raw(spark, data_dir, TRANSACTIONS)
        .groupBy(F.day("transaction_at").alias("day_of_month"))
        .agg(
            F.count("*").alias("tx_count"),
            F.sum(to_cents("gross_amount_usd")).alias("gross_cents"),
        )
    )
    days = spark.range(1, 32, numPartitions=1).select(
        F.col("id").cast("int").alias("day_of_month")
    )
    zero_filled = days.join(daily_totals, "day_of_month", "left").fillna(0)
    return zero_filled.select(
        "day_of_month",
        "tx_count",
        to_dollars("gross_cents").alias("gross_usd"),
        share_pct("tx_count").alias("share_pct"),
        cumulative_share_pct("tx_count", order="day_of_month").alias(
            "cumulative_share_pct"
        ),
    )


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily revenue to the date dimension and compare it with the same day a month earlier.

    Billing is scheduled by day of month, so this is the like-for-like comparison. It is null when
    the prior month has no such day.
    """
    daily_revenue = (
        read_raw(spark, data_dir, TRANSACTIONS)
        .filter(is_revenue())
        .groupBy(F.to_date("transaction_at").alias("full_date"))
        .agg(
            F.count("*").alias("payment_count"),
            F.sum(to_cents("gross_amount_usd")).alias("revenue"),
        )
    )
    days = dim_date(spark)
    same_day_window = Window.partitionBy("day_of_month").orderBy(
        month_number("full_date")
    )
    revenue = F.col("revenue")
    prior_revenue = F.sum("revenue").over(same_day_window.rangeBetween(-1, -1))
    zero_filled = days.join(daily_revenue, "full_date", "left").fillna(0)
    return zero_filled.select(
        "full_date",
        "day_name",
        "is_weekend",
        "is_month_start",
        "payment_count",
        to_dollars(revenue).alias("revenue_usd"),
        to_dollars_or_null(prior_revenue).alias("month_before_usd"),
        percent(revenue - prior_revenue, positive_or_null(prior_revenue)).alias(
            "change_pct"
        ),
    )


def payment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly refunds and chargebacks with collections; mart revenue doesn't deduct them.

    Transactions are deduplicated by id and type, and reversal amounts use their absolute value.
    """
    tx_type = F.col("transaction_type")
    gross = to_cents("gross_amount_usd")
    is_refund = tx_type == "refund"
    is_chargeback = tx_type == "chargeback"
    is_reversal = (is_refund | is_chargeback) & F.col("transaction_status").isin(
        *REVERSED_STATUSES
    )
    settled = read_raw(spark, data_dir, TRANSACTIONS).filter(is_revenue() | is_reversal)
    deduplicated = settled.groupBy("transaction_id", tx_type).agg(
        month_start(F.min("transaction_at")).alias("month_start_date"),
        F.max(F.when(is_payment(), gross).otherwise(F.abs(gross))).alias("amount"),
    )
    collected = sum_if(is_payment(), "amount")
    return deduplicated.groupBy("month_start_date").agg(
        to_dollars(collected).alias("collected_usd"),
        F.count_if(is_refund).alias("refunds"),
        to_dollars(sum_if(is_refund, "amount")).alias("refunded_usd"),
        F.count_if(is_chargeback).alias("chargebacks"),
        to_dollars(sum_if(is_chargeback, "amount")).alias("charged_back_usd"),
        percent(F.sum("amount") - collected, collected).alias("reversed_pct"),
    )


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bills that fail on the first attempt and those recovered within seven days, per month.

    A bill is all of a pledge's payment attempts in one month. Only the first success in that month
    or the next can recover it, so only two timestamps per bill need to be shuffled.
    """
    tx_time = F.col("transaction_at")
    failed_at = F.col("failed_at")
    paid_at = F.col("paid_at")
    attempts = read_raw(spark, data_dir, TRANSACTIONS).filter(is_attempt())
    bills = attempts.groupBy(
        "pledge_id", month_start(tx_time).alias("month_start_date")
    ).agg(
        F.min(F.when(has_failed(), tx_time)).alias("failed_at"),
        F.min(F.when(has_succeeded(), tx_time)).alias("paid_at"),
    )
    next_paid_at = F.lead(paid_at).over(
        Window.partitionBy("pledge_id").orderBy("month_start_date")
    )
    first_attempt_failed = paid_at.isNull() | (failed_at < paid_at)
    paid_in_time = F.coalesce(paid_at, "next_paid_at") <= failed_at + RECOVERY_PERIOD
    return (
        bills.withColumn("next_paid_at", next_paid_at)
        .groupBy("month_start_date")
        .agg(
            F.count("*").alias("bills"),
            F.count_if(first_attempt_failed).alias("first_failures"),
            F.count_if(first_attempt_failed & paid_in_time).alias("recovered"),
        )
        .withColumn("first_failure_pct", percent("first_failures", "bills"))
        .withColumn("recovery_pct", percent("recovered", "first_failures"))
    )


def decline_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's decline rate with a trailing four-week baseline and flag anomalies.

    A day is an anomaly if its rate exceeds the critical threshold and is significantly above the
    baseline given its attempt count, as in a processor outage. The most frequent failure reason
    is included to help identify the cause.
    """
    attempts = F.col("attempts")
    failed = F.col("failed")
    reason = F.col("failure_reason")
    top_reason = F.min(
        F.when(reason.isNotNull() & (failed > 0), F.struct(-failed, reason))
    )
    daily_totals = (
        read_raw(spark, data_dir, TRANSACTIONS)
        .filter(is_attempt())
        .groupBy(F.to_date("transaction_at").alias("transaction_date"), reason)
        .agg(F.count("*").alias("attempts"), F.count_if(has_failed()).alias("failed"))
        .groupBy("transaction_date")
        .agg(
            top_reason["failure_reason"].alias("top_failure_reason"),
            *sum_columns("attempts", "failed"),
        )
    )

    baseline_window = Window.orderBy(F.unix_date("transaction_date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    baseline = F.col("baseline")
    z_score = ratio(
        failed / attempts - baseline, F.sqrt(baseline * (1 - baseline) / attempts)
    )
    is_critical = 100 * failed > DECLINE_BANDS.high * attempts
    pooled_rate = ratio(
        F.sum(failed).over(baseline_window), F.sum(attempts).over(baseline_window)
    )
    return daily_totals.withColumn("baseline", pooled_rate).select(
        "transaction_date",
        attempts,
        failed,
        percent(failed, attempts).alias("decline_rate_pct"),
        (100 * baseline).alias("baseline_pct"),
        z_score.alias("z_score"),
        (is_critical & (F.zeroifnull(z_score) > ANOMALY_Z_SCORE)).alias("is_anomaly"),
        "top_failure_reason",
    )
