"""Reconcile amounts within each transaction and against plans, pledges and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import PLAN_FEE_RATES, is_payment, is_revenue
from pledgemart.functions.columns import map_lookup, sum_if
from pledgemart.functions.dates import month_start
from pledgemart.functions.money import (
    MONEY_TYPE,
    to_cents,
    to_dollars,
    to_dollars_or_null,
)
from pledgemart.functions.ratios import percent
from pledgemart.models.staging import load_staged_tables, value_tier
from pledgemart.operators.joins import join_lookup
from pledgemart.sources.raw import raw_tables, read_raw
from pledgemart.sources.schemas import TRANSACTIONS

# Amounts are rounded to cents independently, so a one-cent difference is not an error.
TOLERANCE_CENTS = 1


def amount_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions where fees plus net differ from gross. Rows with a null amount pass."""
    calculated_gross = (
        to_cents("platform_fee_usd")
        + to_cents("processing_fee_usd")
        + to_cents("net_amount_usd")
    )
    diff = to_cents("gross_amount_usd") - calculated_gross
    mismatches = read_raw(spark, data_dir, TRANSACTIONS).filter(
        F.abs(diff) > TOLERANCE_CENTS
    )
    return mismatches.select(
        "transaction_id",
        "gross_amount_usd",
        to_dollars(calculated_gross).alias("calculated_gross"),
        to_dollars(diff).alias("discrepancy"),
    )


def fee_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged platform fees with those expected at the plan's rate, per plan and month.

    Covers collected payments for known creators and treats a null fee as zero. Plans with no known
    rate have no expected fee, so their payments are never counted as over- or undercharged.
    """
    staged = load_staged_tables(spark, data_dir)
    collected = staged["payment_transactions"].filter(is_revenue())
    # Pre-aggregate to avoid join skew: even the largest creators have few price points.
    price_points = collected.groupBy(
        "creator_id",
        month_start("transaction_at").alias("month_start_date"),
        to_cents("gross_amount_usd").alias("gross"),
        F.zeroifnull(to_cents("platform_fee_usd")).alias("charged"),
    ).count()

    payment_count = F.col("count")
    charged = F.col("charged")
    expected = F.round(F.col("gross") * map_lookup("plan_type", PLAN_FEE_RATES)).cast(
        "bigint"
    )
    fee_diff = charged - expected
    with_plan = price_points.join(staged["creators"], "creator_id")
    return with_plan.groupBy("plan_type", "month_start_date").agg(
        F.sum(payment_count).alias("payment_count"),
        to_dollars(F.sum(payment_count * charged)).alias("charged_fees_usd"),
        to_dollars_or_null(F.sum(payment_count * expected)).alias("expected_fees_usd"),
        F.sum(payment_count * (fee_diff > TOLERANCE_CENTS).cast("int")).alias(
            "overcharged"
        ),
        F.sum(payment_count * (fee_diff < -TOLERANCE_CENTS).cast("int")).alias(
            "undercharged"
        ),
    )


def transaction_pledge_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creator, patron and amount mismatches between transactions and pledges per month.

    Transactions with an unknown pledge are covered by `foreign_key_audit`. Some amount mismatches
    are expected, because a pledge only stores its amount as of the latest tier change.
    """
    raw = raw_tables(spark, data_dir)
    transactions = raw["payment_transactions"].select(
        "pledge_id",
        "patron_id",
        "creator_id",
        F.when(is_payment(), to_cents("gross_amount_usd")).alias("paid"),
        month_start("transaction_at").alias("month_start_date"),
    )
    pledges = raw["pledges"].select(
        "pledge_id",
        F.col("patron_id").alias("pledge_patron"),
        F.col("creator_id").alias("pledge_creator"),
        to_cents("pledge_amount_usd").alias("pledged"),
    )
    diff = F.col("paid") - F.col("pledged")
    joined = join_lookup(transactions, pledges, ["pledge_id"])
    return joined.groupBy("month_start_date").agg(
        F.count("*").alias("checked_rows"),
        F.count_if(F.col("creator_id") != F.col("pledge_creator")).alias(
            "creator_mismatches"
        ),
        F.count_if(F.col("patron_id") != F.col("pledge_patron")).alias(
            "patron_mismatches"
        ),
        F.count("paid").alias("payment_rows"),
        F.count_if(diff != 0).alias("amount_mismatches"),
        to_dollars(sum_if(diff != 0, diff)).alias("amount_gap_usd"),
        percent(F.count_if(diff != 0), F.count("paid")).alias("amount_mismatch_pct"),
    )


def lifetime_spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patrons whose recorded spend is below their total paid, with the value tier of each.

    A higher recorded spend is expected, since accounts predate the transaction log. Payments are
    deduplicated by keeping the largest amount, and refunds are not subtracted.
    """
    staged = load_staged_tables(spark, data_dir)
    spending = (
        staged["payment_transactions"]
        .filter(is_revenue())
        .groupBy("patron_id", "transaction_id")
        .agg(F.max(to_cents("gross_amount_usd")).alias("amount"))
        .groupBy("patron_id")
        .agg(F.sum("amount").alias("paid_cents"))
    )
    recorded = F.col("lifetime_spend_usd")
    paid = to_dollars("paid_cents")
    understated = (
        staged["patrons"].join(spending, "patron_id", "left").filter(recorded < paid)
    )
    return understated.select(
        "patron_id",
        recorded.cast(MONEY_TYPE).alias("recorded_usd"),
        paid.alias("paid_usd"),
        (paid - recorded).cast(MONEY_TYPE).alias("shortfall_usd"),
        F.col("patron_value_tier").alias("recorded_tier"),
    ).withColumn("paid_tier", value_tier("paid_usd"))
