"""Warehouse sign-off: run data tests and reconcile the mart against the raw tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.business import is_active, is_revenue
from pledgemart.functions.columns import first_match, explode_rows, sum_if
from pledgemart.functions.dates import month_start
from pledgemart.functions.money import MONEY_TYPE, sum_usd
from pledgemart.models.mart import has_received_first_pledge, get_mart_table
from pledgemart.operators.joins import union_all
from pledgemart.periods import AS_OF
from pledgemart.plans.build import MODELS, build_models, results_table
from pledgemart.plans.runs import Run
from pledgemart.quality.column_tests import all_passed, data_test_suite
from pledgemart.sources.raw import Tables, raw_tables
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, Output, Warehouse

log = logging.getLogger(__name__)


def warehouse_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    as_of: datetime = AS_OF,
    model: str | None = None,
) -> DataFrame:
    """Run the sign-off checks and return the reconciliation, whether or not they pass.

    Use `data_dir` as the warehouse if it contains a mart. Otherwise use `output`, first building
    it from `data_dir` if it has no mart.
    """
    warehouse = Warehouse(spark, data_dir)
    if not get_mart_table(warehouse).exists():
        warehouse = Warehouse.at(spark, output, needs_catalog=True)
    if not get_mart_table(warehouse).exists():
        build_models(warehouse, data_dir, MODELS, Run(as_of))
    sign_off(warehouse, model)
    return reconciliation_table(warehouse).read()


def sign_off(warehouse: Warehouse, model: str | None = None) -> bool:
    """Return whether the published models pass their tests and the mart reconciles.

    Requires only the warehouse location. Test results and the reconciliation are written there,
    with the outcome under `passed` in the reconciliation's commit metadata. `model` limits the
    tests to one model.
    """
    spark = warehouse.spark
    test_results = results_table(warehouse)
    reconciliation = reconciliation_table(warehouse)
    draft = reconciliation.draft(
        reconcile(raw_tables(spark, warehouse.root), get_mart_table(warehouse).read())
    )
    test_results.replace(data_test_suite(spark, warehouse.root, model))
    tests_passed = all_passed(test_results.read())
    differences = reconciliation.scan(draft).filter("unexplained != 0")
    is_reconciled = differences.isEmpty()
    reconciliation.publish(draft, {"passed": tests_passed and is_reconciled})
    if not (tests_passed and is_reconciled):
        log.warning(
            "Sign-off failed. Tests passed: %s. Mart reconciles: %s.",
            tests_passed,
            is_reconciled,
        )
    return tests_passed and is_reconciled


def reconciliation_table(warehouse: Warehouse) -> StoredTable:
    """Return the audit table that stores the output of `reconcile`."""
    return warehouse.table(
        AUDIT, "reconciliation", comment="Raw totals against the stored mart"
    )


def reconcile(raw: Tables, mart: DataFrame) -> DataFrame:
    """Compare raw and mart totals by `measure` and month, accounting for expected exclusions.

    Each excluded amount is assigned the first matching reason: the creator is unknown, the creator
    had not yet received a first pledge, or the month has no transactions at all.
    """
    sources = _source_amounts(raw)
    month = F.col("month_start_date")
    billed_months = raw["payment_transactions"].select(
        F.collect_set(month_start("transaction_at"))
    )
    exclusion_rules = {
        "unknown_creator": F.isnull("known"),
        "before_first_pledge": ~F.coalesce(has_received_first_pledge(), F.lit(False)),
        "outside_months": ~F.array_contains(billed_months.scalar(), month),
    }
    source_amounts = (
        union_all(df.withColumn("measure", F.lit(name)) for name, df in sources.items())
        .join(raw["creators"].withColumn("known", F.lit(True)), "creator_id", "left")
        .select(
            "measure",
            month,
            "amount",
            first_match(exclusion_rules, "expected").alias("account"),
        )
    )
    measures = (
        {"measure": name, "amount": F.col(name).cast(MONEY_TYPE)} for name in sources
    )
    mart_amounts = mart.select(
        month, explode_rows(*measures), F.lit("stored").alias("account")
    )

    def sum_accounts(*accounts: str) -> Column:
        return sum_if(F.col("account").isin(*accounts), "amount").cast(MONEY_TYPE)

    totals = (
        union_all([source_amounts, mart_amounts])
        .groupBy("measure", month)
        .agg(
            sum_accounts("expected", *exclusion_rules).alias("source_total"),
            *(sum_accounts(reason).alias(reason) for reason in exclusion_rules),
            sum_accounts("stored").alias("mart_total"),
            (sum_accounts("expected") - sum_accounts("stored"))
            .cast(MONEY_TYPE)
            .alias("unexplained"),
            F.bool_or(F.col("account") != "stored").alias("has_source"),
        )
    )
    return totals.filter(F.col("has_source") | (F.col("mart_total") != 0)).drop(
        "has_source"
    )


def _source_amounts(raw: Tables) -> dict[str, DataFrame]:
    """Recompute four mart measures by creator and month, independently of the mart's code."""

    def aggregate_monthly(
        df: DataFrame, timestamp_column: str, amount: Column
    ) -> DataFrame:
        month = month_start(timestamp_column).alias("month_start_date")
        timestamped_df = df.filter(F.isnotnull(timestamp_column))
        return timestamped_df.groupBy("creator_id", month).agg(
            amount.cast(MONEY_TYPE).alias("amount")
        )

    transactions = raw["payment_transactions"]
    revenue_transactions = transactions.filter(is_revenue())
    billing_counts = transactions.groupBy(
        "pledge_id", month_start("transaction_at").alias("billed")
    ).count()
    billed_pledges = billing_counts.join(
        raw["pledges"].filter(is_active()), "pledge_id"
    )
    mrr = F.sum(F.col("count") * F.col("pledge_amount_usd"))
    views = raw["engagement_events"].filter(F.col("event_type") == "view")
    return {
        "gross_revenue_usd": aggregate_monthly(
            revenue_transactions, "transaction_at", sum_usd("gross_amount_usd")
        ),
        "gross_mrr_usd": aggregate_monthly(billed_pledges, "billed", mrr),
        "posts_published": aggregate_monthly(
            raw["posts"], "published_at", F.count_distinct("post_id")
        ),
        "total_views": aggregate_monthly(views, "event_at", F.count("*")),
    }
