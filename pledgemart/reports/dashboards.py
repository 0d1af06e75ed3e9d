"""Aggregate tables for the platform, creator, health and engagement dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_columns
from pledgemart.functions.money import to_cents, sum_usd
from pledgemart.functions.ratios import rounded_mean
from pledgemart.models.activity import MeasureGroup
from pledgemart.models.mart import load_mart
from pledgemart.operators.joins import join_null_safe
from pledgemart.session import run_concurrently
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import StoredTable, TableVersion
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

GRAIN = ["month_start_date", "creator_category"]

DASHBOARDS = {
    "platform": ["gross_mrr_usd", "active_patrons", "gross_revenue_usd"],
    "creator": ["top_creator_id", "top_creator_mrr_usd"],
    "health": ["avg_churn_rate", "avg_decline_rate", "avg_collection_rate"],
    "engagement": ["total_views", "total_likes", "total_comments"],
}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Refresh the four dashboards and return their stored metrics per month and category."""
    warehouse = Warehouse.at(spark, output)
    measure_groups = (
        MeasureGroup.PLEDGES | MeasureGroup.PAYMENTS | MeasureGroup.ENGAGEMENT
    )
    refresh_dashboards(warehouse, load_mart(spark, data_dir, measure_groups))
    dashboard_dfs = [dashboard_table(warehouse, name).read() for name in DASHBOARDS]
    return reduce(
        lambda left, right: join_null_safe(left, right, GRAIN, "inner"), dashboard_dfs
    )


def dashboard_table(warehouse: Warehouse, dashboard: str) -> StoredTable:
    """Return the table that stores a dashboard's metrics."""
    comment = f"Figures of the {dashboard} dashboard per month and category"
    return warehouse.table(MARTS, f"dashboard_{dashboard}", comment=comment)


def compute_dashboard_metrics(mart: DataFrame) -> DataFrame:
    """Compute the metrics for all dashboards. Ties for top MRR go to the lowest creator ID."""
    sort_key = F.struct(-to_cents("gross_mrr_usd"), "creator_id")
    return mart.groupBy(*GRAIN).agg(
        sum_usd("gross_mrr_usd").alias("gross_mrr_usd"),
        sum_usd("gross_revenue_usd").alias("gross_revenue_usd"),
        F.min(sort_key)["creator_id"].alias("top_creator_id"),
        F.max("gross_mrr_usd").alias("top_creator_mrr_usd"),
        rounded_mean("patron_churn_rate_pct").alias("avg_churn_rate"),
        rounded_mean("decline_rate_pct").alias("avg_decline_rate"),
        rounded_mean("collection_rate_pct").alias("avg_collection_rate"),
        *sum_columns("active_patrons", "total_views", "total_likes", "total_comments"),
    )


def refresh_dashboards(warehouse: Warehouse, mart: DataFrame) -> None:
    """Overwrite all dashboard tables.

    Metrics are computed in a single pass over the mart to keep the dashboards consistent. No table
    is published until all have been written.
    """
    tables = {name: dashboard_table(warehouse, name) for name in DASHBOARDS}
    with ScratchSpace(warehouse.spark) as scratch:
        metrics = scratch.materialize(compute_dashboard_metrics(mart))

        def write_draft(name: str) -> TableVersion:
            return tables[name].draft(metrics.select(*GRAIN, *DASHBOARDS[name]))

        drafts = run_concurrently(warehouse.spark, write_draft, tables)
    for table, draft in zip(tables.values(), drafts, strict=True):
        table.publish(draft)
