"""Tests for querying a stored mart: named metrics, metadata-driven reports and ad-hoc SQL."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pledgemart.jobs import JOBS
from pledgemart.models.activity import CREATOR_MONTH_KEYS
from pledgemart.models.mart import creator_monthly_performance, load_mart
from pledgemart.plans.raw_layer import store_raw_tables
from pledgemart.reports import health
from pledgemart.reports.adhoc import RELATIONS, adhoc_analysis, describe, preview
from pledgemart.reports.dashboards import (
    DASHBOARDS,
    dashboard_table,
    refresh_dashboards,
)
from pledgemart.reports.metrics import metrics_by_time_grain, query_metrics, roll_up
from pledgemart.sources.local import create_local_df
from pledgemart.sources.schemas import TABLES_BY_NAME
from pledgemart.sources.warehouse import Warehouse
from tests.support import assert_matches_reference_sql, values


@pytest.fixture(scope="module")
def built(spark, awkward_export):
    """Load the edge-case export into a warehouse, build the mart and return the root path."""
    warehouse = Warehouse.at(spark, None)
    store_raw_tables(warehouse, awkward_export, list(TABLES_BY_NAME.values()))
    creator_monthly_performance(spark, warehouse.root, warehouse)
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "health_alerts",
        "mart_rollup_declared",
        "top_creators_latest_month",
        "kpi_summary",
    ],
)
def test_warehouse_reports_read_only_mart_files(spark, built, awkward_export, name):
    report = JOBS[name](spark, built)
    assert all("/marts/" in path for path in report.inputFiles())
    assert_matches_reference_sql(report, name, awkward_export)


def test_metrics_are_filtered_by_declared_dimensions(spark, built):
    filters = {
        "category": ["games", None, "') OR ('1' = '1"],
        "report_year": ["2024-01-01"],
    }
    actual = query_metrics(
        load_mart(spark, built), ["total_revenue"], ["plan"], filters
    )
    predicate = (
        "nvl(creator_category, 'games') = 'games' AND year(month_start_date) = 2024"
    )
    expected = (
        load_mart(spark, built)
        .filter(predicate)
        .groupBy("plan_type")
        .sum("gross_revenue_usd")
    )
    assert values(actual) == values(expected) != []


@pytest.mark.parametrize(
    "question",
    [
        {"metrics": ["gross_revenue_usd"]},
        {"metrics": ["patrons"], "by": ["creator_name"]},
        {"metrics": ["patrons"], "by": ["report_day"]},
        {"metrics": ["patrons"], "where": {"plan_type": ["pro"]}},
    ],
)
def test_rejects_undeclared_metrics_and_dimensions(spark, built, question):
    with pytest.raises(ValueError, match="Unknown"):
        query_metrics(load_mart(spark, built), **question)


def test_rejects_time_grain_finer_than_mart(spark, built):
    with pytest.raises(ValueError, match="Unknown grain 'week'"):
        metrics_by_time_grain(spark, built, grains=["week"])


def test_alerts_and_rollups_use_mart_column_metadata(spark):
    mart = create_local_df(
        spark, [("ann", 1, 2), ("ann", 2, 6)], *CREATOR_MONTH_KEYS, "n"
    )
    mart = mart.withMetadata("n", {"aggregation": "average", "alert_above": 2})
    assert values(health.find_breaches(mart)) == [("ann", 2, "n", 6, 2)]
    assert values(roll_up(mart, "creator_id")) == [("ann", 2, 4.0)]


@pytest.mark.parametrize(
    ("bands", "rates"),
    [
        (health.CHURN_BANDS, ["4.99", "5", "10", "10.01"]),
        (health.COLLECTION_BANDS, ["95.01", "95", "90", "89.99"]),
        (health.DECLINE_BANDS, ["9.99", "10", "15", "15.01"]),
    ],
)
def test_rate_at_threshold_is_graded_as_warning(spark, bands, rates):
    graded = spark.range(1).select(
        *(bands.grade(F.expr(rate)) for rate in [*rates, "NULL"])
    )
    assert values(graded) == [("healthy", "warning", "warning", "critical", None)]


def test_kpi_summary_registers_creator_kpi_view(spark, built, awkward_export):
    health.kpi_summary(spark, built)
    assert_matches_reference_sql(
        spark.table(health.KPI_VIEW), "creator_kpis", awkward_export
    )


def test_refresh_overwrites_all_dashboards(spark, warehouse, built):
    mart = load_mart(spark, built)
    for category in ("games", "music"):
        refresh_dashboards(warehouse, mart.filter(mart.creator_category == category))
    for name in DASHBOARDS:
        dashboard = dashboard_table(warehouse, name).read()
        assert set(values(dashboard, "creator_category")) == {("music",)}


def test_ranked_reports_are_sorted_descending(spark, built):
    views = [
        row.total_views
        for row in JOBS["engagement_by_category"](spark, built).collect()
    ]
    assert views == sorted(views, reverse=True)


def test_ad_hoc_sql_accepts_parameters(spark, built):
    query = "SELECT DISTINCT price_bucket FROM STG_TIERS WHERE price_usd > :least"
    result = adhoc_analysis(spark, built, query, {"least": Decimal(30)})
    assert values(result) == [("whale",)]


def test_every_relation_can_be_previewed_and_described(spark, built):
    for name in RELATIONS:
        preview_df = preview(spark, built, name, rows=3)
        assert len(values(preview_df)) == 3
        assert describe(spark, built, name).count() == len(preview_df.columns)
    with pytest.raises(ValueError, match="Unknown table or model"):
        preview(spark, built, "invoices")
