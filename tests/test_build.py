"""Tests for selecting models, building them and resuming failed runs."""

import re

import pytest

from pledgemart.models.mart import MART_NAME, get_mart_table
from pledgemart.plans import build
from pledgemart.plans.build import (
    BuildError,
    csv_to_mart_run,
    daily_build,
    select_models,
)
from pledgemart.sources.schemas import RAW_TABLES
from pledgemart.sources.warehouse import MARTS, RAW, STAGING, Warehouse
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    at,
    stop_before_publishing,
    values,
    write_export,
    written_plans,
)


@pytest.mark.parametrize(
    ("selectors", "expected"),
    [
        (["stg_posts"], ["stg_posts"]),
        (["stg_posts+"], ["stg_posts", MART_NAME]),
        (["stg_patrons+"], ["stg_patrons"]),
        (["tag:core", "stg_tiers"], ["stg_tiers", MART_NAME]),
        (["layer:marts"], ["time_spine", MART_NAME]),
    ],
)
def test_selects_models_in_dependency_order(selectors, expected):
    assert [model.name for model in select_models(selectors)] == expected


def test_mart_depends_on_all_staging_views_except_patrons():
    excluded = set(select_models()) - set(select_models([f"+{MART_NAME}"]))
    assert {model.name for model in excluded} == {"stg_patrons", "time_spine"}


def test_rejects_unmatched_selector():
    with pytest.raises(ValueError, match="tag:weekly"):
        select_models(["tag:weekly"])


def test_view_retains_build_as_of_time(spark, warehouse, tmp_path):
    add_file(tmp_path, "patrons", [{"created_at": "2024-01-15"}])
    result = daily_build(
        spark, str(tmp_path), warehouse, at("2024-04-14"), ["stg_patrons"]
    )
    assert values(result) == [("stg_patrons", "view", 1)]
    view = spark.table(warehouse.qualified(STAGING, "stg_patrons"))
    assert values(view, "account_age_months") == [(2,)]


def test_failure_skips_downstream_models_and_run_can_resume(spark, warehouse, tmp_path):
    for table in RAW_TABLES:
        if table.name != "tiers":
            add_file(tmp_path, table.name, [{}])
    with pytest.raises(BuildError) as exc_info:
        daily_build(spark, str(tmp_path), warehouse, run_id="monday")
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["stg_tiers"],
        [MART_NAME],
    )
    assert not get_mart_table(warehouse).exists()

    add_file(tmp_path, "tiers", [{}])
    resumed = daily_build(spark, str(tmp_path), warehouse, run_id="monday")
    assert_matches_reference_sql(resumed, "daily_build", tmp_path)
    assert warehouse.table(MARTS, "time_spine").current().number == 1


def test_shuffles_transactions_once_and_never_shuffles_final_rows(
    spark_at_scale, warehouse, small_export
):
    target = Warehouse(spark_at_scale, warehouse.root, warehouse.prefix)
    with written_plans() as plans:
        daily_build(spark_at_scale, small_export, target, select=[MART_NAME])
    downstream_plan, upstream_plan = plans[-1].split("md5(")
    assert "Exchange" not in downstream_plan and "REBALANCE" in upstream_plan
    assert len(re.findall(r"Exchange hashpartitioning\(pledge_id", upstream_plan)) == 2

    mart = get_mart_table(target)
    assert len(mart.read().inputFiles()) == len(mart.months())
    assert_matches_reference_sql(mart.read(), MART_NAME, small_export)


def test_null_duplicate_and_skewed_pledge_ids_preserve_join_cardinality(
    spark_at_scale, warehouse, tmp_path
):
    # Synthetic records.
    active = {"creator_id": "ann", "pledge_status": "active", "pledge_amount_usd": 10}
    patrons = [("hot", "pat"), ("twice", None), ("twice", None), (None, "sam")]
    billed_pledge_ids = 50 * ["hot"] + 20 * [None] + ["twice", "unknown"]
    data_dir = write_export(
        tmp_path / "export",
        creators=2 * [{"creator_id": "ann", "first_pledge_received_at": "2020-01-01"}],
        pledges=[
            active | {"pledge_id": pledge, "patron_id": patron}
            for pledge, patron in patrons
        ],
        payment_transactions=[{"pledge_id": pledge} for pledge in billed_pledge_ids],
    )
    target = Warehouse(spark_at_scale, warehouse.root, warehouse.prefix)
    daily_build(spark_at_scale, data_dir, target, select=[MART_NAME])
    metric_columns = "active_patrons", "gross_mrr_usd", "avg_pledge_amount_usd"
    assert values(get_mart_table(target).read(), *metric_columns) == 2 * [(2, 520, 10)]


def test_interrupted_run_resumes_without_reloading_raw_tables(
    spark, warehouse, small_export
):
    with stop_before_publishing(MART_NAME):
        csv_to_mart_run(spark, small_export, warehouse, run_id="first")
    resumed = csv_to_mart_run(spark, small_export, warehouse, run_id="first")

    assert_matches_reference_sql(resumed, "csv_to_mart_run", small_export)
    assert {warehouse.raw_table(table).current().number for table in RAW_TABLES} == {1}
    assert build.results_table(warehouse).read().count() == 36
    assert spark.table(warehouse.qualified(RAW, "dim_date")).count() == 4018
