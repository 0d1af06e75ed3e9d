"""Tests for the CLI, run in the shared test SparkSession."""

import shlex

import pytest

from pledgemart.cli import main
from pledgemart.jobs import JOBS
from pledgemart.models.mart import get_mart_table
from pledgemart.sources.warehouse import Warehouse
from tests.support import assert_matches_reference_sql, write_export


@pytest.fixture
def run(spark, small_export, capsys):
    def run_cli(line, data_dir=small_export):
        status = main([*shlex.split(line), "--input", str(data_dir)])
        return status, capsys.readouterr().out

    return run_cli


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in listed if description] == list(JOBS)


def test_run_command_saves_full_result(spark, run, small_export, tmp_path):
    assert run(
        f"run stg_patrons --as-of 2025-01-01T01:00+01:00 --save {tmp_path}/out"
    ) == (0, "")
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/out"), "stg_patrons", small_export
    )


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("test --model patrons", 0),
        ("test --model engagement_events", 1),
        ("freshness --as-of 2025-01-01 --max-hours 9000", 0),
        ("freshness --as-of 2030-01-01", 1),
    ],
)
def test_exit_status_reflects_check_result(run, line, status):
    assert run(line)[0] == status


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("metrics total_revenue --by plan --where plan=pro,lite", "|pro"),
        ("sql 'SELECT max(year) + :n FROM dim_date' --parameter n=1", "2031"),
        ("show stg_tiers --rows 2", "price_bucket"),
        ("describe creator_monthly_performance", "alert_below=90"),
        (
            "why revenue --before 2024-01-01 2024-02-01 --after 2024-06-01 2024-07-01",
            "2024-06-01",
        ),
    ],
)
def test_query_commands_print_to_stdout(run, line, expected):
    status, stdout = run(line)
    assert status == 0 and expected in stdout


def test_build_refresh_stream_and_superseded_commands(run, tmp_path):
    for _ in range(2):
        assert "|4018" in run(f"build --select time_spine --output {tmp_path}")[1]
    assert "updated_at" in run(f"refresh --output {tmp_path}")[1]
    assert "current_mrr_usd" in run(f"stream stream_current_mrr --output {tmp_path}")[1]
    (superseded_dir,) = run("superseded", tmp_path)[1].splitlines()
    assert superseded_dir.startswith(f"file:{tmp_path}/marts/time_spine/")


def test_failures_are_stored_when_output_is_set(spark, run, small_export, tmp_path):
    assert run(f"test --output {tmp_path}")[0] == 1
    failures_df = spark.table("audit.test_failures")
    assert_matches_reference_sql(failures_df, "stored_test_failures", small_export)


def test_score_command_uses_saved_model(run, tmp_path):
    assert run(f"run churn_prediction --as-of 2025-01-01 --output {tmp_path}")[0] == 0
    status, stdout = run(f"score --as-of 2025-01-15 --output {tmp_path}")
    assert status == 0 and "|pl_" in stdout


def test_reopens_warehouse_and_validates_published_mart(spark, run, tmp_path):
    # A synthetic export that passes all data quality tests.
    payment = {"transaction_type": "pledge_payment", "transaction_status": "succeeded"}
    creator = {"creator_id": "x", "first_pledge_received_at": "2020-01-01"}
    export = write_export(
        tmp_path / "export", creators=[creator], payment_transactions=[payment]
    )
    warehouse_dir = tmp_path / "warehouse"
    run(f"build --select creator_monthly_performance --output {warehouse_dir}", export)
    assert "|pro" in run("sql 'SELECT plan_type FROM stg_creators'", warehouse_dir)[1]
    assert run("sign-off", warehouse_dir)[0] == 0

    mart = get_mart_table(Warehouse(spark, str(warehouse_dir)))
    mart.replace(mart.read().union(mart.read()))
    assert run(f"test --output {warehouse_dir}", export)[0] == 1
    status, stdout = run("sign-off --model stg_creators", warehouse_dir)
    assert status == 1 and "|-10.00" in stdout
