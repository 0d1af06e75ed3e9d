"""Tests for data quality checks on synthetic records. Each defect must fail only its own check."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pledgemart.quality.column_tests import (
    UNIQUE,
    ColumnTest,
    all_passed,
    count_values,
    data_test_suite,
    find_failures,
    stored_test_failures,
)
from pledgemart.quality.freshness import all_fresh, source_freshness
from pledgemart.quality.integrity import events_outside_pledges, required_column_audit
from tests.support import at, parse_records, values, write_export

LOAD_METADATA = {"_loaded_at": "2024-12-31"}
VALID_RECORDS = {
    "creators": {"creator_id": "x", "first_pledge_received_at": "2020-01-01"},
    "patrons": {"patron_id": "x"},
    "tiers": {},
    "pledges": {"pledge_status": "active"},
    "payment_transactions": {
        "transaction_type": "refund",
        "transaction_status": "pending",
    },
    "posts": {"post_id": "x"},
    "engagement_events": {"event_type": "view"},
}


def write_export_with_invalid_records(folder, **overrides_by_table):
    """Write one valid record per table, plus an extra record for each table given overrides."""
    tables = {name: [record | LOAD_METADATA] for name, record in VALID_RECORDS.items()}
    for name, overrides in overrides_by_table.items():
        tables[name].append(VALID_RECORDS[name] | overrides)
    return write_export(folder, **tables)


def test_valid_tables_pass_all_36_tests(spark, tmp_path):
    results = data_test_suite(spark, write_export_with_invalid_records(tmp_path))
    assert results.count() == 36 and all_passed(results)


@pytest.mark.parametrize(
    ("model", "column", "value", "test"),
    [
        ("posts", "post_id", "x", "unique"),
        ("tiers", "creator_id", None, "not_null"),
        ("pledges", "patron_id", "X", "relationships"),
        ("engagement_events", "event_type", "view ", "accepted_values"),
    ],
)
def test_invalid_value_fails_only_matching_test(
    spark, tmp_path, model, column, value, test
):
    results = data_test_suite(
        spark, write_export_with_invalid_records(tmp_path, **{model: {column: value}})
    )
    assert values(results.filter("NOT passed")) == [(model, column, test, 1, False)]


def test_suite_can_be_filtered_by_model(spark, tmp_path):
    export = write_export_with_invalid_records(tmp_path, posts={})
    assert all_passed(data_test_suite(spark, export, "tiers"))
    assert not all_passed(data_test_suite(spark, export, "posts"))
    with pytest.raises(ValueError, match="No tests are declared"):
        data_test_suite(spark, export, "invoices")


@pytest.mark.parametrize("rows", [2_000_000, 4_000_000])
def test_partition_size_stays_bounded_as_key_count_grows(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    value_counts = count_values(
        {"log": session.range(rows)}, [ColumnTest("log", "id", UNIQUE)]
    )
    partition_sizes = value_counts.groupBy(F.spark_partition_id()).count()
    [(max_rows, total_rows)] = values(partition_sizes, F.max("count"), F.sum("count"))
    assert max_rows < 800_000 and total_rows == rows


def test_uniqueness_check_is_exact_for_skewed_rare_and_null_keys(spark):
    key_expr = (
        "CASE WHEN id < 400000 THEN -1 WHEN id >= 700000 THEN id % 299998 END AS key"
    )
    tables = {
        "log": spark.range(1_000_000).selectExpr(key_expr),
        "other": spark.range(-1, 2),
    }
    tests = [ColumnTest("log", "key", UNIQUE), ColumnTest("other", "id", UNIQUE)]
    assert values(
        find_failures(tables, tests), "model", "failing_value", "row_count"
    ) == [
        ("log", "-1", 400_000),
        ("log", "100004", 2),
        ("log", "100005", 2),
    ]


def test_stored_failures_are_cleared_when_test_passes(spark, warehouse, tmp_path):
    invalid_export = write_export_with_invalid_records(tmp_path / "broken", posts={})
    valid_export = write_export_with_invalid_records(tmp_path / "repaired")
    failures = stored_test_failures(spark, invalid_export, warehouse)
    assert values(failures) == [("posts", "post_id", "unique", "x", 2)]
    assert values(stored_test_failures(spark, valid_export, warehouse)) == []


def test_nulls_in_required_columns_are_counted(spark, tmp_path):
    audit = required_column_audit(
        spark, write_export_with_invalid_records(tmp_path, tiers={"tier_rank": None})
    )
    assert values(audit.filter("null_rows > 0")) == [("tiers", "tier_rank", 1)]


def test_freshness_threshold_is_exactly_one_day(spark, tmp_path):
    export = write_export_with_invalid_records(tmp_path)
    cutoff = at("2025-01-01")
    assert all_fresh(source_freshness(spark, export, cutoff))
    assert not all_fresh(
        source_freshness(spark, export, cutoff + timedelta(microseconds=1))
    )


def test_pledge_period_bounds_are_inclusive_for_any_duration(spark, tmp_path):
    pledges = """
        started_at       | ended_at
        2024-01-01T12:00 | 2024-01-05T12:00
        2024-01-07T08:00 | 2024-01-07T09:00
        2024-01-07T20:00 |
        2024-01-06T23:00 | 2024-01-06T01:00
    """
    events = """
        event_id  | patron_id | event_at
        first     | x         | 2024-01-01T12:00
        last      | x         | 2024-01-05T12:00
        backwards | x         | 2024-01-06T12:00
        brief     | x         | 2024-01-07T09:00
        between   | x         | 2024-01-07T10:00
        open      | x         | 2030-01-01
        stranger  | y         | 2024-01-02
    """
    export = write_export(
        tmp_path,
        pledges=parse_records(pledges),
        engagement_events=parse_records(events),
    )
    assert values(events_outside_pledges(spark, export), "event_id", "reason") == [
        ("backwards", "outside_period"),
        ("between", "outside_period"),
        ("stranger", "never_pledged"),
    ]
