"""Tests for incremental merges into the mart and pledge tables. All records are synthetic."""

import logging
import re

import pytest

from pledgemart.models.activity import ACTIVITY_TIMESTAMP_COLUMNS
from pledgemart.models.mart import MART_NAME, load_mart
from pledgemart.plans.incremental import IncrementalMart
from pledgemart.plans.pledge_changes import (
    current_table,
    history_table,
    pledge_history,
    pledge_upsert,
)
from pledgemart.sources.raw import raw_tables
from pledgemart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    stop_before_publishing,
    values,
    write_export,
    written_plans,
)


def make_payment(creator, transaction_at, loaded_at):
    return {
        "pledge_id": f"to_{creator}",
        "creator_id": creator,
        "transaction_type": "pledge_payment",
        "transaction_status": "succeeded",
        "transaction_at": transaction_at,
        "_loaded_at": loaded_at,
    }


def pledge(creator):
    return {
        "pledge_id": f"to_{creator}",
        "creator_id": creator,
        "pledge_status": "active",
    }


@pytest.fixture
def export(tmp_path):
    """Write an export with ann billed in January, April and May, and bob in January and March."""
    billed_months = {"ann": ["01", "04", "05"], "bob": ["01", "03"]}
    creator_fields = {"first_pledge_received_at": "2024-01-01"}
    write_export(
        tmp_path / "export",
        creators=[{"creator_id": name, **creator_fields} for name in billed_months],
        pledges=map(pledge, billed_months),
        payment_transactions=[
            make_payment(name, f"2024-{month}-01", f"2024-{month}-02")
            for name, months in billed_months.items()
            for month in months
        ],
        posts=[{"creator_id": "bob", "published_at": "2024-06-01", "_loaded_at": None}],
    )
    return tmp_path / "export"


@pytest.fixture
def target(spark, warehouse, export):
    incremental = IncrementalMart(warehouse)
    incremental.refresh(raw_tables(spark, str(export)))
    return incremental


@pytest.fixture
def refresh(spark, target, export, caplog):
    """Refresh the mart, check it against the reference SQL, and return whether it was rebuilt."""

    def run_refresh(full=False):
        caplog.clear()
        with caplog.at_level(logging.INFO, "pledgemart"):
            target.refresh(raw_tables(spark, str(export)), full)
        assert_matches_reference_sql(target.mart.read(), MART_NAME, export)
        return "Rebuilding" in caplog.text

    return run_refresh


def get_last_written_keys(target):
    rows = values(target.mart.read(), "updated_at", "creator_id", "month_start_date")
    return [(creator, month.month) for ts, creator, month in rows if ts == rows[-1][0]]


def test_late_arriving_row_updates_its_month_and_next_billed_month(
    export, target, refresh
):
    may_files = target.mart.read(["2024-05-01"]).inputFiles()
    add_file(
        export,
        "payment_transactions",
        [make_payment("ann", "2024-01-09", "2024-06-01")],
    )
    assert not refresh()
    assert get_last_written_keys(target) == [("ann", 1), ("ann", 4)]
    assert target.mart.read(["2024-05-01"]).inputFiles() == may_files

    version = target.mart.current()
    assert not refresh()
    assert target.mart.current() == version
    assert refresh(full=True)


def test_retried_merge_adds_new_month_for_rows_with_null_loaded_at(
    export, target, refresh
):
    add_file(export, "payment_transactions", [make_payment("ann", "2024-06-01", None)])
    with stop_before_publishing(MART_NAME):
        refresh()
    assert not refresh()
    assert get_last_written_keys(target) == [("ann", 6), ("bob", 6)]

    add_file(export, "payment_transactions", [make_payment("bob", "2024-03-09", None)])
    assert not refresh()
    assert get_last_written_keys(target) == [("bob", 3)]


def test_unmergeable_changes_trigger_full_rebuild(export, refresh):
    add_file(
        export,
        "payment_transactions",
        [make_payment("bob", "2024-01-09", "2024-01-10")],
    )
    assert refresh()


def test_pledge_and_creator_changes_recompute_only_affected_creators(
    export, target, refresh
):
    creator_fields = {
        "first_pledge_received_at": "2024-01-01",
        "last_post_at": "2024-06-01",
    }
    ann, bob = ({"creator_id": name, **creator_fields} for name in ("ann", "bob"))
    version = target.mart.current()
    add_file(export, "creators", [ann, bob], part=0)
    assert not refresh() and target.mart.current() == version

    add_file(
        export,
        "pledges",
        [pledge("ann"), pledge("bob") | {"creator_id": "gone"}],
        part=0,
    )
    add_file(
        export,
        "creators",
        [ann, bob | {"first_pledge_received_at": "2024-03-01"}],
        part=0,
    )
    assert not refresh()
    assert get_last_written_keys(target) == [("bob", 3), ("bob", 4), ("bob", 5)]


def test_merge_scans_source_once_for_new_rows_and_once_per_measure_group(
    export, refresh
):
    add_file(
        export,
        "payment_transactions",
        [make_payment("ann", "2024-06-09", "2024-06-10")],
    )
    with written_plans() as plans:
        assert not refresh()
    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet\]", "\n".join(plans))
    scan_counts = {
        name: scanned_tables.count(name) for name in ACTIVITY_TIMESTAMP_COLUMNS
    }
    assert scan_counts == {
        "payment_transactions": 3,
        "posts": 2,
        "engagement_events": 2,
    }


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_merge_of_edge_case_rows_matches_full_rebuild(
    request, tmp_path, export, caplog, session
):
    spark = request.getfixturevalue(session)
    target = IncrementalMart(
        Warehouse(spark, str(tmp_path / "warehouse"), in_catalog=False)
    )
    target.refresh(raw_tables(spark, str(export)))

    late_payment = make_payment("ann", "2024-03-09", "2024-07-01")
    edge_case_rows = [
        late_payment,
        late_payment,
        late_payment | {"creator_id": "stranger"},
        late_payment | {"creator_id": None, "_loaded_at": None},
        late_payment | {"pledge_id": None},
        late_payment
        | {"creator_id": None, "pledge_id": None, "transaction_at": "2024-06-01"},
    ]
    add_file(export, "payment_transactions", edge_case_rows)
    event = {"creator_id": "ann", "patron_id": None, "event_at": "2024-05-02"}
    add_file(export, "engagement_events", [event, event, event | {"creator_id": None}])
    expected = values(load_mart(spark, str(export)).drop("updated_at"))

    # A row with a null timestamp belongs to no month, so merging it is a no-op.
    add_file(export, "payment_transactions", [make_payment("ann", None, None)])
    caplog.clear()
    with caplog.at_level(logging.INFO, "pledgemart"):
        target.refresh(raw_tables(spark, str(export)))

    assert "Rebuilding" not in caplog.text
    assert values(target.mart.read().drop("updated_at")) == expected


@pytest.mark.parametrize(
    ("job", "table"), [(pledge_upsert, current_table), (pledge_history, history_table)]
)
def test_cdc_handles_out_of_order_loads_and_interruption(
    spark, warehouse, tmp_path, job, table
):
    tables = generate_edge_case_tables(seed=2)
    updates = tables["pledge_updates"]
    export = write_export(
        tmp_path, pledges=tables["pledges"][::2], pledge_updates=updates[100:200]
    )
    assert_matches_reference_sql(
        job(spark, export, warehouse, loads=1), job.__name__, export
    )

    add_file(tmp_path, "pledge_updates", updates[200:] + updates[:100])
    add_file(tmp_path, "pledges", tables["pledges"][1::2])
    with stop_before_publishing(table(warehouse).path):
        job(spark, export, warehouse, loads=1)
    assert_matches_reference_sql(
        job(spark, export, warehouse, loads=1), job.__name__, export
    )

    version = table(warehouse).current()
    job(spark, export, warehouse)
    assert table(warehouse).current() == version
