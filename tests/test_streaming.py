"""Tests that streams match batch results on synthetic data, despite out-of-order rows and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from pledgemart.jobs import JOBS, JOBS_BY_AREA
from pledgemart.sources.warehouse import MARTS
from pledgemart.streaming.engagement import stream_engagement_sessions
from pledgemart.streaming.payments import stream_unrecovered_payments
from pledgemart.streaming.pledges import stream_current_mrr
from pledgemart.streaming.runner import BATCH_ID, Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    stop_before_publishing,
    values,
)

# The (source table, sink table) pair for each streaming job.
STREAMING_JOBS = {
    "stream_transaction_ingest": ("payment_transactions", "current_transactions"),
    "stream_creator_revenue": ("payment_transactions", "live_creator_revenue"),
    "stream_decline_monitor": ("payment_transactions", "live_decline_windows"),
    "stream_unrecovered_payments": ("payment_transactions", "unrecovered_payments"),
    "stream_creator_engagement": ("engagement_events", "live_creator_engagement"),
    "stream_engagement_sessions": ("engagement_events", "engagement_sessions"),
    "stream_current_mrr": ("pledge_updates", "live_creator_mrr"),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that adds a source file, processes available data and returns the sink table."""

    def run(job, *records):
        add_file(tmp_path, STREAMING_JOBS[job.__name__][0], records)
        return job(spark, str(tmp_path), warehouse, Pace(max_files=1))

    return run


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS_BY_AREA["streaming"]])
def test_handles_out_of_order_rows_and_mid_batch_failure(deliver, tmp_path, name):
    (source, sink), tables = STREAMING_JOBS[name], generate_edge_case_tables(seed=3)
    rows = random.Random(name).sample(tables[source], len(tables[source]))
    add_file(tmp_path, "pledges", tables["pledges"])

    assert_matches_reference_sql(deliver(JOBS[name], *rows[8::2]), name, tmp_path)
    with stop_before_publishing(sink):
        deliver(JOBS[name], *rows[9::2])
    assert_matches_reference_sql(deliver(JOBS[name], *rows[:8]), name, tmp_path)


@pytest.mark.parametrize(
    "name", ["stream_creator_revenue", "stream_engagement_sessions"]
)
def test_replay_of_published_but_uncommitted_batch_is_idempotent(
    deliver, tmp_path, name
):
    source, sink = STREAMING_JOBS[name]
    rows = generate_edge_case_tables(seed=4)[source]
    with stop_before_publishing(sink, step="sync_catalog"):
        deliver(JOBS[name], *rows[:100])
    assert_matches_reference_sql(deliver(JOBS[name], *rows[100:200]), name, tmp_path)


def test_late_event_merges_sessions_across_month_boundary(deliver):
    events = [{"event_at": "2024-01-31 23:40"}, {"event_at": "2024-02-01 00:40"}]
    assert values(deliver(stream_engagement_sessions, *events), "event_count") == [
        (1,),
        (1,),
    ]
    merged_sessions = deliver(
        stream_engagement_sessions, {"event_at": "2024-02-01 00:10"}
    )
    assert values(merged_sessions, "event_count") == [(3,)]


def test_file_with_old_modification_time_is_processed(deliver, tmp_path):
    deliver(stream_engagement_sessions, {})
    add_file(tmp_path, "engagement_events", [{}])
    os.utime(max((tmp_path / "engagement_events.parquet").iterdir()), (1, 1))
    assert values(deliver(stream_engagement_sessions), "event_count") == [(2,)]


def test_rejects_existing_sink_without_checkpoint(spark, warehouse, deliver):
    warehouse.table(MARTS, "engagement_sessions").replace(spark.range(1), {BATCH_ID: 0})
    with pytest.raises(RuntimeError, match="_checkpoint is missing"):
        deliver(stream_engagement_sessions, {})


def test_failed_payment_expires_and_is_cleared_by_late_success(deliver):
    def ingest_and_get_states(pledge_id, status, timestamp):
        row = {
            "pledge_id": pledge_id,
            "transaction_status": status,
            "transaction_at": timestamp,
        }
        unrecovered = deliver(
            stream_unrecovered_payments, {**row, "transaction_type": "pledge_payment"}
        )
        return values(unrecovered, "state")

    assert ingest_and_get_states("mine", "failed", "2024-01-28") == [("waiting",)]
    assert ingest_and_get_states("other", "succeeded", "2024-06-02") == [("expired",)]
    assert ingest_and_get_states("other", "failed", "2024-05-30") == [("expired",)]
    assert ingest_and_get_states("mine", "succeeded", "2024-02-04") == []


def test_stream_starts_with_empty_source_directory(spark, warehouse, deliver, tmp_path):
    active_pledge = {
        "pledge_id": "only",
        "creator_id": "ann",
        "pledge_status": "active",
    }
    add_file(tmp_path, "pledges", [active_pledge])
    (tmp_path / "pledge_updates.parquet").mkdir()
    assert values(stream_current_mrr(spark, str(tmp_path), warehouse)) == [
        ("ann", 1, 1, 1, 10)
    ]
    updated_mrr = deliver(
        stream_current_mrr, {**active_pledge, "update_id": 1, "creator_id": "bob"}
    )
    assert values(updated_mrr) == [("bob", 1, 1, 1, 10)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_transaction_ingest",
        "stream_engagement_sessions",
        "stream_creator_engagement",
    ],
)
def test_insert_into_existing_partition_does_not_rewrite_files(
    spark, warehouse, deliver, name
):
    files_before = set(
        deliver(JOBS[name], *({"creator_id": f"c{n}"} for n in range(50))).inputFiles()
    )
    (new_file,) = (
        set(deliver(JOBS[name], {"creator_id": "new"}).inputFiles()) ^ files_before
    )
    assert spark.read.parquet(new_file).count() == 1
    assert (
        spark.table(warehouse.qualified(MARTS, STREAMING_JOBS[name][1])).count() == 51
    )


def test_pledge_update_writes_incrementally_without_rereading_export(deliver, tmp_path):
    def make_pledge(index, **overrides):
        ids = {"pledge_id": f"p{index}", "creator_id": f"c{index % 400}"}
        return {**ids, "pledge_status": "active", **overrides}

    def list_data_files():
        return set((tmp_path / "warehouse").rglob("part-*.parquet"))

    add_file(tmp_path, "pledges", map(make_pledge, range(800)))
    deliver(stream_current_mrr, make_pledge(7, update_id=1, pledge_status="cancelled"))
    files_before = list_data_files()

    add_file(tmp_path, "pledges", [], part=0)
    totals = deliver(
        stream_current_mrr, make_pledge(407, update_id=2, pledge_status="cancelled")
    )
    assert values(totals.filter("active_pledges != 2")) == [("c7", 2, 0, 0, 0)]
    assert totals.count() == 400
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in list_data_files() - files_before
        )
        < 80
    )
