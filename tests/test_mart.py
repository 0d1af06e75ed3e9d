"""Tests for the mart's metric definitions, using hand-calculated expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from pledgemart.models.activity import MeasureGroup
from pledgemart.models.mart import (
    creator_monthly_performance,
    load_latest_month,
    load_mart,
)
from pledgemart.models.mart_columns import get_column_metadata
from pledgemart.models.staging import stg_pledges
from tests.support import at, physical_plan, parse_records, values, write_export

# All records are synthetic. There are no transactions in March, and none for ann in April.
CREATORS = """
creator_id | first_pledge_received_at
ann        | 2024-01-31T23:59
bob        | 2024-02-10
no_record  |
"""
TIERS = """
tier_id | tier_rank
low     | 1
high    | 4
"""
PLEDGES = """
pledge_id | patron_id | creator_id | tier_id | pledge_amount_usd | pledge_status | is_first_pledge
steady    | pat       | ann        | low     | 10                | active        | true
second    | pat       | ann        | high    | 30                | active        |
gone      | sam       | ann        |         | 5                 | churned       | true
other     | sam       | bob        | low     | 8                 | active        | true
hidden    | sam       | no_record  | low     | 8                 | active        | true
"""
TRANSACTIONS = """
pledge_id | creator_id | transaction_type | transaction_status | gross_amount_usd | transaction_at
steady    | ann        | pledge_payment   | failed             | 10               | 2024-01-01
steady    | ann        | pledge_payment   | succeeded          | 10               | 2024-01-03
gone      | ann        | pledge_payment   | succeeded          | 5                | 2024-01-01
other     | bob        | pledge_payment   | succeeded          | 8                | 2024-01-01
steady    | ann        | refund           | succeeded          | 10               | 2024-02-01
hidden    | no_record  | pledge_payment   | succeeded          | 8                | 2024-04-01
steady    | ann        | pledge_payment   | succeeded          | 10               | 2024-05-01
second    | bob        | pledge_payment   | succeeded          | 30               | 2024-05-01
gone      | ann        | pledge_payment   | pending            | 5                | 2024-05-01
"""
POSTS = """
post_id | creator_id | access_level  | published_at
edited  | ann        | public        | 2024-01-05
edited  | ann        | public        | 2024-01-06
locked  | ann        | patrons_only  | 2024-01-07
special | ann        | tier_specific | 2024-01-08
draft   | ann        | public        |
unseen  | ann        | public        | 2024-03-01
"""
EVENTS = """
patron_id | creator_id | event_type | event_at
pat       | ann        | like       | 2024-01-05
pat       | ann        | unlike     | 2024-01-05
passer_by | ann        | share      | 2024-01-06
"""


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("by_hand"),
        creators=parse_records(CREATORS),
        tiers=parse_records(TIERS),
        pledges=parse_records(PLEDGES),
        payment_transactions=parse_records(TRANSACTIONS),
        posts=parse_records(POSTS),
        engagement_events=parse_records(EVENTS),
    )


@pytest.fixture(scope="module")
def stored(spark, export):
    return creator_monthly_performance(spark, export)


@pytest.fixture(scope="module")
def mart(stored):
    return {
        (row.creator_id, row.month_start_date.month): row for row in stored.collect()
    }


def test_mart_covers_billed_months_since_first_recorded_pledge(mart):
    ann = [("ann", month) for month in (1, 2, 4, 5)]
    bob = [("bob", month) for month in (2, 4, 5)]
    assert sorted(mart) == ann + bob


def test_payment_retry_counts_pledge_twice_and_patron_once(mart):
    january = mart["ann", 1]
    assert (january.gross_mrr_usd, january.active_patrons) == (20, 1)
    assert january.avg_pledge_amount_usd == Decimal("8.333333")
    assert (january.collection_rate_pct, january.decline_rate_pct) == (
        75,
        Decimal("33.33"),
    )


def test_current_pledge_status_applies_to_all_billed_months(mart):
    assert [mart["ann", month].churned_mrr_usd for month in (1, 2, 5)] == [5, 0, 5]


def test_refund_counts_toward_mrr_but_not_revenue(mart):
    february = mart["ann", 2]
    assert (february.gross_mrr_usd, february.gross_revenue_usd) == (10, 0)
    assert (february.collection_rate_pct, february.mrr_growth_rate_pct) == (None, -50)


def test_month_over_month_changes_skip_unbilled_months(mart):
    april, may = mart["ann", 4], mart["ann", 5]
    assert (april.mrr_change_usd, april.net_patron_change) == (0, 0)
    assert (may.mrr_change_usd, may.mrr_growth_rate_pct) == (30, 300)
    assert may.patron_churn_rate_pct == 100


def test_undefined_churn_and_decline_are_zero_and_other_rates_null(mart):
    row = mart["bob", 2]
    assert (
        row.patron_churn_rate_pct
        == row.decline_rate_pct
        == row.avg_pledge_amount_usd
        == 0
    )
    assert row.mrr_growth_rate_pct is row.patron_engagement_rate_pct is None


def test_mrr_is_attributed_to_pledge_creator_and_revenue_to_transaction_creator(mart):
    assert (mart["ann", 5].gross_mrr_usd, mart["ann", 5].gross_revenue_usd) == (40, 10)
    assert (mart["bob", 5].gross_mrr_usd, mart["bob", 5].gross_revenue_usd) == (0, 30)


def test_tier_counts_include_multi_tier_patrons_and_exclude_custom_amounts(mart):
    may = mart["ann", 5]
    assert (may.total_patrons, may.tier_1_patrons, may.tier_3_plus_patrons) == (2, 1, 1)


def test_posts_are_deduplicated_and_tier_specific_posts_count_only_in_total(mart):
    january = mart["ann", 1]
    assert (january.posts_published, january.paywalled_posts, january.free_posts) == (
        3,
        1,
        1,
    )


def test_engagement_rate_includes_non_patrons_and_can_exceed_100(mart):
    january = mart["ann", 1]
    assert (january.total_engagement_score, january.patron_engagement_rate_pct) == (
        11,
        200,
    )


def test_rebuild_is_idempotent_except_for_updated_at(spark, export, stored):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    rebuilt_df = creator_monthly_performance(spark, export)
    assert values(rebuilt_df.drop("updated_at")) == values(stored.drop("updated_at"))
    [(old_ts,)], [(new_ts,)] = (
        set(values(df, "updated_at")) for df in (stored, rebuilt_df)
    )
    assert old_ts < started_at <= new_ts


def test_parquet_files_preserve_column_metadata(spark, stored):
    parquet_df = spark.read.parquet(*stored.inputFiles())
    assert len(get_column_metadata(stored, "role")) == 41
    assert (
        len(get_column_metadata(parquet_df, "aggregation")),
        len(get_column_metadata(parquet_df, "kpi")),
    ) == (33, 6)
    assert get_column_metadata(parquet_df, "alert_below") == {"collection_rate_pct": 90}


def test_measure_groups_read_only_required_tables_and_plan_has_no_expand(spark, export):
    files = load_mart(spark, export, MeasureGroup.CONTENT).inputFiles()
    tables = {path.split("/")[-2] for path in files}
    assert tables.isdisjoint({"pledges.parquet", "engagement_events.parquet"})
    assert "Expand" not in physical_plan(load_mart(spark, export))


def test_latest_month_filter_is_pushed_down_to_source_scans(spark, export):
    latest_df = load_latest_month(spark, export, MeasureGroup.ENGAGEMENT)
    assert set(values(latest_df, "month_start_date")) == {(date(2024, 5, 1),)}
    assert "GreaterThanOrEqual(event_at," in physical_plan(latest_df)


def test_latest_month_handles_max_date(spark, tmp_path):
    export = write_export(
        tmp_path,
        creators=[{"first_pledge_received_at": "2024-01-01"}],
        payment_transactions=[{"transaction_at": "9999-12-31"}],
    )
    latest_df = load_latest_month(spark, export, MeasureGroup.MRR)
    assert values(latest_df, "month_start_date") == [(date(9999, 12, 1),)]


def test_staging_uses_as_of_time_and_registers_view(spark, export):
    stg_pledges(spark, export, as_of=at("2020-01-11"))
    durations_df = spark.sql(
        "SELECT DISTINCT pledge_status, pledge_duration_days FROM stg_pledges"
    )
    assert values(durations_df) == [("active", None), ("churned", 10)]


def test_means_and_rates_are_exact_for_very_large_monthly_totals(spark, tmp_path):
    max_usd = Decimal("99999999.99")
    payment = {"transaction_type": "pledge_payment", "transaction_status": "succeeded"}
    export = write_export(
        tmp_path,
        creators=[{"creator_id": "x", "first_pledge_received_at": "2020-01-01"}],
        pledges=[
            {"pledge_id": "x", "pledge_amount_usd": max_usd, "pledge_status": "active"}
        ],
        payment_transactions=100_000 * [{**payment, "gross_amount_usd": max_usd}],
    )
    metric_cols = "avg_pledge_amount_usd", "gross_mrr_usd", "collection_rate_pct"
    assert values(load_mart(spark, export), *metric_cols) == [
        (max_usd, 100_000 * max_usd, 100)
    ]


def test_month_spine_adds_no_scan_and_plan_has_no_shuffle_hash_hint(
    spark_at_scale, small_export
):
    mart_df = load_mart(spark_at_scale, small_export)
    assert physical_plan(mart_df).count("payment_transactions.parquet") == 1
    assert "shuffle_hash" not in mart_df._jdf.queryExecution().analyzed().toString()
