"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pledgemart.analysis.engagement import (
    approx_audience_reach,
    estimate_reach,
    get_sketch_table,
)
from pledgemart.analysis.profiles import approx_earnings_percentiles
from tests.support import connect_duckdb, values

EXACT_REACH_SQL = """
    SELECT
        ['category_month', 'category', 'month', 'all'][grouping(category, month) + 1],
        category, month, count(*), count(DISTINCT patron_id)
    FROM (SELECT *, date_trunc('month', event_at)::DATE AS month FROM engagement_events)
    JOIN creators USING (creator_id)
    GROUP BY CUBE (category, month)
"""
EXACT_YEARLY_REACH_SQL = """
    SELECT year(event_at), count(*), count(DISTINCT patron_id)
    FROM engagement_events JOIN creators USING (creator_id)
    GROUP BY ALL
"""
SORTED_EARNINGS_SQL = """
    SELECT category, month, list(earned ORDER BY earned)
    FROM (
        SELECT
            creator_id,
            date_trunc('month', transaction_at)::DATE AS month,
            ifnull(sum(net_amount_usd), 0) AS earned
        FROM payment_transactions
        WHERE transaction_type = 'pledge_payment' AND transaction_status = 'succeeded'
        GROUP BY ALL
    )
    JOIN creators USING (creator_id)
    GROUP BY ALL
"""


def assert_reach_is_close(estimates_df, exact_result):
    approx_counts = {row[:-1]: row[-1] for row in values(estimates_df)}
    exact_counts = {row[:-1]: row[-1] for row in exact_result.fetchall()}
    assert approx_counts.keys() == exact_counts.keys()
    for group, patron_count in exact_counts.items():
        assert abs(approx_counts[group] - patron_count) <= max(
            0.05 * patron_count, 2
        ), group


def test_reach_and_stored_sketch_rollups_are_within_tolerance(
    spark, warehouse, large_export
):
    reach_df = approx_audience_reach(spark, large_export, warehouse)
    assert_reach_is_close(reach_df, connect_duckdb(large_export).sql(EXACT_REACH_SQL))

    sketch_df = (
        get_sketch_table(warehouse)
        .read()
        .selectExpr("*", "year(month_start_date) AS year")
    )
    yearly_df = estimate_reach(sketch_df, ["year"])
    assert_reach_is_close(
        yearly_df, connect_duckdb(large_export).sql(EXACT_YEARLY_REACH_SQL)
    )


def test_reach_distinguishes_null_category_from_subtotal(
    spark_at_scale, awkward_export
):
    reach_df = approx_audience_reach(spark_at_scale, awkward_export)
    assert_reach_is_close(reach_df, connect_duckdb(awkward_export).sql(EXACT_REACH_SQL))


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, large_export, awkward_export
):
    for export in (large_export, awkward_export):
        exact = {
            row[:2]: row[2]
            for row in connect_duckdb(export).sql(SORTED_EARNINGS_SQL).fetchall()
        }
        for category, month, count, *percentiles in values(
            approx_earnings_percentiles(spark, export)
        ):
            earnings = exact.pop((category, month))
            assert count == len(earnings) and percentiles == sorted(percentiles)
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
                assert estimate in earnings
                assert bisect_left(earnings, estimate) <= (quantile + 0.005) * count
                assert bisect_right(earnings, estimate) >= (quantile - 0.005) * count
        assert not exact
