"""Test the analyses at their thresholds using synthetic data and hand-calculated results."""

import math
from datetime import date

from tests.support import assert_same_rows, values

SUCCESSFUL_PAYMENT = {
    "transaction_type": "pledge_payment",
    "transaction_status": "succeeded",
}
DECEMBER = date(2024, 12, 1)
DECEMBER_FILTER = "month_start_date = '2024-12-01'"

# In December, one creator's MRR drops by exactly 20%. MRR is unchanged for the others.
DECLINING_PLEDGES = """
creator_id | pledge_amount_usd | started_at | ended_at
falls      | 800               | 2024-11-15 |
falls      | 200               | 2024-11-15 | 2024-12-01
holds      | 9000              | 2024-11-15 | 2025-01-01
large      | 10000             | 2024-11-15 |
"""
TIERS = """
tier_id | tier_rank | price_usd
low     | 1         | 3
high    | 5         | 50
"""


def test_size_bands_use_opening_mrr(run):
    expected = [
        (DECEMBER, "established", 2, 10000, 9800, -10, math.sqrt(200)),
        (DECEMBER, "top_creator", 1, 10000, 10000, 0, None),
    ]
    assert_same_rows(
        values(run("growth_by_size_band", pledges=DECLINING_PLEDGES)), expected
    )


def test_category_mrr_drops_flags_20_percent_loss_and_excludes_unknown_creators(run):
    creators = [{"creator_id": "falls", "category": "music"}, {"creator_id": "holds"}]
    drops_df = run(
        "category_mrr_drops", pledges=DECLINING_PLEDGES, creators=creators
    ).filter(DECEMBER_FILTER)
    expected = [(None, 9000, 9000, 0, -2, False), ("music", 1000, 800, -20, -2, True)]
    assert_same_rows([row[1:] for row in values(drops_df)], expected)


def test_creator_mix_uses_mrr_at_as_of_time(run):
    creators = [
        {"creator_id": creator_id} for creator_id in ("falls", "holds", "large", "idle")
    ]
    mix_df = run("creator_mix", pledges=DECLINING_PLEDGES, creators=creators).filter(
        "dimension = 'size_band'"
    )
    assert [row[1:] for row in values(mix_df)] == [
        ("emerging", 2, 50, 60),
        ("established", 1, 25, 30),
        ("top_creator", 1, 25, 10),
    ]


def test_daily_live_pledges_are_measured_at_end_of_day(run):
    pledges = """
    pledge_amount_usd | started_at | ended_at   | pause_started_at
    1                 | 2024-12-29 | 2024-12-31 |
    2                 | 2024-12-29 |            | 2024-12-30
    """
    daily_rows = [row[1:] for row in values(run("daily_live_pledges", pledges=pledges))]
    assert daily_rows == [(0, 0, 0, 0)] * 728 + [
        (2, 0, 1, 3),
        (2, 1, 1, 1),
        (1, 1, 0, 0),
    ]


def test_churn_durations_are_truncated_toward_zero(run):
    pledges = """
    pledge_status | churn_reason | started_at       | ended_at
    churned       | voluntary    | 2024-01-01 12:00 | 2024-01-06
    churned       | voluntary    | 2024-01-02 12:00 | 2024-01-01
    churned       | voluntary    | 2024-12-29       |
    churned       |              | 2024-01-01       | 2024-01-08
    active        | voluntary    | 2024-01-01       |
    """
    expected = [(None, 1, 25, 10, 7, None), ("voluntary", 3, 75, 30, 2, 55)]
    assert values(run("churn_reason_mix", pledges=pledges)) == expected


def test_posting_cadence_counts_distinct_posts_in_previous_month(run):
    november_post = {"published_at": "2024-11-30"}
    posts = [
        *(
            {**november_post, "creator_id": "holds", "post_id": post_id}
            for post_id in "abcd"
        ),
        *(
            {**november_post, "creator_id": "falls", "post_id": post_id}
            for post_id in "efgg"
        ),
        {"creator_id": "large", "published_at": "2024-12-01"},
    ]
    assert values(
        run("churn_by_posting_cadence", pledges=DECLINING_PLEDGES, posts=posts)
    ) == [
        ("frequent", 1, 1, 0, 0),
        ("occasional", 1, 2, 1, 50),
        ("silent", 1, 1, 0, 0),
    ]


def test_churn_at_exactly_115_percent_of_baseline_is_flagged_as_spike(run):
    def make_pledges(count, started_at, ended_at=None):
        return [{"started_at": started_at, "ended_at": ended_at}] * count

    pledges = make_pledges(4, "2024-10-15") + make_pledges(
        1, "2024-10-15", "2024-11-15"
    )
    pledges += make_pledges(73, "2024-11-15") + make_pledges(
        23, "2024-11-15", "2024-12-15"
    )
    assert [
        row[1:] for row in values(run("seasonal_churn_spikes", pledges=pledges))[-2:]
    ] == [
        (5, 1, 20, None, None, False),
        (100, 23, 23, 20, None, True),
    ]


def test_engagement_and_churn_can_have_perfect_negative_correlation(run):
    events = [
        {"creator_id": creator_id, "event_at": "2024-12-31"}
        for creator_id in ("holds", "large")
    ]
    correlation_df = run(
        "engagement_churn_correlation",
        pledges=DECLINING_PLEDGES,
        engagement_events=events,
    )
    assert_same_rows(values(correlation_df), [(0, 3, -1), (1, 0, None)])


def test_coherence_checks_without_opening_mrr(run):
    payments = [SUCCESSFUL_PAYMENT] * 3 + [
        {**SUCCESSFUL_PAYMENT, "transaction_status": status}
        for status in ("failed", "pending")
    ]
    checks_df = run(
        "platform_coherence_checks",
        pledges=DECLINING_PLEDGES,
        payment_transactions=payments,
    )
    expected = [("monthly_churn", 25), ("mrr_growth", None), ("payment_success", 75)]
    assert values(checks_df, "check_name", "measured_pct") == expected


def test_billing_day_share_aggregates_across_months(run):
    timestamps = ("2024-01-01", "2024-02-01 23:59", "2024-02-03", "2024-03-31")
    billing_days_df = run(
        "billing_day_share",
        payment_transactions=[{"transaction_at": ts} for ts in timestamps],
    )
    first, second, third, *_, last = values(billing_days_df)
    assert (first, second) == ((1, 2, 20, 50, 50), (2, 0, 0, 0, 50))
    assert (third, last) == ((3, 1, 10, 25, 75), (31, 1, 10, 25, 100))


def test_tier_mix_counts_distinct_members_per_rank(run):
    active_pledges = [
        {"pledge_status": "active", "tier_id": tier_id}
        for tier_id in ("low", "low", "lost", None)
    ]
    mix_df = run(
        "tier_mix", pledges=[*active_pledges, {"tier_id": "high"}], tiers=TIERS
    )
    assert values(mix_df) == [
        (None, 2, 1, 50, 20, None, None, None),
        (1, 2, 1, 50, 20, 3, 3, 50),
    ]


def test_member_engagement_is_attributed_to_highest_tier_rank(run):
    pledges = """
    patron_id | tier_id | started_at
    both      | low     | 2024-12-31
    both      | high    | 2024-12-31
    basic     | low     | 2024-12-31
    own       |         | 2024-12-31
    """
    events = """
    patron_id | event_at
    both      | 2024-12-01
    basic     | 2025-01-01
    """
    rates_df = run(
        "engagement_by_tier_rank",
        pledges=pledges,
        tiers=TIERS,
        engagement_events=events,
    )
    expected = [("custom", 1, 0, 0), ("tier_1", 1, 0, 0), ("tier_3_plus", 1, 1, 100)]
    assert [row[1:] for row in values(rates_df)] == expected


def test_post_with_two_types_is_counted_under_both(run):
    posts = """
    post_id | post_type
    seen    | text
    seen    | video
    unseen  | video
    """
    events = """
    post_id | patron_id | event_type
    seen    | ann       | like
    seen    | ann       | share
    seen    | bob       | view
    lost    | bob       | comment
    """
    engagement_df = run(
        "engagement_by_post_type", posts=posts, engagement_events=events
    )
    assert values(engagement_df) == [
        ("text", 1, 3, 11, 3, 2),
        ("video", 2, 3, 11, 1.5, 1),
    ]


def test_revenue_concentration_assigns_three_creators_to_three_deciles(run):
    deciles_df = run(
        "revenue_concentration",
        creators=[{"creator_id": creator_id} for creator_id in "abc"],
        payment_transactions=[
            {**SUCCESSFUL_PAYMENT, "creator_id": creator_id} for creator_id in "bbbcz"
        ],
    )
    expected = [(1, 1, 30, 30, 75, 75), (4, 1, 10, 10, 25, 100), (7, 1, 0, 0, 0, 100)]
    assert values(deciles_df) == expected


def test_seasonality_index_aggregates_across_years(run):
    start_dates = ("2021-01-31", "2022-01-01", "2023-01-15", "2023-02-01")
    seasonality_df = run(
        "seasonality_index", pledges=[{"started_at": start} for start in start_dates]
    )
    by_metric_month = {row[:2]: row[2:] for row in values(seasonality_df)}
    assert [by_metric_month["new_pledges", month] for month in (1, 2, 3)] == [
        (3, 9),
        (1, 3),
        (0, 0),
    ]
    assert len(by_metric_month) == 48 and by_metric_month["engagement", 1] == (0, None)


def test_payment_reversals_are_deduplicated_and_use_absolute_amounts(run):
    payments = """
    transaction_id | transaction_type | transaction_status | gross_amount_usd
    paid           | pledge_payment   | succeeded          | 100
    refunded       | refund           | succeeded          | -5
    refunded       | refund           | succeeded          | -5
    disputed       | chargeback       | succeeded          | 20
    refused        | refund           | failed             | 50
    """
    reversals_df = run("payment_reversals", payment_transactions=payments)
    assert [row[1:] for row in values(reversals_df)] == [(100, 1, 5, 1, 20, 25)]
