"""Test job edge cases using synthetic data and hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.support import assert_same_rows, parse_records, values

SUCCESSFUL_PAYMENT = {
    "transaction_type": "pledge_payment",
    "transaction_status": "succeeded",
}
NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)

# In November, one member upgrades, one downgrades and one joins. Another churns on December 1.
MEMBER_PLEDGES = """
patron_id | pledge_amount_usd | started_at | ended_at
up        | 5                 | 2024-10-10 | 2024-11-10
up        | 8                 | 2024-11-10 |
down      | 20                | 2024-10-10 | 2024-11-30
down      | 16                | 2024-11-01 |
joins     | 1                 | 2024-11-30 |
leaves    | 100               | 2024-10-31 | 2024-12-01
passes    | 999               | 2024-11-02 | 2024-11-03
"""


def test_mrr_bridge(run):
    assert [row[2:] for row in values(run("mrr_bridge", pledges=MEMBER_PLEDGES))] == [
        (0, 125, 0, 0, 0, 125),
        (125, 1, 3, 4, 0, 125),
        (125, 0, 0, 0, 100, 25),
    ]


def test_mrr_change_drivers_excludes_months_with_no_net_change(run):
    drivers_df = run("mrr_change_drivers", pledges=MEMBER_PLEDGES)
    assert values(drivers_df, "mrr_change_usd", "share_of_change_pct") == [
        (-100, 100),
        (125, 100),
    ]


def test_cohort_retention(run):
    cohorts = [
        row[1:5] for row in values(run("cohort_retention", pledges=MEMBER_PLEDGES))
    ]
    assert cohorts == [
        (0, 3, 3, 125),
        (1, 3, 1, 100),
        (2, 3, 0, 0),
        (0, 4, 3, 25),
        (1, 4, 3, 25),
    ]


def test_creator_departures(run):
    pledges = """
    creator_id | patron_id | ended_at
    quits      | loyal     | 2024-11-01
    quits      | gone      | 2024-11-30
    stays      | loyal     |
    """
    assert values(run("creator_departures", pledges=pledges)) == [
        (NOVEMBER, "quits", 20, 2, 1, 1)
    ]


def test_churn_by_tenure(run):
    pledges = """
    started_at | ended_at
    2024-11-02 |
    2024-11-02 | 2024-12-02
    2024-11-02 | 2024-12-01T23:59
    2024-11-03 |
    2024-11-02 | 2024-11-01
    """
    tenure_df = run("churn_by_tenure", pledges=pledges)
    assert_same_rows(
        values(tenure_df), [(1, 4, 1, 25, 75, 25), (2, 2, 1, 50, 37.5, 12)]
    )


def test_churn_features_do_not_leak_future_data(run):
    failed_payment = {
        **SUCCESSFUL_PAYMENT,
        "transaction_status": "failed",
        "transaction_at": "2024-11-05",
    }
    features_df = run(
        "churn_features",
        pledges=[
            {
                "pledge_id": "x",
                "started_at": "2024-10-30T12:00",
                "ended_at": "2024-12-01",
            }
        ],
        engagement_events="event_type | event_at\nshare | 2024-11-01\nlike | 2024-12-01",
        payment_transactions=2 * [{**failed_payment, "transaction_id": "repeated"}],
        posts=[{"published_at": "2024-10-31T23:59"}],
    )
    assert values(features_df) == [
        ("x", NOVEMBER, 1, 0, 0, 1, None, False),
        ("x", DECEMBER, 31, 7, 1, 0, 30, True),
    ]


def test_failed_payment_recovery(run):
    attempts = """
    pledge_id | transaction_status | transaction_at
    in_time   | failed             | 2024-11-28
    in_time   | succeeded          | 2024-12-05
    too_late  | failed             | 2024-11-01
    too_late  | succeeded          | 2024-11-08T00:00:01
    together  | failed             | 2024-11-01
    together  | succeeded          | 2024-11-01
    smooth    | succeeded          | 2024-11-01
    """
    recovery_df = run(
        "failed_payment_recovery",
        payment_transactions=[
            SUCCESSFUL_PAYMENT | row for row in parse_records(attempts)
        ],
    )
    assert values(recovery_df) == [
        (NOVEMBER, 4, 2, 1, 50, 50),
        (DECEMBER, 1, 0, 0, 0, None),
    ]


def test_mrr_projection(run):
    projection_df = run(
        "mrr_projection",
        pledges=[{"pledge_amount_usd": 1200, "started_at": "2024-12-31"}],
    )
    first_three_months = [row[2:] for row in values(projection_df)[:3]]
    assert_same_rows(first_three_months, [(1000, 900), (967, 792), (937.96, 696.96)])


def test_fee_rate_audit_allows_one_cent_tolerance(run):
    fees = ["0.52", "0.53", "0.50", "0.49", None]
    audit_df = run(
        "fee_rate_audit",
        creators=[{"creator_id": "x", "plan_type": "lite"}],
        payment_transactions=[
            {**SUCCESSFUL_PAYMENT, "gross_amount_usd": "10.10", "platform_fee_usd": fee}
            for fee in fees
        ],
    )
    assert values(audit_df)[0][2:] == (5, Decimal("2.04"), Decimal("2.55"), 1, 2)


def test_lifetime_spend_deduplicates_payments(run):
    shortfalls_df = run(
        "lifetime_spend_reconciliation",
        patrons=[{"patron_id": "x", "lifetime_spend_usd": 99}],
        payment_transactions=[
            {**SUCCESSFUL_PAYMENT, "transaction_id": "t", "gross_amount_usd": amount}
            for amount in (5, 100)
        ],
    )
    assert values(shortfalls_df) == [("x", 99, 100, 1, "casual", "regular")]


def test_tier_price_audit_excludes_archived_tiers(run):
    tiers = "price_usd | archived_at\n1 | 2025-01-01\n2 | 2025-01-02\n6 |"
    assert values(run("tier_price_audit", tiers=tiers)) == [(1, 2, 5, 2, 0, 1, 4)]


def test_revenue_calendar_has_no_date_gaps(run):
    payments = [
        {**SUCCESSFUL_PAYMENT, "transaction_at": day}
        for day in ("2020-01-01", "2030-12-31")
    ]
    daily_revenue = values(
        run("daily_revenue_calendar", payment_transactions=payments), "revenue_usd"
    )
    assert daily_revenue == 4016 * [(0,)] + 2 * [(10,)]


def test_post_audience_reach_counts_only_eligible_patrons(run):
    reach_df = run(
        "post_audience_reach",
        tiers="tier_id | tier_rank\nlow | 1\nhigh | 2",
        posts="""
        post_id | access_level  | minimum_tier_id | published_at
        gated   | tier_specific | high            | 2024-11-01
        open    | public        | high            | 2024-11-01
        draft   | public        |                 |
        """,
        pledges="""
        patron_id | tier_id | started_at | ended_at
        twice     | high    | 2024-01-01 | 2024-11-01
        twice     | high    | 2024-02-01 | 2024-11-01
        modest    | low     | 2024-01-01 |
        late      | high    | 2024-11-01 |
        """,
        engagement_events=[
            {"post_id": "gated", "patron_id": patron_id}
            for patron_id in ("twice", "modest")
        ],
    )
    assert [row[3:] for row in values(reach_df)] == [(1, 2, 1, 2, 100), (2, 0, 0, 0, 0)]
