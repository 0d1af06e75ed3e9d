"""Test the standard reports against hand-calculated results for a synthetic creator over two months."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import parse_records, values

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)

CREATORS = """
creator_id | creator_name | category | first_pledge_received_at
x          | Ann          | music    | 2024-05-31
unfunded   | Bob          | games    |
"""
PLEDGES = """
pledge_id | patron_id | pledge_status | pledge_amount_usd
large     | one       | active        | 1000
small     | two       | active        | 250
gone      | three     | churned       | 5
"""
PAYMENTS = """
pledge_id | transaction_status | gross_amount_usd | platform_fee_usd | transaction_at
large     | succeeded          | 1000             | 80               | 2024-05-01
small     | succeeded          | 250              | 10               | 2024-05-01
large     | succeeded          | 1000             |                  | 2024-06-01
small     | failed             | 250              | 20               | 2024-06-01
gone      | failed             | 5                |                  | 2024-06-01
"""
EXPORT_TABLES = {
    "creators": CREATORS,
    "pledges": PLEDGES,
    "payment_transactions": [
        {**row, "transaction_type": "pledge_payment"} for row in parse_records(PAYMENTS)
    ],
    "engagement_events": [
        {"patron_id": patron_id, "event_at": "2024-06-30"}
        for patron_id in ("one", "two", "stranger")
    ],
}

EXPECTED_REPORT_ROWS = {
    "top_creators_by_revenue": [("Ann", 2250, 4)],
    "high_performing_creators": [("x", "Ann", "music", 1250, 150, 0)],
    "monthly_platform_trends": [(MAY, 1250, 90, 2, 1), (JUNE, 1000, 0, 2, 1)],
    "churn_by_category": [("music", 25, 90, 1)],
    "take_rate_by_plan": [("pro", 2250, 90, 4)],
    "payment_success_by_month": [(MAY, 2, 0, 100), (JUNE, 1, 2, Decimal("33.33"))],
    "pledge_status_distribution": [("active", 2, 625), ("churned", 1, 5)],
    "transaction_status_summary": [("failed", 2, 255), ("succeeded", 3, 2250)],
    "health_bands": [
        ("x", MAY, 0, 100, 0, "healthy", "healthy", "healthy"),
        ("x", JUNE, 50, 80, Decimal("66.67"), "critical", "critical", "critical"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_report(run, name):
    assert values(run(name, **EXPORT_TABLES)) == EXPECTED_REPORT_ROWS[name]
