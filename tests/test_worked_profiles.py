"""Test patron and creator profiles using synthetic boundary cases and hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.support import values


def test_patron_value_mix_uses_inclusive_lower_bounds_and_only_active_pledges(run):
    patrons = """
    patron_id | lifetime_spend_usd
    a         | 1000
    b         | 999.99
    c         | 500
    d         | 100
    e         | 99.99
    f         |
    """
    pledges = """
    patron_id | pledge_status | pledge_amount_usd | ended_at
    a         | active        | 20                |
    a         | active        | 10                |
    b         | active        | 15                |
    c         | paused        | 40                |
    d         | churned       | 40                | 2024-01-01
    f         | active        | 5                 |
    unknown   | active        | 70                |
    """
    assert values(run("patron_value_mix", patrons=patrons, pledges=pledges)) == [
        ("casual", 2, 1, Decimal("99.99"), 5, 10),
        ("high_value", 2, 1, Decimal("1499.99"), 15, 30),
        ("regular", 1, 0, 100, 0, 0),
        ("whale", 1, 1, 1000, 30, 60),
    ]


def test_ramp_up_counts_distinct_patrons_in_completed_six_month_window(run):
    def make_pledges(creator_id, started_at, patron_numbers):
        return [
            {"creator_id": creator_id, "patron_id": f"p{n}", "started_at": started_at}
            for n in patron_numbers
        ]

    pledges = [
        *make_pledges("in_time", "2024-01-31", range(19)),
        *make_pledges("in_time", "2024-07-30 23:59:59", [19]),
        *make_pledges("too_late", "2024-03-01", range(19)),
        *make_pledges("too_late", "2024-04-01", [0]),
        *make_pledges("too_late", "2024-09-01", [19]),
        *make_pledges("just_finished", "2024-07-01", [0]),
        *make_pledges("unfinished", "2024-07-02", [0]),
    ]
    assert values(run("creator_ramp_up", pledges=pledges)) == [
        (date(2024, 1, 1), 2, 19.5, 1, 50, 40),
        (date(2024, 7, 1), 1, 1, 1, 100, 40),
    ]


def test_row_counts_include_duplicates_and_empty_tables(run):
    counts_df = run("table_row_counts", creators=[{}], posts=3 * [{"post_id": "same"}])
    counts = dict(values(counts_df))
    assert len(counts) == 7
    assert {table: count for table, count in counts.items() if count} == {
        "creators": 1,
        "posts": 3,
    }
