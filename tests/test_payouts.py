"""Tests for the payout ledger, using synthetic transactions and hand-calculated expected values."""

import pytest

from pledgemart.plans.payouts import creator_payout_close, ledger_table
from tests.support import (
    add_file,
    at,
    parse_records,
    stop_before_publishing,
    values,
    written_plans,
)

TRANSACTIONS = """
transaction_id | transaction_type | transaction_status | net_amount_usd | transaction_at | _loaded_at
just_in_time   | pledge_payment   | succeeded          | 10             | 2024-01-05     | 2024-02-01
settles_late   | pledge_payment   | pending            | 7              | 2024-01-06     |
settles_late   | pledge_payment   | succeeded          | 7              | 2024-01-06     | 2024-02-02
taken_back     | chargeback       | refunded           | -20            | 2024-02-09     | 2024-02-09
recovers       | pledge_payment   | succeeded          | 15             | 2024-04-01     | 2024-04-01
backdated      | pledge_payment   | succeeded          | 1              | 2024-01-01     | 2024-01-01
"""


def test_negative_balances_carry_forward_and_closed_months_are_immutable(
    spark, warehouse, tmp_path
):
    def run_close(as_of):
        ledger = creator_payout_close(
            spark, str(tmp_path), warehouse, at(as_of), months_per_run=24
        )
        return [(month.month, *amounts) for _, month, *amounts in values(ledger)]

    *initial_rows, backdated_row = parse_records(TRANSACTIONS)
    add_file(tmp_path, "payment_transactions", initial_rows)
    closed_rows = run_close("2024-03-01")
    assert closed_rows == [(1, 10, 0, 0, 10, 0), (2, 0, 20, 7, 0, -13)]

    add_file(tmp_path, "payment_transactions", [backdated_row])
    with stop_before_publishing(ledger_table(warehouse).path):
        run_close("2024-06-01")
    for _ in range(2):
        assert run_close("2024-06-01") == [
            *closed_rows,
            (3, 0, 0, 1, 0, -12),
            (4, 15, 0, 0, 3, 0),
        ]


def test_transactions_are_shuffled_once_across_runs(spark, warehouse, tmp_path):
    add_file(tmp_path, "payment_transactions", parse_records(TRANSACTIONS))
    with written_plans() as plans:
        for _ in range(2):
            creator_payout_close(spark, str(tmp_path), warehouse)
    assert ledger_table(warehouse).current().number == 2
    assert "".join(plans).count("Exchange hashpartitioning(transaction_id") == 1


EDGE_CASE_TRANSACTIONS = """
transaction_id | patron_id | creator_id | net_amount_usd | transaction_at | _loaded_at
               | a         | ann        | 1              | 2024-01-05     | 2024-01-05
               | a         | ann        | 2              | 2024-01-06     | 2024-02-06
tied           | b         | ann        | 10             | 2024-01-07     |
tied           | a         | ann        | 20             | 2024-02-07     |
redated        | a         | bob        | 100            | 2024-01-31     |
redated        | a         | bob        | 100            | 2024-02-01     |
disowned       | a         | bob        | 1000           | 2024-01-08     | 2024-01-08
disowned       | a         |            | 1000           | 2024-01-08     | 2024-03-08
no_amount      | a         | ann        |                | 2024-03-09     | 2024-03-09
no_time        | a         | ann        | 5              |                | 2024-01-10
"""


@pytest.mark.parametrize(
    ("session", "months_per_run"), [("spark", 22), ("spark_at_scale", 24)]
)
def test_deduplicates_null_tied_and_skewed_ids(
    request, tmp_path, session, months_per_run
):
    successful_payment = {
        "transaction_type": "pledge_payment",
        "transaction_status": "succeeded",
    }
    rows = [row | successful_payment for row in parse_records(EDGE_CASE_TRANSACTIONS)]
    add_file(tmp_path, "payment_transactions", rows + 20 * rows[:4])
    ledger = creator_payout_close(
        request.getfixturevalue(session),
        str(tmp_path),
        None,
        at("2024-04-01"),
        months_per_run,
    )
    assert [
        (creator, month.month, *amounts) for creator, month, *amounts in values(ledger)
    ] == [
        ("ann", 1, 11, 0, 0, 11, 0),
        ("ann", 2, 0, 0, 1, 1, 0),
        ("bob", 1, 1100, 0, 0, 1100, 0),
        ("bob", 2, 100, 0, -100, 0, 0),
        ("bob", 3, 0, 0, -1000, 0, -1000),
    ]
