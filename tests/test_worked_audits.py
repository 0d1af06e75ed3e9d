"""Test the audits using synthetic records on either side of each rule's boundary."""

from decimal import Decimal

from tests.support import values


def test_amount_discrepancies_allows_one_cent_tolerance(run):
    payments = """
    transaction_id | gross_amount_usd | platform_fee_usd | processing_fee_usd | net_amount_usd
    cent           | 10.01            | 1                | 1                  | 8
    over           | 10.02            | 1                | 1                  | 8
    under          | 9.98             | 1                | 1                  | 8
    unknown        | 50               | 1                |                    | 8
    """
    discrepancies_df = run("amount_discrepancies", payment_transactions=payments)
    expected = [("over", Decimal("0.02")), ("under", Decimal("-0.02"))]
    assert values(discrepancies_df, "transaction_id", "discrepancy") == expected


def test_amount_mismatch_check_applies_only_to_pledge_payments(run):
    payments = """
    pledge_id | creator_id | patron_id | transaction_type | gross_amount_usd
    known     | x          | x         | pledge_payment   | 10
    known     | other      | x         | pledge_payment   | 7
    known     | other      | other     | refund           | 3
    unknown   | other      | other     | pledge_payment   | 1
    """
    pledges = [{"pledge_id": "known", "pledge_amount_usd": 10}]
    mismatches_df = run(
        "transaction_pledge_mismatch", payment_transactions=payments, pledges=pledges
    )
    assert [row[1:] for row in values(mismatches_df)] == [(3, 2, 1, 2, 1, -3, 50)]


def test_orphan_check_matches_soft_deleted_creators_and_is_case_sensitive(run):
    creators = [{"creator_id": "ann", "status": "deleted"}]
    pledges = [{"creator_id": "ann"}, {"creator_id": "Ann"}]
    orphans_df = run("orphaned_pledges", creators=creators, pledges=pledges)
    assert values(orphans_df, "creator_id") == [("Ann",)]


def test_foreign_key_audit_ignores_duplicate_parents_and_null_keys(run):
    events = [{"post_id": post_id} for post_id in ("known", "lost", "lost", None)]
    audit_df = run(
        "foreign_key_audit", posts=[{"post_id": "known"}] * 2, engagement_events=events
    )
    counts = {row[:2]: row[3:] for row in values(audit_df)}
    assert len(counts) == 12 and counts["engagement_events", "post_id"] == (3, 2, 1)


def test_row_rule_violations_at_boundary_values(run):
    pledges = """
    pledge_id | pledge_amount_usd | started_at          | ended_at
    fine      | 0.01              | 2025-01-01          | 2025-01-01
    free      | 0                 | 2024-01-01          |
    early     | 1                 | 2025-01-01 00:00:01 |
    reversed  | 1                 | 2024-01-02          | 2024-01-01
    """
    violations_df = run(
        "row_rule_violations",
        pledges=pledges,
        creators=[
            {"creator_id": creator_id, "created_at": "2020-01-01"}
            for creator_id in ("eight", "nine")
        ],
        tiers=[{"creator_id": "eight"}] * 8 + [{"creator_id": "nine"}] * 9,
        posts=[
            {"post_id": "instant", "creator_id": "eight", "published_at": "2020-01-01"}
        ]
        * 2,
    )
    assert values(violations_df, "record_id", "rule") == [
        ("early", "future_date"),
        ("free", "non_positive_amount"),
        ("instant", "post_before_creator"),
        ("nine", "too_many_tiers"),
        ("reversed", "time_order"),
    ]


def test_first_pledge_consistency_allows_earlier_timestamp_only_for_patrons(run):
    patrons = """
    patron_id | first_pledge_at
    earlier   | 2024-01-01
    later     | 2024-01-03
    unset     |
    idle      |
    """
    pledging_patron_ids = ("earlier", "later", "unset")
    inconsistencies_df = run(
        "first_pledge_consistency",
        patrons=patrons,
        creators=[{"creator_id": "x", "first_pledge_received_at": "2024-01-01"}, {}],
        pledges=[
            {"patron_id": patron_id, "started_at": "2024-01-02"}
            for patron_id in pledging_patron_ids
        ],
    )
    assert values(inconsistencies_df, "entity_id") == [("later",), ("unset",), ("x",)]
