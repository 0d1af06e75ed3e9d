"""Tests for error-prone rules in the staging views, using synthetic records."""

from decimal import Decimal

from pledgemart.models import staging
from tests.support import at, parse_records, values, write_export


def test_ages_count_whole_days_and_months_up_to_the_as_of_time(spark, tmp_path):
    creators = """
        creator_id | created_at       | first_pledge_received_at
        overnight  | 2024-01-31T23:00 | 2024-02-01T01:00
        waiting    | 2023-12-29T12:00 |
    """
    export = write_export(tmp_path, creators=parse_records(creators))
    staged = staging.stg_creators(spark, export, as_of=at("2024-02-29 23:30"))
    ages = values(staged, "creator_id", "days_to_first_pledge", "account_age_months")
    assert ages == [("overnight", 0, 0), ("waiting", 62, 2)]


def test_defaults_replace_nulls_but_not_empty_strings(spark, tmp_path):
    export = write_export(tmp_path, creators=[{"currency_code": ""}])
    staged = staging.stg_creators(spark, export)
    assert values(staged, "currency_code", "plan_type", "is_nsfw") == [
        ("", "pro", False)
    ]


def test_fee_rate_requires_successful_positive_charge(spark, tmp_path):
    transactions = """
        transaction_id | transaction_status | gross_amount_usd | platform_fee_usd
        half           | succeeded          | 8                | 0.01
        negative_half  | succeeded          | 8                | -0.01
        largest        | succeeded          | 0.01             | 99999999.99
        free           | succeeded          | 0                | 1
        declined       | failed             | 8                | 1
    """
    export = write_export(tmp_path, payment_transactions=parse_records(transactions))
    staged = staging.stg_transactions(spark, export)
    assert dict(values(staged, "transaction_id", "platform_fee_rate_pct")) == {
        "half": Decimal("0.13"),
        "negative_half": Decimal("-0.13"),
        "largest": 999_999_999_900,
        "free": None,
        "declined": None,
    }


def test_unrecognized_values_map_to_defaults(spark, tmp_path):
    weights = {"share": 7, "unlike": 1, "Like": 1}
    access_types = {
        "patrons_only": "paywalled",
        "patron_only": "unknown",
        None: "unknown",
    }
    export = write_export(
        tmp_path,
        engagement_events=[{"event_type": event_type} for event_type in weights],
        posts=[{"access_level": level} for level in access_types],
    )
    events = staging.stg_engagement_events(spark, export)
    posts = staging.stg_posts(spark, export)
    assert dict(values(events, "event_type", "engagement_weight")) == weights
    assert dict(values(posts, "access_level", "content_access_type")) == access_types
