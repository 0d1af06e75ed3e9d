"""Tests for root cause search on synthetic payments with injected anomalies and on sample data."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from pledgemart.analysis.audiences import viral_creator_spikes
from pledgemart.analysis.monthly_causes import mrr_churn_root_causes
from pledgemart.analysis.payments import decline_rate_anomalies
from pledgemart.analysis.root_cause import REMAINDER_LABEL, kpi_root_cause_search
from tests.support import at, connect_duckdb, values, write_export

CREATORS = [
    {
        "creator_id": f"{category}_{country}_{i}",
        "category": category,
        "country_code": country,
    }
    for category, country, i in product(
        ["games", "music", "video"], ["DE", "US", None], range(3)
    )
]

PLEDGE_MOVEMENTS_SQL = """
    WITH observed AS (
        SELECT *, started_at < range AND ifnull(ended_at >= range, true) AS at_opening,
            started_at < range + INTERVAL 1 MONTH
                AND ifnull(ended_at >= range + INTERVAL 1 MONTH, true) AS at_close,
            started_at < range - INTERVAL 1 MONTH
                AND ifnull(ended_at >= range - INTERVAL 1 MONTH, true) AS a_month_before
        FROM pledges, range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)
    )
    SELECT kpi, range::DATE, 'creator=' || creator_id,
        [concat('category=', category), 'plan=' || ifnull(plan_type, 'pro'),
            concat('country=', country_code)],
        sum(if(kpi = 'mrr', at_opening::INT * pledge_amount_usd, (a_month_before > at_opening)::INT)),
        sum(if(kpi = 'mrr', at_close::INT * pledge_amount_usd, (at_opening > at_close)::INT))
    FROM observed JOIN creators USING (creator_id), (VALUES ('mrr'), ('churn')) AS kpis (kpi)
    GROUP BY ALL
"""


def write_export_with_overrides(folder, get_overrides, copies=20):
    """Write uniform November payments and December ones with `get_overrides(creator, method)` applied."""
    payments = [
        {
            "creator_id": creator["creator_id"],
            "transaction_type": "pledge_payment",
            "transaction_status": "succeeded",
            "payment_method": method,
            "transaction_at": f"2024-{month}-02",
            **(get_overrides(creator, method) if month == 12 else {}),
        }
        for creator, method, month in product(
            CREATORS, ["card", "paypal", "bank"], [11, 12]
        )
    ]
    return write_export(
        folder, creators=CREATORS, payment_transactions=copies * payments
    )


def test_finds_two_causes_that_sum_to_total_change(spark, tmp_path):
    def get_overrides(creator, method):
        if creator["creator_id"] == "music_US_1":
            return {"gross_amount_usd": 0}
        return (
            {"gross_amount_usd": 2}
            if (creator["category"], method) == ("games", "card")
            else {}
        )

    causes = kpi_root_cause_search(
        spark, write_export_with_overrides(tmp_path, get_overrides)
    )
    assert values(
        causes, "segment_rank", "segment", "value_before", "contribution"
    ) == [
        (1, "category=games, payment_method=card", 1800, -1440),
        (2, "creator=music_US_1", 600, -600),
        (3, REMAINDER_LABEL, 13800, 0),
    ]


def test_outage_explains_entire_decline_rate_change(spark, tmp_path):
    def get_overrides(creator, method):
        is_down = (creator["country_code"], method) == ("DE", "paypal")
        return {"transaction_status": "failed"} if is_down else {}

    periods = (at("2024-11-02"), at("2024-11-03")), (at("2024-12-02"), at("2024-12-03"))
    export = write_export_with_overrides(tmp_path, get_overrides)
    cause, remainder = kpi_root_cause_search(
        spark, export, "decline_rate", *periods
    ).collect()
    assert cause.segment == "country=DE, payment_method=paypal"
    assert (cause.value_before, cause.value_after, remainder.contribution) == (
        0,
        100,
        0,
    )
    assert cause.contribution == pytest.approx(100 / 9)


def test_uniform_change_is_not_attributed_to_any_segment(spark, tmp_path):
    export = write_export_with_overrides(
        tmp_path, lambda creator, method: {"gross_amount_usd": 11}
    )
    causes = kpi_root_cause_search(spark, export)
    assert values(causes, "segment", "share_of_change_pct") == [(REMAINDER_LABEL, 100)]


def test_single_outlier_payment_is_not_significant(spark, tmp_path):
    def get_overrides(creator, method):
        is_outlier = (creator["creator_id"], method) == ("music_US_1", "bank")
        return {"gross_amount_usd": 500} if is_outlier else {}

    causes = kpi_root_cause_search(
        spark, write_export_with_overrides(tmp_path, get_overrides, copies=1)
    )
    assert values(causes, "segment", "contribution", "z_score") == [
        (REMAINDER_LABEL, 490, None)
    ]


def test_largest_sample_revenue_change_is_attributed_to_viral_creator(
    spark, large_export
):
    top_cause = kpi_root_cause_search(spark, large_export).first()
    top_spike = (
        viral_creator_spikes(spark, large_export).sort("peak_new_patrons").tail(1)[0]
    )
    assert top_cause.segment == f"creator={top_spike.creator_id}"


def test_sample_decline_rate_change_is_attributed_to_outage_days(spark, large_export):
    causes = kpi_root_cause_search(spark, large_export, "decline_rate")
    [compared_months] = set(
        values(causes, F.to_date("before_start"), F.to_date("after_start"))
    )
    anomalies = (
        decline_rate_anomalies(spark, large_export).filter("is_anomaly").collect()
    )
    days = [row.transaction_date for row in anomalies]
    expected = {
        f"day_of_month={day.day}"
        for day in days
        if day.replace(day=1) in compared_months
    }
    shares = dict(values(causes, "segment", "share_of_change_pct"))
    assert shares.pop(REMAINDER_LABEL) < 10 and set(shares) == expected


def test_rejects_unknown_kpi(spark, empty_export):
    with pytest.raises(ValueError, match="Unknown KPI"):
        kpi_root_cause_search(spark, empty_export, "happiness")


@pytest.mark.parametrize(
    ("kpi", "leaving", "cause"),
    [
        ("mrr", "games", "category=games"),
        ("churn_rate", "music_US_1", "creator=music_US_1"),
    ],
)
def test_fully_churned_segment_ranks_first(spark, tmp_path, kpi, leaving, cause):
    ids = [creator["creator_id"] for creator in CREATORS]
    pledges = [
        {
            "creator_id": creator_id,
            "ended_at": "2024-06-09" if leaving in creator_id else None,
        }
        for creator_id in ids
    ]
    export = write_export(tmp_path, creators=CREATORS, pledges=30 * pledges)
    top_cause = kpi_root_cause_search(
        spark, export, kpi, as_of=at("2024-07-01")
    ).first()
    assert (top_cause.segment, top_cause.share_of_change_pct) == (
        cause,
        pytest.approx(100),
    )


def test_monthly_causes_match_exact_arithmetic_reference(spark, small_export):
    movements, expected = defaultdict(dict), []
    for kpi, month, creator, attributes, *period_values in (
        connect_duckdb(small_export).sql(PLEDGE_MOVEMENTS_SQL).fetchall()
    ):
        segments = [
            ";".join(subset)
            for size in (1, 2, 3)
            for subset in combinations(attributes, size)
        ]
        movements[kpi, month][creator, *segments] = period_values
    for kpi_month, remaining in movements.items():
        for rank in range(1, 6):
            totals = defaultdict(lambda: (0, 0))
            for segments, (a, b) in remaining.items():
                totals.update(
                    {
                        s: (totals[s][0] + a, totals[s][1] + b)
                        for s in ("all", *segments)
                    }
                )
            candidates = []
            for segment, (a, b) in totals.items():
                c, d = totals["all"][0] - a, totals["all"][1] - b
                if a * d != b * c and 0 < a + b < c + d:
                    score = Fraction(a * d - b * c) ** 2 / Fraction((a + b) * (c + d))
                    candidates.append((-score, len(segment), segment))
            if candidates:
                best = min(candidates)[2]
                expected.append((*kpi_month, rank, best, *totals[best]))
                remaining = {
                    segments: period_values
                    for segments, period_values in remaining.items()
                    if best not in segments
                }
    assert values(mrr_churn_root_causes(spark, small_export)) == sorted(expected) != []
