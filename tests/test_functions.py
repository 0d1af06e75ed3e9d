"""Tests for shared column expressions, compared with exact arithmetic in Python."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pledgemart.functions import dates
from pledgemart.functions.business import expected_churn_pct, size_band
from pledgemart.functions.columns import fingerprint, map_lookup
from pledgemart.functions.money import to_cents, to_dollars, sum_usd
from pledgemart.functions.ratios import (
    percent,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from pledgemart.models.staging import price_bucket, value_tier
from pledgemart.periods import MonthRange, month_number_of
from pledgemart.sources.local import create_local_df
from tests.support import at, values


def evaluate_expressions(spark, *expressions):
    (row,) = values(spark.range(1).select(*expressions))
    return row


def test_cents_are_exact_up_to_fifteen_digits(spark):
    rng = random.Random(1)
    expected = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(16)
        for _ in range(40)
    ]
    expected += [10**15 - 1, 29, 57, 115]
    amounts_df = create_local_df(
        spark, [(Decimal(cents).scaleb(-2),) for cents in expected], "usd"
    )
    converted_df = amounts_df.select(
        to_cents("usd"), to_dollars(to_cents("usd")) == F.col("usd")
    )
    assert values(converted_df) == [(cents, True) for cents in sorted(expected)]


def test_sum_usd_returns_zero_for_empty_input(spark):
    amounts_df = create_local_df(
        spark, [(Decimal("0.10"),), (Decimal("0.20"),), (None,)], "usd"
    )
    assert values(amounts_df.select(sum_usd("usd"))) == [(Decimal("0.30"),)]
    assert values(amounts_df.filter("usd > 1").select(sum_usd("usd"))) == [(0,)]


@pytest.mark.parametrize("places", [2, 6])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    divisors = [-200, -8, -3, 1, 7, 8, 40, 200, 2_000_000]
    pairs = [(n, d) for n in [*range(-15, 16), 201, 10**11 + 1] for d in divisors]
    quotient = rounded_ratio("part", "whole", places)
    actual = values(
        create_local_df(spark, pairs, "part", "whole").select("*", quotient)
    )
    rounding_unit = Decimal(1).scaleb(-places)
    assert len(actual) == len(pairs)
    for dividend, divisor, rounded in actual:
        assert rounded == (Decimal(dividend) / divisor).quantize(
            rounding_unit, ROUND_HALF_UP
        )


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(1), F.lit(Decimal("0.00"))
    assert evaluate_expressions(
        spark, percent(one, zero), rounded_percent(one, zero)
    ) == (None, None)


def test_rounded_mean_avoids_double_rounding(spark):
    df = spark.range(1_000_000).selectExpr("if(id < 499999, 0.01, 0.00) AS rate")
    assert values(df.select(rounded_mean("rate"))) == [(0,)]


def test_map_lookup_returns_null_for_unmapped_keys(spark):
    lookups = [
        map_lookup(F.lit(key).cast("string"), {"pro": 8})
        for key in ("pro", "Pro", None)
    ]
    assert evaluate_expressions(spark, *lookups) == (8, None, None)


def test_elapsed_days_counts_full_days_not_date_boundaries(spark):
    start = F.lit(at("2024-01-31 23:00"))
    end = F.lit(at("2024-02-01 01:00"))
    leap_day = F.lit(at("2024-02-29 23:30"))
    durations = [dates.elapsed_days(start, end), dates.elapsed_days(leap_day, start)]
    assert evaluate_expressions(spark, *durations) == (0, -29)


def test_time_buckets_have_equal_width_across_epoch(spark):
    timestamps = ["1969-12-31 23:59:59.999999", "1970-01-01 00:00", "1970-01-01 00:01"]
    buckets = [
        dates.time_bucket(F.lit(at(ts)), timedelta(minutes=1)) for ts in timestamps
    ]
    assert evaluate_expressions(spark, *buckets) == (-1, 0, 1)


def test_month_number_matches_between_spark_and_python(spark):
    ts = at("2024-12-31 23:59:59")
    month_number = dates.month_number(F.lit(ts))
    expected = (month_number_of(ts), date(2024, 12, 1))
    assert (
        evaluate_expressions(spark, month_number, dates.month_date(month_number))
        == expected
    )


def test_month_range_includes_only_complete_months():
    months = MonthRange.before(at("2025-02-14 09:00"), 3)
    assert (months.opening, months.close) == (at("2024-11-01"), at("2025-02-01"))


@pytest.mark.parametrize(
    ("classify", "expected"),
    [
        (
            value_tier,
            {None: "casual", 99.99: "casual", 100: "regular", 499.99: "regular"},
        ),
        (value_tier, {500: "high_value", 999.99: "high_value", 1000: "whale"}),
        (price_bucket, {5: "micro", 5.01: "standard", 15: "standard"}),
        (price_bucket, {15.01: "premium", 30: "premium", 30.01: "whale"}),
        (
            lambda usd: size_band(to_cents(usd)),
            {999.99: "emerging", 1000: "established"},
        ),
        (
            lambda usd: size_band(to_cents(usd)),
            {9999.99: "established", 10_000: "top_creator"},
        ),
        (
            lambda month: expected_churn_pct(F.col(month)),
            {1: 25, 3: 12, 4: 6, 12: 6, 13: 3},
        ),
    ],
)
def test_business_classifications_at_boundary_values(spark, classify, expected):
    df = create_local_df(spark, zip(expected), "value")
    assert dict(values(df.select("value", classify("value")))) == expected


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    def compute_fingerprint(*rows):
        return values(
            create_local_df(spark, rows, "a", "b").select(fingerprint(["a", "b"]))
        )

    row_a = ("x", None)
    row_b = ("y", "z")
    swapped = (None, "x")
    assert compute_fingerprint(row_a, row_b) == compute_fingerprint(row_b, row_a)
    assert compute_fingerprint(row_a, row_b) != compute_fingerprint(swapped, row_b)
    assert compute_fingerprint(row_a, row_a, row_b) != compute_fingerprint(
        swapped, swapped, row_b
    )
