"""Tests for the skew-resistant operators, compared with plain joins, windows and loops."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from pledgemart.operators.components import connected_components
from pledgemart.operators.history import build_scd2_history
from pledgemart.operators.intervals import merge_intervals
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.ranking import latest_per_key, top_per_group, with_position
from pledgemart.operators.spine import expand_by_month
from pledgemart.session import changed_settings
from pledgemart.sources.local import create_local_df
from tests.support import assert_same_rows, at, physical_plan, values

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def make_skewed_facts(spark):
    """Build a fact table where half the rows are identical and 10% of the rest have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 20 > 1 THEN id END AS key"
    return spark.range(4000, numPartitions=32).selectExpr(
        key_expr, "id % 2 * id AS fact"
    )


def get_max_partition_share(df):
    sizes = [size for _, size in values(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_at_scale, how):
    facts = make_skewed_facts(spark_at_scale)
    lookup = spark_at_scale.range(3000).selectExpr("id DIV 2 AS key", "id AS detail")
    salted_df = join_lookup(facts, lookup, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert values(salted_df) == values(facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark_at_scale):
    with changed_settings(spark_at_scale, AQE_DISABLED_CONF):
        facts = make_skewed_facts(spark_at_scale)
        lookup = spark_at_scale.range(4000).toDF("key")
        assert get_max_partition_share(facts.join(lookup, "key", "left")) > 0.5
        assert (
            get_max_partition_share(join_lookup(facts, lookup, ["key"], "left")) < 0.25
        )


@pytest.mark.parametrize(
    ("rows", "strategy"),
    [
        (10**3, "BroadcastHashJoin"),
        (3 * 10**6, "ShuffledHashJoin"),
        (10**9, "SortMergeJoin"),
    ],
)
def test_lookup_size_determines_join_strategy(spark, rows, strategy):
    facts = spark.range(100).toDF("key")
    lookup = spark.range(rows).selectExpr("id AS key", "id")
    assert strategy in physical_plan(join_lookup(facts, lookup, ["key"], "left"))


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(df, ["parity"], [F.desc("id")], 2, "place")
    assert values(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, None)]
    latest_df = latest_per_key(
        create_local_df(spark, rows, "key", "time", "no"), ["key"], ["time", "no"]
    )
    assert values(latest_df) == [("a", 1, 2), ("b", None, None)]


def test_with_position_matches_row_number_across_partitions(spark):
    df = spark.range(900).selectExpr("nullif(least(id % 9, 2), 0) AS team", "id")
    with changed_settings(spark, AQE_DISABLED_CONF):
        actual = values(with_position(df, [F.desc("id")], ["team"]))
    over = "OVER (PARTITION BY team"
    expected_df = df.selectExpr(
        "*", f"row_number() {over} ORDER BY id DESC)", f"count(*) {over})"
    )
    assert actual == values(expected_df)


def test_merge_intervals_handles_max_gap_and_nested_intervals(spark):
    def make_interval(start, end):
        return [at("2024-01-01") + timedelta(seconds=offset) for offset in (start, end)]

    intervals = [
        make_interval(0, 100),
        make_interval(10, 20),
        make_interval(50, 60),
        make_interval(105, 110),
        make_interval(116, 116),
    ]
    df = create_local_df(
        spark, [("a", *bounds, 1) for bounds in intervals], "key", "start", "end", "n"
    )
    merged_df = merge_intervals(
        df, ["key"], "start", "end", timedelta(seconds=5), added_up=["n"]
    )
    assert_same_rows(
        values(merged_df),
        [("a", *make_interval(0, 110), 4), ("a", *make_interval(116, 116), 1)],
    )


def test_scd2_versions_span_hour_boundaries(spark):
    rng = random.Random(3)
    minutes = sorted(rng.sample(range(3000), 200))
    timestamps = [
        None,
        *(at("2025-01-01") + timedelta(minutes=minute) for minute in minutes),
    ]
    states = [("key", rng.choice(["a", "a", "a", "b", None]), ts) for ts in timestamps]

    changes = [next(group) for _, group in groupby(states, key=lambda state: state[1])]
    end_times = [*(ts for _, _, ts in changes[1:]), None]
    expected = [
        (key, version, value, start, end, end is None)
        for version, ((key, value, start), end) in enumerate(
            zip(changes, end_times, strict=True), 1
        )
    ]
    changelog_df = create_local_df(spark, states, "key", "value", "valid_from")
    assert_same_rows(
        values(build_scd2_history(changelog_df, "key", ["value"])), expected
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100), 100)
    star = [(299, leaf) for leaf in range(200, 299)]
    edges_df = create_local_df(
        spark, [*pairwise(chain), *star, *star, (400, 400)], "one", "other"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert values(connected_components(edges_df)) == expected


def test_expand_by_month_returns_no_rows_for_empty_spine(spark):
    empty_dates_df = spark.range(0).selectExpr("current_date()")
    assert values(expand_by_month(spark.range(3), empty_dates_df, "month")) == []
