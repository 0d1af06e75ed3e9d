"""Tests for set overlaps against brute force, with all, some or no members treated as hubs."""

import random
from itertools import permutations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pledgemart.operators.overlap import SetOverlaps, choose_hub_limit, set_pairs
from pledgemart.sources.local import create_local_df
from tests.support import values


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(7)
    members_by_set = {f"set{i:02d}": set() for i in range(60)}
    for member, degree in enumerate(
        [45, 30, 12, 12, 8, *rng.choices([1, 1, 2, 3, 4], k=90)]
    ):
        for name in rng.sample(sorted(members_by_set), degree):
            members_by_set[name].add(member)
    return members_by_set


@pytest.fixture(
    scope="module", params=[0, 5, 100], ids=["all hubs", "some hubs", "no hubs"]
)
def overlaps(request, spark, sets):
    rows = [(name, member) for name, members in sets.items() for member in members]
    return SetOverlaps(
        create_local_df(spark, rows, "set_id", "member"), hub_limit=request.param
    )


def find_connected_components(edges):
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_largest_overlaps(overlaps, sets):
    expected = []
    for name, members in sets.items():
        ranked = sorted(
            (-len(members & sets[other]), other) for other in sets if other != name
        )
        for rank, (neg_overlap, other) in enumerate(ranked[:3], 1):
            expected += [(name, rank, other, -neg_overlap)] if neg_overlap else []
    assert (
        values(overlaps.largest(3), "set_id", "rank", "other_id", "shared") == expected
    )


def test_similar_sets(overlaps, sets):
    expected_edges = [
        (src, dst)
        for src, dst in permutations(sets, 2)
        if len(sets[src] & sets[dst]) >= max(2, 0.4 * len(sets[src] | sets[dst]) - 1e-9)
    ]
    similar = overlaps.similar(min_shared=2, min_union_pct=40)
    src_ids = [src for src, _ in expected_edges]
    assert dict(values(similar.counts.filter("link_count > 0"))) == {
        name: src_ids.count(name) for name in src_ids
    }
    assert (
        find_connected_components(values(similar.links))
        == find_connected_components(expected_edges)
        != set()
    )


def test_hub_limit_increases_when_mid_degree_members_would_fragment_large_hub():
    assert choose_hub_limit({10**6: 1}) == choose_hub_limit({10**6: 1, 900: 2}) == 128
    assert choose_hub_limit({10**6: 1, 900: 5000}) == 1024


def test_members_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    """Enumerating all 2.5 billion pairs of these sets would not finish."""
    n_sets = 50_000
    df = spark.range(n_sets).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id)) member"
    )
    overlaps = SetOverlaps(df)
    top_overlaps_df = overlaps.largest(1).groupBy("other_id", "shared").count()
    assert values(top_overlaps_df) == [(0, 2, n_sets - 1), (1, 2, 1)]
    counts_df = overlaps.similar(min_shared=2, min_union_pct=5).counts
    assert values(counts_df.groupBy("link_count").count()) == [(n_sets - 1, n_sets)]


def test_pairs_for_one_member_are_generated_once_and_spread_across_partitions(spark):
    pairs_df = set_pairs(
        spark.range(3000).selectExpr("id AS set_id", "id div 3000 AS member")
    )
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 3001 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_prunes_candidate_pairs_that_cannot_meet_similarity_thresholds(spark):
    members_by_set = {
        "single": [0],
        "pair": [0, 1],
        "forty": range(40),
        "forty_one": range(41),
        "private": [0, 1, *range(100, 139)],
    }
    rows = [
        (name, member) for name, members in members_by_set.items() for member in members
    ]
    with patch("pledgemart.operators.overlap.set_pairs", wraps=set_pairs) as spy:
        similar = SetOverlaps(create_local_df(spark, rows, "set_id", "member")).similar(
            2, 5
        )
    candidates_df = set_pairs(*spy.call_args.args).distinct()
    assert values(candidates_df) == [("forty", "forty_one"), ("forty", "pair")]
    assert values(similar.counts) == [("forty", 2), ("forty_one", 1), ("pair", 1)]
