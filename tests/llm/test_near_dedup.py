"""Tests for MinHash signatures, connected components and near-duplicate document grouping."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pledgemart.llm.clusters import find_connected_components, reduce_to_star_edges
from pledgemart.llm.minhash import ShingleSets
from pledgemart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from pledgemart.sources.scratch import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    reference_components,
    table,
    words,
)

BASE = words("base", 200)
BOILERPLATE = words("boilerplate", 50)
EDGE = words("edge", 44)

TEXTS = 2 * EDGE_CASE_TEXTS + [
    " ".join(tokens)
    for tokens in [
        *(["Too", "short"], ["TOO", "", "short"], ["É"], ["é"]),
        *(EDGE, EDGE[:34], EDGE[11:]),
        *(BASE[start : start + 100] for start in range(0, 100, 12)),
        *(BOILERPLATE + words(extra, extra) for extra in range(3, 40)),
        # Fill the LSH buckets with short hub documents that have no near-duplicates.
        *(BASE[start : start + 62] + words(start, 16) for start in range(0, 130, 9)),
        *([words("copied", 30)] * 40),
        *(words("long", 30_000), words("long", 29_000)),
    ]
]


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    texts = [
        " ".join(words(seed, count))
        for seed in range(100)
        for count in (size, size * 3 // 4)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(128)
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.02)


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_star_edges_point_to_minimum_id_in_component(edges):
    roots = dict(
        zip(*reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T))
    )
    assert {node: roots.get(node, node) for node in range(25)} == reference_components(
        range(25), edges
    )


def test_connected_components_merge_across_tasks(spark):
    edges = table(spark, [(n, n + 2) for n in range(30)], "one long, other long")
    with ScratchSpace(spark) as scratch:
        roots = find_connected_components(edges, scratch, links_per_task=5).collect()
    assert sorted(roots) == [(n, n % 2) for n in range(2, 32)]


def test_groups_match_brute_force(spark_at_scale):
    sets = [shingles(text) for text in TEXTS]
    ids = range(len(TEXTS))
    edges = [
        (left, right)
        for left, right in combinations(ids, 2)
        if 100 * len(sets[left] & sets[right]) >= 75 * len(sets[left] | sets[right]) > 0
    ]
    roots = reference_components(ids, edges)
    groups = find_near_duplicate_groups(
        documents(spark_at_scale, TEXTS, "id", "size", "kept")
    )
    assert sorted(groups.collect()) == [
        (n, len(sets[n]), roots[n], roots[n] == n) for n in ids
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(3, "a b"), (3, "a b"), (3, "A"), (4, "A B"), (None, "c"), (5, None)]
    deduplicated = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string", "kept")
    )
    assert sorted(deduplicated.collect()) == [(3, "a b", "mine"), (5, None, "mine")]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, small_export):
    assert_matches_reference_sql(spark, "near_duplicate_documents", small_export)
