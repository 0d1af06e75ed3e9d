"""Tests for bit-sliced top-k search against brute-force integer dot products."""

import math

import numpy as np
import pytest

from pledgemart.llm.bit_slices import BitSlices
from pledgemart.llm.vector_search import BitSlicedIndex
from tests.llm.support import assert_matches_reference_sql, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [None, 1.0], [math.nan], [math.inf], [1e30]]


def brute_force_top_k(vectors, k):
    for query_id, query in vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query, candidate))
            for n, candidate in vectors.items()
        }
        ranked = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("rows", "largest"), [(1, 5), (3, 0), (64, 1), (130, 200), (65, 2**30)]
)
def test_block_returns_top_k_and_breaks_ties_by_id(rows, largest):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows) - 9
    values = rng.integers(-largest, largest + 1, (rows, 7))
    actual = np.hstack(
        list(BitSlices.of(ids, values).best(ids, values, 5, skip_own_id=True))
    )
    expected = brute_force_top_k(dict(zip(ids.tolist(), values.tolist())), 5)
    assert sorted(actual.T.tolist()) == sorted(
        [query, n, score] for query, _, n, score in expected
    )


def test_partitioned_batched_search_matches_brute_force(spark):
    vectors = (np.random.default_rng(1).integers(-2, 3, (150, 3)) / 3).tolist()
    vectors += [[], [0.0], [0.5] * 300, [-1e5, 2e5]]
    rows = [
        *enumerate(vectors + INVALID_VECTORS),
        (0, vectors[0]),
        (1, [-9.0]),
        (None, [9.0]),
    ]
    df = table(spark, rows, VECTORS_SCHEMA, "values", "lane", "score")
    index = BitSlicedIndex.build(df, block_rows=20)
    actual = index.search(df, k=5, lane_rows=40, batch_queries=50)
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in enumerate(vectors)
    }
    assert sorted(actual.collect()) == list(brute_force_top_k(quantized, 5))


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert BitSlicedIndex.build(empty_df).search(single_row_df, k=5).isEmpty()
    assert BitSlicedIndex.build(single_row_df).search(empty_df, k=5).isEmpty()


def test_sample_matches_reference_sql(spark, small_export):
    assert_matches_reference_sql(spark, "top_inner_products", small_export)
