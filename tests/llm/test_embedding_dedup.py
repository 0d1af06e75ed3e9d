"""Tests for E8 lattice decoding, LSH table recall and near-duplicate vector grouping."""

import math

import numpy as np
import pytest

from pledgemart.llm.embedding_dedup import find_near_duplicate_vectors
from pledgemart.llm.lattice import (
    NEIGHBOUR_STEPS,
    LatticeHash,
    find_nearest_lattice_points,
    probes_primary_cell,
)
from pledgemart.llm.sign_sketch import SignSketch
from tests.llm.support import assert_matches_reference_sql, reference_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(rng, count):
    points = rng.normal(size=(count, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors_at_cosine(rng, points, cosine):
    orthogonal = random_unit_vectors(rng, len(points))
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2000, 8))
    decoded = find_nearest_lattice_points(points)
    assert len(NEIGHBOUR_STEPS) == 240 and not (decoded.sum(axis=1) % 2).any()
    assert ((points - decoded) @ NEIGHBOUR_STEPS.T).max() <= 1


@pytest.mark.parametrize("cells", [100, 100_000])
def test_coarse_and_fine_lsh_tables_meet_target_recall_at_threshold(cells):
    rng = np.random.default_rng(1)
    hasher = LatticeHash.tuned(32, cells, 0.93, recall=0.99)
    points = random_unit_vectors(rng, 1500)
    left = hasher.cells(points)
    right = hasher.cells(vectors_at_cosine(rng, points, 0.93))
    assert (probes_primary_cell(left, right) | probes_primary_cell(right, left)).any(
        axis=1
    ).mean() >= 0.97
    assert (left[1:, :, 0] == left[:-1, :, 0]).mean() < 10 / cells


@pytest.mark.parametrize("miss", [1e-2, 1e-5])
def test_sketches_keep_pairs_at_threshold_and_filter_unrelated_pairs(miss):
    rng = np.random.default_rng(3)
    sketch = SignSketch(32, 0.93, miss)
    points = random_unit_vectors(rng, 2000)
    is_candidate = sketch.may_be_close(
        sketch.signs(points), sketch.signs(vectors_at_cosine(rng, points, 0.93))
    )
    assert is_candidate.diagonal().mean() >= 1 - 2 * miss
    assert np.triu(is_candidate, 1).mean() < 0.001


def test_edge_counts_and_groups_match_brute_force(spark_at_scale):
    rng = np.random.default_rng(2)
    base = random_unit_vectors(rng, 80)
    near = vectors_at_cosine(rng, base, 0.931)
    far = vectors_at_cosine(rng, base, 0.929)
    dense_cluster = vectors_at_cosine(rng, base[[0] * 120], 0.965)
    points = np.vstack(
        [
            base,
            near,
            far,
            vectors_at_cosine(rng, near, 0.94),
            dense_cluster,
            base[[1] * 30],
        ]
    )
    labels = rng.integers(5, size=len(points)) // 4
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_components(range(len(points)), np.argwhere(adjacency).tolist())

    rows = list(zip(range(len(points)), (points * 1e200).tolist(), labels.tolist()))
    vectors = table(spark_at_scale, rows, VECTORS_SCHEMA, "id", "group", "kept")
    groups = find_near_duplicate_vectors(vectors, recall=0.99999, tile_vectors=16)
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()
    ]
    assert sorted(groups.collect()) == expected


def test_edge_case_vectors_form_singleton_groups(spark):
    invalid = [
        (vector, 1) for vector in (None, [], [0.0], [1.0, None], [math.nan], [math.inf])
    ]
    singletons = [*2 * [*invalid, ([1.0], None)], ([1.0], 1), ([1.0, 0.0], 1)]
    rows = [(n, *row) for n, row in enumerate(singletons)]
    groups = find_near_duplicate_vectors(
        table(spark, [*rows, rows[-1], (None, [1.0], 1)], VECTORS_SCHEMA)
    )
    assert sorted(groups.collect()) == [(n, 0, n, True) for n in range(len(singletons))]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_sample_matches_reference_sql(spark, small_export):
    assert_matches_reference_sql(spark, "near_duplicate_embeddings", small_export)
