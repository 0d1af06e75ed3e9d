"""Tests for data mixing: per-source targets, sampling and copy counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgemart.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tests.llm.support import index_by_id, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_and_approximates_source_targets(
    spark, spark_at_scale
):
    rng, rows = random.Random(0), []
    for source, remaining in {"Z": 5000, "a": 20_000, "é": 67_000, None: 8000}.items():
        while remaining:
            size = min(remaining, int(rng.lognormvariate(4, 1)))
            rows.append((len(rows), "x y\x0b" * size, source))
            remaining -= size
    targets = {"Z": 10_000, "a": 40_000, "é": 84_000, None: 16_000}

    def build_plan(session, rows):
        docs = table(session, rows, DOCUMENTS_SCHEMA, "size", "key", "position")
        return index_by_id(plan_mix(docs, assign_round_robin_weights(docs, [5, 2, 1])))

    plan = build_plan(spark, rows)
    sampled_sizes = Counter()
    for doc_id, _, source in rows:
        row = plan[doc_id]
        assert row.target == pytest.approx(targets[source]) and row.copies in (1, 2)
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.005)
    assert build_plan(spark_at_scale, rows[::-1]) == plan


def test_sample_size_is_fixed_and_probability_is_proportional_to_importance(spark):
    docs = table(spark, [(n, "same", "s") for n in range(4000)], DOCUMENTS_SCHEMA)
    importance = F.lit([None, 1, 2, 5])[F.col("doc_id").cast("int") % 4]
    plan = plan_mix(
        docs,
        table(spark, [("s", 1.0)], WEIGHTS_SCHEMA),
        budget=0.3,
        importance=importance,
    )
    sample_counts = Counter(row.doc_id % 4 for row in plan.collect() if row.copies)
    assert sample_counts.total() == 1200
    assert sample_counts == pytest.approx({1: 150, 2: 300, 3: 750}, abs=40)


def test_edge_case_rows_get_guaranteed_copies_and_unweighted_sources_are_dropped(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (2, None, None),
        (3, "c", "s"),
        (None, "d", None),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA, "copies")
    mixed = apply_mix(
        docs, plan_mix(docs, table(spark, [(None, 1.0)], WEIGHTS_SCHEMA), budget=9)
    )
    assert Counter(mixed.collect()) == {
        (1, "a b", None, "mine"): 2,
        (2, None, None, "mine"): 2,
    }


def test_empty_input_returns_empty_plan(spark):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    assert plan_mix(docs, assign_round_robin_weights(docs, [1])).isEmpty()
