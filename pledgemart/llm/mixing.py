"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 1.4 times its word count first contributes one guaranteed copy of every
document. The remaining 0.4 comes from fixed-size samples, one per length bucket, with inclusion
probability proportional to importance. Each document is ranked by its random odds divided by its
inclusion odds, and the lowest ratios are selected.

Sample sizes are rounded from the longest bucket to the shortest, carrying the rounding error
forward. This preserves each source's length distribution and approximates its target word count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_if
from pledgemart.llm.frames import (
    size_aware_join,
    deduplicate_by_id,
    temp_column_name,
    workspace,
)
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.ranking import with_position
from pledgemart.sources.scratch import materialize

# Fallback for a missing or invalid importance, so that those documents are sampled last.
_EPSILON = 1e-30


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources_df = with_position(
        docs_df.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    return sources_df.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `copies` and `taken`. Sizes, `target` and
    `taken` are measured in words.

    A total of `budget` times the corpus word count is allocated by each `source`'s `weight` in
    `weights_df`. Targets are capped at `max_copies` times the source size, and the excess is
    redistributed. `importance` defaults to the document size. Random draws depend only on the seed
    and IDs, so results are reproducible. Ties go to the smaller ID.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and empty texts have size 0 and get only the guaranteed copies. The result has one row per
    non-null ID. Other input columns are ignored.
    """
    size = word_count(F.col("text"))
    doc_sizes_df = deduplicate_by_id(docs_df, "doc_id", "text").select(
        "doc_id",
        _source_key(),
        size.alias("size"),
        F.lit(importance).cast("double").alias("given"),
    )
    raw_importance = F.col("size" if importance is None else "given")
    is_valid = (raw_importance > 0) & (raw_importance < float("inf"))
    with workspace(docs_df.sparkSession) as scratch:
        doc_sizes_df = scratch.materialize(doc_sizes_df).withColumns(
            {
                "importance": F.when(is_valid, raw_importance).otherwise(_EPSILON),
                # Buckets this narrow keep the sampling error of a total below its square root.
                "length_class": F.ceil(F.sqrt("size") / 2),
            }
        )
        buckets_df = scratch.materialize(_aggregate_length_buckets(doc_sizes_df))
        sources_df = scratch.materialize(_aggregate_sources(buckets_df, weights_df))
        sample_sizes_df = scratch.materialize(
            _compute_sample_sizes(_with_targets(sources_df, budget, max_copies))
        )

        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
        ) / 2**52
        inclusion_prob = (
            F.col("picks") * F.col("importance") / F.col("class_importance")
        )
        odds_ratio = (
            uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob)
        )
        scored_df = join_lookup(doc_sizes_df, sample_sizes_df, ["key", "length_class"])
        scored_df = scored_df.withColumn("quotient", odds_ratio)
        ranked_df = with_position(
            scored_df, ["quotient", "doc_id"], by=["key", "length_class"]
        )

    copies = F.col("certain") + (F.col("position") <= F.col("picks")).cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return ranked_df.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), sampled_words
    )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document by its `copies` in a `plan_mix` result, preserving all columns."""
    docs_df = deduplicate_by_id(docs_df, "doc_id", "text")
    copies_col = temp_column_name()
    selected_df = plan_df.filter(F.col("copies") > 0).select(
        "doc_id", F.col("copies").cast("int")
    )
    joined_df = size_aware_join(
        docs_df, materialize(selected_df.toDF("doc_id", copies_col)), ["doc_id"]
    )
    replicated_df = joined_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    )
    return replicated_df.select(docs_df["*"])


def _source_key() -> Column:
    """Encode `source` as a non-null join key, so joins do not need null-safe equality."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _aggregate_length_buckets(doc_sizes_df: DataFrame) -> DataFrame:
    return doc_sizes_df.groupBy("key", "length_class").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum("importance").alias("class_importance"),
        (F.sum(F.col("importance") * F.col("size")) / F.sum("importance")).alias(
            "words_per_pick"
        ),
    )


def _aggregate_sources(buckets_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return one row per source with its size, weight and array of length buckets.

    The array holds at most 16,384 buckets for texts of up to 2 GB.
    """
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct(*buckets_df.columns[1:])), asc=False
    )
    sources_df = buckets_df.groupBy("key").agg(
        F.sum("words").alias("source_size"), sorted_buckets.alias("classes")
    )
    clamped_weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    source_weights_df = weights_df.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    return sources_df.join(source_weights_df, "key", "left").withColumn(
        "weight", clamped_weight
    )


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    max_words = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words < weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - sum_if(is_capped, max_words)
        next_words_per_weight, num_capped = sources_df.agg(
            F.try_divide(remaining_budget, sum_if(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if next_words_per_weight is None or num_capped <= prev_num_capped:
            return sources_df.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight
        prev_num_capped = num_capped


def _compute_sample_sizes(sources_df: DataFrame) -> DataFrame:
    """Compute guaranteed copies (`certain`) and extra sample size (`picks`) per length bucket."""
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))

    def make_accumulator(remainder: Column, sample_sizes: Column) -> Column:
        return F.struct(remainder.alias("owed"), sample_sizes.alias("picks"))

    def allocate_bucket(acc: Column, bucket: Column) -> Column:
        target_words = acc.owed + sampling_rate % 1 * bucket.words
        rounded_size = F.round(F.try_divide(target_words, bucket.words_per_pick)).cast(
            "long"
        )
        sample_size = F.least(F.greatest(rounded_size, F.lit(0)), bucket.documents)
        expected_words = F.when(
            sample_size == bucket.documents, bucket.words
        ).otherwise(sample_size * bucket.words_per_pick)
        return make_accumulator(
            target_words - F.least(expected_words, bucket.words),
            F.array_append(acc.picks, sample_size),
        )

    initial_acc = make_accumulator(F.lit(0.0), F.array()).cast(
        "struct<owed:double,picks:array<long>>"
    )
    allocated_df = sources_df.withColumn(
        "picks", F.aggregate("classes", initial_acc, allocate_bucket).picks
    )
    exploded_buckets = F.inline(F.arrays_zip("classes", "picks"))
    return (
        allocated_df.select(
            "key",
            "source_size",
            "target",
            F.floor(sampling_rate).alias("certain"),
            exploded_buckets,
        )
        .select("*", "classes.length_class", "classes.class_importance")
        .drop("classes")
    )
