"""Near-duplicate document detection using MinHash LSH and star-shaped candidate edges.

Identical shingle sets are deduplicated first. In each LSH bucket, the smallest set is the hub and
only its edges to the other members are verified, so a bucket of n sets costs n comparisons.

A member that does not match the hub may still match another member, so sets in unresolved buckets
are re-bucketed by their rarest shared shingles. This prefix filtering (Xiao et al., 2008) has no
false negatives and excludes sets that share only boilerplate. Further rounds of hub comparisons
then run until no bucket spans two connected components.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemart.llm.arrays import to_list_array
from pledgemart.llm.clusters import find_connected_components
from pledgemart.llm.frames import (
    size_aware_join,
    deduplicate_by_id,
    filter_by_ids,
    with_arrow_columns,
    workspace,
)
from pledgemart.llm.minhash import ShingleSets
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.ranking import first_per_group
from pledgemart.sources.scratch import ScratchSpace, materialize

# Multiply the hubs per bucket by this factor each round, so any bucket resolves in a few rounds.
_HUB_GROWTH_FACTOR = 8


def find_near_duplicate_groups(
    docs_df: DataFrame,
    similarity_percent: int = 75,
    shingle_words: int = 5,
    bands: int = 32,
    band_width: int = 4,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's minimum ID) and `kept`.

    Two documents match if the Jaccard similarity of their ASCII-lowercased word shingles is at
    least `similarity_percent`. Every match is verified on the full sets. With the default bands,
    LSH misses a pair at exactly 75 percent similarity five times in a million.

    A text shorter than a shingle becomes one shingle. Null and empty texts have no shingles and
    form singleton groups. The result has one row per non-null ID. Other input columns are ignored.
    """
    if not 0 < similarity_percent <= 100:
        raise ValueError("similarity_percent must lie between 1 and 100")

    def compute_sketches(texts: pa.Array) -> Iterable:
        sets = ShingleSets.of(texts, shingle_words)
        keys = sets.band_keys(bands, band_width).ravel()
        buckets = to_list_array(keys, np.arange(len(texts) + 1) * bands)
        return np.diff(sets.offsets), sets.digests(), buckets

    def compute_shingles(texts: pa.Array) -> Iterable:
        sets = ShingleSets.of(texts, shingle_words)
        return [to_list_array(sets.hashes.view(np.int64), sets.offsets)]

    texts_df = docs_df.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts_df = deduplicate_by_id(texts_df, "id", "text")
    with workspace(docs_df.sparkSession) as scratch:
        schema = "size long, digest binary, buckets array<long>"
        sketches_df = scratch.materialize(
            with_arrow_columns(texts_df, compute_sketches, ["text"], schema).drop(
                "text"
            )
        )
        distinct_df = scratch.materialize(_deduplicate_shingle_sets(sketches_df))
        members_df = _filter_unresolved_buckets(
            _explode_lsh_buckets(distinct_df, similarity_percent), scratch
        )
        candidates_df = filter_by_ids(
            texts_df, members_df.select("id").distinct(), scratch
        )
        sets_df = with_arrow_columns(
            candidates_df, compute_shingles, ["text"], "shingles array<long>"
        ).drop("text")
        roots_df = _StarLinker(
            scratch.materialize(sets_df), similarity_percent, scratch
        ).connect(members_df)

        groups_df = _with_roots(distinct_df, roots_df).select("digest", "root")
        component_id = F.coalesce("root", "id")
        return materialize(
            join_lookup(sketches_df, groups_df, ["digest"], "left").select(
                F.col("id").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == F.col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs_df: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    `options` are passed to `find_near_duplicate_groups`.
    """
    docs_df = deduplicate_by_id(docs_df, "doc_id", "text")
    canonical_ids_df = (
        find_near_duplicate_groups(docs_df, **options).filter("kept").select("doc_id")
    )
    return filter_by_ids(
        docs_df, canonical_ids_df, ScratchSpace(docs_df.sparkSession)
    ).select(docs_df["*"])


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    agg_exprs = [F.first(name).alias(name) for name in ("size", "buckets")]
    return (
        sketches_df.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *agg_exprs)
    )


def _explode_lsh_buckets(sketches_df: DataFrame, similarity_percent: int) -> DataFrame:
    return sketches_df.select(
        F.explode("buckets").alias("bucket"),
        "id",
        "size",
        _max_match_size(F.col("size"), similarity_percent),
        F.col("id").alias("root"),
    )


def _max_match_size(overlap: Column, similarity_percent: int) -> Column:
    """Compute `reach`, the largest set size that can match this `size` with the given `overlap`."""
    return (
        F.floor(overlap * (100 + similarity_percent) / similarity_percent)
        - F.col("size")
    ).alias("reach")


def _can_be_hub() -> Column:
    """Check that a set can match one of its own size, since a hub is the smaller set in a pair."""
    return F.col("size") <= F.col("reach")


def _with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = size_aware_join(df.drop("root"), roots_df, ["id"], "left")
    return joined_df.withColumn("root", F.coalesce("root", "id"))


def _filter_unresolved_buckets(
    members_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Keep the members of buckets where a match could still merge two components."""
    is_unresolved = (F.min("root") < F.max("root")) & F.bool_or(_can_be_hub())
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(is_unresolved.alias("undecided"))
        .filter("undecided")
    )
    buckets_df = scratch.materialize(buckets_df.select("bucket"))
    return scratch.materialize(
        size_aware_join(members_df, buckets_df, ["bucket"], "left_semi")
    )


@dataclass(frozen=True)
class _StarLinker:
    """Builds connected components by comparing bucket members against hubs.

    Member rows have the columns `bucket`, `id`, `size`, `reach` and `root`.
    """

    sets: DataFrame
    percent: int
    scratch: ScratchSpace

    def connect(self, members_df: DataFrame) -> DataFrame:
        """Return the component `root` for each matched `id`."""
        members_df, roots_df = self._round(
            members_df, members_df.select("id", "root").limit(0), 1
        )
        if not members_df.isEmpty():
            members_df = self._by_rare_shingles(members_df)
        hubs_per_bucket = 1
        while not members_df.isEmpty():
            members_df, roots_df = self._round(members_df, roots_df, hubs_per_bucket)
            hubs_per_bucket *= _HUB_GROWTH_FACTOR
        return roots_df

    def _round(
        self, members_df: DataFrame, roots_df: DataFrame, hubs_per_bucket: int
    ) -> tuple[DataFrame, DataFrame]:
        """Verify the next hubs' candidate edges and return the remaining members and new roots."""
        member = F.struct("size", "id", "reach", "root")
        eligible_df = members_df.filter(_can_be_hub())
        hubs_df = first_per_group(
            eligible_df, ["bucket"], ["size", "id"], hubs_per_bucket
        )
        hubs_df = hubs_df.groupBy("bucket").agg(F.collect_list(member).alias("hubs"))
        with_hubs_df = size_aware_join(
            members_df, self.scratch.materialize(hubs_df), ["bucket"]
        )

        def is_eligible_after(hub: Column) -> Column:
            return (hub < member) & (hub["size"] <= F.col("reach"))

        def is_candidate_edge(hub: Column) -> Column:
            return (
                is_eligible_after(hub)
                & (F.col("size") <= hub["reach"])
                & (F.col("root") != hub["root"])
            )

        hub_id = F.explode(F.filter("hubs", is_candidate_edge)["id"]).alias("hub")
        edges_df = self.scratch.materialize(
            with_hubs_df.select("id", hub_id).distinct()
        )
        if not edges_df.isEmpty():
            roots_df = find_connected_components(
                roots_df.union(self._confirmed(edges_df)), self.scratch
            )
        pending_df = with_hubs_df.filter(is_eligible_after(F.array_max("hubs"))).drop(
            "hubs"
        )
        pending_df = self.scratch.materialize(_with_roots(pending_df, roots_df))
        return (
            pending_df
            if pending_df.isEmpty()
            else _filter_unresolved_buckets(pending_df, self.scratch)
        ), roots_df

    def _confirmed(self, edges_df: DataFrame) -> DataFrame:
        """Return edges that meet the Jaccard threshold, shuffling only the sets they reference."""
        hub_ids_df = edges_df.select("hub").distinct()
        hub_sets_df = filter_by_ids(
            self.sets.toDF("hub", "hub_shingles"), hub_ids_df, self.scratch
        )
        member_sets_df = size_aware_join(self.sets, edges_df, ["id"])
        pairs_df = join_lookup(
            member_sets_df, hub_sets_df, ["hub"], keyed_like=edges_df
        )
        overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
        return pairs_df.filter(
            overlap * (100 + self.percent) >= total_size * self.percent
        ).select("id", "hub")

    def _by_rare_shingles(self, members_df: DataFrame) -> DataFrame:
        """Re-bucket each set by every shingle that could be the rarest it shares with a match.

        Only shingles found in multiple components are considered. Two sets can overlap only in
        their rarest shared shingle and more frequent ones, which bounds their `reach`.
        """
        pending_df = self.scratch.materialize(
            members_df.select("id", "root").distinct()
        )
        shingles_df = size_aware_join(self.sets, pending_df, ["id"]).select(
            F.explode("shingles").alias("bucket"),
            "id",
            F.size("shingles").cast("long").alias("size"),
            "root",
        )
        counts_df = shingles_df.groupBy("bucket").agg(
            F.count("*").alias("sets"), (F.min("root") < F.max("root")).alias("crosses")
        )
        shared_shingles_df = self.scratch.materialize(
            counts_df.filter("crosses").drop("crosses")
        )
        frequency_window = Window.partitionBy("id").orderBy(F.desc("sets"), "bucket")
        max_match_size = _max_match_size(
            F.row_number().over(frequency_window).cast("long"), self.percent
        )
        return self.scratch.materialize(
            size_aware_join(shingles_df, shared_shingles_df, ["bucket"])
            .select("bucket", "id", "size", max_match_size, "root")
            .filter(F.col("reach") * 100 >= F.col("size") * self.percent)
        )
