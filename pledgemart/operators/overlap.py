"""Exact overlaps between sets, given as distinct (`set_id`, `member`) rows.

Counting shared members with a self-join on `member` is linear only while each member's degree (the
number of sets it belongs to) is low. Members above a degree threshold are hubs and are excluded
from that join. Instead, sets with the same hubs form an equivalence class, and hub overlaps are
computed once per pair of classes: a hub in a million sets adds one class, not a trillion pairs.
Nothing is capped or dropped; every result counts both hub and non-hub members.

Many hubs with unrelated sets produce many classes, and the cost is quadratic in the class count.
The work is still distributed across the cluster, since each member's pairs are generated in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.columns import sum_columns
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.operators.ranking import first_per_group, top_per_group
from pledgemart.session import shuffle_partitions
from pledgemart.sources.scratch import materialize

# Candidate degree thresholds for treating a member as a hub.
HUB_LIMITS = (128, 256, 512, 1024, 2048)

# Target number of sets per block when generating a member's set pairs.
BLOCK_SETS = 256


@dataclass(frozen=True)
class Similarity:
    """A compact set similarity graph that avoids enumerating every similar pair.

    `links` (`set_id`, `other_id`) has the same connected components as the full similarity graph.
    `counts` (`set_id`, `link_count`) has the number of similar sets for each set that has any.
    """

    links: DataFrame
    counts: DataFrame


def choose_hub_limit(members_by_degree: Mapping[int, int]) -> int:
    """Choose the hub threshold that minimizes the pair count, given a member degree histogram.

    `n` hubs produce at most 2^n classes, so it can be cheaper to self-join many medium-degree
    members and treat only the few highest-degree ones as hubs.
    """

    def estimate_pairs(limit: int) -> int:
        num_hubs = sum(
            count for degree, count in members_by_degree.items() if degree > limit
        )
        max_classes = 2 ** min(num_hubs, 64)
        return sum(
            count * (degree if degree <= limit else min(degree, max_classes)) ** 2
            for degree, count in members_by_degree.items()
        )

    return min(HUB_LIMITS, key=estimate_pairs)


class SetOverlaps:
    """Pairwise overlaps for a collection of sets. `sizes` holds the `size` of each `set_id`."""

    def __init__(self, memberships: DataFrame, hub_limit: int | None = None) -> None:
        self._memberships = self._without_hubs = memberships = materialize(memberships)
        self.sizes = memberships.groupBy("set_id").agg(F.count("*").alias("size"))
        self._hubs = None
        if (hubs := _find_hubs(memberships, hub_limit)) is not None:
            self._hubs = _HubOverlaps(
                join_lookup(memberships, hubs, ["member"], "left_semi")
            )
            self._without_hubs = join_lookup(memberships, hubs, ["member"], "left_anti")

    def largest(self, n: int) -> DataFrame:
        """Return each set's top `n` other sets (`other_id`) by `shared` members, with a `rank`.

        Ties are broken by lowest id. A set that shares only hubs can be in the top `n` only if it
        is in the top `n` by hubs alone, so no further candidates are needed.
        """
        pairs = _count_shared(self._without_hubs, _is_not_self_pair())
        if self._hubs:
            candidates = union_all([self._hubs.added_to(pairs), self._hubs.largest(n)])
            pairs = candidates.groupBy("set_id", "other_id").agg(
                F.max("shared").alias("shared")
            )
        return top_per_group(
            pairs, ["set_id"], [F.desc("shared"), "other_id"], n, "rank"
        )

    def similar(self, min_shared: int, min_union_pct: int) -> Similarity:
        """Link sets with at least `min_shared` overlap and `min_union_pct`% Jaccard similarity.

        A pair's overlap is bounded by the number of members each set shares with any other set.
        Sets and pairs that miss the thresholds even at this upper bound, because most of a set's
        members are unique to it or the sizes differ too much, are pruned before counting.
        """

        def meets_threshold(shared: Column) -> Column:
            union_size = F.col("size") + F.col("other_size") - shared
            return (shared >= min_shared) & (100 * shared >= min_union_pct * union_size)

        is_linked = meets_threshold(F.col("shared"))
        is_candidate = _is_not_self_pair() & meets_threshold(
            F.least("common", "other_common")
        )
        pairs = _count_shared(self._linkable(meets_threshold), is_candidate)
        hub_links = []
        if self._hubs:
            pairs = self._hubs.added_to(pairs)
            hub_links = self._hubs.links(self.sizes, meets_threshold)
            is_linked &= ~meets_threshold(F.col("shared_hubs"))

        candidates = materialize(pairs.filter(F.col("shared") >= min_shared))
        direct_links = _with_sizes(candidates, self.sizes).filter(is_linked)
        direct_links = direct_links.select(
            "set_id", "other_id", F.lit(1).alias("link_count")
        )
        links = materialize(union_all([direct_links, *hub_links]))
        counts = links.groupBy("set_id").agg(*sum_columns("link_count"))
        return Similarity(links.drop("link_count"), counts)

    def _linkable(self, meets_threshold: Callable[[Column], Column]) -> DataFrame:
        """Return the non-hub memberships of sets with enough `common` members for their `size`."""
        degrees = self._memberships.groupBy("member").count().filter(F.col("count") > 1)
        profiles = (
            join_lookup(self._memberships, degrees, ["member"], "left")
            .groupBy("set_id")
            .agg(F.count("*").alias("size"), F.count("count").alias("common"))
            .withColumn("other_size", F.col("common"))
            .filter(meets_threshold(F.col("common")))
            .drop("other_size")
        )
        return materialize(join_lookup(self._without_hubs, profiles, ["set_id"]))


class _HubOverlaps:
    """The contribution of hub members to set overlaps."""

    def __init__(self, memberships: DataFrame) -> None:
        self._memberships = materialize(memberships.select("set_id", "member"))
        # Identify a set's hubs by a 128-bit fingerprint to avoid collecting them into a list.
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2)]
        self._profiles = materialize(
            self._memberships.groupBy("set_id").agg(
                F.count("*").alias("hub_count"), F.struct(*hashes).alias("hub_list")
            )
        )

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's `shared_hubs` to `shared`, probing from the side with fewer hubs."""
        pairs = materialize(pairs)
        sized_pairs = _with_sizes(pairs, self._profiles.select("set_id", "hub_count"))
        set_id = F.col("set_id")
        other_id = F.col("other_id")
        has_fewer_hubs = F.col("size") <= F.col("other_size")
        sides = {
            "fewer": F.when(has_fewer_hubs, set_id).otherwise(other_id),
            "more": F.when(has_fewer_hubs, other_id).otherwise(set_id),
        }
        probes = materialize(
            sized_pairs.withColumns(sides).select(set_id, other_id, *sides)
        )
        probes = join_lookup(
            probes, self._memberships.toDF("fewer", "member"), ["fewer"]
        )
        larger_side_hubs = self._memberships.toDF("more", "member")
        matches = join_lookup(
            probes, larger_side_hubs, larger_side_hubs.columns, "left_semi"
        )
        matches = matches.groupBy(set_id, other_id).count()

        shared_hubs = F.zeroifnull("count")
        return pairs.join(matches, ["set_id", "other_id"], "left").select(
            set_id,
            other_id,
            (F.col("shared") + shared_hubs).alias("shared"),
            shared_hubs.alias("shared_hubs"),
        )

    def largest(self, n: int) -> DataFrame:
        """Return each set's top matches by hubs alone, taking `n + 1` to allow for a self-match."""

        def top_by_overlap(df: DataFrame, tiebreaker: str) -> DataFrame:
            order_by = [F.desc("shared"), tiebreaker]
            return materialize(first_per_group(df, ["class_id"], order_by, n + 1))

        classes = _classes(self._profiles, ["hub_list"])
        first_sets = first_per_group(classes, ["class_id"], ["set_id"], n + 1)
        first_sets = first_sets.toDF("other_id", "other_class")
        class_pairs = self._class_pairs(classes).toDF(
            "class_id", "other_class", "shared"
        )
        matches = join_lookup(
            top_by_overlap(class_pairs, "other_class"), first_sets, ["other_class"]
        )
        candidates = join_lookup(
            classes, top_by_overlap(matches, "other_id"), ["class_id"]
        )
        return candidates.filter(_is_not_self_pair()).select(
            "set_id", "other_id", "shared"
        )

    def links(
        self, sizes: DataFrame, meets_threshold: Callable[[Column], Column]
    ) -> list[DataFrame]:
        """Return representative links for sets similar by hubs alone, weighted by `link_count`.

        Sets with the same size and hubs are equivalent: hubs link all or none of them to a given
        set. So each set links to its class representative (the minimum `set_id`), and only the
        representatives link to one another.
        """
        # Prune by upper bound: a set's best possible match contains only that set's hubs.
        profiles = self._profiles.join(sizes, "set_id").withColumn(
            "other_size", F.col("hub_count")
        )
        classes = _classes(
            profiles.filter(meets_threshold(F.col("hub_count"))), ["hub_list", "size"]
        )
        class_profiles = classes.join(
            profiles.select("set_id", "size", "hub_count"), "set_id"
        )
        is_candidate = meets_threshold(F.least("hub_count", "other_hub_count"))
        pairs = _with_sizes(
            materialize(self._class_pairs(class_profiles, is_candidate)), sizes
        )
        pairs = materialize(
            pairs.filter(meets_threshold(F.col("shared"))).select("set_id", "other_id")
        )

        class_sizes = classes.groupBy(F.col("class_id").alias("other_id")).count()
        match_count = F.when(_is_not_self_pair(), F.col("count")).otherwise(
            F.col("count") - 1
        )
        link_counts = materialize(
            join_lookup(pairs, class_sizes, ["other_id"])
            .groupBy(F.col("set_id").alias("class_id"))
            .agg(F.sum(match_count).alias("link_count"))
        )
        intra_class_links = join_lookup(classes, link_counts, ["class_id"])
        intra_class_links = intra_class_links.withColumnRenamed("class_id", "other_id")
        return [intra_class_links, pairs.withColumn("link_count", F.lit(0))]

    def _class_pairs(
        self, classes: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Count shared hubs per pair of class representatives, including self-pairs."""
        representatives = classes.filter(F.col("set_id") == F.col("class_id")).drop(
            "class_id"
        )
        return _count_shared(
            join_lookup(self._memberships, representatives, ["set_id"]), condition
        )


def set_pairs(
    memberships: DataFrame,
    condition: Column | None = None,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return each pair of sets (`low` <= `high`) once per shared member.

    A member's sets are hashed into blocks, and each pair of blocks gets its own join key.
    `condition` filters pairs within the join and must be symmetric. It refers to the other set
    as `other_id`, and to that set's remaining columns with the prefix `other_`.
    """
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.col("own")
    set_id = F.col("set_id")
    sizes = memberships.groupBy("member").agg(
        F.ceil(F.count("*") / block_sets).alias("blocks")
    )
    joined = join_lookup(memberships, sizes.filter(num_blocks > 1), ["member"], "left")
    partner_block = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner")
    tile = F.least(block, "partner") * num_blocks + F.greatest(block, "partner")
    # An explicit partition count stops AQE from coalescing small partitions with a high fan-out.
    left = (
        joined.select(
            "*", F.pmod(F.xxhash64(set_id), num_blocks).alias("own"), partner_block
        )
        .select(*memberships.columns, tile.alias("tile"), "own", "partner")
        .repartition(shuffle_partitions(memberships.sparkSession), "member", "tile")
    )
    aliases = {"member": "member", "tile": "tile", "set_id": "other_id"}
    right = left.toDF(*(aliases.get(name, f"other_{name}") for name in left.columns))
    within_block = (block == F.col("partner")) & (set_id <= F.col("other_id"))
    pairs = left.join(right, ["member", "tile"]).filter(
        within_block | (block < F.col("other_own"))
    )
    if condition is not None:
        pairs = pairs.filter(condition)
    pair_ids = set_id, "other_id"
    return pairs.select(
        F.least(*pair_ids).alias("low"), F.greatest(*pair_ids).alias("high")
    )


def _find_hubs(memberships: DataFrame, limit: int | None) -> DataFrame | None:
    """Return members with degree above `limit` (chosen if not given), or None if there are none."""
    degree = F.col("count")
    min_limit = HUB_LIMITS[0] if limit is None else limit
    candidates = memberships.groupBy("member").count().filter(degree > min_limit)
    buckets = (
        candidates.groupBy(F.ceil(F.log2(degree)))
        .agg(F.max(degree), F.count("*"))
        .collect()
    )
    members_by_degree = {
        max_degree: member_count for _, max_degree, member_count in buckets
    }
    if limit is None:
        limit = choose_hub_limit(members_by_degree)
    if max(members_by_degree, default=0) <= limit:
        return None
    return materialize(candidates.filter(degree > limit).select("member"))


def _count_shared(memberships: DataFrame, condition: Column | None) -> DataFrame:
    """Count the `shared` members of each pair from `set_pairs`, emitting both directions."""
    pairs = set_pairs(memberships, condition)
    pair_counts = pairs.groupBy("low", "high").agg(F.count("*").alias("shared"))
    forward = F.struct(F.col("low").alias("set_id"), F.col("high").alias("other_id"))
    reverse = F.struct(F.col("high").alias("set_id"), F.col("low").alias("other_id"))
    return pair_counts.select(
        F.inline(F.array_distinct(F.array(forward, reverse))), "shared"
    )


def _classes(profiles: DataFrame, group_cols: list[str]) -> DataFrame:
    """Assign each set a `class_id`: the minimum `set_id` among sets with equal `group_cols`."""
    class_ids = materialize(
        profiles.groupBy(*group_cols).agg(F.min("set_id").alias("class_id"))
    )
    return materialize(
        join_lookup(profiles, class_ids, group_cols).select("set_id", "class_id")
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    joined = join_lookup(pairs, sizes.toDF("set_id", "size"), ["set_id"])
    return join_lookup(
        joined, sizes.toDF("other_id", "other_size"), ["other_id"], keyed_like=pairs
    )


def _is_not_self_pair() -> Column:
    return F.col("set_id") != F.col("other_id")
