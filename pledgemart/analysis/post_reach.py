"""Audience size and reach of each post at the time it was published.

Pledge starts and ends are converted to change events, and each post looks up the running total at
its publish time. This avoids a post-to-pledge join, so cost is O(posts + pledges), not the product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import explode_rows, sum_columns
from pledgemart.functions.ratios import percent
from pledgemart.models import staging
from pledgemart.operators.joins import join_lookup, union_all
from pledgemart.operators.ranking import latest_per_key
from pledgemart.sources.raw import Tables, raw_tables
from pledgemart.sources.schemas import LOADED_AT, POSTS
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.warehouse import MARTS, Output, Warehouse

# The `gate` column is the minimum tier rank required to view a post. This sentinel is below all ranks.
_PUBLIC_TIER_RANK = -(2**40)

_AUDIENCE_KEYS = ["creator_id", "gate"]
_MEMBER_KEYS = [*_AUDIENCE_KEYS, "patron_id"]


def post_audience_reach(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write the `post_reach` table with audience and engagement metrics per published post.

    Posts are deduplicated to their latest loaded version. The audience is the patrons with an
    active pledge to the creator at publish time; tier-specific posts also require a minimum tier
    rank. Engaged patrons have at least one event on the post, at any time. Reached patrons are
    engaged patrons who are also in the audience.
    """
    raw = raw_tables(spark, data_dir)
    comment = "Audience and engagement of each published post"
    table = Warehouse.at(spark, output).table(MARTS, "post_reach", comment=comment)
    with ScratchSpace(spark) as scratch:
        posts = scratch.materialize(_get_posts_with_required_tier(raw))
        engagement = staging.EVENTS.apply(raw["engagement_events"]).groupBy(
            "post_id", "patron_id"
        )
        engagement = engagement.agg(
            F.sum("engagement_weight").alias("engagement_score")
        )
        engagement = join_lookup(
            engagement, posts, ["post_id"], keyed_like=raw["engagement_events"]
        )
        engagement = scratch.materialize(engagement)

        pledge_counts = _compute_running_totals(
            _build_pledge_change_events(raw, posts), engagement, _MEMBER_KEYS, scratch
        )
        pledge_counts = scratch.materialize(pledge_counts)
        before = F.col("before")
        after = F.col("before") + F.col("change")
        member_changes = pledge_counts.withColumn(
            "change", (after > 0).cast("int") - (before > 0).cast("int")
        )
        audience_sizes = _compute_running_totals(
            member_changes.filter("change != 0"), posts, _AUDIENCE_KEYS, scratch
        )

        post_metrics = (
            join_lookup(engagement, pledge_counts, [*_MEMBER_KEYS, "time"])
            .groupBy("post_id")
            .agg(
                F.count("*").alias("engaged_patrons"),
                F.count_if(before > 0).alias("reached_patrons"),
                *sum_columns("engagement_score"),
            )
        )
        joined = join_lookup(posts, audience_sizes, [*_AUDIENCE_KEYS, "time"]).join(
            post_metrics, "post_id", "left"
        )
        table.replace(
            joined.fillna(0).select(
                "post_id",
                "creator_id",
                F.col("time").alias("published_at"),
                before.alias("audience_patrons"),
                *post_metrics.columns[1:],
                percent("reached_patrons", before).alias("reach_pct"),
            )
        )
    return table.read()


def _get_posts_with_required_tier(raw: Tables) -> DataFrame:
    posts = latest_per_key(raw["posts"], ["post_id"], [LOADED_AT, *POSTS.columns[1:]])
    required_tier = F.when(
        F.col("access_level") == "tier_specific", F.col("minimum_tier_id")
    )
    published = _with_tier_rank(
        posts.filter(F.isnotnull("published_at")).withColumn("tier_id", required_tier),
        raw,
    )
    publish_time = F.col("published_at").alias("time")
    return published.select(
        "post_id", "creator_id", F.col("tier_rank").alias("gate"), publish_time
    )


def _build_pledge_change_events(raw: Tables, posts: DataFrame) -> DataFrame:
    """Return pledge start (+1) and end (-1) events for each creator `gate` the pledge qualifies for."""
    start = F.col("started_at")
    end = F.col("ended_at")
    required_ranks = posts.groupBy("creator_id").agg(
        F.collect_set("gate").alias("gates")
    )
    pledges = _with_tier_rank(raw["pledges"].filter(end.isNull() | (start < end)), raw)
    accessible_rank = F.explode(
        F.filter("gates", lambda rank: rank <= F.col("tier_rank"))
    ).alias("gate")
    return (
        join_lookup(pledges, required_ranks, ["creator_id"], keyed_like=raw["pledges"])
        .select("*", accessible_rank)
        .select(
            *_MEMBER_KEYS,
            explode_rows({"time": start, "change": 1}, {"time": end, "change": -1}),
        )
        .filter(F.isnotnull("time"))
    )


def _with_tier_rank(df: DataFrame, raw: Tables) -> DataFrame:
    joined = join_lookup(
        df, raw["tiers"].select("tier_id", "tier_rank"), ["tier_id"], "left"
    )
    return joined.withColumn(
        "tier_rank", F.coalesce("tier_rank", F.lit(_PUBLIC_TIER_RANK))
    )


def _compute_running_totals(
    changes: DataFrame,
    lookup_times: DataFrame,
    keys: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the net `change` and prior running total (`before`) per key and `time` in either input.

    Totals are computed within each day and across days, so no window partition holds all of a
    key's timestamps.
    """

    def sum_preceding(window: Window) -> Column:
        return F.sum("change").over(window) - F.col("change")

    combined = union_all(
        [changes.select(*keys, "time", "change"), lookup_times.select(*keys, "time")]
    )
    deltas = combined.groupBy(*keys, "time").agg(
        F.zeroifnull(F.sum("change")).alias("change")
    )
    deltas = scratch.materialize(deltas).withColumn("day", F.to_date("time"))
    opening = sum_preceding(Window.partitionBy(*keys).orderBy("day")).alias("opening")
    opening_totals = (
        deltas.groupBy(*keys, "day")
        .agg(*sum_columns("change"))
        .select(*keys, "day", opening)
    )
    before = F.col("opening") + sum_preceding(
        Window.partitionBy(*keys, "day").orderBy("time")
    )
    return deltas.join(opening_totals, [*keys, "day"]).select(
        *keys, "time", "change", before.alias("before")
    )
