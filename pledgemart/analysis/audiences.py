"""Audience overlap and growth. A creator's audience is every patron who ever pledged to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.functions.ratios import exact_mean, percent
from pledgemart.operators.components import connected_components
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.overlap import SetOverlaps
from pledgemart.periods import AS_OF
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import PLEDGES

# A creator is flagged as viral after gaining at least this many patrons within this many days.
VIRAL_MIN_PATRONS = 500
VIRAL_WINDOW_DAYS = 14

# A new creator is stalled if they gain fewer than RAMP_UP_PATRONS patrons within RAMP_UP_MONTHS.
# STALLED_TARGET_PCT is the expected percentage of stalled creators.
RAMP_UP_PATRONS = 20
RAMP_UP_MONTHS = 6
STALLED_TARGET_PCT = 40


def creator_audience_overlap(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return, for each creator, the `top` other creators by number of shared patrons.

    Platform totals count shared patrons once per creator. Ties are broken by lowest id, and
    `audience_share_pct` is the overlap as a percentage of the first creator's audience.
    """
    overlaps = compute_audience_overlaps(read_raw(spark, data_dir, PLEDGES))
    top_overlaps = overlaps.largest(top).join(overlaps.sizes, "set_id")
    return top_overlaps.select(
        F.col("set_id").alias("creator_id"),
        F.col("rank").alias("overlap_rank"),
        F.col("other_id").alias("other_creator_id"),
        F.col("shared").alias("shared_patrons"),
        percent("shared", "size").alias("audience_share_pct"),
    )


def creator_audience_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 2, min_union_pct: int = 5
) -> DataFrame:
    """Group creators into connected components of the audience overlap graph.

    Two creators are linked if they share at least `min_shared` patrons and at least `min_union_pct`
    percent of their combined audience (Jaccard similarity). `group_id` is the lowest creator id in
    the group; a creator with no links forms a singleton group.
    """
    overlaps = compute_audience_overlaps(read_raw(spark, data_dir, PLEDGES))
    similarity_graph = overlaps.similar(min_shared, min_union_pct)
    non_root_nodes = connected_components(similarity_graph.links).toDF("set_id", "root")
    non_root_counts = non_root_nodes.groupBy(F.col("root").alias("group_id")).count()

    grouped = (
        overlaps.sizes.join(non_root_nodes, "set_id", "left")
        .join(similarity_graph.counts, "set_id", "left")
        .withColumn("group_id", F.coalesce("root", "set_id"))
    )
    keyed_like = non_root_nodes.withColumnRenamed("root", "group_id")
    return join_lookup(
        grouped, non_root_counts, ["group_id"], "left", keyed_like
    ).select(
        F.col("set_id").alias("creator_id"),
        "group_id",
        (F.zeroifnull("count") + 1).alias("group_size"),
        F.zeroifnull("link_count").alias("link_count"),
    )


def creator_ramp_up(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of creators who stall during ramp-up, by quarter of their first pledge.

    Creators whose ramp-up period is incomplete at the as-of time are excluded.
    """
    ramp_up_end = F.add_months("launch", RAMP_UP_MONTHS)
    creators = (
        count_daily_new_patrons(read_raw(spark, data_dir, PLEDGES))
        .withColumn("launch", F.min("day").over(Window.partitionBy("creator_id")))
        .filter((F.col("day") < ramp_up_end) & (ramp_up_end <= as_of))
        .groupBy("creator_id", "launch")
        .agg(F.sum("gains").alias("patrons"))
    )
    stalled_count = F.count_if(F.col("patrons") < RAMP_UP_PATRONS)
    return creators.groupBy(F.trunc("launch", "quarter").alias("launch_quarter")).agg(
        F.count("*").alias("creator_count"),
        exact_mean("patrons").alias("avg_patrons"),
        stalled_count.alias("stalled_creators"),
        percent(stalled_count, F.count("*")).alias("stalled_pct"),
        F.lit(STALLED_TARGET_PCT).alias("target_pct"),
    )


def viral_creator_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's two-week window with the most new patrons (the earliest on ties)."""
    creator_window = Window.partitionBy("creator_id").orderBy(F.unix_date("day"))
    forward_sum = F.sum("gains").over(
        creator_window.rangeBetween(0, VIRAL_WINDOW_DAYS - 1)
    )
    rolling_gains = count_daily_new_patrons(
        read_raw(spark, data_dir, PLEDGES)
    ).withColumn("window_gains", forward_sum)
    peak = F.max("window_gains")
    total = F.sum("gains")
    return rolling_gains.groupBy("creator_id").agg(
        F.min(F.struct(-F.col("window_gains"), "day"))["day"].alias("peak_start_date"),
        peak.alias("peak_new_patrons"),
        total.alias("total_patrons"),
        percent(peak, total).alias("peak_share_pct"),
        (peak >= VIRAL_MIN_PATRONS).alias("is_viral"),
    )


def compute_audience_overlaps(pledges: DataFrame) -> SetOverlaps:
    """Build a `SetOverlaps` from each creator's set of distinct patrons."""
    memberships = pledges.select("creator_id", "patron_id").distinct()
    return SetOverlaps(memberships.toDF("set_id", "member"))


def count_daily_new_patrons(pledges: DataFrame) -> DataFrame:
    """Count new patrons (`gains`) per creator and `day` of their first pledge to that creator."""
    return (
        pledges.groupBy("creator_id", "patron_id")
        .agg(F.to_date(F.min("started_at")).alias("day"))
        .groupBy("creator_id", "day")
        .agg(F.count("*").alias("gains"))
    )
