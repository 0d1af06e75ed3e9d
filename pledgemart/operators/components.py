"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and each iteration shortens a path by a constant factor, not by one hop.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.columns import explode_rows
from pledgemart.operators.joins import join_lookup
from pledgemart.sources.scratch import ScratchSpace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of an undirected graph to `root`, the minimum node id in its component.

    `input_edges` has two columns of node ids. Roots and isolated nodes are omitted from the result.
    """
    max_id = F.greatest(*input_edges.columns)
    min_id = F.least(*input_edges.columns)
    directed = input_edges.filter(max_id != min_id).select(
        max_id.alias("node"), min_id.alias("root")
    )
    steps = cycle([_large_star, _small_star])
    # Each iteration's scratch directory is deleted once the next is written; the last one is kept.
    scratch = ScratchSpace(input_edges.sparkSession)
    edges = scratch.materialize(directed.distinct())
    while not _is_star_forest(edges):
        with scratch:
            scratch = ScratchSpace(input_edges.sparkSession)
            edges = scratch.materialize(next(steps)(edges))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if lower."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, root_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    source_node = F.when(root == min_neighbour, node).otherwise(root)
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), min_neighbour.alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has exactly one edge."""
    endpoints = explode_rows(
        {"id": F.col("node"), "points": True}, {"id": F.col("root"), "points": False}
    )
    not_converged = F.bool_or("points") & (F.count("*") > 1)
    nodes = edges.select(endpoints).groupBy("id").agg(not_converged.alias("unsettled"))
    return nodes.filter("unsettled").isEmpty()
