"""Cluster duplicates by finding the connected components of a graph of integer ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgemart.llm.frames import map_batches
from pledgemart.operators.components import connected_components
from pledgemart.sources.scratch import ScratchSpace

MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each `id` to `root`, the minimum id in its component; roots themselves are omitted.

    Tasks first contract bounded chunks of edges into star graphs. If all edges fit in one chunk,
    that result is final; otherwise Spark merges the stars in additional passes.
    """

    def contract_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunk = np.empty((2, 0), np.int64)
        for batch in batches:
            chunk = np.hstack([chunk, [column.to_numpy() for column in batch.columns]])
            if chunk.shape[1] > links_per_task:
                yield reduce_to_star_edges(*chunk)
                chunk = chunk[:, :0]
        yield reduce_to_star_edges(*chunk)

    edges = scratch.materialize(edges)
    fits_one_task = edges.count() <= links_per_task
    star_edges = map_batches(
        edges.coalesce(1) if fits_one_task else edges,
        contract_edges,
        "id long, root long",
    )
    if fits_one_task:
        return scratch.materialize(star_edges)
    return connected_components(star_edges).withColumnRenamed("node", "id")


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root id to the minimum id in its connected component."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = ids[roots] != ids
    return ids[is_non_root], ids[roots[is_non_root]]
