"""Cluster near-duplicate vectors using multi-probe lattice hashing and exact cosine verification.

Identical vectors are deduplicated first. In each hash table, a vector is indexed in its primary
lattice cell and probes that cell and the nearest neighbouring ones; probes are compared with the
indexed vectors. Skewed cells are split into tiles of bounded size. Each pair is counted only at
its first collision, and each tile emits counts and a spanning forest rather than pairs.

Only a compact sketch is shuffled for each probe. The full vector is sent only to tiles with another
similar sketch, so most vectors without a near duplicate are not sent to any tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.llm.arrays import to_list_array, to_padded_matrix, find_run_offsets
from pledgemart.llm.clusters import find_connected_components, reduce_to_star_edges
from pledgemart.llm.frames import (
    size_aware_join,
    map_batches,
    deduplicate_by_id,
    with_arrow_columns,
    workspace,
)
from pledgemart.llm.lattice import LatticeHash, probes_primary_cell
from pledgemart.llm.sign_sketch import SKETCH_WORDS, SignSketch
from pledgemart.operators.joins import join_lookup
from pledgemart.sources.scratch import ScratchSpace, materialize

# Target number of unrelated vectors per cell for the largest label; sets the cell granularity.
VECTORS_PER_CELL = 64

VECTORS_PER_TILE = 1024

# Fraction of the false-negative budget (1 - recall) given to sketches; hash tables get the rest.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.01

_TILE_ASSIGNMENT_SCHEMA = (
    "cell long, tile long, table long, id long, hosts boolean, visits boolean"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = "label",
    recall: float = 0.999,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the cluster's minimum id) and `kept` per vector.

    Two vectors are linked if they have the same dimension and `within` value, and their cosine
    similarity, in double precision, is at least `min_cosine`. Hash tables are sized so that a pair
    at the threshold is found with probability `recall` regardless of input size; recall is higher
    for more similar pairs.

    A vector forms a singleton cluster if it or its `within` value is null, or if it is empty, all
    zeros, or has a null or non-finite element. The output has one row per non-null id; other input
    columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    group = (F.col(within) if within else F.lit(0)).alias("group")
    df = vectors.select(F.col("vec_id").cast("long"), group, "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("group").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )

    with workspace(vectors.sparkSession) as scratch:
        distinct_vectors = scratch.materialize(
            df.filter(is_valid)
            .groupBy("group", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        group_sizes = distinct_vectors.groupBy(
            "group", F.size("embedding").alias("width")
        ).count()
        max_dim, max_group_size = group_sizes.agg(
            F.max("width"), F.max("count")
        ).first()
        num_cells = (max_group_size or 0) / VECTORS_PER_CELL
        sketch = SignSketch(
            max_dim or 1, min_cosine, (1 - recall) * _SKETCH_FALSE_NEGATIVE_SHARE
        )
        hasher = LatticeHash.tuned(
            max_dim or 1, num_cells, min_cosine, recall + sketch.miss
        )

        probes = scratch.materialize(
            _build_cell_probes(distinct_vectors, hasher, sketch)
        )
        sketch_tiles = _repartition_by_tile(
            _assign_tiles(probes, tile_vectors, scratch)
        )
        candidates = map_batches(
            sketch_tiles,
            partial(_prefilter_tiles, sketch=sketch),
            _TILE_ASSIGNMENT_SCHEMA,
        )
        tiles = _repartition_by_tile(
            size_aware_join(
                distinct_vectors.drop("group"), scratch.materialize(candidates), ["id"]
            )
        )
        compare = partial(_compare_tiles, hasher=hasher, min_cosine=min_cosine)
        matches = scratch.materialize(
            map_batches(tiles, compare, "id long, root long, links long")
        )
        clusters = distinct_vectors.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        ).join(
            find_connected_components(matches.select("id", "root"), scratch),
            "id",
            "left",
        )
        clusters = scratch.materialize(
            clusters.filter((F.col("copies") > 1) | (F.col("links") > 0))
        )

        root = F.coalesce("root", "id", "vec_id")
        return materialize(
            join_lookup(df, clusters, ["group", "embedding"], "left").select(
                "vec_id",
                (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                    "n_links"
                ),
                root.alias("component_id"),
                (root == F.col("vec_id")).alias("kept"),
            )
        )


def _normalize_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, first scaling by the largest magnitude to avoid over- or underflow."""
    values = to_padded_matrix(embeddings, dim).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _build_cell_probes(
    vectors: DataFrame, hasher: LatticeHash, sketch: SignSketch
) -> DataFrame:
    """Return one row per `id` and probed `cell`.

    Each row has the sketch (`signs`), the hash `table` and a primary-cell flag (`resides`).
    """

    def compute_hashes(embeddings: pa.Array) -> Iterable:
        normalized = _normalize_vectors(embeddings, hasher.dimensions)
        for values in (hasher.cells(normalized), sketch.signs(normalized)):
            yield to_list_array(
                values.ravel(), np.arange(len(values) + 1) * values[0].size
            )

    hashed = with_arrow_columns(
        vectors, compute_hashes, ["embedding"], "keys array<long>, signs array<long>"
    )
    return hashed.select("*", F.posexplode("keys").alias("slot", "key")).select(
        F.xxhash64("group", F.size("embedding"), "key").alias("cell"),
        "id",
        "signs",
        F.floor(F.col("slot") / (1 + hasher.probes)).alias("table"),
        (F.col("slot") % (1 + hasher.probes) == 0).alias("resides"),
    )


def _assign_tiles(
    probes: DataFrame, tile_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each cell into a grid of tiles.

    Each indexed vector is replicated across one grid row (`hosts`), and each probe across one grid
    column (`visits`).
    """
    num_indexed = F.count_if("resides")
    num_probes = F.count("*")
    grids = probes.groupBy("cell").agg(
        F.ceil(num_indexed / tile_vectors).alias("rows"),
        F.ceil(num_probes / tile_vectors).alias("columns"),
        ((num_indexed > 0) & (num_probes > 1)).alias("shared"),
    )
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    tile = F.col("tile")
    grid_row = F.pmod(F.xxhash64("id"), num_rows)
    grid_col = F.pmod(F.xxhash64("id"), num_cols)

    def build_range(start: Column, count: Column, step: Column) -> Column:
        return F.sequence(start, start + (count - 1) * step, step)

    col_tiles = build_range(grid_col, num_rows, num_cols)
    row_tiles = build_range(grid_row * num_cols, num_cols, F.lit(1))
    tiles = F.when(F.col("resides"), F.array_union(col_tiles, row_tiles)).otherwise(
        col_tiles
    )
    is_indexed = F.col("resides") & (F.floor(tile / num_cols) == grid_row)
    return (
        join_lookup(probes, scratch.materialize(grids.filter("shared")), ["cell"])
        .withColumn("tile", F.explode(tiles))
        .withColumns({"hosts": is_indexed, "visits": tile % num_cols == grid_col})
        .select("cell", "tile", "table", "id", "hosts", "visits", "signs")
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("cell", "tile").sortWithinPartitions("cell", "tile")


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], sketch: SignSketch
) -> Iterator[Iterable]:
    """Yield the tile assignments of vectors whose sketch has a candidate match in that tile."""
    for batch, offsets in _iter_complete_tiles(batches):
        signs = to_padded_matrix(batch["signs"], SKETCH_WORDS)
        is_candidate = np.zeros(len(batch), bool)
        for probe_rows, index_rows in _iter_probe_and_index_rows(batch, offsets):
            is_close = sketch.may_be_close(signs[probe_rows], signs[index_rows])
            is_close &= probe_rows[:, None] != index_rows
            is_candidate[probe_rows[is_close.any(axis=1)]] = is_candidate[
                index_rows[is_close.any(axis=0)]
            ] = True
        yield batch.drop_columns("signs").filter(is_candidate).columns


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], hasher: LatticeHash, min_cosine: float
) -> Iterator[np.ndarray]:
    for batch, offsets in _iter_complete_tiles(batches):
        normalized = _normalize_vectors(batch["embedding"], hasher.dimensions)
        tables, ids, copies = (
            batch[name].to_numpy() for name in ("table", "id", "copies")
        )
        results = [np.empty((3, 0), np.int64)]
        for probe_rows, index_rows in _iter_probe_and_index_rows(batch, offsets):
            is_close = normalized[probe_rows] @ normalized[index_rows].T >= min_cosine
            left, right = np.nonzero(is_close & (probe_rows[:, None] != index_rows))
            if len(left):
                matched, pairs = np.unique(
                    [probe_rows[left], index_rows[right]], return_inverse=True
                )
                pairs = _deduplicate_pairs(
                    pairs,
                    ids[matched],
                    hasher.cells(normalized[matched]),
                    tables[matched[0]],
                )
                results.append(
                    _summarize_components(pairs, ids[matched], copies[matched])
                )
        yield np.hstack(results)


def _iter_probe_and_index_rows(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's probes and indexed vectors."""
    is_probe, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("visits", "hosts")
    )
    for start, end in pairwise(offsets.tolist()):
        yield start + np.flatnonzero(is_probe[start:end]), start + np.flatnonzero(
            is_indexed[start:end]
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches with their complete tiles' offsets, carrying the last tile to the next batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(batch["cell"].to_numpy(), batch["tile"].to_numpy())[
            :-1
        ]
        yield batch, offsets
        pending = [batch.slice(offsets[-1])]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _deduplicate_pairs(
    pairs: np.ndarray, ids: np.ndarray, cells: np.ndarray, table: int
) -> np.ndarray:
    """Drop (probe, indexed) pairs found in an earlier table, and reversed duplicates in this one."""
    for earlier_table in range(table):
        left, right = cells[pairs, earlier_table]
        pairs = pairs[
            :, ~(probes_primary_cell(left, right) | probes_primary_cell(right, left))
        ]
    probe_cells, index_cells = cells[pairs, table]
    return pairs[
        :,
        (ids[pairs[0]] < ids[pairs[1]])
        | ~probes_primary_cell(index_cells, probe_cells),
    ]


def _summarize_components(
    pairs: np.ndarray, ids: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Return each linked vector's id, tile-local component root and link count."""
    link_counts = np.zeros_like(copies)
    roots = ids.copy()
    np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
    member_indices, root_indices = reduce_to_star_edges(*pairs)
    roots[member_indices] = ids[root_indices]
    return np.stack([ids, roots, link_counts])[:, link_counts > 0]
