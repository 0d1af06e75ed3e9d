"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of blocks, built within the input partitions. A search groups the queries into
batches and the blocks into splits (the `lane` column). Regardless of table size, each task scores
one batch against one split and emits only the top `k` rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.llm.arrays import (
    expand_runs,
    list_lengths,
    to_padded_matrix,
    find_run_offsets,
)
from pledgemart.llm.bit_slices import BitSlices
from pledgemart.llm.frames import map_batches, deduplicate_by_id, prepare_workers
from pledgemart.operators.ranking import top_per_group
from pledgemart.sources.scratch import materialize

ROWS_PER_BLOCK = 4096
ROWS_PER_SPLIT = 65_536
QUERIES_PER_BATCH = 512


@dataclass(frozen=True)
class BitSlicedIndex:
    """Index of a table's valid vectors, with each component x quantised to floor(`scale` * x).

    A vector is invalid if it is null, has a null or non-finite component, or is large enough that
    its scores could overflow 64 bits. Shorter vectors are zero-padded. Vectors are deduplicated by
    id, rows with a null id are dropped, and other columns are ignored.
    """

    blocks: DataFrame
    scale: float

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: float = 256, block_rows: int = ROWS_PER_BLOCK
    ) -> BitSlicedIndex:
        """Build the index over all rows without a shuffle."""

        def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    ids, values = batch.slice(start, block_rows).columns
                    width = max(list_lengths(values).max(), 1)
                    block = BitSlices.of(
                        ids.to_numpy(), to_padded_matrix(values, width)
                    )
                    yield [len(ids)], [block.ids], [block.base], [
                        block.slices.tobytes()
                    ]

        schema = "size int, ids array<long>, base array<long>, slices binary"
        return cls(
            materialize(
                map_batches(_quantise_vectors(vectors, scale), encode_blocks, schema)
            ),
            scale,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        lane_rows: int = ROWS_PER_SPLIT,
        batch_queries: int = QUERIES_PER_BATCH,
    ) -> DataFrame:
        """Return the top `k` matches per valid query as `query_id`, `rank`, `vec_id` and `score`.

        Ties are broken by ascending id. A query returns fewer rows, possibly none, if the index
        has fewer than `k` candidates.
        """

        def search_split(batch: pa.Table, split: pa.Table) -> pa.Table:
            query_ids = batch["vec_id"].to_numpy()
            values = batch["values"].combine_chunks()
            top_k = np.empty((3, 0), np.int64)
            for ids, base, slices in zip(split["ids"], split["base"], split["slices"]):
                ids = ids.values.to_numpy()
                base = base.values.to_numpy()
                block = BitSlices.from_bytes(ids, base, slices.as_py())
                matches = block.best(
                    query_ids, to_padded_matrix(values, len(base)), k, skip_own_id
                )
                top_k = _select_top_k_per_query(np.hstack([top_k, *matches]), k)
            return pa.table(list(top_k), names=["query_id", "vec_id", "score"])

        prepare_workers(queries.sparkSession)
        query_vectors = materialize(_quantise_vectors(queries, self.scale))
        num_batches = max(math.ceil(query_vectors.count() / batch_queries), 1)
        num_splits = math.ceil(
            (self.blocks.agg(F.sum("size")).first()[0] or 1) / lane_rows
        )
        query_batches = query_vectors.withColumns(
            {
                "batch": _hash_bucket(num_batches, "vec_id"),
                "lane": _explode_all_buckets(num_splits),
            }
        )
        index_splits = self.blocks.withColumns(
            {
                "batch": _explode_all_buckets(num_batches),
                "lane": _hash_bucket(num_splits, "ids"),
            }
        )
        candidates = (
            query_batches.groupBy("batch", "lane")
            .cogroup(index_splits.groupBy("batch", "lane"))
            .applyInArrow(search_split, "query_id long, vec_id long, score long")
        )
        ranked = top_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The overflow check also rejects null, NaN and infinite components.
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < 2.0**63
    )
    valid_vectors = deduplicate_by_id(vectors, "vec_id", "embedding").filter(fits_int64)
    return valid_vectors.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("values")
    )


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(num_buckets))


def _explode_all_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _select_top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores = candidates
    order = np.lexsort((ids, -scores, query_ids))
    _, ranks = expand_runs(np.diff(find_run_offsets(query_ids[order])))
    return candidates[:, order[ranks < k]]
