"""Parquet storage for a tokenized corpus, optimized for selective reads.

`<path>/tokens` has one file per shard, range-partitioned by `doc_id`. Token ids are stored in a list
column alongside a few narrow metadata columns, in small row groups and small indexed pages.
Metadata queries therefore skip the tokens, and a filter on `doc_id` or `offset` reads few pages.
`<path>/shards` records each shard's offset in the global token stream and is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemart.llm.arrays import iter_bounded_slices, to_list_array
from pledgemart.llm.frames import MAX_SLICE_BYTES, map_batches, deduplicate_by_id
from pledgemart.llm.tokenizer import ByteLevelTokenizer

# A shard is identified by its first doc_id; `offset` is a document's token offset within its shard.
_TOKEN_SCHEMA = (
    "shard long, doc_id long, offset long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard long, shard_start long, shard_tokens long, longest long"

# Readers broadcast the shard index (one row per shard), which is 32 MB at this limit.
MAX_SHARDS = 1_000_000


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and sizing. Dictionary encoding suits BPE ids; delta suits sequential ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. Format v2 delta-encodes non-dictionary integers."""
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenized corpus under `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        layout: StorageLayout = StorageLayout(),
        shards: int | None = None,
    ) -> None:
        """Tokenize each text in full, append `end_id` and write the ids in `doc_id` order.

        A null or empty text produces only `end_id`. Writes one row per non-null `doc_id` and drops
        other input columns. Empty input produces an empty store. An existing store is never
        overwritten. If `shards` is not set, Spark sizes the partitions as for any other shuffle.
        """
        if shards is not None and not 0 < shards <= MAX_SHARDS:
            raise ValueError(f"shards must lie between 1 and {MAX_SHARDS}")
        tokenizer = ByteLevelTokenizer.broadcast(self.spark, tokenizer_path)

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
            shard, tokens_written = None, 0
            for batch in batches:
                for chunk in iter_bounded_slices(batch["text"], MAX_SLICE_BYTES):
                    doc_ids = batch["doc_id"][chunk]
                    shard = doc_ids[0] if shard is None else shard
                    ids, offsets = tokenizer.value.encode(batch["text"][chunk])
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets += np.arange(len(offsets))
                    metadata = (
                        pa.repeat(shard, len(doc_ids)),
                        doc_ids,
                        tokens_written + offsets[:-1],
                    )
                    yield *metadata, np.diff(offsets), to_list_array(ids, offsets)
                    tokens_written += len(ids)

        texts = deduplicate_by_id(
            docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
        )
        partitioned = texts.repartitionByRange(*([shards] if shards else []), "doc_id")
        tokens = map_batches(
            partitioned.sortWithinPartitions("doc_id"), encode_partition, _TOKEN_SCHEMA
        )
        tokens.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        shard_stats = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.sum("n_tokens").alias("shard_tokens"),
                F.max("n_tokens").alias("longest"),
            )
        )
        start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_stats.withColumn("shard_start", start).write.parquet(
            f"{self.path}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start` offset, `n_tokens` and `token_ids`."""
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at global offsets [`start`, `end`), with the schema of `documents`."""
        local_start = start - F.col("shard_start")
        local_end = end - F.col("shard_start")
        overlapping_shards = self._shards().filter(
            (local_start < F.col("shard_tokens")) & (local_end > 0)
        )
        min_shard, max_shard, min_offset, max_offset = overlapping_shards.agg(
            F.min("shard"),
            F.max("shard"),
            F.min(local_start - F.col("longest")),
            F.max(local_end),
        ).first()
        pushdown_filter = F.col("shard").between(min_shard, max_shard) & F.col(
            "offset"
        ).between(min_offset, max_offset)

        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlapping_docs = self._placed(self._tokens().filter(pushdown_filter)).filter(
            length > 0
        )
        return overlapping_docs.withColumns(
            {"start": slice_start, "n_tokens": length, "token_ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        joined = tokens.join(F.broadcast(self._shards()), "shard")
        return joined.select("doc_id", start, "n_tokens", "token_ids")
