"""Find candidate repeated passages in a corpus and the source passages to index for them.

Each sliding window of words gets a 64-bit hash. Radix partitioning groups equal hashes, and each
duplicate window is mapped to an earlier occurrence. Every pass deduplicates locally and forwards
one window per hash, so boilerplate text does not skew the buckets.
Windows are shuffled in compressed blocks, at about nine bytes per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.llm.arrays import (
    TextBuffer,
    iter_bounded_slices,
    expand_runs,
    hash_sequences,
    find_run_offsets,
)
from pledgemart.llm.frames import MAX_SLICE_BYTES, iter_batch_rows, map_batches
from pledgemart.session import shuffle_partitions

# Target amount of input text per bucket. Each pass fans out to at most 2^12 buckets.
TEXT_BYTES_PER_BUCKET = 4 << 20
RADIX_BITS_PER_PASS = 12

# All windows merged into one candidate start within a range of this many words.
CANDIDATE_WORDS = 4096

# A block is a matrix of windows (hash, doc_id, position) or, when `settled` is true, of resolved
# repeats (doc_id, source_id, shift to the source position, first and last position).
_BLOCK_SCHEMA = "bucket long, settled boolean, size int, block binary"
_REPEAT_SCHEMA = "doc_id long, source_id long, shift long, first long, last long"
_WINDOW_FIELDS, _REPEAT_FIELDS = 3, 5

Block = tuple[int, bool, int, bytes]


def find_repeat_candidates(
    texts: DataFrame, window: int, bits_per_step: int = RADIX_BITS_PER_PASS
) -> DataFrame:
    """Return word ranges [`start`, `end`) of `doc_id` that may repeat `source_id` at offset `shift`.

    Barring hash collisions, every repeated window is covered by a range whose source contains an
    earlier occurrence. A range may also include words that are not repeated.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total_bits = math.ceil(
        math.log2(max(2, num_partitions, text_bytes / TEXT_BYTES_PER_BUCKET))
    )

    bits = min(total_bits, bits_per_step)
    blocks = map_batches(
        texts, partial(_run_first_pass, window=window, bits=bits), _BLOCK_SCHEMA
    )
    while bits < total_bits:
        salt = F.spark_partition_id() % math.ceil(num_partitions / 2**bits)
        shuffled = blocks.repartition(
            num_partitions, "bucket", salt
        ).sortWithinPartitions("bucket")
        bits = min(total_bits, bits + bits_per_step)
        blocks = map_batches(
            shuffled, partial(_run_intermediate_pass, bits=bits), _BLOCK_SCHEMA
        )
    buckets = blocks.repartition("bucket").sortWithinPartitions("bucket")
    return (
        map_batches(buckets, _run_final_pass, _REPEAT_SCHEMA)
        .groupBy(
            "doc_id", "source_id", "shift", F.floor(F.col("first") / CANDIDATE_WORDS)
        )
        .agg(F.min("first").alias("start"), (F.max("last") + window).alias("end"))
        .select("doc_id", "start", "end", "source_id", "shift")
    )


def _run_first_pass(
    batches: Iterator[pa.RecordBatch], window: int, bits: int
) -> Iterator[Iterable]:
    for batch in batches:
        for chunk in iter_bounded_slices(batch["text"], MAX_SLICE_BYTES):
            windows = _hash_windows(
                batch["doc_id"][chunk], TextBuffer.of(batch["text"][chunk]), window
            )
            yield zip(*_partition_windows(windows, bits))


def _run_intermediate_pass(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[Iterable]:
    for _, blocks in groupby(iter_batch_rows(batches), itemgetter(0)):
        pending, pending_bytes = [], 0
        for bucket, is_resolved, size, block in blocks:
            if is_resolved:
                yield [bucket], [is_resolved], [size], [block]
                continue
            pending.append(_unpack_block(block, _WINDOW_FIELDS, size))
            pending_bytes += len(block)
            if pending_bytes > TEXT_BYTES_PER_BUCKET:
                yield zip(*_partition_windows(np.hstack(pending), bits))
                pending, pending_bytes = [], 0
        if pending:
            yield zip(*_partition_windows(np.hstack(pending), bits))


def _run_final_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for _, blocks in groupby(iter_batch_rows(batches), itemgetter(0)):
        pending = []
        for _, is_resolved, size, block in blocks:
            if is_resolved:
                yield _unpack_block(block, _REPEAT_FIELDS, size)
            else:
                pending.append(_unpack_block(block, _WINDOW_FIELDS, size))
        if pending:
            windows, pending = np.hstack(pending), []
            yield _find_duplicate_windows(windows)[1]


def _hash_windows(doc_ids: pa.Array, texts: TextBuffer, window: int) -> np.ndarray:
    words = texts.words()
    rows, positions = expand_runs(np.maximum(np.diff(words.offsets) - window + 1, 0))
    starts = words.offsets[rows] + positions
    hashes = hash_sequences(
        texts.hash_spans(words.starts, words.ends), starts, starts + window
    )
    return np.stack([hashes.view(np.int64), doc_ids.to_numpy()[rows], positions])


def _find_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and repeat ranges of windows that share a hash with an earlier window."""
    order = np.argsort(windows[0])
    counts = np.diff(find_run_offsets(windows[0][order]))
    order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    doc_id = windows[1][order]
    position = windows[2][order]

    def min_per_hash(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, np.cumsum(counts) - counts), counts
        )

    source_id = min_per_hash(doc_id)
    shift = (
        min_per_hash(np.where(doc_id == source_id, position, np.iinfo(np.int64).max))
        - position
    )
    is_duplicate = (doc_id != source_id) | (shift != 0)
    return order[is_duplicate], _merge_into_ranges(
        np.stack([doc_id, source_id, shift, position])[:, is_duplicate]
    )


def _merge_into_ranges(matches: np.ndarray) -> np.ndarray:
    matches = matches[:, np.lexsort(matches[::-1])]
    offsets = find_run_offsets(*matches[:3], matches[3] // CANDIDATE_WORDS)
    return np.vstack([matches[:, offsets[:-1]], matches[3, offsets[1:] - 1]])


def _partition_windows(windows: np.ndarray, bits: int) -> Iterator[Block]:
    duplicate_indices, repeats = _find_duplicate_windows(windows)
    buckets = windows[0].view(np.uint64) >> (64 - bits)
    if duplicate_indices.size:
        yield int(repeats[0].sum() % 2**bits), True, repeats.shape[1], _pack_block(
            repeats
        )
    # Bucket ids in one pass differ only in their low bits, which NumPy radix-sorts in linear time.
    order = np.delete(np.arange(len(buckets)), duplicate_indices)
    order = order[np.argsort(buckets[order].astype(np.uint16), kind="stable")]
    offsets = find_run_offsets(buckets[order]).tolist()
    for start, end in zip(offsets, offsets[1:]):
        block = _pack_block(windows.take(order[start:end], axis=1))
        yield int(buckets[order[start]]), False, end - start, block


def _pack_block(values: np.ndarray) -> bytes:
    """Compress a matrix, grouping bytes by significance so that ids and positions compress well."""
    byte_planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _unpack_block(block: bytes, num_fields: int, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block, 8 * num_fields * size, "zstd"), np.uint8
    )
    return (
        np.stack(list(byte_planes.reshape(8, -1)), axis=1)
        .view(np.int64)
        .reshape(num_fields, size)
    )
