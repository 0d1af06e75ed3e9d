"""Exact substring deduplication using suffix automata over reference shards.

The reference is the part of the corpus that is repeated later. It is divided into shards of bounded
size, each indexed by a suffix automaton. Text is streamed through the automata to compute matching
statistics, and maximal matches that meet the length threshold are removed. The automata compare
the actual words, so hash collisions cannot cause false removals.

A small reference is broadcast and documents are matched without a shuffle. That would be quadratic
for a large reference, so each shard is instead sent only to the tasks that process its candidates.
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

from pledgemart.llm.arrays import TextBuffer
from pledgemart.llm.frames import (
    iter_batch_rows,
    size_aware_join,
    map_batches,
    deduplicate_by_id,
    filter_by_ids,
    temp_column_name,
    with_arrow_columns,
    workspace,
)
from pledgemart.llm.repeat_candidates import CANDIDATE_WORDS, find_repeat_candidates
from pledgemart.llm.suffix_automaton import ReferenceShard
from pledgemart.operators.joins import join_lookup
from pledgemart.sources.scratch import ScratchSpace, materialize

# An automaton uses about 400 bytes of worker memory per word, excluding the words themselves.
WORDS_PER_SHARD = 20_000
MAX_BROADCAST_WORDS = 100_000
MAX_BROADCAST_BYTES = 8 << 20

# To limit skew, a shard that processes more words than this is replicated across splits (`lane`).
WORDS_PER_SPLIT = 250_000

# Source ranges that start in the same block of this many words are merged into one request.
_REQUEST_WORDS = 64

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"

Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    shard_words: int = WORDS_PER_SHARD,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    lane_words: int = WORDS_PER_SPLIT,
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Matches are computed on the input, so the first occurrence is kept. A passage is removed with its
    trailing whitespace; all other text is preserved. Adds `n_words` (before removal), `n_removed`
    and `removed`, the [start, end) positions of the removed words.

    Null, empty and short texts are returned unchanged, and long texts are matched in overlapping
    chunks. Returns one row per non-null id. Other columns pass through unless they share a name
    with an output column. The three size parameters affect only the plan, never the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    with workspace(docs.sparkSession) as scratch:
        candidates = scratch.materialize(find_repeat_candidates(texts, min_words))
        sources = scratch.materialize(_aggregate_source_ranges(candidates))
        num_words = sources.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        requests = _build_shard_requests(
            sources, candidates, max(1, math.ceil(num_words / shard_words))
        )
        if num_words <= broadcast_words:
            reference = scratch.materialize(
                _extract_passages(texts, requests.filter("indexed"), scratch)
            )
            if (
                reference.agg(F.sum(F.length("text"))).first()[0] or 0
            ) <= MAX_BROADCAST_BYTES:
                return _match_broadcast(docs, reference, min_words)
        splits = _assign_passages_to_splits(
            _extract_passages(texts, requests, scratch), requests, lane_words, scratch
        )
        return _match_partitioned(docs, splits, min_words)


def _aggregate_source_ranges(candidates: DataFrame) -> DataFrame:
    start = F.col("start") + F.col("shift")
    end = F.col("end") + F.col("shift")
    return (
        candidates.groupBy(
            F.col("source_id").alias("doc_id"), F.floor(start / _REQUEST_WORDS)
        )
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .select("doc_id", "start", "end")
    )


def _build_shard_requests(
    sources: DataFrame, candidates: DataFrame, num_shards: int
) -> DataFrame:
    """Return the word ranges that each `shard` must index (`indexed` is true) or match."""

    def assign_shards(df: DataFrame, indexed: bool) -> DataFrame:
        source_chunk = F.floor((F.col("start") + F.col("shift")) / CANDIDATE_WORDS)
        shard = F.pmod(F.xxhash64("source_id", source_chunk), F.lit(num_shards))
        return df.select(
            shard.alias("shard"),
            F.lit(indexed).alias("indexed"),
            "doc_id",
            "start",
            "end",
        )

    source_ranges = sources.withColumns(
        {"source_id": F.col("doc_id"), "shift": F.lit(0)}
    )
    return assign_shards(source_ranges, True).union(assign_shards(candidates, False))


def _extract_passages(
    texts: DataFrame, requests: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the requested ranges with their text. Document length bounds each collected list."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in batches:
            passages = []
            for doc_id, text, doc_requests in iter_batch_rows([batch]):
                words = text.split()
                for key, ranges in groupby(
                    doc_requests, itemgetter("shard", "indexed")
                ):
                    for start, end in _merged(map(itemgetter("start", "end"), ranges)):
                        passages.append(
                            (*key, doc_id, start, b" ".join(words[start:end]))
                        )
            yield zip(*passages)

    sorted_requests = F.sort_array(
        F.collect_list(F.struct("shard", "indexed", "start", "end"))
    )
    requests_by_doc = requests.groupBy("doc_id").agg(sorted_requests.alias("wanted"))
    requested_docs = filter_by_ids(
        texts, requests_by_doc.select("doc_id"), scratch
    ).join(requests_by_doc, "doc_id")
    schema = "shard long, indexed boolean, doc_id long, start long, text binary"
    return map_batches(requested_docs, extract_batches, schema)


def _match_broadcast(
    docs: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    passages = sorted(reference.select("shard", "doc_id", "start", "text").collect())
    shards = docs.sparkSession.sparkContext.broadcast(
        [
            ReferenceShard((row.doc_id, row.start, bytes(row.text)) for row in rows)
            for _, rows in groupby(passages, itemgetter(0))
        ]
    )

    def find_spans(doc_id: int, text: bytes | None) -> Iterator[Span]:
        words = (text or b"").split()
        for shard in shards.value:
            yield from shard.maximal_spans(doc_id, 0, words, min_words)

    def deduplicate_batch(texts: pa.Array, doc_ids: pa.Array) -> Iterable:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return _remove_spans(texts, map(find_spans, doc_ids.to_pylist(), raw_texts))

    return with_arrow_columns(
        docs, deduplicate_batch, ["text", "doc_id"], _RESULT_SCHEMA
    )


def _assign_passages_to_splits(
    passages: DataFrame, requests: DataFrame, lane_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Partition and sort passages so each split reads a full shard, then its share of candidates."""
    required_splits = F.ceil(F.sum(F.col("end") - F.col("start")) / lane_words).alias(
        "lanes"
    )
    skewed_shards = scratch.materialize(
        requests.groupBy("shard").agg(required_splits).filter(F.col("lanes") > 1)
    )
    num_splits = F.coalesce("lanes", F.lit(1))
    salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_splits))
    split_id = F.explode(
        F.when(F.col("indexed"), F.sequence(F.lit(0), num_splits - 1)).otherwise(salt)
    )
    return (
        join_lookup(passages, skewed_shards, ["shard"], "left", keyed_like=requests)
        .select("shard", split_id.alias("lane"), "indexed", "doc_id", "start", "text")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.desc("indexed"), "doc_id", "start")
    )


def _match_partitioned(docs: DataFrame, splits: DataFrame, min_words: int) -> DataFrame:
    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> Iterable:
        return _remove_spans(
            texts, (doc_spans or [] for doc_spans in spans.to_pylist())
        )

    spans_col = temp_column_name()
    match_batches = partial(_match_split_batches, min_words=min_words)
    spans = map_batches(splits, match_batches, "doc_id long, start long, end long")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias(spans_col)
    )
    joined = size_aware_join(
        docs, materialize(spans_by_doc), ["doc_id"], "left"
    ).select(docs["*"], spans_col)
    return with_arrow_columns(
        joined, remove_batch_spans, ["text", spans_col], _RESULT_SCHEMA
    ).drop(spans_col)


def _match_split_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Iterable]:
    shard = ReferenceShard([])
    for (_, _, indexed), rows in groupby(iter_batch_rows(batches), itemgetter(0, 1, 2)):
        passages = (row[3:] for row in rows)
        if indexed:
            shard = ReferenceShard(passages)
            continue
        spans = [
            (doc_id, *span)
            for doc_id, start, text in passages
            for span in _merged(
                shard.maximal_spans(doc_id, start, text.split(), min_words)
            )
        ]
        yield zip(*spans)


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(values: pa.Array, spans: Iterable[Iterable[Span]]) -> Iterable:
    """Remove the given word spans from each text and return the result columns."""
    texts = TextBuffer.of(values)
    words = texts.words()
    removed = [_merged(doc_spans) for doc_spans in spans]
    cleaned = values.cast(pa.binary()).to_pylist()
    for row, doc_spans in enumerate(removed):
        if doc_spans:
            text = cleaned[row]
            starts = (
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - texts.offsets[row]
            )
            bounds = [0, *np.append(starts, len(text))[np.ravel(doc_spans)], len(text)]
            cleaned[row] = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
    removed_counts = [
        sum(end - start for start, end in doc_spans) for doc_spans in removed
    ]
    return (
        pa.array(cleaned, pa.binary()).view(pa.string()),
        np.diff(words.offsets),
        removed_counts,
        removed,
    )
