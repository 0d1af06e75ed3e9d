"""Incremental token counts that are updated on edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are runs of pre-tokens that encode identically with or
without context, and each node stores the character and token counts of its subtree. An edit locates
the affected leaves by character offset, re-encodes them with enough context to determine pre-token
boundaries, and updates their ancestors. The tree is a regular column and can be stored with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.llm.arrays import (
    is_continuation_byte,
    expand_runs,
    lengths_to_offsets,
    decode_utf8_lossy,
)
from pledgemart.llm.frames import with_arrow_columns
from pledgemart.llm.tokenizer import ByteLevelTokenizer

LEAF_PRE_TOKENS = 32

_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, count_tree struct<chars:array<int>,tokens:array<int>>"
)

Leaf = tuple[int, int]


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_size: int = LEAF_PRE_TOKENS
) -> DataFrame:
    """Add `n_tokens`, the exact token count of the full `text`, and its `count_tree`.

    Null and empty texts have 0 tokens. Rows are neither shuffled nor deduplicated. Other columns
    pass through unless they share a name with an output column.
    """
    tokenizer = ByteLevelTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> Iterable:
        return _serialize_trees(
            [
                CountTree.over(leaves)
                for leaves in _build_leaves(tokenizer.value, texts, leaf_size)
            ]
        )

    return with_arrow_columns(docs, count_batch, ["text"], _TOKEN_COUNT_SCHEMA)


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an `edits` array to each document, for use by `apply_edits`.

    The log has columns `doc_id`, `seq`, `start`, `deleted` and `inserted`. Edits are sorted by `seq`
    (nulls first), then by their remaining fields. Exact duplicates are dropped.
    """
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("seq", "start", "deleted", "inserted"))
    )
    edits_by_doc = edit_log.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_size: int = LEAF_PRE_TOKENS
) -> DataFrame:
    """Apply each row's `edits` and update its `text`, `n_tokens` and `count_tree`.

    An edit replaces `deleted` characters at `start` (0-based, after all previous edits) with
    `inserted`. Ranges are clamped to the text. Null numbers are treated as 0, and null texts or
    arrays as empty. Rows without a tree are counted from scratch. Drops `edits` and adds
    `reencoded_chars`, the number of characters that were re-encoded.
    """
    tokenizer = ByteLevelTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> Iterable:
        return recount_tokens(tokenizer.value, texts, trees, edits, leaf_size)

    schema = f"text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars long"
    return with_arrow_columns(
        docs, edit_batch, ["text", "count_tree", "edits"], schema
    ).drop("edits")


class CountTree:
    """Segment tree of character and token counts. The root is 1; n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.stale: set[int] = set()

    @classmethod
    def over(cls, leaves: list[Leaf]) -> CountTree:
        """Build a tree from (characters, tokens) leaves, zero-padded to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        chars, tokens = map(list, zip(*nodes))
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def note_edit(
        self, start: int, end: int, inserted_chars: int, context: int
    ) -> None:
        """Merge the leaves affected by an edit into the first one and mark them all as stale."""
        affected = range(
            self._leaf_at(max(start - context, 0)), self._leaf_at(end + context) + 1
        )
        chars = (
            sum(self.chars[affected.start : affected.stop])
            + inserted_chars
            - (end - start)
        )
        self._fill(affected, [(chars, 0)])
        self.stale.update(affected)

    def stale_regions(self) -> Iterator[tuple[range, slice]]:
        """Yield each contiguous run of stale leaves and the text slice it covers."""
        first_leaves = sorted(leaf for leaf in self.stale if leaf - 1 not in self.stale)
        last_leaves = sorted(leaf for leaf in self.stale if leaf + 1 not in self.stale)
        for first, last in zip(first_leaves, last_leaves):
            start = self._chars_before(first)
            yield range(first, last + 1), slice(
                start, start + sum(self.chars[first : last + 1])
            )

    def refreshed(self, regions: list[tuple[range, list[Leaf]]]) -> CountTree:
        """Replace stale runs with new leaves, rebuilding the tree if they don't fit."""
        if all(len(leaves) <= len(run) for run, leaves in regions):
            for run, leaves in regions:
                self._fill(run, leaves)
            return CountTree(self.chars, self.tokens)
        nodes = list(zip(self.chars, self.tokens))
        for run, leaves in reversed(regions):
            nodes[run.start : run.stop] = leaves
        return CountTree.over(
            [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
        )

    def _fill(self, run: range, leaves: list[Leaf]) -> None:
        for node, (chars, tokens) in zip_longest(run, leaves, fillvalue=(0, 0)):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2

    def _leaf_at(self, position: int) -> int:
        """Return the leaf containing `position`, or the last non-empty leaf if it is past the end."""
        node = 1
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position = position - self.chars[node]
                node = node + 1
        return node

    def _chars_before(self, leaf: int) -> int:
        ancestors = (leaf >> level for level in range(leaf.bit_length() - 1))
        return sum(self.chars[node - 1] for node in ancestors if node % 2)


def recount_tokens(
    tokenizer: ByteLevelTokenizer,
    texts: pa.Array,
    trees: pa.Array,
    edits: pa.Array,
    leaf_size: int,
) -> Iterable:
    """Compute the `apply_edits` output columns for a batch, encoding all stale regions at once."""
    edited, stale_texts = [], []
    for text, tree, doc_edits in zip(
        decode_utf8_lossy(texts).fill_null("").to_pylist(),
        _deserialize_trees(trees),
        edits.to_pylist(),
    ):
        if not tree.chars:
            tree = CountTree.over([])
            tree.note_edit(0, 0, len(text), 0)
        for edit in filter(None, doc_edits or []):
            start = min(max(edit["start"] or 0, 0), len(text))
            end = min(start + max(edit["deleted"] or 0, 0), len(text))
            inserted = edit["inserted"] or ""
            text = text[:start] + inserted + text[end:]
            tree.note_edit(start, end, len(inserted), tokenizer.context_chars)
        stale = list(tree.stale_regions())
        edited.append((text, tree, stale))
        stale_texts += [text[span] for _, span in stale]

    leaves = _build_leaves(tokenizer, pa.array(stale_texts, pa.string()), leaf_size)
    updated_trees = [
        tree.refreshed([(run, next(leaves)) for run, _ in stale])
        for _, tree, stale in edited
    ]
    reencoded_chars = [
        sum(span.stop - span.start for _, span in stale) for _, _, stale in edited
    ]
    return (
        [text for text, _, _ in edited],
        *_serialize_trees(updated_trees),
        reencoded_chars,
    )


def _build_leaves(
    tokenizer: ByteLevelTokenizer, texts: pa.Array, leaf_size: int
) -> Iterator[list[Leaf]]:
    """Build each text's leaves. Never split after whitespace, whose tokenization needs lookahead."""
    pieces, offsets, is_whitespace = tokenizer.split(texts)
    lengths = np.diff(offsets)
    leaf_counts = np.maximum((lengths + leaf_size // 2) // leaf_size, 1)
    rows, leaf_indices = expand_runs(leaf_counts - 1)
    target_bounds = (
        offsets[rows] + (leaf_indices + 1) * lengths[rows] // leaf_counts[rows]
    )
    valid_bounds = np.concatenate([[True], ~is_whitespace])
    valid_bounds[offsets] = True
    valid_bounds = np.flatnonzero(valid_bounds)
    bounds = np.union1d(
        offsets, valid_bounds[np.searchsorted(valid_bounds, target_bounds)]
    )

    continuations = np.flatnonzero(is_continuation_byte(pieces.data))
    chars = np.diff(
        pieces.offsets[bounds] - np.searchsorted(continuations, pieces.offsets[bounds])
    )
    tokens = np.diff(lengths_to_offsets(tokenizer.count(pieces))[bounds])
    leaves = list(zip(chars.tolist(), tokens.tolist()))
    return (
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(bounds, offsets).tolist())
    )


def _deserialize_trees(column: pa.Array) -> Iterator[CountTree]:
    def to_lists(sums: pa.Array) -> Iterator[list[int]]:
        return (
            [] if row is None else row.tolist()
            for row in sums.to_numpy(zero_copy_only=False)
        )

    return map(CountTree, *map(to_lists, column.flatten()))


def _serialize_trees(trees: list[CountTree]) -> tuple[list[int], list[dict]]:
    serialized = [{"chars": tree.chars, "tokens": tree.tokens} for tree in trees]
    return [tree.tokens[1] for tree in trees], serialized
