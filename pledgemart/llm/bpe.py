"""Speculative byte-pair encoding (BPE) with verification, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. The encoder therefore runs a greedy longest match on all words at once, checks
all adjacent pairs with vectorized operations, and falls back to exact BPE only for words that fail.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgemart.llm.arrays import TextBuffer, to_list_array
from pledgemart.llm.frames import with_arrow_columns
from pledgemart.llm.tokenizer import ByteLevelTokenizer

# Long words are matched in chunks of this size, which bounds the iterations per batch.
_CHUNK_BYTES = 256

_NONE = -1

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize `text` into `token_ids` and `n_tokens`, matching the `tokenizers` library.

    Null and empty texts have no tokens, and no text is truncated. Rows are encoded without a
    shuffle or deduplication; other columns pass through unless they share an output column's name.
    """
    tokenizer = SpeculativeTokenizer.broadcast(docs.sparkSession, tokenizer_path)
    return with_arrow_columns(
        docs,
        lambda texts: _encode_batch(tokenizer.value, texts),
        ["text"],
        _ENCODED_SCHEMA,
    )


def decode_tokens(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokenizer = ByteLevelTokenizer.broadcast(df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> Iterable:
        return [tokenizer.value.decode(ids)]

    return with_arrow_columns(df, decode, ["token_ids"], "decoded string")


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Fuse `encode_texts` and `decode_tokens` in one worker, transferring the ids only once."""
    tokenizer = SpeculativeTokenizer.broadcast(docs.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> Iterable:
        ids, counts = _encode_batch(tokenizer.value, texts)
        return ids, counts, tokenizer.value.decode(ids)

    return with_arrow_columns(
        docs, round_trip, ["text"], f"{_ENCODED_SCHEMA}, decoded string"
    )


def _encode_batch(
    tokenizer: ByteLevelTokenizer, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    ids, offsets = tokenizer.encode(texts)
    return to_list_array(ids, offsets), np.diff(offsets)


class SpeculativeTokenizer(ByteLevelTokenizer):
    """Encodes pre-tokens directly from the tokenizer file's vocabulary and merge rules."""

    def encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Encode pre-tokens and return their concatenated token ids."""
        words = TextBuffer.of(pa.array(pieces, pa.large_binary()))
        ids, word_ids = self._trie.longest_matches(words)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(pieces), bool)
        failed[word_ids[pairs[~self.merges.compatible(ids[pairs], ids[pairs + 1])]]] = (
            True
        )

        fallbacks = [
            self.merges.apply(pieces[i]) for i in np.flatnonzero(failed).tolist()
        ]
        fallback_word_ids = np.repeat(
            np.flatnonzero(failed), [len(tokens) for tokens in fallbacks]
        )
        fallback_ids = np.array(
            [token for tokens in fallbacks for token in tokens], np.int32
        )
        verified = ~failed[word_ids]
        order = np.argsort(
            np.concatenate([word_ids[verified], fallback_word_ids]), kind="stable"
        )
        return np.concatenate([ids[verified], fallback_ids])[order]

    @cached_property
    def merges(self) -> MergeRules:
        """The merge rules parsed from the tokenizer file."""
        model = json.loads(self.definition)["model"]
        vocab = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return MergeRules(rules, self.spellings.to_pylist())

    @cached_property
    def _trie(self) -> Trie:
        token_bytes = self.spellings.to_pylist()
        return Trie(
            {token_bytes[token]: token for token in self.merges.reachable_tokens()}
        )


class Trie:
    """A prefix tree of the vocabulary, with traversal vectorized across words."""

    def __init__(self, ids: dict[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in ids for end in range(1, len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": _NONE}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._ids = np.array([ids.get(prefix, _NONE) for prefix in prefixes], np.int32)

    def longest_matches(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match token ids and the word index of each token."""
        boundaries = words.edges()
        for word_id in np.flatnonzero(np.diff(words.offsets) > _CHUNK_BYTES):
            boundaries[
                words.offsets[word_id] : words.offsets[word_id + 1] : _CHUNK_BYTES
            ] = True
        boundaries = np.flatnonzero(boundaries)
        starts, ends = boundaries[:-1], boundaries[1:]
        token_ids = np.full(len(words.data), _NONE, np.int32)
        while len(starts):
            token_ids[starts], match_ends = self._longest_from(words.data, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        positions = np.flatnonzero(token_ids != _NONE)
        return (
            token_ids[positions],
            np.searchsorted(words.offsets, positions, "right") - 1,
        )

    def _longest_from(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.empty(len(starts), np.int32)
        match_ends = starts.copy()
        active = np.arange(len(starts))
        pos = starts
        nodes = np.full(len(starts), _NONE)
        while len(active):
            nodes = self._steps.get_indexer(nodes * 256 + data[pos])
            pos = pos + 1
            is_token = (nodes != _NONE) & (self._ids[nodes] != _NONE)
            ids[active[is_token]], match_ends[active[is_token]] = (
                self._ids[nodes[is_token]],
                pos[is_token],
            )
            can_extend = (nodes != _NONE) & (pos < ends[active])
            active = active[can_extend]
            pos = pos[can_extend]
            nodes = nodes[can_extend]
        return ids, match_ends


class MergeRules:
    """BPE merge rules (left id, right id, merged id), ordered from highest to lowest priority."""

    def __init__(
        self, rules: list[tuple[int, int, int]], token_bytes: list[bytes]
    ) -> None:
        self._size = len(token_bytes)
        self._left, self._right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._merged = merged.tolist()
        self._pairs = pd.Index(self._left * self._size + self._right)
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        ranks = np.arange(len(rules))
        self._made_by = np.full(self._size, _NONE)
        self._made_by[merged] = ranks
        max_child_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[merged] != ranks).any() or (max_child_ranks >= ranks).any():
            raise ValueError(
                "Each token must come from one merge, which follows its parts' merges"
            )
        byte_to_id = {
            token[0]: i for i, token in enumerate(token_bytes) if len(token) == 1
        }
        self._byte_ids = [byte_to_id[byte] for byte in range(256)]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge (below `rank_limit`, if given) crosses.

        Each token's merges are undone in reverse order. At each step, the two tokens at the
        boundary must not merge before either is consumed by another merge; the leftmost merge
        takes priority on equal ranks.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self._merged)) if rank_limit is None else rank_limit
        )
        while len(pairs):
            boundary_rank = self._pairs.get_indexer(
                left.astype(np.int64) * self._size + right
            )
            crosses_boundary = (boundary_rank != _NONE) & (boundary_rank < rank_limit)
            is_compatible[pairs[crosses_boundary]] = False
            split_left = self._made_by[left] > self._made_by[right]
            last_rank = self._made_by[np.where(split_left, left, right)]
            active = ~crosses_boundary & (last_rank != _NONE)
            pairs = pairs[active]
            split_left = split_left[active]
            last_rank = last_rank[active]
            left = np.where(split_left, self._right[last_rank], left[active])
            right = np.where(split_left, right[active], self._left[last_rank])
            rank_limit = last_rank + ~split_left
        return is_compatible

    def reachable_tokens(self) -> set[int]:
        """Return the tokens BPE can produce: those whose bytes encode to the token itself."""
        reachable = set(self._byte_ids)
        is_valid = self.compatible(
            self._left, self._right, np.arange(len(self._merged))
        )
        for rank in np.flatnonzero(is_valid).tolist():
            if self._left[rank] in reachable and self._right[rank] in reachable:
                reachable.add(self._merged[rank])
        return reachable

    def apply(self, word: bytes) -> list[int]:
        """Encode a word with exact BPE, using a priority queue, in O(n log n) for n bytes."""
        get_rank = self._ranks.get
        vocab_size = self._size
        end = len(word)
        ids = [self._byte_ids[byte] for byte in word]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [
            get_rank(left * vocab_size + right) for left, right in zip(ids, ids[1:])
        ] + [None]
        queue = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank is not None
        )
        while queue:
            rank, pos = heapq.heappop(queue)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = self._merged[rank], _NONE
            ranks[pos] = ranks[removed_pos] = None
            next_pos[pos] = successor = next_pos[removed_pos]
            prev_pos[successor] = pos
            for left, right in ((prev_pos[pos], pos), (pos, successor)):
                if left >= 0 and right < end:
                    ranks[left] = rank = get_rank(ids[left] * vocab_size + ids[right])
                    if rank is not None:
                        heapq.heappush(queue, (rank, left))
        return [token for token in ids if token != _NONE]
