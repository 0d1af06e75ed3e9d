"""Arithmetic on one block of a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Row values are stored as a stack of bitmaps, least significant bit first, so one machine
instruction processes 64 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Queries are batched until their bitmaps total this many words, so that a chunk fits in cache.
_WORDS_PER_CHUNK = 1024


class BitSlices(NamedTuple):
    """An index block sorted by id; `slices[bit, attribute]` is a bitmap of `values - base`."""

    ids: np.ndarray
    base: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> BitSlices:
        """Build a block from an integer matrix with one row per id."""
        order, base = np.argsort(ids), values.min(axis=0)
        deltas = (values[order] - base).T
        bits = range(max(int(deltas.max()).bit_length(), 1))
        return cls(
            ids[order], base, np.stack([_pack_bits(deltas >> bit & 1) for bit in bits])
        )

    @classmethod
    def from_bytes(cls, ids: np.ndarray, base: np.ndarray, slices: bytes) -> BitSlices:
        """Build a block from serialized slices."""
        num_words = -(-len(ids) // 64)
        return cls(
            ids,
            base,
            np.frombuffer(slices, np.uint64).reshape(-1, len(base), num_words),
        )

    def best(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own_id: bool
    ) -> Iterator[np.ndarray]:
        """Yield (query id, row id, score) columns for each query's top `k` inner products."""
        chunk_size = max(_WORDS_PER_CHUNK // self.slices.shape[2], 1)
        for start in range(0, len(query_ids), chunk_size):
            chunk_ids = query_ids[start : start + chunk_size]
            chunk_weights = weights[start : start + chunk_size]
            sums, offsets = self._weighted_sums(chunk_weights)
            eligible = _pack_bits((self.ids != chunk_ids[:, None]) | (not skip_own_id))
            queries, rows = _select_top_k_rows(sums, eligible, k)
            bits = sums[:64, queries, rows // 64].view(np.int64) >> rows % 64 & 1
            scores = (bits << np.arange(len(bits))[:, None]).sum(axis=0) + offsets[
                queries
            ]
            yield np.stack([chunk_ids[queries], self.ids[rows], scores])

    def _weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unsigned bit-sliced scores and the per-query offsets to add back to them.

        Uses shift-and-add multiplication: for each weight bit, sum the attributes whose weight has
        that bit set and shift the result. A negative weight uses its attribute's complement.
        """
        num_bits, num_attrs, num_words = self.slices.shape
        zeros = np.zeros((num_bits, 1, num_words), np.uint64)
        operands = np.concatenate([self.slices, ~self.slices, zeros], axis=1)
        operand_indices = np.arange(num_attrs) + num_attrs * (weights < 0)
        magnitudes = np.abs(weights)
        total = np.zeros((1, len(weights), num_words), np.uint64)
        for bit in range(int(magnitudes.max()).bit_length()):
            is_set = magnitudes >> bit & 1
            selected = np.sort(np.where(is_set, operand_indices, 2 * num_attrs))
            term = _tree_sum_slices(
                operands[:, selected.T[: max(is_set.sum(axis=1).max(), 1)]]
            )
            total = np.concatenate([total[:bit], _add_slices(total[bit:], term)])
        return total, weights @ self.base + np.minimum(weights, 0).sum(axis=1) * (
            2**num_bits - 1
        )


def _add_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two stacks of slices using ripple-carry addition."""
    shorter, longer = sorted((left, right), key=len)
    total = np.zeros((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    for bit, a in enumerate(longer):
        b = shorter[bit] if bit < len(shorter) else 0
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= a & b
    return total


def _tree_sum_slices(terms: np.ndarray) -> np.ndarray:
    """Sum over axis 1 with a tree reduction, so that most additions involve few bits."""
    while (count := terms.shape[1]) > 1:
        if count % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = _add_slices(*np.split(terms, 2, axis=1))
    return terms[:, 0]


def _select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top `k` rows, most significant slice first; break ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        greater = tied & bitmap
        exceeds_k = _popcount(selected | greater) > k
        selected = np.where(exceeds_k, selected, selected | greater)
        tied = np.where(exceeds_k, greater, tied ^ greater)
    is_tied = _unpack_bits(tied)
    return np.nonzero(
        _unpack_bits(selected)
        | is_tied & (is_tied.cumsum(1) <= k - _popcount(selected))
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
