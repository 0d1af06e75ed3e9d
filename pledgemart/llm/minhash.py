"""Shingle sets and one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

import hashlib
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pledgemart.llm.arrays import (
    TextBuffer,
    expand_runs,
    hash_sequences,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
)


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes for each text. The hashes of text `i` start at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts.

        A non-empty text with fewer than `shingle_words` words becomes a single shingle.
        """
        texts = TextBuffer.of(pc.ascii_lower(values))
        words = texts.words()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        rows, positions = expand_runs(shingle_counts)
        starts = words.offsets[rows] + positions
        ends = starts + np.minimum(word_counts, shingle_words)[rows]
        hashes = hash_sequences(
            texts.hash_spans(words.starts, words.ends), starts, ends
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = find_run_offsets(rows, hashes)[:-1]
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        spans = pairwise(self.offsets.tolist())
        return [
            hashlib.sha256(self.hashes[start:end]).digest()[:16] for start, end in spans
        ]

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return one signature per set: the minimum hash in each of `num_bins` equal-width bins.

        Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first
        non-empty bin in its own random probe sequence, which is the same for all sets.
        """
        sizes = np.diff(self.offsets)
        bin_idx = (((self.hashes >> 32) * num_bins) >> 32).view(np.int64)
        flat_idx = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + bin_idx
        min_idx = find_run_offsets(flat_idx)[:-1]
        signatures = np.zeros((len(sizes), num_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures.ravel()[flat_idx[min_idx]] = self.hashes[min_idx]
        is_filled.ravel()[flat_idx[min_idx]] = True

        rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
        for attempt in count():
            if not len(rows):
                return signatures
            source_bins = (
                mix64(np.arange(num_bins) + attempt * num_bins) % num_bins
            ).view(np.int64)[empty_bins]
            found = is_filled[rows, source_bins]
            signatures[rows[found], empty_bins[found]] = signatures[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]

    def band_keys(self, bands: int, band_width: int) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's index and values."""
        values = self.signatures(bands * band_width).reshape(-1, bands, band_width)
        keys = mix64(np.arange(bands))
        for column in range(band_width):
            keys = mix64(keys + values[:, :, column])
        return keys.view(np.int64)
