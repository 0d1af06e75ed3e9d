"""16-byte SimHash sketches for pruning dissimilar pairs of vectors of any dimension.

A sketch stores the sign of a vector's projection for each of 128 random hyperplanes. A hyperplane
separates two vectors with probability angle / pi (Charikar, 2002).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SKETCH_WORDS = 2
_PLANES = 64 * SKETCH_WORDS


@dataclass(frozen=True)
class SignSketch:
    """Similarity prefilter with a false negative rate of at most `miss` at or above `cosine`."""

    dimensions: int
    cosine: float
    miss: float
    seed: int = 1

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits, packed into a row of 64-bit words."""
        return np.packbits(unit_vectors @ self._normals > 0, axis=1).view(np.int64)

    def may_be_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the (`left`, `right`) sketch pairs within the Hamming distance limit."""
        word_pairs = zip(left.view(np.uint64).T, right.view(np.uint64).T)
        return (
            sum(np.bitwise_count(a[:, None] ^ b) for a, b in word_pairs) <= self._limit
        )

    @cached_property
    def _normals(self) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(size=(self.dimensions, _PLANES))

    @cached_property
    def _limit(self) -> int:
        """The smallest Hamming distance exceeded with a binomial probability of at most `miss`."""
        p_flip = math.acos(self.cosine) / math.pi
        p_tail = 0.0
        for count in range(_PLANES, 0, -1):
            p_tail += (
                math.comb(_PLANES, count)
                * p_flip**count
                * (1 - p_flip) ** (_PLANES - count)
            )
            if p_tail > self.miss:
                return count
        return 0
