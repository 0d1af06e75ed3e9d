"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

from pledgemart.llm.arrays import mix64

# Quantize vectors and projections to these grids so their products are exact. A vector then
# hashes to the same cells on every machine and in every batch.
_VECTOR_GRID, _PROJECTION_GRID = 2**20, 2**10

_MAX_BLOCKS = 5
_MIN_CELLS = 64
_TRIAL_PAIRS = 2000
_POINTS_PER_CHUNK = 2048


def _build_shortest_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOUR_STEPS = _build_shortest_vectors()


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each vector along the last axis.

    E8 consists of the integer points with an even coordinate sum, and those points shifted by 1/2.
    """

    def round_to_even_sum(targets: np.ndarray) -> np.ndarray:
        rounded = np.rint(targets)
        error = targets - rounded
        is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
        return rounded + np.copysign(
            is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), error
        )

    int_points = round_to_even_sum(points)
    half_int_points = round_to_even_sum(points - 0.5) + 0.5
    sq_dist_diff = ((points - int_points) ** 2 - (points - half_int_points) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(sq_dist_diff > 0, half_int_points, int_points)


def probes_primary_cell(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Return whether each query's cells include the primary cell of its paired candidate."""
    return (query_cells == candidate_cells[..., :1]).any(axis=-1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH on the E8 lattice.

    Each table randomly projects a vector to `blocks * 8` dimensions and quantizes each block to
    its nearest lattice point.
    """

    dimensions: int
    tables: int
    blocks: int
    scale: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(
        cls, dimensions: int, num_cells: float, cosine: float, recall: float
    ) -> LatticeHash:
        """Return the hash with the fewest tables that reaches `recall` at similarity `cosine`.

        Each table has approximately `num_cells` cells.
        """

        def build_single_table(blocks: int) -> LatticeHash:
            # Unrelated vectors collide in a block's unit cells with probability (4 pi scale^2)^-4.
            scale = max(num_cells, _MIN_CELLS) ** (1 / (8 * blocks)) / math.sqrt(
                4 * math.pi
            )
            return cls(dimensions, 1, blocks, scale)

        candidates = map(build_single_table, range(1, _MAX_BLOCKS + 1))
        miss_rates = {
            candidate: candidate._miss_rate(cosine) for candidate in candidates
        }
        best = min(miss_rates, key=miss_rates.get)
        return replace(
            best, tables=math.ceil(math.log(1 - recall) / math.log(miss_rates[best]))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return keys per vector and table: the primary cell, then the `probes` nearest cells."""
        projection, shift = self._projection
        chunk_size = max(_POINTS_PER_CHUNK // (self.tables * self.blocks), 1)
        keys = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), chunk_size):
            projected = (
                np.rint(unit_vectors[start : start + chunk_size] * _VECTOR_GRID)
                @ projection
            )
            points = projected * (self.scale / _VECTOR_GRID / _PROJECTION_GRID) + shift
            keys[start : start + chunk_size] = self._keys(points)
        return keys

    @cached_property
    def _projection(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        num_axes = self.tables * self.blocks * 8
        directions = rng.normal(
            scale=_PROJECTION_GRID, size=(self.dimensions, num_axes)
        )
        return np.rint(directions), rng.uniform(0, 2, num_axes)

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Compute the primary and probe cell keys for projected points.

        Keys are linear in the lattice point, so each neighbour's key takes a single addition.
        """
        points = points.reshape(-1, self.tables, self.blocks, 8)
        lattice_points = find_nearest_lattice_points(points)
        coefficients = (
            mix64(np.arange(points[0].size)).view(np.int64).reshape(points[0].shape)
        )
        base_keys = ((2 * lattice_points + 1).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + np.arange(self.tables)
        key_deltas = (coefficients @ (2 * NEIGHBOUR_STEPS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )

        # Integer scores keep the ranking exact; a distinct fraction per neighbour breaks ties.
        scores = np.rint((points - lattice_points) * _VECTOR_GRID).reshape(-1, 8) @ (
            2 * NEIGHBOUR_STEPS.T
        )
        scores = scores.reshape(len(points), self.tables, -1) + np.linspace(
            0, 0.5, key_deltas.shape[2]
        )
        nearest_idx = np.argpartition(-scores, self.probes)[..., : self.probes]
        probe_keys = base_keys[..., None] + np.take_along_axis(
            key_deltas, nearest_idx, axis=2
        )
        return np.concatenate([base_keys[..., None], probe_keys], axis=2)

    def _miss_rate(self, cosine: float) -> float:
        """Estimate the false negative rate at similarity `cosine` by Monte Carlo simulation.

        A random projection turns the distance between two vectors into Gaussian noise of that scale.
        """
        rng = np.random.default_rng(self.seed)
        shape = (_TRIAL_PAIRS, self.blocks * 8)
        points = rng.uniform(0, 2, shape)
        noise = rng.normal(scale=self.scale * math.sqrt(2 - 2 * cosine), size=shape)
        left_keys = self._keys(points)
        right_keys = self._keys(points + noise)
        missed = ~(
            probes_primary_cell(left_keys, right_keys)
            | probes_primary_cell(right_keys, left_keys)
        )
        return (missed.sum() + 1) / (_TRIAL_PAIRS + 2)
