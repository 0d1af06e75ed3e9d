"""NumPy views of Arrow batches and hashing utilities shared by the operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a deterministic pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of `hashes`, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


class TextBuffer(NamedTuple):
    """Texts in a contiguous UTF-8 buffer; text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBuffer:
        """Create a view of a string or binary array, treating nulls as empty strings."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the buffer as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def edges(self) -> np.ndarray:
        """Return a mask of text boundaries over byte offsets 0 to `len(data)`, inclusive."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def words(self) -> WordSpans:
        """Return the byte spans of words, split on ASCII whitespace."""
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = self.edges() | (in_word[1:] != in_word[:-1])
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        lengths = ends - starts
        hashes = hash_block(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        run_ids, block_indices = expand_runs((lengths[long_spans] - 1) // 8)
        spans = long_spans[run_ids]
        consumed = 8 * (block_indices + 1)
        np.add.at(
            hashes,
            spans,
            hash_block(starts[spans] + consumed, lengths[spans] - consumed),
        )
        return hashes


class WordSpans(NamedTuple):
    """Byte ranges of words; the words of text `i` start at index `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class CharacterClassifier:
    """Maps each UTF-8 byte to its character's class, caching the result per code point."""

    _UNKNOWN = 255

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256)
        self._known = np.full(sys.maxunicode + 1, self._UNKNOWN, np.uint8)

    def of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._known[code_points] == self._UNKNOWN]
        ):
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii] = np.repeat(
            self._known[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def decode_utf8_lossy(values: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing invalid sequences (which Spark strings may contain) with U+FFFD."""
    raw = values.cast(pa.binary())
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = [text and text.decode(errors="replace") for text in raw.to_pylist()]
        return pa.array(decoded, pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix, truncating or zero-padding each row to `width`."""
    lengths = list_lengths(lists)
    values = pc.list_flatten(lists).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), max(width, lengths.max())), values.dtype)
    matrix[expand_runs(lengths)] = values
    return matrix[:, :width]


def iter_bounded_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Return consecutive row slices, each of at most `size` bytes or list elements plus one row."""
    if pa.types.is_list(values.type):
        lengths = list_lengths(values)
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = find_run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, boundaries, boundaries[1:])
