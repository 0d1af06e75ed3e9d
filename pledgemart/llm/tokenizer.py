"""A byte-level BPE tokenizer that encodes each distinct pre-token once.

BPE merges never cross pre-token boundaries, and most pre-tokens in a batch are duplicates. Each batch
is split with vectorized operations, only uncached pre-tokens are encoded, and the ids are gathered.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pledgemart.llm.arrays import (
    CharacterClassifier,
    TextBuffer,
    is_continuation_byte,
    list_lengths,
    lengths_to_offsets,
    decode_utf8_lossy,
)
from pledgemart.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# A worker clears its pre-token cache once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120

# Contraction suffixes that the byte-level split pattern keeps attached to their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Vocabulary files map printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class PreTokens(NamedTuple):
    """Pre-tokens for a batch of texts; those of text `i` start at index `offsets[i]`."""

    pieces: TextBuffer
    offsets: np.ndarray
    blank: np.ndarray


class ByteLevelTokenizer:
    """Produces the same ids as the `tokenizers` library with `add_special_tokens=False`.

    As in the library, special tokens in the text map to their ids. Truncation and padding settings
    are ignored. Lookup tables are built lazily, so only the JSON definition is sent to workers.
    """

    def __init__(self, definition: str) -> None:
        _require_plain_byte_level(json.loads(definition))
        self.definition = definition
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str | None = None) -> Broadcast[Self]:
        """Load and broadcast a tokenizer file, defaulting to the one in `$TOKENIZER_DIR`.

        Paths without a scheme are read from the local filesystem; others are read through Spark.
        """
        path = path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_FILE}"
        text = (
            Location(spark, path).read_text()
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        return spark.sparkContext.broadcast(cls(text))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pre_tokens = self.split(texts)
        encoded, indices = self._look_up(pre_tokens.pieces)
        packed = TextBuffer.of(encoded.take(indices))
        return packed.data.view(np.int32), packed.offsets[pre_tokens.offsets] // 4

    def count(self, pieces: TextBuffer) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        encoded, indices = self._look_up(pieces)
        return (np.diff(TextBuffer.of(encoded).offsets) // 4)[indices]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        decoded = TextBuffer.of(
            self.spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        offsets = decoded.offsets[lengths_to_offsets(list_lengths(id_lists))]
        return decode_utf8_lossy(TextBuffer(decoded.data, offsets).to_arrow())

    def split(self, values: pa.Array) -> PreTokens:
        """Split texts into pre-tokens according to the byte-level pattern and special tokens.

        A pre-token is a contraction or a run of letters, digits, other symbols or whitespace. The last
        whitespace character before other text is split off, or prefixed to it if it is a plain space.
        """
        texts = TextBuffer.of(decode_utf8_lossy(values))
        data = texts.data
        hard_boundaries = texts.edges()
        classes = self._classes.of(texts.data)
        special_spans = self._special_spans(texts)
        hard_boundaries[special_spans] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]

        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        boundaries[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_continuation = is_continuation_byte(data[:-1])
        while (is_mid_char := is_last_space & is_continuation).any():
            is_last_space ^= is_mid_char
            is_last_space[:-1] |= is_mid_char[1:]
        boundaries[:-2] |= is_last_space

        apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + step]]
                matches = matches[data[matches + step] == letter]
            boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            boundaries[start + 1 : end] = False

        offsets = np.flatnonzero(boundaries)
        text_offsets = np.searchsorted(offsets, texts.offsets)
        return PreTokens(
            TextBuffer(data, offsets), text_offsets, is_space[offsets[1:] - 1]
        )

    def encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Encode pre-tokens with the `tokenizers` library and return their concatenated ids."""
        tokenize = self._library.tokenize
        words = (
            codecs.charmap_decode(piece, "strict", _ALPHABET)[0] for piece in pieces
        )
        return np.array(
            [token.id for word in words for token in tokenize(word)], np.int32
        )

    @cached_property
    def context_chars(self) -> int:
        """The number of characters on either side that can affect a pre-token boundary."""
        return (
            max(map(len, self.special_ids), default=0)
            + max(map(len, _CONTRACTIONS))
            + 2
        )

    @cached_property
    def special_ids(self) -> dict[bytes, int]:
        """The ids of the special tokens, which are matched as whole strings."""
        added_tokens = json.loads(self.definition)["added_tokens"]
        return {token["content"].encode(): token["id"] for token in added_tokens}

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by id, plus a trailing empty entry for unknown ids."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        bytes_by_id = {
            token_id: bytes(map(_ALPHABET.index, token))
            for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {token_id: token for token, token_id in self.special_ids.items()}
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.diff(TextBuffer.of(self.spellings).offsets)

    @cached_property
    def _library(self) -> tokenizers.models.Model:
        return tokenizers.Tokenizer.from_str(self.definition).model

    @cached_property
    def _classes(self) -> CharacterClassifier:
        """Character classifier based on `tokenizers`, whose Unicode version may differ from Python's."""
        pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str

        def classify(character: str) -> int:
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items()
            matches = (
                char_class
                for char_class, example in examples
                if len(pre_tokenize(example + character)) == 1
            )
            return next(matches, _SPACE)

        return CharacterClassifier(classify)

    def _special_spans(self, texts: TextBuffer) -> np.ndarray:
        raw, spans = texts.data.tobytes(), []
        if found_tokens := sorted(
            (token for token in self.special_ids if token in raw), key=len
        ):
            pattern = re.compile(b"|".join(map(re.escape, reversed(found_tokens))))
            for start, end in pairwise(texts.offsets.tolist()):
                spans += [match.span() for match in pattern.finditer(raw, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _look_up(self, pieces: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Return the packed ids of the distinct pre-tokens and each input's index into them."""
        dict_array = pieces.to_arrow().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not self._memo or self._memo_bytes > MAX_CACHE_BYTES:
            self._memo = {
                token: np.int32(token_id).tobytes()
                for token, token_id in self.special_ids.items()
            }
            self._memo_bytes = 0
        cache = self._memo
        if uncached := [piece for piece in distinct if piece not in cache]:
            ids = self.encode_pieces(uncached)
            piece_offsets = lengths_to_offsets(
                np.fromiter(map(len, uncached), np.int64)
            )
            offsets = 4 * np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), piece_offsets
            )
            packed = TextBuffer(ids.view(np.uint8), offsets).to_arrow()
            cache.update(zip(uncached, packed.to_numpy(zero_copy_only=False)))
            self._memo_bytes += (
                piece_offsets[-1] + ids.nbytes + _BYTES_PER_ENTRY * len(uncached)
            )
        encoded = pa.array([cache[piece] for piece in distinct], pa.large_binary())
        return encoded, dict_array.indices.to_numpy()


def _require_plain_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE with the standard split pattern is supported"
        )
