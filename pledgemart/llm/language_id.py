"""Word-level language identification with backoff to character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen (2016). A word seen in any language is scored by its log
frequency in each language. An out-of-vocabulary word gets the mean score of its longest n-grams
seen in any language. Features missing from a language are smoothed with a fixed low frequency.

A word is defined as a lowercased run of letters, including their combining marks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemart.llm.arrays import (
    CharacterClassifier,
    TextBuffer,
    iter_bounded_slices,
    is_continuation_byte,
    expand_runs,
    find_run_offsets,
    decode_utf8_lossy,
)
from pledgemart.llm.frames import (
    BATCH_BYTES,
    map_batches,
    deduplicate_by_id,
    filter_by_ids,
    with_arrow_columns,
    workspace,
)
from pledgemart.operators.ranking import with_position

UNDETERMINED = "und"

MAX_DOCS_PER_LANGUAGE = 10_000

# Each feature takes under 40 bytes, so the collected and broadcast model stays below 40 MB.
MAX_FEATURES = 1_000_000

# Pseudo-count for features missing from a language, relative to the largest language's total.
_SMOOTHING_COUNT = 0.1

# A feature's order is its n-gram length in characters; this sentinel marks whole-word features.
_WORD_FEATURE_ORDER = 0

_OTHER, _LETTER, _MARK = range(3)
_CHARACTER_CLASSIFIER = CharacterClassifier(
    lambda character: {"L": _LETTER, "M": _MARK}.get(
        unicodedata.category(character)[0], _OTHER
    )
)


def train_language_model(
    docs_df: DataFrame,
    longest_ngram: int = 4,
    max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Train a language ID model on the `text` of documents with a non-null `lang` and `doc_id`.

    Uses the full text of up to `max_docs_per_language` documents per language, sampled by ID hash.
    `max_features` is split evenly across (language, order) pairs, keeping the most frequent
    features of each. If the labelled texts contain no letters, the model has no languages.
    """
    labelled_df = docs_df.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    labelled_df = deduplicate_by_id(labelled_df, "doc_id", "text")
    num_groups = max(labelled_df.select("lang").distinct().count(), 1) * (
        longest_ngram + 1
    )
    hashed_ids_df = labelled_df.select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("lot")
    )
    with workspace(docs_df.sparkSession) as scratch:
        ranked_ids_df = with_position(hashed_ids_df, ["lot", "doc_id"], by=["lang"])
        sampled_ids_df = ranked_ids_df.where(
            F.col("position") <= max_docs_per_language
        ).select("doc_id")
        counts_df = map_batches(
            filter_by_ids(labelled_df, sampled_ids_df, scratch),
            partial(_count_features, longest_ngram=longest_ngram),
            "lang string, order int, feature long, count long",
        )
        totals_df = counts_df.groupBy("lang", "order", "feature").agg(
            F.sum("count").alias("count")
        )
        ranked_df = with_position(
            totals_df, [F.desc("count"), "feature"], by=["lang", "order"]
        )
        top_features_df = ranked_df.where(
            F.col("position") <= max_features // num_groups
        ).select(*totals_df.columns)
        return LanguageModel.of(top_features_df.toArrow())


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and a `score` from 0 to 1.

    The score is that language's probability times the fraction of words with a known feature, so
    it is 0 for an unknown script. Ties go to the language that sorts first. Null texts and texts
    without letters get `und` with score 0, as do all texts if the model has no languages.

    Each row is scored on its text alone, without shuffling or deduplication. Other columns pass
    through unless their names collide with an output column.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Iterable:
        return broadcast_model.value.predict(texts)

    return with_arrow_columns(
        docs_df, predict, ["text"], "lang_pred string, score double"
    )


class Vocabulary(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `words` holds the distinct words, padded with a space on each side. For each word occurrence,
    `which` is its index into `words` and `rows` is the index of the text containing it.
    """

    words: TextBuffer
    which: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Vocabulary:
        """Tokenize texts into words and dictionary-encode them."""
        texts = TextBuffer.of(decode_utf8_lossy(values))
        char_classes = _CHARACTER_CLASSIFIER.of(texts.data)
        is_boundary = texts.edges()
        is_word_char = char_classes != _OTHER
        is_boundary[1:-1] |= is_word_char[1:] != is_word_char[:-1]
        run_offsets = np.flatnonzero(is_boundary)
        is_word = np.logical_or.reduceat(char_classes == _LETTER, run_offsets[:-1])
        encoded = (
            TextBuffer(texts.data, run_offsets)
            .to_arrow()
            .filter(is_word)
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        words = TextBuffer.of(pc.binary_join_element_wise("", lowercased, "", " "))
        words_per_row = np.diff(
            np.searchsorted(run_offsets[:-1][is_word], texts.offsets)
        )
        return cls(
            words,
            encoded.indices.to_numpy(),
            np.repeat(np.arange(len(values)), words_per_row),
        )

    def features(
        self, order: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given words' feature hashes for one order, and the word ID of each hash."""
        offsets = self.words.offsets
        if order == _WORD_FEATURE_ORDER:
            return (
                self.words.hash_spans(offsets[word_ids], offsets[word_ids + 1]).view(
                    np.int64
                ),
                word_ids,
            )
        char_offsets = np.flatnonzero(
            np.append(~is_continuation_byte(self.words.data), True)
        )
        word_starts = np.searchsorted(char_offsets, offsets)
        # Exclude the padding spaces from unigrams, since they carry no signal on their own.
        margin = int(order == 1)
        word_idx, positions = expand_runs(
            np.maximum(np.diff(word_starts)[word_ids] - 2 * margin - order + 1, 0)
        )
        starts = word_starts[word_ids[word_idx]] + margin + positions
        hashes = self.words.hash_spans(
            char_offsets[starts], char_offsets[starts + order]
        )
        return hashes.view(np.int64), word_ids[word_idx]


class FeatureTable(NamedTuple):
    """Sparse table of log frequencies by feature and language, relative to an unseen feature."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> FeatureTable:
        """Build the table from the feature counts of a single order."""
        totals = np.bincount(languages, counts)
        gains = np.log(counts / totals[languages] * totals.max() / _SMOOTHING_COUNT)
        sort_idx = np.lexsort((languages, features))
        offsets = find_run_offsets(features[sort_idx])
        return cls(
            pd.Index(features[sort_idx[offsets[:-1]]]),
            offsets,
            languages[sort_idx],
            gains[sort_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language ID model with sorted `languages` and one table per order, in backoff sequence."""

    languages: list[str]
    tables: dict[int, FeatureTable]

    @classmethod
    def of(cls, counts: pa.Table) -> LanguageModel:
        """Build the model from a table of `lang`, `order`, `feature` and `count`."""
        languages = pc.unique(counts["lang"]).sort()
        columns = (
            counts["feature"],
            pc.index_in(counts["lang"], languages),
            counts["count"],
        )
        orders = counts["order"].to_numpy()
        backoff_orders = sorted(
            np.unique(orders).tolist(),
            key=lambda order: (order != _WORD_FEATURE_ORDER, -order),
        )
        tables = {
            order: FeatureTable.of(
                *(column.to_numpy()[orders == order] for column in columns)
            )
            for order in backoff_orders
        }
        return cls(languages.to_pylist(), tables)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vocabulary = Vocabulary.of(texts)
        vocab_size = len(vocabulary.words.offsets) - 1
        word_ids, languages, gains = map(
            np.concatenate, zip(*self._evidence(vocabulary, vocab_size))
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                vocabulary.rows, word_values[vocabulary.which], len(texts)
            )

        masks = (languages == language for language in range(len(self.languages)))
        totals = np.stack(
            [
                sum_per_text(np.bincount(word_ids[mask], gains[mask], vocab_size))
                for mask in masks
            ]
        )
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        word_counts = np.bincount(vocabulary.rows, minlength=len(texts))
        coverage = sum_per_text(
            np.bincount(word_ids, minlength=vocab_size) > 0
        ) / np.maximum(word_counts, 1)
        labels = [*self.languages, UNDETERMINED]
        predictions = np.where(word_counts > 0, totals.argmax(axis=0), -1)
        return [labels[language] for language in predictions], probability * coverage

    def _evidence(
        self, vocabulary: Vocabulary, vocab_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (word, language, gain) arrays per order, for words unmatched by earlier orders."""
        unmatched_ids = np.arange(vocab_size)
        for order, table in self.tables.items():
            hashes, feature_word_ids = vocabulary.features(order, unmatched_ids)
            feature_idx = table.features.get_indexer(hashes)
            feature_idx, feature_word_ids = (
                feature_idx[feature_idx >= 0],
                feature_word_ids[feature_idx >= 0],
            )
            match_counts = np.bincount(feature_word_ids, minlength=vocab_size)
            match_idx, positions = expand_runs(
                table.offsets[feature_idx + 1] - table.offsets[feature_idx]
            )
            entry_idx = table.offsets[feature_idx[match_idx]] + positions
            word_ids = feature_word_ids[match_idx]
            yield word_ids, table.languages[entry_idx], table.gains[
                entry_idx
            ] / match_counts[word_ids]
            unmatched_ids = unmatched_ids[match_counts[unmatched_ids] == 0]


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[Iterable]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_bounded_slices(texts, BATCH_BYTES):
                vocabulary = Vocabulary.of(texts[row_slice])
                word_counts = np.bincount(vocabulary.which)
                for order in range(longest_ngram + 1):
                    hashes, word_ids = vocabulary.features(
                        order, np.arange(len(word_counts))
                    )
                    codes, features = pd.factorize(hashes)
                    group_keys = pa.repeat(language, len(features)), np.full(
                        len(features), order
                    )
                    yield *group_keys, features, np.bincount(
                        codes, word_counts[word_ids]
                    ).astype(np.int64)
