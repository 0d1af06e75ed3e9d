"""Tests for suffix automata and substring deduplication against a brute-force reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pledgemart.llm.repeat_candidates import find_repeat_candidates
from pledgemart.llm.substring_dedup import remove_repeated_passages
from pledgemart.llm.suffix_automaton import ReferenceShard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    index_by_id,
    documents,
    table,
    words,
)

PASSAGE = words("passage", 60)
LONG = words("long", 9000)

TEXTS = EDGE_CASE_TEXTS + [
    " ".join(tokens)
    for tokens in [
        words(1, 30) + PASSAGE,
        PASSAGE[:19] + words(2, 5) + PASSAGE[20:40] + words(3, 5),
        words(4, 25) * 3,
        ["again"] * 500,
        LONG,
        [word if position % 23 else "changed" for position, word in enumerate(LONG)],
        LONG,
        *(words(seed, 3) + PASSAGE[seed % 9 :] for seed in range(40)),
        *(words(seed, 700, vocabulary=2) for seed in range(6)),
    ]
]


def find_repeated_windows(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        tokens = (text or "").encode().split()
        for start in range(len(tokens) - window + 1):
            passage = tuple(tokens[start : start + window])
            if passage in seen:
                yield doc_id, start
            seen.add(passage)


@given(st.text("ab", max_size=30), st.text("abc", max_size=30))
def test_matching_statistics_return_longest_prior_match_lengths(prior_text, text):
    shard = ReferenceShard(
        [(0, 0, " ".join(prior_text).encode()), (1, 0, " ".join(text).encode())]
    )
    expected = [
        max(
            size
            for size in range(end + 1)
            if text[end - size : end] in f"{prior_text}|{text[: end - 1]}"
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        shard.matching_statistics(1, 0, " ".join(text).encode().split()).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"broadcast_words": 0, "lane_words": 900}], ids=str
)
def test_broadcast_and_routed_shards_match_brute_force(spark, sizes):
    docs = documents(spark, TEXTS, "n_removed", "start", "shard")
    cleaned = index_by_id(remove_repeated_passages(docs, shard_words=2000, **sizes))
    covered = {
        (doc, start + offset)
        for doc, start in find_repeated_windows(TEXTS, 20)
        for offset in range(20)
    }
    for doc_id, text in enumerate(TEXTS):
        row, tokens = cleaned[doc_id], (text or "").encode().split()
        expected = [
            word
            for position, word in enumerate(tokens)
            if (doc_id, position) not in covered
        ]
        assert (row.text or "").encode().split() == expected
        assert (row.n_words, row.n_removed, row.start) == (
            len(tokens),
            len(tokens) - len(expected),
            "mine",
        )
        assert row.n_removed or row.text == text


def test_candidates_cover_all_repeats_with_multi_step_bucketing(spark):
    candidates = find_repeat_candidates(
        documents(spark, TEXTS), 20, bits_per_step=1
    ).collect()
    covered = {
        (row.doc_id, start)
        for row in candidates
        for start in range(row.start, row.end - 19)
    }
    assert covered >= set(find_repeated_windows(TEXTS, 20))


def test_preserves_whitespace_and_deduplicates_by_id(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b\tc y\n"),
        (2, "lesser"),
        (None, "a b c"),
    ]
    cleaned = remove_repeated_passages(
        table(spark, rows, "doc_id long, text string"), min_words=3
    )
    assert sorted(cleaned.collect()) == [
        (1, "a b c", 3, 0, []),
        (2, "x\n\ny\n", 5, 3, [(1, 4)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, small_export):
    assert_matches_reference_sql(spark, "repeated_passage_removal", small_export)
