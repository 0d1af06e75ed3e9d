"""Tests for incremental token counts against a full re-encoding of the edited text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgemart.llm.token_counts import (
    apply_edits,
    count_tokens,
    recount_tokens,
    with_edits,
)
from pledgemart.llm.tokenizer import ByteLevelTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_token_ids,
    library_tokenizer,
    table,
    tricky_texts,
    words,
)

TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
EDIT_LOG_SCHEMA = "doc_id long, seq long, start long, deleted long, inserted string"

edits = st.fixed_dictionaries(
    {
        "start": st.integers(0, 300),
        "deleted": st.integers(0, 30),
        "inserted": tricky_texts,
    }
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(library_tokenizer().to_str())


@settings(max_examples=200, deadline=None)
@given(part=tricky_texts, batches=st.lists(st.lists(edits, max_size=3), max_size=4))
def test_leaf_token_counts_are_exact_after_each_edit_batch(tokenizer, part, batches):
    text, trees = part * 4, [None]
    for batch in [[], *batches]:
        columns = pa.array([text]), pa.array(trees, TREE_TYPE), pa.array([batch])
        texts, counts, trees, _ = recount_tokens(tokenizer, *columns, leaf_size=2)
        for edit in batch:
            text = (
                text[: edit["start"]]
                + edit["inserted"]
                + text[edit["start"] + edit["deleted"] :]
            )
        assert (texts, counts) == ([text], [len(reference_token_ids(text))])

        remaining = text
        nodes = list(zip(trees[0]["chars"], trees[0]["tokens"]))
        for n_chars, n_tokens in nodes[len(nodes) // 2 :]:
            assert len(reference_token_ids(remaining[:n_chars])) == n_tokens
            remaining = remaining[n_chars:]
        assert not remaining


def test_edit_log_reencodes_only_text_around_edits(spark):
    long_text = " ".join(words("long", 50_000))
    edit_log = [
        (0, 2, 100_007, 0, "text|>"),
        (0, 1, 100_000, 3, "<|endof"),
        (0, 1, 100_000, 3, "<|endof"),
        (1, None, None, None, "from nothing"),
        (2, 1, -5, 10**6, None),
        (None, 1, 0, 0, "nobody's"),
    ]
    token_counts = count_tokens(
        documents(spark, [long_text, None, "all gone", "left alone"], "edits", "seq")
    )
    edited = index_by_id(
        apply_edits(with_edits(token_counts, table(spark, edit_log, EDIT_LOG_SCHEMA)))
    )
    texts = [
        f"{long_text[:100_000]}<|endoftext|>{long_text[100_003:]}",
        "from nothing",
        "",
        "left alone",
    ]
    assert [edited[n].text for n in range(4)] == texts
    assert [edited[n].n_tokens for n in range(4)] == [
        len(reference_token_ids(text)) for text in texts
    ]
    assert edited[0].reencoded_chars < 400 and edited[3].reencoded_chars == 0


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark):
    rows = 2 * [(None, text) for text in EDGE_CASE_TEXTS]
    token_counts = count_tokens(
        table(spark, rows, "doc_id long, text string", "n_tokens")
    ).collect()
    assert [row.n_tokens for row in token_counts] == [
        len(reference_token_ids(text)) for _, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    token_counts = count_tokens(documents(spark, []))
    assert apply_edits(
        with_edits(token_counts, table(spark, [], EDIT_LOG_SCHEMA))
    ).isEmpty()
