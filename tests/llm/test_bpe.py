"""Tests for pre-tokenization, encoding and decoding against the `tokenizers` library."""

import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgemart.llm.bpe import (
    SpeculativeTokenizer,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from pledgemart.llm.tokenizer import ByteLevelTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    table,
    tricky_texts,
)


@pytest.fixture(scope="module")
def speculative():
    return SpeculativeTokenizer(library_tokenizer().to_str())


@pytest.fixture(scope="module")
def plain():
    return ByteLevelTokenizer(library_tokenizer().to_str())


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(tricky_texts | st.none(), min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(plain, speculative, texts):
    for tokenizer in (plain, speculative):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert encoded == [reference_token_ids(text) for text in texts]


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(speculative):
    token_bytes = speculative.spellings.to_pylist()
    merges = speculative.merges
    repetitive_ids = [
        n for n, token in enumerate(token_bytes) if token and not token.strip(b"a.-")
    ]
    rng = random.Random(1)
    pairs = [
        rng.choices(pool, k=2)
        for pool in (range(2000), repetitive_ids)
        for _ in range(3000)
    ]
    expected = [
        merges.apply(token_bytes[left] + token_bytes[right]) == [left, right]
        for left, right in pairs
    ]
    assert merges.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_bpe_merges_only_when_speculation_fails(speculative, monkeypatch):
    merged = []
    original_apply = speculative.merges.apply
    monkeypatch.setattr(
        speculative.merges,
        "apply",
        lambda word: merged.append(word) or original_apply(word),
    )
    ids = speculative.encode_pieces([b" the", b" notent", b" tokenizer"])
    assert ids.tolist() == reference_token_ids(" the notent tokenizer")
    assert merged == [b" notent"]


def test_every_row_round_trips(spark):
    long_word = "".join(random.Random(2).choices("abcdefghé", k=50_000))
    texts = [*EDGE_CASE_TEXTS, long_word, " " * 5000 + "=" * 5001]
    rows = 2 * [(None, text) for text in texts]
    docs = table(spark, rows, "doc_id long, text string", "token_ids", "other")
    result = decode_tokens(encode_texts(docs)).collect()
    assert len(result) == len(rows) and result == encode_and_decode(docs).collect()
    for row in result:
        assert (row.token_ids, row.n_tokens) == (
            reference_token_ids(row.text),
            len(row.token_ids),
        )
        assert (row.decoded, row.other) == (row.text or "", "mine")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    invalid_ids = reference_token_ids("😀")[:1] + reference_token_ids("a") + [10**6]
    df = table(spark, [(invalid_ids,), ([None, -1],), (None,)], "token_ids array<int>")
    decoded = [row.decoded for row in decode_tokens(df).collect()]
    assert decoded == [library_tokenizer().decode(invalid_ids), "", ""]


def test_empty_input_returns_no_rows(spark):
    assert decode_tokens(encode_texts(documents(spark, []))).isEmpty()


def test_rejects_unsupported_tokenizer(plain):
    lowercase_config = json.loads(plain.definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(json.dumps(lowercase_config))
