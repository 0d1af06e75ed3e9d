"""Tests for the Parquet token store: contents, file layout, predicate pushdown and column pruning."""

from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pledgemart.llm.token_store import StorageLayout, TokenStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    table,
    words,
)
from tests.support import physical_plan

END = 50256
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(words(n, 20_000 if n == 7 else 100)) for n in range(200)),
]
TOKEN_IDS = [[*reference_token_ids(text), END] for text in TEXTS]
ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_files_preserve_token_order_and_support_range_reads(spark, tmp_path, encoding):
    store = TokenStore(spark, str(tmp_path))
    layout = StorageLayout(encoding, 30_000, page_rows=8)
    store.write(
        documents(spark, TEXTS, "shard", "token_ids"), END, layout=layout, shards=3
    )
    starts = accumulate(map(len, TOKEN_IDS), initial=0)
    expected = [
        (n, start, len(ids), ids)
        for n, (start, ids) in enumerate(zip(starts, TOKEN_IDS))
    ]
    assert sorted(store.documents().collect()) == expected

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == TOKEN_IDS
    chunks = [
        file.metadata.row_group(n).column(4)
        for file in files
        for n in range(file.num_row_groups)
    ]
    assert len(chunks) > len(files) == 3 and ENCODINGS[encoding] in chunks[0].encodings
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)

    stream = [token for ids in TOKEN_IDS for token in ids]
    for start, end in [(5, 120_000), (90_000, 90_001), (10**9, 10**9 + 1)]:
        rows = sorted(store.token_range(start, end).collect())
        assert [token for row in rows for token in row.token_ids] == stream[start:end]
    assert "LessThanOrEqual(offset," in physical_plan(store.token_range(5, 9))
    assert "token_ids" not in physical_plan(store.documents().select("doc_id", "start"))


def test_write_deduplicates_by_id_and_never_overwrites(spark, tmp_path):
    docs = table(
        spark, [(2, "b"), (2, "b"), (2, "a"), (None, "c")], "doc_id long, text string"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(docs, END)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(docs, END)
    assert store.documents().collect() == [(2, 0, 2, [*reference_token_ids("b"), END])]


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), END)
    assert store.documents().isEmpty()
