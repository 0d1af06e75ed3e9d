"""Synthetic text and shared helpers for testing the training-data operators."""

from __future__ import annotations

import os
import random
from functools import cache

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgemart.llm import queries
from pledgemart.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a b\x00c\x1fd 😀 é",
    "<|endoftext|> it's  \n\n so",
]

# Fragments that a byte-level tokenizer splits differently depending on the adjacent text.
_FRAGMENTS = [
    *"  \n\t'''stdmSx1²!é中😀 　́\x1c\x85\U00016ea0",
    *("re", "ve", "ll", " the", "ing", "<|endoftext|>", "<|endof", "text|>"),
]
tricky_texts = (
    st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map("".join) | st.text()
)


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the `tokenizers` library."""
    return Tokenizer.from_file(f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_FILE}")


def reference_token_ids(text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def words(seed: object, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(
    spark: SparkSession, texts: list[str | None], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of documents in random order, with zero-based IDs and any extra columns."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return table(spark, rows, "doc_id long, text string", *extra_columns)


def table(
    spark: SparkSession, rows: list[tuple], schema: str, *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns for testing name collisions."""
    df = spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow()).coalesce(
        3
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def index_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_components(ids: range, edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_matches_reference_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    """Assert that the named query returns the same rows as its brute-force reference SQL."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = connection.sql(queries.get_reference_sql(name)).fetchall()
    assert sorted(getattr(queries, name)(spark, data_dir).collect()) == sorted(expected)
