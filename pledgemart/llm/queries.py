"""Queries that run the operators on exported corpus tables, returning digests of large outputs."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.llm.bpe import encode_and_decode
from pledgemart.llm.embedding_dedup import find_near_duplicate_vectors
from pledgemart.llm.frames import with_arrow_columns
from pledgemart.llm.language_id import identify_languages, train_language_model
from pledgemart.llm.mixing import assign_round_robin_weights, plan_mix
from pledgemart.llm.near_dedup import find_near_duplicate_groups
from pledgemart.llm.substring_dedup import remove_repeated_passages
from pledgemart.llm.token_store import TokenStore
from pledgemart.llm.vector_search import BitSlicedIndex
from pledgemart.session import configure_session
from pledgemart.sources.raw import export_path
from pledgemart.sources.scratch import ScratchSpace

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `conversations` table."""
    return configure_session(spark).read.parquet(export_path(data_dir, name))


def get_reference_sql(name: str) -> str:
    """Return a query's brute-force reference implementation, in DuckDB SQL over table views."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return word counts and a digest of each cleaned text."""
    cleaned_df = remove_repeated_passages(_read_texts(spark, data_dir), min_words=20)
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 75 percent."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), similarity_percent=75, shingle_words=5
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token IDs and read back each one's location, length and CRC-32."""

    def compute_checksums(token_lists: pa.Array) -> Iterable:
        token_ids = token_lists.values.to_numpy().astype("<u4")
        spans = pairwise(token_lists.offsets.to_pylist())
        return [[zlib.crc32(token_ids[start:end]) for start, end in spans]]

    store = TokenStore(spark, ScratchSpace(spark).folder)
    store.write(_read_texts(spark, data_dir), end_id=0)
    checksums_df = with_arrow_columns(
        store.documents(), compute_checksums, ["token_ids"], "ids_crc32 long"
    )
    return checksums_df.drop("token_ids")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0)
    return BitSlicedIndex.build(vectors_df, scale=256).search(queries_df, k=5)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and group within its label, at cosine similarity >= 0.93."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors_df, min_cosine=0.93, within="label")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the IDs and text."""
    decoded_df = encode_and_decode(_read_texts(spark, data_dir))
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digests = _sha256(token_ids_csv, "ids_sha256"), _sha256(
        F.col("decoded"), "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with at most two copies of each document."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs_df,
        assign_round_robin_weights(docs_df, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs_df.filter(~is_held_out))
    predictions_df = identify_languages(docs_df.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias(name)
