"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.llm.bpe import encode_and_decode
from pledgemart.llm.language_id import identify_languages, train_language_model
from pledgemart.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from pledgemart.llm.near_dedup import drop_near_duplicates
from pledgemart.llm.queries import SOURCE_WEIGHTS, read_table
from pledgemart.llm.substring_dedup import remove_repeated_passages
from pledgemart.sources.scratch import ScratchSpace, materialize

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters.

    If the corpus has no labelled documents, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence; drop documents this empties."""
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    retained_docs = cleaned.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; repeated documents keep their id."""
    return apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; `lossless` flags an exact round trip."""
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    tokenized = encode_and_decode(docs).withColumn("lossless", is_lossless)
    return tokenized.drop("text", "decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
