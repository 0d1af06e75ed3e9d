"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import library_tokenizer, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, count):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "to", "mi", "ru"], k=4)) for _ in range(count)
    )


def run_pipeline(spark, data_dir, rows):
    table(spark, rows, DOCUMENTS_SCHEMA, "row", "score", "removed").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 100) for n in range(10)}
    passage = generate_text("passage", 60)
    expected = clean | {
        10: f"{generate_text(10, 100)}\n{passage}",
        11: generate_text(11, 100),
    }
    duplicates = {
        11: f"{passage} {expected[11]}",
        12: passage,
        13: clean[1],
        14: f"{clean[2]} mika",
    }
    texts = (
        expected
        | duplicates
        | {15: None, 16: "", 17: "404 ...", 18: "неизвестный язык"}
    )
    rows = [
        (n, text, "ka" if n < 5 else None, None, len(text or ""))
        for n, text in texts.items()
    ]

    result = run_pipeline(
        spark,
        tmp_path,
        [*rows, rows[0], (None, generate_text(99, 100), "ka", None, None)],
    )
    assert {
        row.doc_id: library_tokenizer().decode(row.token_ids) for row in result
    } == expected
    assert all(
        row.lossless and row.n_chars == len(expected[row.doc_id]) for row in result
    )
    assert {(row.row, row.score, row.removed) for row in result} == {3 * ("mine",)}
    assert Counter(Counter(row.doc_id for row in result).values()) == {1: 6, 2: 6}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
