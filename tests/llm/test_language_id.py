"""Tests for language identification: n-gram backoff, edge cases and held-out accuracy."""

from pledgemart.llm.language_id import identify_languages, train_language_model
from pledgemart.llm.queries import language_predictions, read_table
from tests.llm.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages. "kakaka" is a word in the second, although its n-grams suggest the first.
LABELLED_DOCS = [
    (1, "kaka takaka kataka akak", "ka"),
    (1, "kaka takaka kataka akak", "ka"),
    (2, "Mömö lömö, kakaka mölö", "mö"),
    (3, "zzz", None),
    (4, None, "silent"),
    (None, "zzz", "anonymous"),
]


def predict_languages(spark, model, texts):
    docs = table(
        spark, [(None, text, "ka") for text in texts], DOCUMENTS_SCHEMA, "score"
    )
    return [
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    ]


def test_prefers_words_over_ngrams_and_handles_edge_cases(spark):
    model = train_language_model(
        table(spark, LABELLED_DOCS, DOCUMENTS_SCHEMA, "count", "order")
    )
    expected = {
        "kakaka": "mö",
        "kakakaka": "ka",
        "MÖLÖMÖ": "mö",
        "xtx": "ka",
        "ö" * 10**6: "mö",
    }
    expected["kaka " * 1000 + "mömö " * 2000] = "mö"
    predictions = predict_languages(
        spark, model, [*expected, None, None, "", "12 ?! ́", "中文"]
    )
    assert [language for language, score in predictions if 0.5 < score <= 1] == list(
        expected.values()
    )
    assert predictions[len(expected) :] == 4 * [("und", 0)] + [("ka", 0)]


def test_training_respects_document_and_feature_limits(spark):
    docs = table(
        spark, [(n, 3 * chr(97 + n), "xx") for n in range(26)], DOCUMENTS_SCHEMA
    )
    model = train_language_model(docs, max_docs_per_language=4, max_features=25)
    assert [len(table.features) for table in model.tables.values()] == [4, 5, 5, 5, 4]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(table(spark, [], DOCUMENTS_SCHEMA))
    assert predict_languages(spark, model, ["kaka"]) == [("und", 0)]
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy_is_at_least_99_percent(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows) > 200
