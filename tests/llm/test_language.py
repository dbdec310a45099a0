"""Tests for language identification against exact kernel ridge regression and on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from salesmill.llm.language import _hash_distinct_ngrams, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Synthetic languages. Two of them differ in only a few letters.
ALPHABETS = {"aa": "aeinorstl", "bb": "aeinorkuz", "cc": "абвгдежзи"}
TRAINING_ROWS = [
    (generate_text((lang, n), 10 + 3 * n, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, TRAINING_ROWS * 2 + invalid_rows, LABELLED_TEXT_SCHEMA)
        ),
        n_landmarks=24,
    )


def predict(spark, model, texts):
    predictions_df = model.predict(
        with_conflicting_columns(table(spark, enumerate(texts)))
    )
    return [
        row[1:]
        for row in sorted(
            collect_rows(predictions_df.select("doc_id", "lang_pred", "score"))
        )
    ]


def test_classifies_held_out_texts(spark, model):
    held_out = [
        (generate_text(("new", n), 8, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(50)
    ]
    texts, labels = zip(*held_out)
    assert model.languages == list(ALPHABETS)
    assert tuple(lang for lang, _ in predict(spark, model, texts)) == labels


def test_long_text_is_not_truncated(spark, model):
    (lang, _), _ = predict(
        spark,
        model,
        ["аб " * 5000 + generate_text("tail", 100_000, ALPHABETS["bb"]), "short"],
    )
    assert lang == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict(spark, model, EDGE_CASE_TEXTS * 2)
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[:7] == predictions[7:]
    assert all(lang in ALPHABETS and 0 < score <= 1 for lang, score in predictions[4:7])


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts = [text for text, _ in TRAINING_ROWS]
    queries = [
        generate_text(n, 6, ALPHABETS["aa"] + ALPHABETS["bb"] + "аб") for n in range(10)
    ]
    ngrams = {
        text: set(_hash_distinct_ngrams(pa.array([text]), 3)[1])
        for text in texts + queries
    }

    def compute_kernel(samples):
        overlap = np.array(
            [[len(ngrams[a] & ngrams[b]) for b in texts] for a in samples]
        )
        return (
            overlap
            / np.outer(
                [len(ngrams[a]) for a in samples], [len(ngrams[b]) for b in texts]
            )
            ** 0.5
        )

    targets = np.array(
        [[label == lang for lang in ALPHABETS] for _, label in TRAINING_ROWS], float
    )
    outputs = np.maximum(
        compute_kernel(queries)
        @ np.linalg.solve(compute_kernel(texts) + 0.5 * np.eye(len(texts)), targets),
        0,
    )
    model = fit_language_model(
        table(spark, TRAINING_ROWS, LABELLED_TEXT_SCHEMA),
        n_landmarks=len(texts),
        max_n=3,
        ridge=0.5,
    )
    predicted_langs, scores = zip(*predict(spark, model, queries))
    assert list(predicted_langs) == [
        list(ALPHABETS)[index] for index in outputs.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        scores, outputs.max(axis=1) / outputs.sum(axis=1), atol=1e-4
    )


def test_ngrams_are_distinct_and_do_not_span_texts():
    row_indices, _ = _hash_distinct_ngrams(pa.array(["ABab", "b"]), 2)
    assert np.bincount(row_indices).tolist() == [
        len([" ", "a", "b", " a", "ab", "ba", "b "]),
        len([" ", "b", " b", "b "]),
    ]


def test_rejects_too_many_labels_to_broadcast(spark):
    labelled_df = spark.range(5000).selectExpr("'words' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled_df)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    assert predict(spark, model, ["words"]) == [("und", 0.0)]
    assert predict(spark, model, []) == []
