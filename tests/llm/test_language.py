from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallymark.llm import jobs, language
from tests.llm.corpus import generate_text, table, values, with_conflicting_columns

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "late": "stuvwxyz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 5 + n, ALPHABETS[name]), name)
        for name in ALPHABETS
        for n in range(40)
    ]
    invalid_rows = [
        (0, generate_text(0, 30, "жзийкл"), None),
        (1, "123", "digits"),
        (2, None, "nothing"),
    ]
    return language.fit(
        table(spark, rows + invalid_rows), max_texts_per_language=30, landmarks=24
    )


def test_predicts_known_language_or_undetermined_for_every_document(spark, corpus):
    predictions = jobs.language_report(spark, corpus.path).collect()
    rows = corpus.rows
    rows_without_letters = [
        row for row in rows if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert len(predictions) == len(rows)
    assert sum(row.lang_pred == "und" for row in predictions) == len(
        rows_without_letters
    )
    for row in predictions:
        fold = None if row.doc_id is None else zlib.crc32(str(row.doc_id).encode()) % 3
        assert row.held_out is (fold == 1)
        assert row.lang_pred in {"und", *(doc["lang"] for doc in rows)}
        assert 0 <= row.score <= 1


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    held_out = (
        jobs.language_report(spark, sample_dir).where("held_out").join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == tuple(sorted(ALPHABETS))


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = "abc " * 3000 + generate_text(99, 300, ALPHABETS["greek"]).upper()
    assert values(spark, [text], model.predict)[0].lang_pred == "greek"


def test_many_unseen_ngrams_do_not_change_prediction(spark, model):
    # Synthetic noise: random ideographs, nearly all of whose n-grams are distinct.
    noise = generate_text(0, 40_000, "".join(map(chr, range(0x4E00, 0x6E00))))
    texts = [
        f"{generate_text(99, 60, alphabet)} {noise}" for alphabet in ALPHABETS.values()
    ]
    assert [row.lang_pred for row in values(spark, texts, model.predict)] == list(
        ALPHABETS
    )


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        generate_text(99, 30, ALPHABETS["late"]),
        generate_text(99, 30, "жзийкл"),
        "12 34",
        None,
    ]
    docs = with_conflicting_columns(table(spark, enumerate(texts)))
    assert model.accept(docs).collect() == docs.where("doc_id = 0").collect()
    assert model.identify(docs).columns.count("score") == 1


def test_model_without_labels_predicts_undetermined_and_accepts_texts_with_letters(
    spark,
):
    docs = table(spark, [(1, "some words"), (2, "12")])
    empty_model = language.fit(docs)
    assert {
        (row.lang_pred, row.score) for row in empty_model.identify(docs).collect()
    } == {("und", 0.0)}
    assert [row.doc_id for row in empty_model.accept(docs).collect()] == [1]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def kernel(left: str, right: str) -> float:
        a, b = (
            {text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)}
            for text in (f" {left} ", f" {right} ")
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    texts = ["abab", "abc", "cdc", "dd cd"]
    labels = "xxyy"
    query = "ab c"
    ridge = 0.5
    gram = np.array([[kernel(a, b) for b in texts] for a in texts])
    dual_coef = np.linalg.solve(
        gram + ridge * np.eye(4), [label == "x" for label in labels]
    )
    docs = table(spark, zip(range(4), texts, labels))
    fitted = language.fit(docs, kernel=language.SpectrumKernel(2), ridge=ridge)
    prediction = values(spark, [query], fitted.predict)[0]
    assert prediction.lang_pred == "x"
    assert prediction.score == pytest.approx(
        dual_coef @ [kernel(query, t) for t in texts], abs=1e-4
    )
