import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from macadam.llm import queries
from macadam.llm.language import fit_language_filters
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows_equal, sql_rows


def synthetic_text(language_id: int, seed: int, n_words: int) -> str:
    """Generate text in a synthetic language with its own 40-word vocabulary."""
    vocabulary_rng = random.Random(language_id)
    vocabulary = [
        "".join(vocabulary_rng.choices("abcdefghijklmnopqrséü", k=6)) for _ in range(40)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (f"l{n}", synthetic_text(n, 0, 2000 - n) + " " + synthetic_text(0, n, 20))
        for n in range(20)
    ]
    rows += [
        (None, synthetic_text(1, 0, 9000)),
        ("mute", None),
        ("mute", "12 34"),
        rows[0],
    ]
    return fit_language_filters(
        with_conflicting_columns(table(spark, "lang string, text string", rows))
    )


def test_predicts_language_of_held_out_documents(spark, typical_tables):
    labels = dict(sql_rows("SELECT doc_id, lang FROM documents", typical_tables))
    rows = queries.predicted_languages(spark, typical_tables).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_returns_one_prediction_per_document(spark, tables):
    predictions = queries.predicted_languages(spark, tables).filter(
        "score between 0 and 1"
    )
    assert_rows_equal(
        predictions.select("doc_id"), sql_rows("SELECT doc_id FROM documents", tables)
    )


def test_predict_handles_many_languages_and_edge_case_texts(spark, filters):
    expected = [(synthetic_text(n, 1, 8).upper(), f"l{n}") for n in range(20)] * 2
    expected += [(None, "und"), ("", "und"), ("12 — 34 😀", "und"), ("字", "l0")]
    expected += [
        (synthetic_text(3, 2, 50_000) + " " + synthetic_text(12, 2, 150_000), "l12")
    ]
    predictions = filters.predict(
        with_conflicting_columns(table(spark, "text string", expected))
    )
    assert_rows_equal(predictions.select("text", "lang_pred"), expected)
    assert "mute" not in filters.languages


def test_predict_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    planes = filters.planes.copy()
    rates = filters.false_positive_rates.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.85
    rates[0] = (planes[0] & 1).mean() ** 3
    noisy_text = " ".join(
        [
            synthetic_text(5, 3, 400),
            *(synthetic_text(n, 3, 20) for n in range(100, 130)),
        ]
    )
    docs = table(spark, "text string", [(noisy_text,)])
    saturated = replace(filters, planes=planes)
    assert saturated.predict(docs).first().lang_pred == "l0"
    assert (
        replace(saturated, false_positive_rates=rates).predict(docs).first().lang_pred
        == "l5"
    )


def test_predicts_undetermined_without_labelled_training_data(spark):
    docs = table(spark, "lang string, text string", [(None, "some words")])
    assert_rows_equal(
        fit_language_filters(docs).predict(docs), [(None, "some words", "und", 0.0)]
    )
