from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from kerbline.llm.language import (
    LanguageFilters,
    filter_by_language,
    identify_languages,
    fit_language_filters,
)
from kerbline.llm.queries import read_corpus_table, language_predictions
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
)

# Ten synthetic languages, too many for a one-byte bitmask; adjacent alphabets overlap by half.
ALPHABETS = ["abcdefghijklmnopqrstuvwxyzαβγδεζηθ"[3 * i :][:6] for i in range(10)]


def generate_language_sample(seed: int, num_words: int) -> str:
    return " ".join(
        generate_random_words(random.Random(seed), num_words, ALPHABETS[seed % 10])
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    docs_df = create_documents_df(
        spark,
        [
            *((seed, generate_language_sample(seed, 800)) for seed in range(30)),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    label = expr("IF(doc_id <= 9002, 'l' || (doc_id % 10), NULL)")
    return fit_language_filters(docs_df.withColumn("lang", label))


def test_identifies_language_of_unseen_texts(spark, filters):
    rows = [
        (seed, generate_language_sample(seed, 20).upper()) for seed in range(100, 160)
    ]
    for row in identify_languages(create_documents_df(spark, rows), filters).collect():
        assert row.lang_pred == f"l{row.doc_id % 10}" and 0.9 < row.score <= 1


def test_long_text_is_scored_without_truncation(filters):
    (prediction,) = filters.identify(
        pa.array(
            [
                f"{generate_language_sample(1, 30_000)} {generate_language_sample(9, 40_000)}"
            ]
        )
    ).to_pylist()
    assert prediction["lang_pred"] == "l9" and prediction["score"] == pytest.approx(
        4 / 7, abs=0.02
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = identify_languages(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), filters
    ).collect()
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert undetermined == dict.fromkeys([9001, 9002, 9003, 9004], 0.0)


def test_corrects_for_false_positives_in_saturated_bloom_filter(filters):
    slots = filters.slots.copy()
    slots[:, 0] |= np.random.default_rng(0).random(len(slots)) < 0.9
    false_positive_rates = np.concatenate([[0.9**3], filters.false_positives[1:]])
    mixed_texts = pa.array(
        [f"{generate_language_sample(5, 600)} {generate_language_sample(8, 400)}"]
    )
    for assumed_rates, expected_lang in (
        (false_positive_rates * 0, "l0"),
        (false_positive_rates, "l5"),
    ):
        predictions = LanguageFilters(filters.languages, slots, assumed_rates).identify(
            mixed_texts
        )
        assert predictions.field("lang_pred").tolist() == [expected_lang]


def test_filter_keeps_full_rows_in_selected_languages(spark, filters):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_language_sample(1, 9)),
            (2, generate_language_sample(2, 9)),
            (3, "жук щи"),
            (4, None),
        ],
    )
    assert (
        sorted(filter_by_language(docs_df, filters).collect())
        == sorted(docs_df.collect())[:2]
    )
    assert filter_by_language(docs_df, filters, languages=["l2"]).select(
        "doc_id"
    ).collect() == [(2,)]


def test_filters_fitted_on_empty_input_predict_undetermined(spark):
    filters = fit_language_filters(
        create_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "word")]), filters
    ).collect() == [(1, "und", 0)]


def test_held_out_accuracy(spark, sample_folder):
    predictions_df = language_predictions(spark, sample_folder).filter("held_out")
    rows = predictions_df.join(
        read_corpus_table(spark, sample_folder), "doc_id"
    ).collect()
    assert (
        len(rows) > 250 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
