from __future__ import annotations

import random

import numpy as np
import pytest

from kerbline.llm.toxicity import fit_classifier_chain, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
)

# Synthetic placeholders for abusive words.
INSULTS = ["zork", "quux", "wumpus"]
THREATS = ["zap", "vorpal"]
NON_TOXIC_WORDS = generate_random_words(random.Random(4), 400)


def generate_labelled_post(seed: int) -> tuple[str, int, int]:
    """Return (text, insult label, toxic label), where toxic means an insult or a threat."""
    rng = random.Random(seed)
    has_insult = rng.random() < 0.2
    has_threat = rng.random() < 0.15
    words = rng.choices(NON_TOXIC_WORDS, k=30)
    words += [rng.choice(INSULTS).upper()] * has_insult + [
        rng.choice(THREATS)
    ] * has_threat
    return " ".join(words), int(has_insult), int(has_insult or has_threat)


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((seed, generate_labelled_post(seed)[0]) for seed in range(500)),
            *EDGE_CASE_DOCUMENTS,
        ],
        1,
    )
    labels = [(seed, *generate_labelled_post(seed)[1:]) for seed in range(500)]
    labels += [labels[0], (9001, 0, None), (9002, None, 0), (None, 1, 1), (777, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, insult int, toxic int")
    return fit_classifier_chain(docs_df, labels, ["insult", "toxic"], folds=2)


def test_predicts_both_labels_for_unseen_posts(spark, chain):
    holdout_df = create_documents_df(
        spark, [(seed, generate_labelled_post(seed)[0]) for seed in range(1000, 1300)]
    )
    for row in score_toxicity(holdout_df, chain).collect():
        assert (row.insult, row.toxic) == generate_labelled_post(row.doc_id)[1:]


def test_chained_model_uses_previous_probability_as_feature(chain):
    first, second = chain.links
    assert (
        len(second.of_inputs) == len(first.of_inputs) + 1 and second.of_inputs[-1] > 2
    )


def test_edge_case_and_long_texts_are_flagged_only_for_toxic_words(spark, chain):
    long_text = " ".join(NON_TOXIC_WORDS * 200)
    rows = [*EDGE_CASE_DOCUMENTS, (1, long_text), (2, f"{long_text} zork!")]
    scored = score_toxicity(create_documents_df(spark, rows), chain).collect()
    assert len(scored) == len(rows) and [row.doc_id for row in scored if row.toxic] == [
        2
    ]


def test_overfitted_model_gets_low_weight_in_chain(spark):
    # Each text has unique words and a random label, so a model can only fit it by memorisation.
    rng = random.Random(5)
    examples = [
        (" ".join(generate_random_words(rng, 3)), rng.randint(0, 1)) for _ in range(60)
    ]
    rows = list(enumerate(examples * 8))
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in rows], 1
    )
    label_rows = [(doc_id, label, label) for doc_id, (_, label) in rows]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, first int, second int")
    chain = fit_classifier_chain(docs_df, labels_df, ["first", "second"], folds=2)
    assert (
        np.abs(chain.links[0].of_terms).max() > 0.3
        and chain.links[1].of_inputs[-1] < 0.5
    )


def test_untrained_chain_flags_nothing(spark):
    docs_df = create_documents_df(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    chain = fit_classifier_chain(docs_df, labels_df, ["toxic"])
    assert score_toxicity(docs_df, chain).isEmpty()
    assert score_toxicity(
        create_documents_df(spark, [(1, "zork")]), chain
    ).collect() == [(1, 0.5, False)]
