"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression whose features are a text's terms (words and their stems)
and the predicted probabilities of the preceding categories. Training uses out-of-fold
probabilities to avoid leakage, so later models weight them according to how well they generalise
to unseen texts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from kerbline.llm.arrays import segment_ids, hash_slices
from kerbline.llm.batches import (
    Batches,
    Columns,
    flatten_list_array,
    to_list_array,
    map_batches,
    split_text_batches,
)
from kerbline.llm.documents import stored, select_texts
from kerbline.llm.logistic import LinearModel, fit_logistic
from kerbline.llm.words import (
    TokenizedTexts,
    character_hashes,
    letters_and_digits,
    tokenize_words,
)

_STEM_LETTERS = 5
_NO_FOLD = -1
_NUM_STYLE_FEATURES = 4


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: ordered categories, their models and a vocabulary of sorted term hashes."""

    categories: tuple[str, ...]
    links: tuple[LinearModel, ...]
    vocabulary: np.ndarray


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    by_style: Collection[str] = (),
    folds: int = 3,
    max_training_rows: int = 40_000,
    max_training_terms: int = 8_000_000,
    vocabulary_size: int = 1 << 17,
) -> ClassifierChain:
    """Fit a classifier chain on ``categories``, the 0/1 columns of ``labels``, in the order given.

    Categories in ``by_style``, such as spam, also use style features: length, lexical diversity
    and non-word character ratio. The others do not, so style cannot get a text flagged as abusive.

    Up to ``max_training_rows`` labelled ids are sampled by hash, and the vocabulary is their top
    ``vocabulary_size`` terms by document frequency. If the sample exceeds ``max_training_terms``
    in total, it is downsampled without truncating any text. A null label excludes the row for that
    category, and duplicate labels for an id resolve to the maximum. A category with no training
    examples scores 0.5.
    """
    label_array = array(
        *(F.max(labels[name].cast("boolean")) for name in categories)
    ).alias("labels")
    doc_labels = labels.groupBy("doc_id").agg(label_array)
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    training_df = select_texts(docs).join(
        broadcast(stored(sample, "label-sample")), "doc_id"
    )
    vocabulary = _most_frequent_terms(training_df, vocabulary_size)
    examples = _build_training_examples(training_df, vocabulary, max_training_terms)
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    examples = examples.withColumn("fold", pmod("lot", lit(folds)))

    models, fold_chains = [], [[] for _ in range(folds)]
    for index, category in enumerate(categories):
        holdout_folds = range(_NO_FOLD, folds if index + 1 < len(categories) else 0)
        style_expr = (
            "style" if category in by_style else "transform(style, _ -> 0D) AS style"
        )
        category_df = examples.selectExpr(
            "terms", style_expr, "fold", f"labels[{index}] AS label"
        )
        full_model, *fold_models = _fit_fold_models(
            category_df, holdout_folds, fold_chains, len(vocabulary)
        )
        models.append(full_model)
        fold_chains = [
            [*chain, model] for chain, model in zip(fold_chains, fold_models)
        ]
    return ClassifierChain(tuple(categories), tuple(models), vocabulary)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``<name>_score`` and a ``<name>`` flag per category.

    The flag is true when the score exceeds ``threshold``. Null and empty texts are scored as
    having no in-vocabulary terms.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        model = broadcast_chain.value
        for batch in split_text_batches(batches):
            scores = _predict_probabilities(
                model.links, *_extract_features(batch["text"], model.vocabulary)
            )
            columns = {"doc_id": batch["doc_id"]}
            for name, values in zip(model.categories, scores.T):
                columns |= {f"{name}_score": values, name: values > threshold}
            yield columns

    fields = (f"`{name}_score` double, `{name}` boolean" for name in chain.categories)
    return map_batches(
        select_texts(docs), score_batches, ", ".join(["doc_id long", *fields])
    )


def _predict_probabilities(
    models: Sequence[LinearModel],
    offsets: np.ndarray,
    terms: np.ndarray,
    style: np.ndarray,
) -> np.ndarray:
    """Return a (texts, models) probability matrix, feeding each model the earlier predictions."""
    scores = np.zeros((len(offsets) - 1, len(models)))
    for index, model in enumerate(models):
        scores[:, index] = model.predict(
            offsets, terms, np.hstack([style, scores[:, :index]])
        )
    return scores


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the offsets, distinct vocabulary indices and style features of each text.

    The style features are the non-word character ratio, lexical diversity, brevity and length.
    """
    tokens = tokenize_words(texts, letters_and_digits)
    term_hashes, text_ids, term_ids = _distinct_terms(tokens)
    vocab_indices = np.searchsorted(vocabulary, term_hashes)
    in_vocab = (np.searchsorted(vocabulary, term_hashes, "right") > vocab_indices)[
        term_ids
    ]
    offsets = np.searchsorted(text_ids[in_vocab], np.arange(len(texts) + 1))

    word_chars = np.bincount(
        segment_ids(tokens.offsets), tokens.ends - tokens.starts, len(texts)
    )
    lengths = np.diff(tokens.offsets) + 1
    diversity = np.bincount(text_ids, minlength=len(texts)) / lengths
    style = [
        1 - word_chars / np.diff(tokens.text_starts),
        diversity,
        lengths**-0.5,
        np.log(lengths),
    ]
    return offsets, vocab_indices[term_ids[in_vocab]], np.column_stack(style)


def _distinct_terms(
    tokens: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique term hashes and the distinct (text, term) index pairs as arrays."""
    char_hashes = character_hashes(letters_and_digits).take(tokens.codes)
    stem_ends = np.minimum(tokens.ends, tokens.starts + _STEM_LETTERS)
    stem_hashes = hash_slices(char_hashes, tokens.starts, stem_ends)
    term_hashes, term_ids = np.unique(
        np.append(tokens.hashes, stem_hashes).view(np.int64), return_inverse=True
    )
    pairs = np.sort(np.tile(segment_ids(tokens.offsets), 2) << 32 | term_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return term_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _most_frequent_terms(df: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_docs_per_term(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            term_hashes, _, term_ids = _distinct_terms(
                tokenize_words(batch["text"], letters_and_digits)
            )
            yield {"term": term_hashes, "texts": np.bincount(term_ids)}

    batch_counts = map_batches(
        df.select("text"), count_docs_per_term, "term long, texts long"
    )
    doc_freqs = (
        batch_counts.groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
    )
    return np.sort(
        doc_freqs.orderBy(desc("texts"), "term")
        .limit(vocabulary_size)
        .toArrow()["term"]
        .to_numpy()
    )


def _build_training_examples(
    df: DataFrame, vocabulary: np.ndarray, max_terms: int
) -> DataFrame:
    """Build ``terms`` and ``style`` features, with ``labels`` and the text's hash as ``lot``."""

    def vectorise_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            offsets, terms, style = _extract_features(batch["text"], vocabulary)
            features = {
                "terms": to_list_array(offsets, terms.astype(np.int32)),
                "style": style.tolist(),
            }
            yield {**features, "labels": batch["labels"], "lot": batch["lot"]}

    schema = "terms array<int>, style array<double>, labels array<boolean>, lot long"
    features_df = map_batches(
        df.withColumn("lot", xxhash64("text")), vectorise_batches, schema
    )
    examples = stored(features_df, "examples")
    sample_fraction = max_terms / (
        examples.selectExpr("sum(size(terms))").first()[0] or 1
    )
    return examples.filter(col("lot") / 2.0**64 + 0.5 <= sample_fraction)


def _fit_fold_models(
    examples: DataFrame,
    holdout_folds: Sequence[int],
    fold_chains: Sequence[Sequence[LinearModel]],
    vocabulary_size: int,
) -> list[LinearModel]:
    """Fit one model per held-out fold for a single category, in parallel."""

    def fit_fold(table: pa.Table) -> pa.Table:
        offsets, terms = flatten_list_array(table["terms"].combine_chunks())
        style = flatten_list_array(table["style"].combine_chunks())[1].reshape(
            -1, _NUM_STYLE_FEATURES
        )
        fold_scores = np.stack(
            [
                _predict_probabilities(chain, offsets, terms, style)
                for chain in fold_chains
            ]
        )
        dense_features = np.hstack(
            [style, fold_scores[table["fold"].to_numpy(), np.arange(len(table))]]
        )
        model = fit_logistic(
            offsets, terms, dense_features, table["label"].to_numpy(), vocabulary_size
        )
        weights = {name: [values] for name, values in vars(model).items()}
        return pa.table({"left_out": table["left_out"][:1], **weights})

    weights_df = (
        examples.withColumn("left_out", explode(lit(list(holdout_folds))))
        .filter("label IS NOT NULL AND fold <> left_out")
        .groupBy("left_out")
        .applyInArrow(
            fit_fold, "left_out int, of_terms array<double>, of_inputs array<double>"
        )
    )
    models = {
        fold: LinearModel(*map(np.array, weights))
        for fold, *weights in weights_df.collect()
    }
    num_dense_weights = 1 + _NUM_STYLE_FEATURES + len(fold_chains[0])
    untrained_model = LinearModel(
        np.zeros(vocabulary_size), np.zeros(num_dense_weights)
    )
    return [models.get(fold, untrained_model) for fold in holdout_folds]
