"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters are stored by slot, with one
bit per language, so a single lookup tests an n-gram against all languages. To classify a text,
hits are counted per language and corrected for the false positive rate, and the highest-scoring
language is selected.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr

from kerbline.llm.arrays import mix64, segment_ids
from kerbline.llm.batches import (
    Batches,
    Columns,
    map_batches,
    ship_library,
    split_text_batches,
)
from kerbline.llm.documents import TEXT, stored
from kerbline.llm.words import character_hashes, encode_code_points, letters

UNDETERMINED = "und"

# An n-gram needs a relative frequency of at least 1 / GRAMS_PER_LANGUAGE, which also caps the
# n-gram count per language. With the limit on languages, a model never exceeds 64 MiB.
GRAMS_PER_LANGUAGE = 1 << 17
MAX_LANGUAGES = 512

_SLOT_INDEX_BITS = 20
_NUM_PROBES = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters and false positive rates, in descending order of training size."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, scored by the estimated fraction of matching n-grams."""
        offsets, ngrams = _hash_ngrams(texts)
        ngram_counts = np.diff(offsets)
        bin_offsets = segment_ids(offsets) * 256
        masks = np.bitwise_and.reduce(
            [self.slots.take(idx, axis=0) for idx in _probe_slots(ngrams)]
        )
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in masks.T
        )
        hits = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        scores = np.clip(
            (hit_rates - self.false_positives) / (1 - self.false_positives), 0, 1
        )
        top_languages = np.array(self.languages, object)[scores.argmax(axis=1)]
        predictions = pa.array(
            np.where(ngram_counts > 0, top_languages, UNDETERMINED), pa.string()
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1)], ["lang_pred", "score"]
        )


def fit_language_filters(
    docs: DataFrame, max_frequency_ratio: float = 8.0
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is dropped from a language if it is more than ``max_frequency_ratio`` times as
    frequent in another; otherwise quotations would add every common n-gram to every language.
    Rows are not deduplicated. If no labelled text contains a letter, the only language is ``und``.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    batch_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram long, uses long"
    )
    counts = stored(
        batch_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
        "gram-uses",
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    ranked = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    frequent_ngrams = (
        counts.join(broadcast(totals), "lang")
        .selectExpr("lang", "gram", "uses / total AS share")
        .filter(col("share") >= 1 / GRAMS_PER_LANGUAGE)
        .selectExpr("*", "max(share) OVER (PARTITION BY gram) AS highest")
        .filter(col("share") * max_frequency_ratio >= col("highest"))
    )
    filters = frequent_ngrams.groupBy("lang").applyInArrow(
        _build_bloom_filter, "lang string, bits binary"
    )
    return _build_bit_sliced_filters(
        [row.lang for row in ranked] or [UNDETERMINED], dict(filters.collect())
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Null texts and texts without letters get ``und`` with score 0. Ties are broken by the most
    training text, then by language name.
    """
    prediction = _predict_language(docs.sparkSession, filters).alias("guess")
    return docs.select("doc_id", prediction).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    allowed = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _predict_language(docs.sparkSession, filters)
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    ship_library(spark)
    broadcast_filters = spark.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double")
    def guess_language(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_filters.value.identify(rows["text"]) for rows in batches]
        )

    return guess_language(expr(TEXT))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and hashes of the character 4-grams.

    Each 4-gram is a letter with one character before and two after. Positions outside the letter's
    word are zero-padded, so even a single letter produces an n-gram.
    """
    code_points, text_starts = encode_code_points(texts)
    hashes = np.pad(character_hashes(letters).take(code_points), (1, 2))
    before, letter, after, after_next = (
        hashes[i : i + len(code_points)] for i in range(4)
    )
    ngrams = after_next * (after != 0)
    for character in (after, letter, before):
        ngrams *= np.uint64(0x100000001B3)
        ngrams += character
    letter_positions = np.flatnonzero(letter != 0)
    return np.searchsorted(letter_positions, text_starts), ngrams.take(letter_positions)


def _probe_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    bits = mix64(ngrams).view(np.int64)
    return [
        (bits >> (probe * _SLOT_INDEX_BITS)) & ((1 << _SLOT_INDEX_BITS) - 1)
        for probe in range(_NUM_PROBES)
    ]


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = split_text_batches([batch.filter(pc.equal(batch["lang"], lang))])
            chunk_counts = [
                np.unique(_hash_ngrams(rows["text"])[1], return_counts=True)
                for rows in chunks
            ]
            ngrams, counts = map(np.concatenate, zip(*chunk_counts))
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            yield {
                "lang": pa.repeat(lang, len(distinct)),
                "gram": distinct.view(np.int64),
                "uses": np.bincount(inverse, counts).astype(np.int64),
            }


def _build_bloom_filter(rows: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _SLOT_INDEX_BITS, bool)
    bits[np.concatenate(_probe_slots(rows["gram"].to_numpy().view(np.uint64)))] = True
    return pa.table({"lang": rows["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def _build_bit_sliced_filters(
    languages: list[str], filters: dict[str, bytes]
) -> LanguageFilters:
    slots = np.zeros((1 << _SLOT_INDEX_BITS, (len(languages) + 7) // 8), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for lang, packed in filters.items():
        lang_index = languages.index(lang)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[:, lang_index // 8] |= bits << (lang_index % 8)
        false_positive_rates[lang_index] = bits.mean() ** _NUM_PROBES
    return LanguageFilters(tuple(languages), slots, false_positive_rates)
