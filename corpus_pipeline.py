"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the corpus directory. All but the
last only filter rows and never modify them. The first stage drops null texts and the second drops
duplicate rows; every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.documents import stored
from kerbline.llm.exact_duplicates import drop_exact_duplicates
from kerbline.llm.language import filter_by_language, fit_language_filters
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import read_corpus_table, build_piece_layout


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_filters(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the corpus's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 1,024-token sequence."""
    return build_piece_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
