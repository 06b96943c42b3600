"""Queries that run the operators on a corpus folder with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from kerbline.llm.decontamination import find_benchmark_passages
from kerbline.llm.exact_duplicates import find_exact_duplicates
from kerbline.llm.language import identify_languages, fit_language_filters
from kerbline.llm.near_duplicates import SimilarityJoin
from kerbline.llm.packing import ID_BYTES, pack_documents
from kerbline.llm.pii.detection import find_personal_data, fit_span_model
from kerbline.llm.pii.examples import generate_examples
from kerbline.llm.pii.patterns import KINDS, RULES
from kerbline.llm.repeated_passages import remove_repeated_passages
from kerbline.llm.tokenising import Vocabulary
from kerbline.llm.toxicity import fit_classifier_chain, score_toxicity

# Reference query for validating ``exact_duplicate_groups`` against DuckDB.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    return remove_repeated_passages(read_corpus_table(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a third ``held_out`` of training for evaluation."""
    docs = read_corpus_table(spark, folder)
    held_out = expr("crc32(string(doc_id)) % 3 = 1")
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that predicts ``junk`` first."""
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels").withColumn(
        "junk", 1 - col("quality")
    )
    chain = fit_classifier_chain(docs, labels, ["junk", "toxic"], by_style=["junk"])
    scores = score_toxicity(docs, chain)
    return scores.select("doc_id", "toxic", "toxic_score", "junk", "junk_score")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the highest id as kept."""
    return find_exact_duplicates(read_corpus_table(spark, folder), keep="largest")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 1,024-token sequences."""
    return build_piece_layout(read_corpus_table(spark, folder)).drop("ids")


def build_piece_layout(docs: DataFrame) -> DataFrame:
    """Pack documents, each terminated by id 0, and return one row per piece with its ``ids``."""
    vocabulary = Vocabulary.load(docs.sparkSession, specials_as_text=False)
    piece_columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    piece_ids = f"substr(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    return (
        pack_documents(docs, vocabulary, end_id=0)
        .selectExpr("sequence_id", "ids", "inline(pieces)")
        .withColumn("ids", expr(piece_ids))
        .withColumn("ids_crc32", crc32("ids"))
        .select(*piece_columns, "sequence_id", "offset", "ids")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of directly similar documents."""
    return SimilarityJoin(read_corpus_table(spark, folder)).classes()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document overlaps the benchmark and list the matching passages."""
    docs = read_corpus_table(spark, folder)
    matches = find_benchmark_passages(
        docs, read_corpus_table(spark, folder, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        expr("sum(matched_words) AS matched_words"),
        expr("sort_array(collect_list(struct(start, end, item_id))) AS passages"),
    )
    formatted_passages = (
        "transform(passages, p -> concat_ws(':', p.item_id, p.start, p.end))"
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "passages IS NOT NULL AS contaminated",
            "coalesce(matched_words, 0) AS matched_words",
            f"concat_ws(',', {formatted_passages}) AS passages",
        )
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans_sql(spans: str) -> str:
        rank = f"array_position(array{KINDS}, s.kind)"
        entries = f"""transform({spans}, s -> struct(
            s.start, {rank}, s.end, concat_ws(':', s.kind, s.start, s.end) AS entry))"""
        return f"array_join(sort_array({entries}).entry, ',')"

    model = fit_span_model(generate_examples(spark))
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in RULES
    )
    return find_personal_data(read_corpus_table(spark, folder), model).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
