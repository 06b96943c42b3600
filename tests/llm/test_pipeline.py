from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from kerbline.sources.files import materialise
from tests.llm.corpora import (
    create_documents_df,
    generate_random_words,
    substitute_words,
)


def write_corpus(spark, folder, rows, benchmark_text: str) -> str:
    lang_col = expr("IF(doc_id < 20, 'xx', NULL)")
    create_documents_df(spark, rows).withColumn("lang", lang_col).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(14)
    duplicate, near_duplicate, benchmark_item, clean_doc, long_doc, null_id_doc = (
        generate_random_words(rng, size) for size in (80, 200, 20, 50, 20_000, 30)
    )
    texts = {
        1: duplicate,
        2: [word.upper() for word in duplicate],
        3: near_duplicate,
        4: substitute_words(near_duplicate, [70]),
        5: clean_doc[:20] + substitute_words(benchmark_item, [9]),
        6: clean_doc,
        7: long_doc,
        8: [],
        20: ["чужой", "язык"],
        None: null_id_doc,
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    rows += [(6, " ".join(clean_doc)), (9, None)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, " ".join(benchmark_item)
    )


def test_each_stage_filters_expected_documents_and_remainder_is_packed(
    spark, folder, plain_ids
):
    expected_ids = {
        "language_id": [0, 1, 2, 3, 4, 5, 6, 6, 7],
        "exact_dedup": [0, 2, 3, 4, 5, 6, 7],
        "near_dedup": [0, 2, 3, 5, 6, 7],
        "decontamination": [0, 2, 3, 6, 7],
    }
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialise(stage(spark, docs_df, folder))
        assert docs_df.dtypes == original_df.dtypes
        assert (
            sorted(row.doc_id or 0 for row in docs_df.collect()) == expected_ids[name]
        )
    token_counts = dict(
        pack(spark, docs_df, folder).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        row.doc_id: len(plain_ids(row.text)) + 1 for row in docs_df.collect()
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], "an item")
    ).isEmpty()
