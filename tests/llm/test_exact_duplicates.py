from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from kerbline.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from kerbline.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.settings import spark_settings

LONG_TEXT = "x" * 300_000
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(
        [
            "École",
            "ÉCOLE",
            "école",
            "a ",
            "A",
            LONG_TEXT + "1",
            LONG_TEXT + "2",
            LONG_TEXT.upper() + "2",
        ]
    ),
    *((doc_id, "One Third") for doc_id in range(100, 400)),
    *(
        (doc_id, f"text {random.Random(doc_id).randint(0, 300)}")
        for doc_id in range(400, 1000)
    ),
    (None, "one third"),
]


def brute_force_deduplicate(choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for content, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest, keep_index = sha256(content).hexdigest(), ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(ids), i == keep_index, digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_matches_brute_force_when_group_spans_range_partitions(spark, keep, choose):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = find_exact_duplicates(create_documents_df(spark, ROWS), keep).collect()
    assert_same_rows(actual, brute_force_deduplicate(choose))


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [r[:1] for r in brute_force_deduplicate(min) if r[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_duplicate_groups_match_reference_sql(spark, sample_folder):
    expected = (
        connect_duckdb(sample_folder).execute(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )
    assert_same_rows(exact_duplicate_groups(spark, sample_folder).collect(), expected)
