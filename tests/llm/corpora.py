"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key text_hash row span spans digest content slice found score start end kept".split()
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?!… 123"),
    (9005, "a"),
    (9006, "\ufeffÉcole 😀 İstanbul\x00 漢字"),
    (9007, "delivered twice"),
    (9007, "delivered twice"),
    (9007, "the same id on another text"),
    (None, "a row without an id"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that clash with internal ones."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = (f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .selectExpr("*", *conflicting_columns)
    )


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def substitute_words(
    words: list[str], positions: Iterable[int], prefix: str = "x"
) -> list[str]:
    target_positions = set(positions)
    return [
        f"{prefix}{i}" if i in target_positions else word
        for i, word in enumerate(words)
    ]


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id
