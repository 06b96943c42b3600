"""Shared helpers to read, identify and filter documents and materialise intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.sources.files import materialise

TEXT = "make_valid_utf8(coalesce(text, ''))"

# Documents use a composite key of id and text hash, so null or duplicate ids do not collide.
# Null ids map to a sentinel that sorts last.
NULL_ID_SENTINEL = 2**63 - 1
IDENTITY_COLUMNS = ["doc_key", "text_hash"]
_IDENTITY_EXPRS = (
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS doc_key",
    "xxhash64(coalesce(text, '')) AS text_hash",
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, normalising the text to non-null, valid UTF-8."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def select_texts_with_identity(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``select_texts``, plus ``IDENTITY_COLUMNS``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", *_IDENTITY_EXPRS, f"{TEXT} AS text"
    )


def select_by_identity(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per identity in ``selected``, preserving all columns."""
    deduped = _pack_rows_with_identity(docs).dropDuplicates(IDENTITY_COLUMNS)
    return deduped.join(
        selected.select(IDENTITY_COLUMNS), IDENTITY_COLUMNS, "left_semi"
    ).select("row.*")


def exclude_by_identity(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` whose identity is not in ``excluded``, preserving all columns."""
    identities = excluded.select(IDENTITY_COLUMNS).distinct()
    return (
        _pack_rows_with_identity(docs)
        .join(identities, IDENTITY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _pack_rows_with_identity(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(*_IDENTITY_EXPRS, "struct(*) AS row")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame to shared storage, read it back, and clean up its shuffle files.

    Spark would otherwise keep the shuffled texts on executor disks until the next garbage
    collection, even though recovering from a lost executor only needs the materialised table.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
