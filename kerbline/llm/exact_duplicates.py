"""Sort-based exact deduplication in pure Spark SQL.

Normalised contents are range-partitioned on sampled boundaries and sorted. A row is a duplicate
if its bytes equal the previous row's, so hash collisions cannot cause false matches.

Range boundaries use a content prefix and digest, so they stay small regardless of text length.
To handle skew, contents that are frequent in a sample are also salted into slices by id. The
first rows of those slices form a small set, which is then compared again on the full content.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count

from kerbline.llm.documents import (
    IDENTITY_COLUMNS,
    select_texts_with_identity,
    select_by_identity,
    stored,
)

KeepPolicy = Literal["smallest", "largest"]

_KEEP_ORDER = {
    "smallest": "doc_id ASC NULLS LAST, text_hash",
    "largest": "doc_id DESC NULLS LAST, text_hash",
}
# Fast path: on ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
_NORMALISED_CONTENT = f"""binary(if(octet_length(text) = length(text), lower(text),
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}')))"""
_RANGE_KEY = "opening, digest, slice"
_RUN_KEY = ["digest", "slice", "run"]

_SAMPLES_PER_PARTITION = 40
_SAMPLES_PER_SLICE = 4


def find_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark one per group to keep.

    Returns each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag, and
    the ``text_sha256`` of its normalised text. Null and empty texts are equal, and null ids sort
    last. Exactly one row per group is kept, even with duplicate rows or ids.
    """
    columns = (
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )
    return _resolve_duplicates(docs, keep).selectExpr(*columns)


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` marks as kept."""
    return select_by_identity(docs, _resolve_duplicates(docs, keep).filter("kept"))


def _resolve_duplicates(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    contents = (
        select_texts_with_identity(docs)
        .selectExpr("doc_id", *IDENTITY_COLUMNS, f"{_NORMALISED_CONTENT} AS content")
        .selectExpr(
            "*",
            "substr(content, 1, 16) AS opening",
            "unhex(sha2(content, 256)) AS digest",
        )
    )
    runs = stored(
        _with_duplicate_runs(_split_skewed_contents(contents), _KEEP_ORDER[keep]),
        "runs",
    )
    merged = _merge_slices(runs, _KEEP_ORDER[keep])
    return runs.join(broadcast(merged), _RUN_KEY, "left").selectExpr(
        "doc_id",
        *IDENTITY_COLUMNS,
        "digest",
        "coalesce(merged_id, head_id) AS keep_id",
        "coalesce(merged_size, run_size) AS group_size",
        "is_head AND coalesce(leads, true) AS kept",
    )


def _split_skewed_contents(contents: DataFrame) -> DataFrame:
    """Add a ``slice`` salt column. The sample size bounds the number of hot keys and slices."""
    num_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, _SAMPLES_PER_PARTITION * num_partitions / max(contents.count(), 1)
    )
    num_slices = ceil(count("*") / _SAMPLES_PER_SLICE).alias("slices")
    hot_keys = (
        contents.sample(fraction, seed=0)
        .groupBy("digest")
        .agg(num_slices)
        .filter("slices > 1")
    )
    return contents.join(broadcast(hot_keys), "digest", "left").selectExpr(
        "*", "coalesce(pmod(xxhash64(doc_key, text_hash), slices), -1) AS slice"
    )


def _with_duplicate_runs(contents: DataFrame, keep_order: str) -> DataFrame:
    """Annotate each row with the first id and the size of its run of consecutive duplicates.

    Range partitioning already co-locates each window's rows, so no further shuffle is needed.
    """
    window_spec = f"PARTITION BY {_RANGE_KEY} ORDER BY content, {keep_order}"
    running_window = f"({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        contents.repartitionByRange(*_RANGE_KEY.split(", "))
        .selectExpr(
            "*",
            f"content IS DISTINCT FROM lag(content) OVER ({window_spec}) AS is_head",
        )
        .selectExpr(
            "* EXCEPT (content, slices)",
            f"count_if(is_head) OVER {running_window} AS run",
            f"last(if(is_head, struct(doc_id), NULL), true) OVER {running_window} AS head",
            "if(is_head AND slice >= 0, content, NULL) AS slice_content",
        )
        .selectExpr(
            "* EXCEPT (opening, head)",
            "head.doc_id AS head_id",
            f"count(*) OVER (PARTITION BY {_RANGE_KEY}, run) AS run_size",
        )
    )


def _merge_slices(runs: DataFrame, keep_order: str) -> DataFrame:
    partition_clause = "PARTITION BY slice_content"
    return runs.filter("slice_content IS NOT NULL").selectExpr(
        *_RUN_KEY,
        f"first(doc_id) OVER ({partition_clause} ORDER BY {keep_order}) AS merged_id",
        f"row_number() OVER ({partition_clause} ORDER BY {keep_order}) = 1 AS leads",
        f"sum(run_size) OVER ({partition_clause}) AS merged_size",
    )
