"""Reconcile two large tables of string columns that are expected to contain the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, sha2

from kerbline.functions.packing import packed
from kerbline.operators.keys import diff_rows
from kerbline.sources.files import materialise

NUM_BUCKETS = 1024
_DIGEST_COLUMNS = [f"word_{i}" for i in range(4)]


def diff_row_digests(left: DataFrame, right: DataFrame) -> DataFrame:
    """Apply ``diff_rows`` to row digests: 128 bits of each row's SHA-256, as four 32-bit words.

    Per-bucket counts and checksums are compared first, which shuffles only a few rows per task.
    Only the digests in mismatched buckets are then shuffled and compared individually.
    """
    digest_dfs = [
        _compute_row_digests(left),
        _compute_row_digests(right.select(left.columns)),
    ]
    checksums = [
        expr("count(*) AS row_count"),
        *(F.sum(name).alias(name) for name in _DIGEST_COLUMNS),
    ]
    bucket_diff = diff_rows(
        *(df.groupBy("bucket").agg(*checksums) for df in digest_dfs)
    )
    mismatched_buckets = broadcast(
        materialise(bucket_diff.select("bucket").distinct(), "unequal-buckets")
    )
    return diff_rows(
        *(df.join(mismatched_buckets, "bucket", "left_semi") for df in digest_dfs)
    )


def _compute_row_digests(df: DataFrame) -> DataFrame:
    hashed_df = df.select(sha2(packed(df.columns), 256).alias("hex"))
    digest_exprs = (
        f"coalesce(bigint(conv(substring(hex, {8 * i + 1}, 8), 16, 10)), 0) AS {name}"
        for i, name in enumerate(_DIGEST_COLUMNS)
    )
    return hashed_df.selectExpr(*digest_exprs).withColumn(
        "bucket", col(_DIGEST_COLUMNS[0]) % NUM_BUCKETS
    )
