"""Rank, row number and lag operators for data too large for a single window partition.

Each operator runs its wide window over a small aggregate of the rows and joins the result back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from kerbline.operators.keys import join_many_to_one, count_rows_by_key
from kerbline.sources.files import materialise


def rank_by_counts(
    df: DataFrame,
    count_cols: Sequence[str],
    rank_partitions: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Rank rows by non-null count columns, descending; ties share a rank and leave gaps.

    ``rank_partitions`` maps each new rank column to its non-null partition columns. Ranks are
    computed on a histogram, which stays small because a given total allows few distinct counts.
    """
    keys = list(
        dict.fromkeys(
            [*count_cols, *(name for cols in rank_partitions.values() for name in cols)]
        )
    )
    sort_order = [desc(name) for name in count_cols]

    def rank_within(partition_cols: Sequence[str]) -> Column:
        cumulative_count = F.sum("row_count").over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        tie_count = F.sum("row_count").over(
            Window.partitionBy(*partition_cols, *count_cols)
        )
        return cumulative_count - tie_count + 1

    ranks = [rank_within(cols).alias(name) for name, cols in rank_partitions.items()]
    histogram = count_rows_by_key(df, keys).repartition(1).select(*keys, *ranks)
    return join_many_to_one(df, histogram, keys, bounded=True)


def top_with_ties(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by non-null ``value_col``, including ties at the cutoff."""
    cutoff = (
        df.select(value_col).orderBy(desc(value_col)).limit(n).agg(F.min(value_col))
    )
    return df.filter(col(value_col) >= cutoff.scalar())


def add_row_numbers(
    df: DataFrame, block_key: Column, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add global 1-based row numbers, ordered by ``block_key`` and then by ``order_cols``.

    Blocks are numbered in parallel and offset by the sizes of the preceding blocks, so
    ``block_key`` must produce blocks of bounded size. Block sizes and rows share one scan and one
    shuffle.
    """
    sorted_rows = sort_array(
        collect_list(struct(*order_cols, struct("*").alias("_row")))
    )
    blocks = df.groupBy(block_key.alias("_block")).agg(sorted_rows.alias("_rows"))
    cumulative_counts = blocks.selectExpr(
        "_block", "sum(size(_rows)) OVER (ORDER BY _block) AS _rows_so_far"
    )
    first_row_number = col("_rows_so_far") - size("_rows") + 1
    return (
        blocks.join(cumulative_counts, "_block")
        .select(
            first_row_number.alias("_first"),
            posexplode("_rows._row").alias("_place", "_row"),
        )
        .select("_row.*", (col("_first") + col("_place")).alias(name))
    )


def with_previous_row(
    df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add a ``predecessor`` struct with the previous row's ``value_cols`` per key, or null if none.

    Rows are range-partitioned into roughly equal sizes, so a hot key spans several partitions, and
    its first row in each takes its last row from the preceding one. The partitions are materialised
    because their boundaries are sampled and must be identical on both sides of the join.
    """
    partitioned_df = df.repartitionByRange(key, *order_cols).withColumn(
        "_block", spark_partition_id()
    )
    materialised_df = materialise(partitioned_df, "ranges").withColumn(
        "_row", struct(*order_cols, *value_cols)
    )
    previous_block_last_row = lag("_last").over(
        Window.partitionBy(key).orderBy("_block")
    )
    boundary_rows = (
        materialised_df.groupBy(key, "_block")
        .agg(F.max("_row").alias("_last"))
        .select(key, "_block", previous_block_last_row.alias("_carry"))
    )
    previous_row = lag("_row").over(
        Window.partitionBy(key, "_block").orderBy(*order_cols)
    )
    return (
        materialised_df.join(boundary_rows, [key, "_block"])
        .withColumn("predecessor", coalesce(previous_row, "_carry"))
        .drop("_block", "_row", "_carry")
    )
