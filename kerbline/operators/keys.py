"""Deduplicate and join rows by key.

Deduplication uses aggregates rather than window functions. Aggregates are combined map-side, so a
hot key with a third of all rows shuffles one row per task instead of overloading a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

# Each broadcast key takes about 100 bytes, and one query may broadcast a dozen key sets.
MAX_BROADCAST_KEYS = 750_000


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once, dropping every row with a duplicated key."""
    value_aggs = [
        expr(f"max({name}) AS {name}") for name in df.columns if name not in keys
    ]
    counted_df = df.groupBy(*keys).agg(expr("count(*) AS _copies"), *value_aggs)
    return counted_df.filter("_copies = 1").drop("_copies")


def deduplicate_keep_first(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key, and drop that column."""
    first_row = expr(
        f"min_by(struct(* EXCEPT ({key}, {order_col})), {order_col}) AS _first"
    )
    return df.groupBy(key).agg(first_row).selectExpr(key, "_first.*")


def count_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return df.groupBy(*keys).agg(expr("count(*) AS row_count"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, so neither side is broadcast.

    Spark estimates an input's size from its compressed files, scaled down for pruned columns. For
    a few key columns, that can be 1% of the memory needed on the driver and in every task.
    """
    return df.hint("merge")


def allow_broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Allow broadcasting a materialised key set only if a count confirms that it is small."""
    return (
        keys_df if keys_df.count() <= MAX_BROADCAST_KEYS else disable_broadcast(keys_df)
    )


def build_null_safe_condition(column_pairs: Mapping[str, str]) -> Column:
    """Build a null-safe equality join condition for pairs of columns of the same type.

    A broadcast join on anything but a single integer key reserves a memory page of up to 64 MB on
    the driver and every executor, regardless of row count. To avoid that, the join key is a hash,
    and the values are compared with predicates that Spark does not extract as join keys.
    """
    hash_exprs = (
        f"xxhash64({', '.join(names)})"
        for names in (column_pairs, column_pairs.values())
    )
    equality_exprs = (
        f"nvl({a} <= {b} AND {a} >= {b}, nvl({a}, {b}) IS NULL)"
        for a, b in column_pairs.items()
    )
    return expr(" AND ".join([" = ".join(hash_exprs), *equality_exprs]))


def join_many_to_one(
    df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Perform a many-to-one join that tolerates skewed join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Recomputing the key before
    and after the join discards the known partitioning, which guarantees both. ``parent_df`` may be
    broadcast instead only if it is ``bounded`` in size, such as a lookup table or histogram.
    """
    key = keys[0]
    recomputed_key = expr(f"greatest({key}, {key})")
    parent_df = parent_df.withColumn(key, recomputed_key)
    joined_df = df.join(
        parent_df if bounded else disable_broadcast(parent_df), list(keys), how
    )
    return joined_df.withColumn(key, recomputed_key)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two inputs, using a single shuffle.

    ``surplus`` is positive for extra copies on the left and negative for those on the right.
    """
    signed_df = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    net_counts = signed_df.groupBy(*left.columns).agg(expr("sum(surplus) AS surplus"))
    return net_counts.filter("surplus <> 0")
