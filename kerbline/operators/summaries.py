"""Helpers for building small result tables from aggregates without cross joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, from_json, inline, lit, stack


def summarise(
    df: DataFrame, keys: Sequence[str | Column], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by low-cardinality keys, such as calendar periods, categories or areas.

    The aggregation runs in parallel and only its result is moved to a single partition, so
    downstream totals, ranks and sorts need no further shuffle. Do not use for keys whose
    cardinality grows with the data.
    """
    return df.groupBy(*keys).agg(*aggregates).repartition(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    df_list = list(dfs)
    if len(df_list) < 2:
        return df_list[0]
    # Spark analyses each union eagerly, so a balanced tree is much cheaper than a long chain.
    middle = len(df_list) // 2
    left = union_all(df_list[:middle])
    right = union_all(df_list[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def count_where(df: DataFrame, conditions: Mapping[str, Column | str]) -> DataFrame:
    """Count the rows matching each named condition in a single pass, returning one row."""
    counts = [
        (
            expr(f"count_if({condition}) AS {name}")
            if isinstance(condition, str)
            else count_if(condition).alias(name)
        )
        for name, condition in conditions.items()
    ]
    return df.agg(*counts)


def cross_join_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def explode_into_rows(
    df: DataFrame,
    columns: Sequence[str],
    rows: Sequence[Sequence[Column | object]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each input row into several rows; values in ``rows`` are expressions or literals."""
    exprs = [
        value if isinstance(value, Column) else lit(value)
        for row in rows
        for value in row
    ]
    return df.select(*keep, stack(lit(len(rows)), *exprs).alias(*columns))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python mappings, filling missing columns with nulls.

    The rows are embedded in the plan as one JSON literal. Unlike ``createDataFrame``, this starts
    no Python workers and lets the optimiser see that the table is small.
    """
    json_literal = lit(json.dumps(list(rows), default=str))
    parsed = from_json(json_literal, f"array<{schema}>", {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def create_empty_like(df: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the columns of ``df``, which may be a streaming DataFrame."""
    return create_literal_df(df.sparkSession, [], df.schema.simpleString())


def append_literal_rows(df: DataFrame, *rows: Mapping[str, object]) -> DataFrame:
    """Append literal rows, filling missing columns with nulls."""
    return df.union(create_literal_df(df.sparkSession, rows, df.schema.simpleString()))
