"""Column-level profiling of the raw tables.

All tables are unpivoted into one DataFrame of (column, value) rows, so one aggregation profiles
nearly two hundred columns, and high-cardinality columns are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, expr

from kerbline.functions import parsing
from kerbline.functions.categories import first_match
from kerbline.functions.ratios import percent
from kerbline.operators.keys import count_rows_by_key
from kerbline.operators.summaries import create_literal_df, union_all
from kerbline.session import map_concurrently
from kerbline.sources.schemas import ROW_NUMBER, STAGED_COLUMNS
from kerbline.sources.staged import StagedTables, StagedSource, open_staged

# Type inference patterns, most specific first. All of a column's values must match.
TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "decimal": parsing.DECIMAL,
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "time": "[0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

_COLUMNS = [(table, name) for table, names in STAGED_COLUMNS.items() for name in names]


def raw_column_profile(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Return each raw column's inferred type, null count, exact distinct count and first value."""
    return build_column_profile(open_staged(spark, source)).drop("row_count")


def build_column_profile(staged: StagedTables) -> DataFrame:
    """Build the column profile with ``row_count``. Patterns are tested once per distinct value."""
    value_counts = (
        _unpivot_columns(staged, STAGED_COLUMNS)
        .groupBy("position", "value")
        .agg(expr("count(*) AS row_count"), expr(f"min({ROW_NUMBER}) AS first_row"))
    )
    column_stats = value_counts.groupBy("position").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(IF(value IS NULL, row_count, 0)) AS nulls"),
        expr("count(value) AS distinct_values"),
        expr("min_by(value, IF(value IS NULL, NULL, first_row)) AS example"),
        expr("bool_or(value RLIKE '^0[0-9]') AS zero_padded"),
        *(
            bool_and(parsing.matches("value", pattern)).alias(f"is_{name}")
            for name, pattern in TYPE_PATTERNS.items()
        ),
    )
    type_rules = [
        ("distinct_values = 0", "empty"),
        ("is_integer AND zero_padded", "code (leading zeros)"),
        *((f"is_{name}", name) for name in TYPE_PATTERNS),
    ]
    return (
        _join_column_names(column_stats, "right")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            first_match(type_rules, "text").alias("type_guess"),
            "nulls",
            percent("nulls", "row_count", places=2).alias("null_pct"),
            "distinct_values",
            "example",
            "row_count",
        )
    )


def raw_value_frequencies(
    spark: SparkSession, source: StagedSource, max_values: int = 12
) -> DataFrame:
    """Return value frequencies for raw columns with at most ``max_values`` distinct values.

    A first pass hashes each column's values into a 64-bit bitmap, shuffling one number per column
    and task. The bit count is a lower bound on cardinality, so columns over the limit are skipped.
    """
    staged = open_staged(spark, source)

    def find_candidate_columns(table: str) -> list[str]:
        template = (
            "bit_count(bit_or(nvl2({0}, shiftleft(1L, hash({0}) & 63), 0))) AS {0}"
        )
        bit_counts = (
            staged[table]
            .selectExpr(*map(template.format, STAGED_COLUMNS[table]))
            .first()
        )
        return [
            name
            for name in STAGED_COLUMNS[table]
            if (bit_counts[name] or 0) <= max_values
        ]

    candidates = dict(
        zip(
            STAGED_COLUMNS,
            map_concurrently(spark, find_candidate_columns, STAGED_COLUMNS),
        )
    )
    # The first max_values + 2 values (allowing for null) show whether a column exceeds the limit.
    frequencies = (
        count_rows_by_key(_unpivot_columns(staged, candidates), ["position", "value"])
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY position ORDER BY value)")
        )
        .filter(f"place <= {max_values + 2:d}")
        .withColumn("seen", expr("count(value) OVER (PARTITION BY position)"))
        .filter(f"seen <= {max_values:d}")
    )
    return _join_column_names(frequencies, "inner").select(
        "table_name", "column_name", "value", "row_count"
    )


def approx_column_cardinality(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Estimate each raw column's cardinality, shuffling only one small HLL sketch per column."""
    staged = open_staged(spark, source)

    def estimate_cardinality(table: str) -> DataFrame:
        sketch = f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS})"
        template = (
            f"'{{0}}', count({{0}}), least(count({{0}}), hll_sketch_estimate({sketch}))"
        )
        column_exprs = [template.format(name) for name in STAGED_COLUMNS[table]]
        stack_expr = f"stack({len(column_exprs)}, {', '.join(column_exprs)})"
        return staged[table].selectExpr(f"'{table}' AS table_name", stack_expr)

    names = ("table_name", "column_name", "non_null_rows", "approx_distinct")
    return union_all(map(estimate_cardinality, STAGED_COLUMNS)).toDF(*names)


def _unpivot_columns(
    staged: StagedTables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per cell: its column's ``position`` among all raw columns and its ``value``."""

    def unpivot_table(table: str) -> DataFrame:
        df = staged[table]
        pairs = [f"{_COLUMNS.index((table, name))}, {name}" for name in columns[table]]
        if not pairs:
            df, pairs = df.limit(0), ["0, ''"]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (position, value)"
        return df.selectExpr(ROW_NUMBER, stack_expr)

    return union_all(map(unpivot_table, columns))


def _join_column_names(df: DataFrame, how: str) -> DataFrame:
    """Join table and column names on ``position``. A right join keeps columns with no rows."""
    names = [
        {"position": position, "table_name": table, "column_name": name}
        for position, (table, name) in enumerate(_COLUMNS)
    ]
    schema = "struct<position int, table_name string, column_name string>"
    return df.join(create_literal_df(df.sparkSession, names, schema), "position", how)
