"""Profile raw coordinate quality and consistency between the two location sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, least, when

from kerbline.functions import parsing
from kerbline.operators.summaries import count_where, union_all
from kerbline.sources.schemas import ROW_NUMBER
from kerbline.sources.staged import StagedSource, open_staged

# Coordinates that differ by more than this many degrees (about ten metres) are a mismatch.
TOLERANCE = "0.0001"

_AXES = ("latitude", "longitude")
_ZERO_PATTERN = "-?0+(?:[.]0+)?"


def coordinate_profile(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Count rows per source with missing, non-numeric, zero, out-of-state or valid coordinates."""
    staged = open_staged(spark, source)
    parsed_coords = {f"{axis}_degrees": parsing.decimal(axis) for axis in _AXES}
    status_expr = (
        when(expr("latitude IS NULL OR longitude IS NULL"), "missing")
        .when(
            expr("latitude_degrees IS NULL OR longitude_degrees IS NULL"), "non_numeric"
        )
        .when(parsing.is_inside_state(*_AXES), "valid")
        .when(
            parsing.matches("latitude", _ZERO_PATTERN)
            | parsing.matches("longitude", _ZERO_PATTERN),
            "zero",
        )
        .otherwise("outside")
    )
    statuses = ("missing", "non_numeric", "zero", "outside", "valid")
    return union_all(
        staged[table]
        .withColumns(parsed_coords)
        .withColumn("verdict", status_expr)
        .selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            *(f"count_if(verdict = '{name}') AS {name}_rows" for name in statuses),
            *(
                f"{agg}({axis}_degrees) AS {agg}_{axis}"
                for axis in _AXES
                for agg in ("min", "max")
            ),
        )
        for table in ("accident_node", "crash_lite")
    )


def location_source_agreement(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Compare each crash's first row in the flat extract with its first row in the node file."""
    staged = open_staged(spark, source)

    def aggregate_by_crash(table: str, prefix: str, *extra_aggs: str) -> DataFrame:
        first_coords = (
            f"min_by({axis}, {ROW_NUMBER}) AS {prefix}_{axis}" for axis in _AXES
        )
        df = staged[table].filter("accident_no IS NOT NULL")
        numeric_checks = (
            parsing.matches(f"{prefix}_{axis}", parsing.DECIMAL) for axis in _AXES
        )
        return (
            df.groupBy("accident_no")
            .agg(*map(expr, (*first_coords, *extra_aggs)))
            .withColumn(
                f"in_{prefix}",
                least(*(check.eqNullSafe(True) for check in numeric_checks)),
            )
        )

    extract = aggregate_by_crash(
        "crash_lite", "lite", f"min_by(deg_urban_name, {ROW_NUMBER}) AS urban_name"
    )
    nodes = aggregate_by_crash(
        "accident_node", "node", "min(deg_urban_name) <> max(deg_urban_name) AS torn"
    )
    node_urban_names = staged["accident_node"].selectExpr(
        "accident_no", "deg_urban_name AS urban_name", "true AS is_offered"
    )
    joined = extract.join(nodes, "accident_no", "left").join(
        node_urban_names.distinct(), ["accident_no", "urban_name"], "left"
    )
    return count_where(
        joined,
        {
            "crashes": "true",
            "without_node_position": "in_node IS NOT TRUE",
            "without_lite_position": "NOT in_lite",
            "in_both": "in_node AND in_lite",
            "positions_differ": expr("in_node AND in_lite")
            & greatest(*map(_exceeds_tolerance, _AXES)),
            "urban_conflicts": "torn",
            "lite_value_among_them": "torn AND is_offered",
        },
    )


def _exceeds_tolerance(axis: str) -> Column:
    return parsing.differ_beyond_tolerance(f"node_{axis}", f"lite_{axis}", TOLERANCE)
