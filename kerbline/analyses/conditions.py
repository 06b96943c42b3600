"""Crash severity by weather, road surface and light condition, for complete years only.

Results are associations only: the data has no measure of travel exposure in each condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from kerbline.functions import categories
from kerbline.functions.dates import in_years
from kerbline.functions.ratios import percent, percent_of_total
from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.operators.summaries import summarise
from kerbline.settings import COMPLETE_YEARS, UNKNOWN
from kerbline.warehouse.access import Source, open_warehouse
from kerbline.warehouse.conditions import SURFACE, WEATHER

_SEVERITY_COUNTS = ("crashes", "ksi_crashes", "fatal_crashes")


def weather_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Return crash counts and severity by weather category."""
    crashes = (
        open_warehouse(spark, source).crashes(WEATHER).filter(in_years(COMPLETE_YEARS))
    )
    return (
        summarise(
            crashes,
            [col("weather_category").alias("weather")],
            metric_aggregates(*_SEVERITY_COUNTS),
        )
        .select(
            "weather",
            "crashes",
            percent_of_total("crashes").alias("share_pct"),
            *_severity_share_columns(),
        )
        .orderBy(desc("crashes"), "weather")
    )


def surface_severity_by_speed(
    spark: SparkSession, source: Source, min_crashes: int = 100
) -> DataFrame:
    """Return severity by road surface within each speed band, since speed is a confounder."""
    crashes = (
        open_warehouse(spark, source).crashes(SURFACE).filter(in_years(COMPLETE_YEARS))
    )
    return (
        summarise(
            crashes,
            ["speed_limit_kmh", "surface_category"],
            metric_aggregates(*_SEVERITY_COUNTS),
        )
        .groupBy(
            categories.speed_band_sort("speed_limit_kmh").alias("speed_band_sort"),
            categories.speed_band("speed_limit_kmh").alias("speed_band"),
            col("surface_category").alias("surface"),
        )
        .agg(*rollup_aggregates(*_SEVERITY_COUNTS))
        .filter(col("crashes") >= min_crashes)
        .orderBy("speed_band_sort", "surface")
        .select("speed_band", "surface", "crashes", *_severity_share_columns())
    )


def light_condition_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Return crash severity by light condition.

    Includes the share of crashes on high-speed roads, where most unlit stretches are.
    """
    warehouse = open_warehouse(spark, source)
    crashes = warehouse.crashes().filter(in_years(COMPLETE_YEARS))
    counts = summarise(
        crashes,
        ["light_condition_code"],
        metric_aggregates(*_SEVERITY_COUNTS, "high_speed_crashes"),
    )
    light_lookup = warehouse.table("ref_light_condition")
    return counts.join(
        light_lookup, expr("light_condition_code = code"), "left"
    ).select(
        "light_condition_code",
        expr(f"IF(code IS NULL, '{UNKNOWN}', description) AS light_condition_desc"),
        "crashes",
        *_severity_share_columns(),
        percent("high_speed_crashes", "crashes").alias("in_100_110_zone_pct"),
    )


def _severity_share_columns() -> list[Column]:
    return [
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
        percent("fatal_crashes", "crashes", places=2).alias("fatal_share_pct"),
    ]
