"""Selective queries for interactive drill-downs and search.

On a published warehouse, filters are pushed down to the Parquet scans: crash facts are partitioned
by year and sorted by LGA and node, locations are sorted by road name, and fatal crashes are stored
in a separate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, lower, startswith

from kerbline.functions.dates import hour_label, in_years, year_month
from kerbline.functions.tallies import metric_aggregates
from kerbline.operators.keys import join_many_to_one
from kerbline.operators.ordering import add_row_numbers
from kerbline.settings import COMPLETE_YEARS, LAST_COMPLETE_YEAR, UNKNOWN
from kerbline.warehouse.access import Source, open_warehouse
from kerbline.warehouse.tables import FATAL_CRASH_TABLE

# For row numbering, each day's crashes are split into blocks of this many consecutive crash ids.
_BLOCK_SIZE = 100_000


def location_crash_history(
    spark: SparkSession, source: Source, node_id: int = 40002
) -> DataFrame:
    """Return all crashes at one location, numbered newest first in ``position``."""
    crashes = open_warehouse(spark, source).crashes().filter(col("node_id") == node_id)
    block_key = expr(f"struct(-unix_date(crash_date), crash_id DIV {_BLOCK_SIZE})")
    outcome_cols = (
        "severity_code",
        "persons_killed",
        "persons_seriously_injured",
        "vehicles_involved",
    )
    history = crashes.select(
        "crash_id", "accident_no", "crash_date", "hour", *outcome_cols
    )
    return add_row_numbers(history, block_key, ["crash_id"], "position").select(
        "accident_no",
        "position",
        col("crash_date").alias("full_date"),
        hour_label("hour").alias("hour_label"),
        *outcome_cols,
    )


def lga_month_drilldown(
    spark: SparkSession,
    source: Source,
    lga_name: str = "KELVARRA",
    year: int = LAST_COMPLETE_YEAR,
) -> DataFrame:
    """Return monthly crash counts for one LGA and year."""
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes")
    crashes = (
        warehouse.crashes().filter(in_years((year, year))).filter("node_id IS NOT NULL")
    )
    if "lga_name" in crashes.columns and lga_name != UNKNOWN:
        crashes = crashes.filter(col("lga_name") == lga_name)
    crashes_with_month = crashes.withColumn("year_month", year_month("crash_date"))
    return (
        warehouse.tally_by_area(crashes_with_month, ["lga_name", "year_month"], metrics)
        .filter(col("lga_name") == lga_name)
        .drop("lga_name")
        .orderBy("year_month")
    )


def recent_fatal_crashes(
    spark: SparkSession, source: Source, top: int = 50
) -> DataFrame:
    """Return the latest fatal crashes. A missing LGA is null, not Unknown."""
    columns = ("accident_no", "crash_date", "crash_time", "persons_killed")
    return (
        open_warehouse(spark, source)
        .table(FATAL_CRASH_TABLE)
        .select(*columns, "lga_name", "speed_limit_kmh")
        .orderBy(desc("crash_date"), desc("crash_time"), "accident_no")
        .limit(top)
    )


def road_name_search(
    spark: SparkSession, source: Source, text: str = "quill", top: int = 20
) -> DataFrame:
    """Return the top locations by crash count on roads starting with ``text``, ignoring case."""
    warehouse = open_warehouse(spark, source)
    matches = warehouse.locations().filter(
        startswith("road_name_lower", lower(lit(text)))
    )
    labels = matches.select("node_id", "location_label", "lga_name")
    return (
        join_many_to_one(warehouse.crashes().select("node_id"), labels, ["node_id"])
        .groupBy(labels.columns)
        .agg(*metric_aggregates("crashes"))
        .orderBy(desc("crashes"), "node_id")
        .limit(top)
    )


def ksi_crash_count(
    spark: SparkSession, source: Source, years: tuple[int, int] = COMPLETE_YEARS
) -> DataFrame:
    """Count fatal and serious injury crashes in a range of years, for a KPI card."""
    return (
        open_warehouse(spark, source)
        .crashes()
        .filter(in_years(years))
        .agg(*metric_aggregates("ksi_crashes"))
    )
