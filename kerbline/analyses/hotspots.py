"""Crash hotspot rankings and recurrence intervals by location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit

from kerbline.functions.dates import in_years, last_complete_year
from kerbline.functions.ratios import percent, rank_by
from kerbline.functions.tallies import (
    IS_FATAL_CRASH,
    IS_KSI_CRASH,
    rollup_aggregates,
    metric_aggregates,
)
from kerbline.operators.keys import disable_broadcast
from kerbline.operators.ordering import rank_by_counts
from kerbline.operators.recurrence import compute_gap_frequencies
from kerbline.operators.summaries import summarise
from kerbline.settings import COMPLETE_YEARS, RECENT_YEAR_COUNT, RECENT_YEARS
from kerbline.warehouse.access import Source, Warehouse, open_warehouse

# Table that stores the output of ``rank_locations``.
HOTSPOT_TABLE = "location_hotspots"


def get_located_crashes(warehouse: Warehouse, years: tuple[int, int]) -> DataFrame:
    """Return the crashes in ``years`` that have a known location.

    Null locations are excluded so that they are not grouped into a single hotspot.
    """
    return warehouse.crashes().filter(in_years(years)).filter("node_id IS NOT NULL")


def hotspot_locations(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = RECENT_YEARS,
    top: int = 20,
) -> DataFrame:
    """Return the top locations by crash count. Ranks are computed after the limit is applied."""
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes", "fatal_crashes")
    sort_cols = [desc("crashes"), desc("ksi_crashes"), "node_id"]
    counts = (
        get_located_crashes(warehouse, years)
        .groupBy("node_id")
        .agg(*metric_aggregates(*metrics))
    )
    top_locations = (
        counts.orderBy(*sort_cols).limit(top).withColumn("rank", rank_by("crashes"))
    )
    label_cols = ("location_label", "lga_name", "node_type_desc")
    return (
        warehouse.locations()
        .join(top_locations, "node_id")
        .select("node_id", "rank", *label_cols, *metrics, "latitude", "longitude")
        .orderBy(*sort_cols)
        .limit(top)
    )


def hotspot_recurrence(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = RECENT_YEARS,
    top: int = 10,
) -> DataFrame:
    """Return the median, minimum and maximum days between crashes at the top hotspots."""
    warehouse = open_warehouse(spark, source)
    sort_cols = [desc("crashes"), "node_id"]
    crashes = get_located_crashes(warehouse, years)
    top_locations = (
        crashes.groupBy("node_id")
        .agg(*metric_aggregates("crashes"))
        .orderBy(*sort_cols)
        .limit(top)
    )
    hotspot_crashes = crashes.join(broadcast(top_locations), "node_id", "left_semi")
    daily_counts = summarise(
        hotspot_crashes, ["node_id", "crash_date"], metric_aggregates("crashes")
    )
    gap_stats = (
        compute_gap_frequencies(daily_counts, "node_id", "crash_date", "crashes")
        .groupBy("node_id")
        .agg(
            expr("sum(gaps) AS crashes"),
            expr("percentile(gap_days, 0.5, gaps) AS median_days_between"),
            expr("min(gap_days) AS shortest_gap_days"),
            expr("max(gap_days) AS longest_gap_days"),
        )
        .orderBy(*sort_cols)
        .limit(top)
    )
    labels = warehouse.locations().select("node_id", "location_label", "lga_name")
    return labels.join(gap_stats, "node_id").orderBy(*sort_cols).limit(top)


def location_concentration(
    spark: SparkSession, source: Source, percentages: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Return the share of crashes at the top N percent of locations by crash count.

    Locations with equal counts are interchangeable, so a histogram of the counts gives the exact
    result without sorting the locations.
    """
    crashes = get_located_crashes(open_warehouse(spark, source), COMPLETE_YEARS)
    counts = crashes.groupBy("node_id").agg(expr("count(*) AS each"))
    histogram = summarise(counts, ["each"], [expr("count(*) AS places")]).selectExpr(
        "*",
        "sum(places) OVER (ORDER BY each DESC) - places AS worse",
        "sum(places) OVER () AS all_places",
    )
    cutoff_sql = "(all_places * top_pct_of_locations + 99) DIV 100"
    return (
        histogram.withColumn("top_pct_of_locations", explode(lit(list(percentages))))
        .withColumn("taken", expr(f"greatest(0, least(places, {cutoff_sql} - worse))"))
        .groupBy("top_pct_of_locations")
        .agg(
            expr("sum(taken) AS locations"),
            expr("sum(taken * each) AS crashes"),
            percent("sum(taken * each)", "sum(places * each)").alias(
                "share_of_crashes_pct"
            ),
        )
        .orderBy("top_pct_of_locations")
    )


def approx_recurrence_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each LGA's median and 90th percentile of days between crashes at the same location.

    Gaps are whole days, so a histogram per LGA is as small as a quantile sketch would be and
    gives exact nearest-rank quantiles.
    """
    warehouse = open_warehouse(spark, source)
    crashes = get_located_crashes(warehouse, COMPLETE_YEARS)
    daily_counts = warehouse.tally_by_place(
        crashes, ["crash_date"], ["crashes"]
    ).withColumn("recurs", expr("sum(crashes) OVER (PARTITION BY node_id) > 1"))
    gaps = compute_gap_frequencies(
        daily_counts.filter("recurs"), "node_id", "crash_date", "crashes"
    )
    gap_count_sql = "sum(IF(gap_days IS NULL, 0, gaps)) OVER (PARTITION BY lga_name {})"
    histogram = summarise(
        gaps, ["lga_name", "gap_days"], rollup_aggregates("gaps")
    ).selectExpr(
        "*",
        f"{gap_count_sql.format('ORDER BY gap_days')} AS reached",
        f"{gap_count_sql.format('')} AS n",
    )
    return (
        histogram.groupBy("lga_name")
        .agg(
            expr("sum(gaps) FILTER (WHERE gap_days IS NULL) AS locations"),
            expr("max(n) AS gaps"),
            expr("min(gap_days) FILTER (WHERE reached >= 0.5 * n) AS median_gap_days"),
            expr("min(gap_days) FILTER (WHERE reached >= 0.9 * n) AS p90_gap_days"),
        )
        .orderBy("lga_name")
    )


def rank_locations(warehouse: Warehouse) -> DataFrame:
    """Return crash statistics per location, ranked statewide and per LGA by recent crashes."""
    crashes = warehouse.crashes()
    year_source = (
        warehouse.table("dim_date") if warehouse.holds("dim_date") else crashes
    )
    last_year = year_source.agg(last_complete_year()).scalar()
    first_year = last_year - (RECENT_YEAR_COUNT - 1)
    location_stats = (
        crashes.filter("node_id IS NOT NULL")
        .withColumn("is_recent", col("year").between(first_year, last_year))
        .groupBy("node_id")
        .agg(
            expr("count(*) AS crashes_all_years"),
            expr("count_if(is_recent) AS crashes_recent"),
            expr(f"count_if(is_recent AND {IS_KSI_CRASH}) AS ksi_crashes_recent"),
            expr(f"count_if(is_recent AND {IS_FATAL_CRASH}) AS fatal_crashes_recent"),
            expr("max(crash_date) AS last_crash_date"),
        )
    )
    location_cols = (
        "location_label",
        "lga_name",
        "dtp_region",
        "node_type_desc",
        "latitude",
        "longitude",
    )
    enriched = (
        warehouse.locations()
        .select("node_id", *location_cols)
        .join(disable_broadcast(location_stats), "node_id")
    )
    rank_partitions = {"state_rank_recent": [], "lga_rank_recent": ["lga_name"]}
    return rank_by_counts(
        enriched, ["crashes_recent", "ksi_crashes_recent"], rank_partitions
    ).select(
        *enriched.columns,
        first_year.alias("recent_from_year"),
        last_year.alias("recent_to_year"),
        *rank_partitions,
    )
