"""Reporting views over all years, for SQL users and BI tools.

Each function returns a DataFrame and, unless ``expose`` is false, registers it as a temporary view
of the same name. The views do not filter out any crashes, so each reconciles with the fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, month, when, year

from kerbline.functions import dates
from kerbline.functions.ratios import percent, percent_change, percent_of_total
from kerbline.functions.tallies import (
    SEVERITY_METRICS,
    rollup_aggregates,
    metric_aggregates,
)
from kerbline.operators.summaries import summarise, union_all, append_literal_rows
from kerbline.settings import UNKNOWN
from kerbline.warehouse.access import Source, open_warehouse
from kerbline.warehouse.tables import TIME_SUMMARY_TABLE


def yearly_crash_summary(
    spark: SparkSession, source: Source, expose: bool = True
) -> DataFrame:
    """Return each year's key metrics and the LGA with the most fatal and serious injury crashes.

    Year-over-year changes cover complete years only, as a partial year would look like a decline.
    """
    warehouse = open_warehouse(spark, source)
    metrics = (
        "crashes",
        "fatal_crashes",
        "serious_injury_crashes",
        "ksi_crashes",
        "persons_killed",
        "persons_seriously_injured",
    )
    crashes = warehouse.crashes().withColumn("is_located", expr("node_id IS NOT NULL"))
    top_ksi_lga_expr = "min(struct(-ksi_crashes, lga_name, ksi_crashes)) FILTER (WHERE is_located) AS worst"
    yearly_totals = (
        warehouse.tally_by_area(crashes, ["year", "is_located", "lga_name"], metrics)
        .groupBy("year")
        .agg(*rollup_aggregates(*metrics), expr(top_ksi_lga_expr))
    )

    def compute_yoy_change(name: str) -> Column:
        lag_expr = f"lag({name}) OVER (ORDER BY year)"
        return when(dates.is_complete_year(), percent_change(name, lag_expr))

    summary = yearly_totals.select(
        "year",
        dates.is_complete_year().alias("is_complete_year"),
        *metrics,
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
        compute_yoy_change("crashes").alias("crashes_yoy_pct"),
        compute_yoy_change("ksi_crashes").alias("ksi_yoy_pct"),
        expr("worst.lga_name AS top_ksi_lga"),
        expr("worst.ksi_crashes AS top_ksi_lga_crashes"),
    )
    return _register_view_if_exposed(summary, "yearly_crash_summary", expose)


def monthly_severity_trend(
    spark: SparkSession, source: Source, expose: bool = True
) -> DataFrame:
    """Return monthly crashes by severity, with rolling totals over the last 12 non-empty months."""
    rolling_window = Window.orderBy("month_start").rowsBetween(-11, Window.currentRow)
    trend = _roll_up_time_summary(spark, source, ["month_start"]).select(
        dates.year_month("month_start").alias("year_month"),
        year("month_start").alias("year"),
        month("month_start").alias("month_number"),
        "month_start",
        dates.is_complete_year("year(month_start)").alias("is_analysis_period"),
        *SEVERITY_METRICS,
        F.sum("crashes").over(rolling_window).alias("crashes_rolling_12m"),
        F.sum("ksi_crashes").over(rolling_window).alias("ksi_crashes_rolling_12m"),
        (count("crashes").over(rolling_window) == 12).alias("has_full_12m_window"),
    )
    return _register_view_if_exposed(trend, "monthly_severity_trend", expose)


def crashes_by_lga_year(
    spark: SparkSession, source: Source, expose: bool = True
) -> DataFrame:
    """Return yearly crashes, statewide share and ranks per LGA; Unknown is included and ranks last.

    An LGA that spans several regions is assigned to the one with the most of its locations.
    """
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes", "fatal_crashes", "persons_killed")
    location_areas = append_literal_rows(
        warehouse.areas(), {"lga_name": UNKNOWN}
    ).fillna(UNKNOWN)
    primary_regions = (
        summarise(
            location_areas, ["lga_name", "dtp_region"], [expr("count(*) AS votes")]
        )
        .groupBy("lga_name")
        .agg(expr("min_by(dtp_region, (-votes, dtp_region)) AS dtp_region"))
    )
    yearly_totals = warehouse.tally_by_area(
        warehouse.crashes(), ["year", "lga_name"], metrics
    )
    totals_with_region = (
        union_all([yearly_totals, primary_regions])
        .coalesce(1)
        .withColumn("dtp_region", expr("max(dtp_region) OVER (PARTITION BY lga_name)"))
        .filter("year IS NOT NULL")
    )

    def rank_by(name: str) -> Column:
        order_by = f"lga_name = '{UNKNOWN}', {name} DESC"
        return expr(f"dense_rank() OVER (PARTITION BY year ORDER BY {order_by})")

    ranked_df = totals_with_region.select(
        "year",
        "lga_name",
        dates.is_complete_year().alias("is_complete_year"),
        "dtp_region",
        *metrics,
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
        percent_of_total("crashes", within="year", places=2).alias(
            "share_of_state_pct"
        ),
        rank_by("crashes").alias("crash_rank"),
        rank_by("ksi_crashes").alias("ksi_rank"),
    )
    return _register_view_if_exposed(ranked_df, "crashes_by_lga_year", expose)


def crashes_by_year_weekday_hour(
    spark: SparkSession, source: Source, expose: bool = True
) -> DataFrame:
    """Return crashes by year, weekday and hour, with ``weekdays_in_year`` as a rate denominator."""
    metrics = ("crashes", "ksi_crashes", "fatal_crashes")
    weekday_column = "day_of_week_number"
    # A year has 52 weeks plus one or two days, so its first and last weekdays occur 53 times.
    extra_weekdays = (
        "weekday(make_date(year, 1, 1)) + 1, weekday(make_date(year, 12, 31)) + 1"
    )
    hourly_totals = _roll_up_time_summary(
        spark, source, ["year", weekday_column, "hour"]
    ).select(
        "year",
        weekday_column,
        "hour",
        dates.is_complete_year().alias("is_complete_year"),
        dates.day_name(weekday_column).alias("day_name"),
        dates.is_weekend(weekday_column).alias("is_weekend"),
        dates.hour_label("hour").alias("hour_label"),
        dates.time_band("hour").alias("time_band"),
        dates.time_band_sort("hour").alias("time_band_sort"),
        *metrics,
        expr(f"IF({weekday_column} IN ({extra_weekdays}), 53, 52) AS weekdays_in_year"),
    )
    return _register_view_if_exposed(
        hourly_totals, "crashes_by_year_weekday_hour", expose
    )


def vehicle_type_year_outcomes(
    spark: SparkSession, source: Source, expose: bool = True
) -> DataFrame:
    """Return crash involvement and occupant casualties by vehicle type and year.

    Vehicles and occupants are aggregated separately to avoid join fan-out.
    """
    warehouse = open_warehouse(spark, source)
    keys = ("year", "vehicle_category", "vehicle_type_code")
    vehicle_metrics = (
        "vehicles_involved",
        "vehicles_in_ksi_crash",
        "vehicles_in_fatal_crash",
    )
    occupant_metrics = ("people", "people_killed", "people_ksi")
    summaries = [
        summarise(warehouse.vehicles(), keys, metric_aggregates(*vehicle_metrics)),
        summarise(warehouse.occupants(), keys, metric_aggregates(*occupant_metrics)),
    ]
    is_complete_year = dates.is_complete_year().alias("is_complete_year")
    outcomes = summarise(
        union_all(summaries),
        [*keys, is_complete_year],
        rollup_aggregates(*vehicle_metrics, *occupant_metrics),
    )
    return _register_view_if_exposed(outcomes, "vehicle_type_year_outcomes", expose)


VIEWS = (
    yearly_crash_summary,
    monthly_severity_trend,
    crashes_by_lga_year,
    crashes_by_year_weekday_hour,
    vehicle_type_year_outcomes,
)


def register_views(spark: SparkSession, source: Source) -> None:
    """Register all reporting views, and every stored table of the same load, as temporary views."""
    warehouse = open_warehouse(spark, source)
    for view in VIEWS:
        view(spark, warehouse)
    for name in warehouse.run.record.tables if warehouse.run else ():
        warehouse.run.read(name).createOrReplaceTempView(name)


def _roll_up_time_summary(
    spark: SparkSession, source: Source, keys: list[str]
) -> DataFrame:
    """Roll up the time summary without a shuffle, as its size depends only on the date range."""
    time_summary = open_warehouse(spark, source).table(TIME_SUMMARY_TABLE).coalesce(1)
    return time_summary.groupBy(keys).agg(*rollup_aggregates(*SEVERITY_METRICS))


def _register_view_if_exposed(df: DataFrame, name: str, expose: bool) -> DataFrame:
    if expose:
        df.createOrReplaceTempView(name)
    return df
