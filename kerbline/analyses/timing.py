"""Crash analyses by hour, weekday and month, for complete years only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from kerbline.functions import dates
from kerbline.functions.ratios import percent, percent_of_total, rank_by, rounded_ratio
from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.operators.summaries import summarise
from kerbline.settings import COMPLETE_YEARS
from kerbline.warehouse.access import Source, open_warehouse


def aggregate_with_calendar(
    crashes: DataFrame, group_cols: Mapping[str, Column], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate crashes over complete years and add those years' dates as a ``calendar`` array.

    The calendar's end date depends on the latest crash across all years. It is derived from the
    same aggregation, so the crashes are scanned only once.
    """
    yearly = summarise(
        crashes.withColumns(dict(group_cols)),
        ["year", *group_cols],
        metric_aggregates(*metrics),
    )
    return (
        yearly.withColumn(
            "last_year", dates.last_complete_year().over(Window.partitionBy())
        )
        .filter("year <= last_year")
        .groupBy(*group_cols, "last_year")
        .agg(*rollup_aggregates(*metrics))
        .withColumn("calendar", dates.calendar_days("last_year"))
    )


def crashes_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return crash share and severity by hour, with a rank for each."""
    crashes = (
        open_warehouse(spark, source).crashes().filter(dates.in_years(COMPLETE_YEARS))
    )
    hourly = summarise(crashes, ["hour"], metric_aggregates("crashes", "ksi_crashes"))
    return hourly.select(
        "hour",
        dates.time_band("hour").alias("time_band"),
        "crashes",
        percent_of_total("crashes").alias("share_pct"),
        rank_by("crashes").alias("volume_rank"),
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
        rank_by("ksi_crashes / crashes").alias("severity_rank"),
    ).orderBy("hour")


def crashes_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return crashes per calendar day and severity by day of week."""
    weekday_counts = aggregate_with_calendar(
        open_warehouse(spark, source).crashes(),
        {"weekday": dates.weekday_number("crash_date")},
        ["crashes", "ksi_crashes", "fatal_crashes"],
    ).withColumn("days", dates.count_weekdays("calendar", "weekday"))
    return weekday_counts.orderBy("weekday").select(
        dates.day_name("weekday").alias("day_name"),
        "crashes",
        rounded_ratio("crashes", "days").alias("crashes_per_day"),
        rounded_ratio("ksi_crashes", "days").alias("ksi_crashes_per_day"),
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
        percent("fatal_crashes", "crashes", places=2).alias("fatal_share_pct"),
    )


def weekend_vs_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the distribution and severity of weekend and weekday crashes by time band."""
    crashes = (
        open_warehouse(spark, source).crashes().filter(dates.in_years(COMPLETE_YEARS))
    )
    weekday = dates.weekday_number("crash_date").alias("weekday")
    time_band_counts = (
        summarise(
            crashes, [weekday, "hour"], metric_aggregates("crashes", "ksi_crashes")
        )
        .groupBy(
            dates.day_type("weekday").alias("day_type"),
            dates.time_band("hour").alias("time_band"),
        )
        .agg(
            *rollup_aggregates("crashes", "ksi_crashes"),
            F.min("hour").alias("from_hour"),
        )
    )
    return time_band_counts.select(
        "day_type",
        "time_band",
        "crashes",
        percent_of_total("crashes", within="day_type").alias("share_of_day_type_pct"),
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
    ).orderBy("day_type", "from_hour")


def monthly_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return crashes per calendar day by month, with an index against the overall daily rate."""
    monthly = aggregate_with_calendar(
        open_warehouse(spark, source).crashes(),
        {"month": month("crash_date")},
        ["crashes", "ksi_crashes"],
    ).selectExpr(
        "* EXCEPT (calendar)",
        "size(filter(calendar, day -> month(day) = month)) AS days",
        "size(calendar) AS all_days",
    )
    seasonal_index = rounded_ratio(
        "crashes * all_days", "sum(crashes) OVER () * days", places=2
    )
    return monthly.select(
        dates.month_name("month").alias("month_name"),
        dates.season("month").alias("season"),
        rounded_ratio("crashes", "days").alias("crashes_per_day"),
        seasonal_index.alias("index_vs_average_day"),
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
    ).orderBy("month")
