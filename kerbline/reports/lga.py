"""Year-over-year performance reports for each council.

A report exists for every council, under its current name, and every complete year except the
first. Each function computes all reports at once, optionally filtered by LGA or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lag, row_number, substring

from kerbline.analyses.areas import build_monthly_area_series
from kerbline.analyses.hotspots import get_located_crashes
from kerbline.functions.dates import month_name
from kerbline.functions.ratios import percent, ratio, relative_change
from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.settings import COMPLETE_YEARS, FIRST_YEAR, UNKNOWN
from kerbline.sources.runs import publish_run, read_published
from kerbline.warehouse.access import Source, open_warehouse

MONTHLY_TABLE = "lga_monthly_report"
REPORT_CHOICES_TABLE = "lga_report_choice"
TOTAL_ROW_NUMBER = 13

_METRIC_COLUMNS = ("crashes", "ksi_crashes", "persons_killed")


def lga_report_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the LGA and year combinations for which a report is available."""
    monthly_series = build_monthly_area_series(
        open_warehouse(spark, source), ["crashes"]
    )
    lga_years = monthly_series.filter("month_number = 1").selectExpr(
        "lga_name", "year AS report_year"
    )
    return _filter_reports(lga_years, None, None).orderBy("lga_name", "report_year")


def lga_monthly_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    lga_name: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish twelve monthly rows and a total row per report, with the previous year's values.

    A table listing the published LGAs and years is written in the same run.
    """
    monthly_series = build_monthly_area_series(
        open_warehouse(spark, source), _METRIC_COLUMNS
    )
    month_keys = ["lga_name", "year", "month_number"]
    year_keys = ["lga_name", "year"]
    period_totals = (
        monthly_series.groupingSets([month_keys, year_keys], *month_keys)
        .agg(*rollup_aggregates(*_METRIC_COLUMNS))
        .withColumn("month_name", substring(month_name("month_number"), 1, 3))
        .fillna({"month_number": TOTAL_ROW_NUMBER, "month_name": "Year"})
    )
    report = _filter_reports(
        _with_previous_year(period_totals, "month_number"), lga_name, year
    ).select(
        "lga_name",
        "report_year",
        "month_number",
        "month_name",
        *_METRIC_COLUMNS,
        "prev_crashes",
        "prev_ksi_crashes",
        relative_change("ksi_crashes", "prev_ksi_crashes").alias("ksi_change"),
    )
    sorted_report = report.coalesce(1).orderBy(
        "lga_name", "report_year", "month_number"
    )
    with publish_run(spark, output_dir, "lga-report") as run:
        published_report = run.write("reports", MONTHLY_TABLE, sorted_report)
        report_choices = published_report.filter(
            f"month_number = {TOTAL_ROW_NUMBER}"
        ).select("lga_name", "report_year")
        run.write("reports", REPORT_CHOICES_TABLE, report_choices)
    return published_report


def fetch_monthly_report(
    spark: SparkSession, output_dir: str, lga_name: str, year: int
) -> DataFrame:
    """Read one report's thirteen rows from the latest published run in ``output_dir``."""
    return _filter_reports(
        read_published(spark, output_dir, MONTHLY_TABLE), lga_name, year
    )


def lga_report_year_summary(
    spark: SparkSession,
    source: Source,
    lga_name: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return each report's totals, their year-over-year change and the statewide KSI share."""
    monthly_series = build_monthly_area_series(
        open_warehouse(spark, source), _METRIC_COLUMNS
    )
    yearly_totals = _with_previous_year(
        monthly_series.groupBy("lga_name", "year").agg(
            *rollup_aggregates(*_METRIC_COLUMNS)
        )
    )
    statewide_sum = "sum({}) OVER (PARTITION BY report_year)".format
    summary = yearly_totals.withColumns(
        {
            "state_ksi_share_pct": percent(
                statewide_sum("ksi_crashes"), statewide_sum("crashes")
            ),
            "has_data": expr(f"{statewide_sum('crashes + prev_crashes')} > 0"),
        }
    )
    return _filter_reports(summary.filter("has_data"), lga_name, year).select(
        "lga_name",
        "report_year",
        "crashes",
        "prev_crashes",
        relative_change("crashes", "prev_crashes").alias("crashes_change"),
        "ksi_crashes",
        "prev_ksi_crashes",
        relative_change("ksi_crashes", "prev_ksi_crashes").alias("ksi_change"),
        "persons_killed",
        "prev_persons_killed",
        relative_change("persons_killed", "prev_persons_killed").alias("killed_change"),
        ratio("ksi_crashes", "greatest(crashes, 1)").alias("ksi_share"),
        "state_ksi_share_pct",
    )


def lga_report_top_locations(
    spark: SparkSession,
    source: Source,
    lga_name: str | None = None,
    year: int | None = None,
    top: int = 5,
) -> DataFrame:
    """Return each report's ``top`` locations by crash count, among those with coordinates.

    Spark applies the top-N limit within each partition before the shuffle, so a very large LGA
    does not send all its rows to one task.
    """
    warehouse = open_warehouse(spark, source)
    counts = (
        get_located_crashes(warehouse, COMPLETE_YEARS)
        .groupBy("node_id", col("year").alias("report_year"))
        .agg(*metric_aggregates("crashes", "ksi_crashes"))
    )
    geocoded_locations = warehouse.locations().filter("has_coordinates")
    labels = geocoded_locations.selectExpr(
        "node_id", "current_lga_name AS lga_name", "location_label"
    )
    rank_window = Window.partitionBy("lga_name", "report_year").orderBy(
        desc("crashes"), desc("ksi_crashes"), "node_id"
    )
    location_columns = ("node_id", "location_label", "crashes", "ksi_crashes")
    return (
        _filter_reports(counts.join(labels, "node_id"), lga_name, year)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select("lga_name", "report_year", "position", *location_columns)
    )


def _with_previous_year(period_totals: DataFrame, *partition_columns: str) -> DataFrame:
    """Add each metric's previous-year value; the series have no gaps, so a one-row lag is enough."""
    year_window = Window.partitionBy("lga_name", *partition_columns).orderBy("year")
    lag_columns = {
        f"prev_{name}": lag(name).over(year_window) for name in _METRIC_COLUMNS
    }
    return period_totals.withColumns(lag_columns).withColumnRenamed(
        "year", "report_year"
    )


def _filter_reports(df: DataFrame, lga_name: str | None, year: int | None) -> DataFrame:
    """Filter to the requested, available reports; names in parentheses are unincorporated areas."""
    is_council = f"lga_name <> '{UNKNOWN}' AND NOT startswith(lga_name, '(')"
    df = df.filter(f"{is_council} AND report_year > {FIRST_YEAR}")
    if lga_name is not None:
        df = df.filter(col("lga_name") == lga_name)
    if year is not None:
        df = df.filter(col("report_year") == year)
    return df
