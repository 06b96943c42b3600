"""Estimate the reporting shortfall in recent months against a forecast from the complete years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.analyses.areas import build_monthly_area_series
from kerbline.functions.ratios import rounded_ratio
from kerbline.settings import FIRST_YEAR, LAST_COMPLETE_YEAR
from kerbline.warehouse.access import Source, open_warehouse

DECIMAL_PLACES = 6


def reporting_shortfall_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return expected and reported crashes per area and month.

    Covers the months after the last complete year, up to the run date. The forecast is a
    least-squares fit with one intercept per calendar month and a linear yearly trend. Every month
    occurs once per year, so the fit has a closed form: each intercept is the month's mean, and the
    trend is the slope over the centred years. It is computed with integer arithmetic.
    """
    warehouse = open_warehouse(spark, source)
    run_date = warehouse.staged.run_date
    years = range(FIRST_YEAR, LAST_COMPLETE_YEAR + 1)
    # Offsets from the midpoint year are doubled so they are integers for any number of years.
    doubled_midpoint = FIRST_YEAR + LAST_COMPLETE_YEAR
    sum_of_squares = 12 * sum((2 * year - doubled_midpoint) ** 2 for year in years)
    denominator = sum_of_squares * len(years)
    fitted_df = (
        build_monthly_area_series(
            warehouse, ["crashes"], to_year=max(run_date.year, LAST_COMPLETE_YEAR)
        )
        .selectExpr(
            "*",
            "format_string('%d-%02d', year, month_number) AS year_month",
            f"2 * year - {doubled_midpoint} AS centred",
            f"IF(year <= {LAST_COMPLETE_YEAR}, crashes, 0) AS known",
        )
        .selectExpr(
            "*",
            f"sum(known) OVER (PARTITION BY lga_name, month_number) * {sum_of_squares} AS level",
            f"sum(known * centred) OVER (PARTITION BY lga_name) * {len(years)} AS trend",
        )
    )
    expected_expr = "greatest(level + trend * centred, 0)"
    shortfall_expr = f"{expected_expr} - crashes * {denominator}"
    return fitted_df.filter(
        f"year > {LAST_COMPLETE_YEAR} AND year_month <= '{run_date:%Y-%m}'"
    ).select(
        "lga_name",
        "year_month",
        rounded_ratio(expected_expr, str(denominator), DECIMAL_PLACES).alias(
            "expected_crashes"
        ),
        col("crashes").alias("reported_crashes"),
        rounded_ratio(shortfall_expr, str(denominator), DECIMAL_PLACES).alias(
            "shortfall"
        ),
    )
