"""Year-over-year and long-term crash trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from kerbline.functions.dates import in_years
from kerbline.functions.ratios import percent, percent_change, rounded_ratio
from kerbline.functions.tallies import metric_aggregates
from kerbline.operators.summaries import explode_into_rows, summarise
from kerbline.settings import COMPLETE_YEARS, FIRST_YEAR, LAST_COMPLETE_YEAR
from kerbline.warehouse.access import Source, open_warehouse

TREND_MEASURES = {
    "Injury crashes": "crashes",
    "Fatal or serious injury (KSI) crashes": "ksi_crashes",
    "Fatal crashes": "fatal_crashes",
    "Persons killed": "persons_killed",
}
EARLY_YEARS = (FIRST_YEAR, FIRST_YEAR + 2)
LATE_YEARS = (LAST_COMPLETE_YEAR - 2, LAST_COMPLETE_YEAR)


def crashes_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return crashes, severe crashes and deaths per complete year.

    Includes the year-over-year change in crashes.
    """
    return _yearly_totals(spark, source).select(
        "year",
        "crashes",
        percent_change("crashes", "lag(crashes) OVER (ORDER BY year)").alias(
            "crashes_change_pct"
        ),
        "fatal_crashes",
        "serious_injury_crashes",
        "persons_killed",
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
    )


def long_term_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the first and last three years and compute the least-squares slope, per measure.

    Means and slope are kept as integer ratios until they are rounded.
    """
    measures = [(label, col(name)) for label, name in TREND_MEASURES.items()]
    yearly = explode_into_rows(
        _yearly_totals(spark, source), ("measure", "y"), measures, ["year"]
    )
    early, late = (
        when(in_years(years), col("y")) for years in (EARLY_YEARS, LATE_YEARS)
    )
    sums = (
        yearly.withColumn("x", col("year") - FIRST_YEAR)
        .groupBy("measure")
        .agg(
            F.sum(early).alias("early"),
            count(early).alias("early_years"),
            F.sum(late).alias("late"),
            count(late).alias("late_years"),
            expr("count(*) * sum(x * y) - sum(x) * sum(y) AS covariation"),
            expr("count(*) * sum(x * x) - sum(x) * sum(x) AS variation"),
        )
    )

    def period_mean(period: str, years: tuple[int, int]) -> Column:
        rounded_mean = rounded_ratio(period, f"{period}_years", places=0).cast("bigint")
        return rounded_mean.alias(f"avg_{years[0]}_{years[1]}")

    return sums.select(
        "measure",
        period_mean("early", EARLY_YEARS),
        period_mean("late", LATE_YEARS),
        percent_change("late * early_years", "early * late_years").alias("change_pct"),
        rounded_ratio("covariation", "variation").alias("trend_per_year"),
    )


def _yearly_totals(spark: SparkSession, source: Source) -> DataFrame:
    crashes = open_warehouse(spark, source).crashes().filter(in_years(COMPLETE_YEARS))
    return summarise(
        crashes,
        ["year"],
        metric_aggregates(*TREND_MEASURES.values(), "serious_injury_crashes"),
    )
