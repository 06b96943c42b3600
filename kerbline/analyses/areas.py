"""Crash analyses by local government area (LGA)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, month

from kerbline.functions.dates import in_years, last_complete_year
from kerbline.functions.ratios import percent, percent_of_total
from kerbline.functions.tallies import rollup_aggregates
from kerbline.settings import COMPLETE_YEARS, FIRST_YEAR, RECENT_YEARS
from kerbline.warehouse.access import Source, Warehouse, open_warehouse


def lga_crash_ranking(
    spark: SparkSession,
    source: Source,
    years: tuple[int, int] = RECENT_YEARS,
    top: int = 15,
) -> DataFrame:
    """Return the top LGAs by crash count, with their share of all crashes that have a location."""
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes", "fatal_crashes")
    located_crashes = (
        warehouse.crashes().filter(in_years(years)).filter("node_id IS NOT NULL")
    )
    lga_counts = warehouse.tally_by_area(located_crashes, ["lga_name"], metrics)
    ranked = lga_counts.select(
        "lga_name",
        expr("dense_rank() OVER (ORDER BY crashes DESC) AS rank"),
        "crashes",
        percent_of_total("crashes").alias("share_of_state_pct"),
        "ksi_crashes",
        "fatal_crashes",
        percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
    )
    return ranked.orderBy("rank", "lga_name").limit(top)


def lga_severity_share(
    spark: SparkSession, source: Source, min_crashes: int = 500, top: int = 15
) -> DataFrame:
    """Return the top LGAs by share of fatal or serious injury (KSI) crashes.

    Each share is also given in percentage points above the statewide share. LGAs with fewer than
    ``min_crashes`` crashes are excluded, as their shares are mostly noise.
    """
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes")
    crashes = warehouse.crashes().filter(in_years(COMPLETE_YEARS))
    flagged_crashes = crashes.withColumn("is_located", expr("node_id IS NOT NULL"))
    lga_counts = (
        warehouse.tally_by_area(
            flagged_crashes, ["is_located", "lga_name", "dtp_region"], metrics
        )
        .groupBy("is_located", "lga_name")
        .agg(
            *rollup_aggregates(*metrics),
            expr("min_by(dtp_region, (-crashes, dtp_region)) AS dtp_region"),
        )
        .selectExpr(
            "*",
            "CAST(sum(crashes) OVER () AS DECIMAL(18)) AS state_crashes",
            "CAST(sum(ksi_crashes) OVER () AS DECIMAL(18)) AS state_ksi",
        )
    )
    pp_above_state = percent(
        "ksi_crashes * state_crashes - state_ksi * crashes", "crashes * state_crashes"
    )
    return (
        lga_counts.filter(col("is_located") & (col("crashes") >= min_crashes))
        .orderBy(expr("-ksi_crashes / crashes"), "lga_name")
        .limit(top)
        .select(
            "lga_name",
            "dtp_region",
            *metrics,
            percent("ksi_crashes", "crashes").alias("ksi_share_pct"),
            pp_above_state.alias("pp_above_state"),
        )
    )


def build_monthly_area_series(
    warehouse: Warehouse, metrics: Sequence[str], to_year: int | None = None
) -> DataFrame:
    """Return zero-filled metrics for every current LGA by ``year`` and ``month_number``.

    The series run to the end of ``to_year``, which defaults to the last complete year.
    """
    crashes = warehouse.crashes().withColumn("month_number", month("crash_date"))
    map_entry_sql = f"(year * 100 + month_number, struct({', '.join(metrics)}))"
    last_year_sql = "max(last_year) OVER ()" if to_year is None else f"{to_year:d}"
    return (
        warehouse.tally_by_area(
            crashes, ["current_lga_name", "year", "month_number"], metrics
        )
        .groupBy(col("current_lga_name").alias("lga_name"))
        .agg(
            expr(f"map_from_entries(collect_list({map_entry_sql})) AS months"),
            last_complete_year().alias("last_year"),
        )
        .withColumn("last_year", expr(last_year_sql))
        .withColumn("year", expr(f"explode(sequence({FIRST_YEAR}, last_year))"))
        .withColumn("month_number", expr("explode(sequence(1, 12))"))
        .selectExpr(
            "lga_name",
            "year",
            "month_number",
            *(
                f"coalesce(months[year * 100 + month_number].{m}, 0) AS {m}"
                for m in metrics
            ),
        )
    )
