"""Precomputed dashboard datasets, covering complete years.

Each is a single-pass query optimised for its use case. For other filters and groupings of the same
metrics, see ``measures``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when

from kerbline.analyses.hotspots import get_located_crashes
from kerbline.analyses.timing import aggregate_with_calendar
from kerbline.functions import categories, dates, target
from kerbline.functions.ratios import rank_by, ratio, relative_change
from kerbline.functions.tallies import (
    IS_KSI_CRASH,
    rollup_aggregates,
    metric_aggregates,
)
from kerbline.operators.combinations import concat_sorted_values
from kerbline.operators.keys import disable_broadcast
from kerbline.operators.ordering import top_with_ties
from kerbline.operators.summaries import (
    explode_into_rows,
    summarise,
    append_literal_rows,
)
from kerbline.settings import (
    BASELINE_YEAR,
    COMPLETE_YEARS,
    FIRST_YEAR,
    GOAL_YEAR,
    LAST_COMPLETE_YEAR,
    UNKNOWN,
    UNKNOWN_KEY,
)
from kerbline.sources.files import materialise
from kerbline.warehouse.access import Source, Warehouse, open_warehouse
from kerbline.warehouse.conditions import SURFACE, WEATHER

PER_RESIDENTS = 100_000


def dashboard_overview_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overview KPIs for all crashes and for crashes involving each vehicle category."""
    metrics = (
        "crashes",
        "fatal_crashes",
        "serious_injury_crashes",
        "ksi_crashes",
        "persons_killed",
    )
    yearly_totals = _aggregate_by_vehicle_filter(
        open_warehouse(spark, source), ["year"], metrics
    )
    area_totals = (
        yearly_totals.withColumn(
            "last_year", dates.last_complete_year().over(Window.partitionBy())
        )
        .filter("year <= last_year")
        .groupBy("vehicle_category", "last_year", "lga_name")
        .agg(
            *rollup_aggregates(*metrics),
            expr("sum(IF(year = last_year, crashes, 0)) AS latest"),
            expr("sum(IF(year = last_year - 1, crashes, 0)) AS previous"),
            expr(f"nullif(sum(IF(lga_name = '{UNKNOWN}', 0, ksi_crashes)), 0) AS harm"),
        )
        .withColumn("most_harm", expr("max(harm) OVER (PARTITION BY vehicle_category)"))
        .withColumn("worst_lga", expr("IF(harm = most_harm, lga_name, NULL)"))
    )
    category_totals = (
        area_totals.groupBy("vehicle_category", "last_year", "most_harm")
        .agg(
            *rollup_aggregates(*metrics, "latest", "previous"),
            concat_sorted_values("worst_lga", ", ").alias("worst"),
        )
        .withColumn("days", F.size(dates.calendar_days("last_year")))
    )
    return category_totals.select(
        expr("coalesce(vehicle_category, 'All') AS vehicle_category"),
        expr("crashes AS total_crashes"),
        *metrics[1:],
        ratio("ksi_crashes", "crashes").alias("ksi_share"),
        ratio("fatal_crashes", "crashes").alias("fatal_share"),
        ratio("crashes", "days").alias("crashes_per_day"),
        relative_change("latest", "previous").alias("crashes_yoy"),
        expr("concat(last_year, ' vs ', last_year - 1) AS yoy_label"),
        expr("IF(most_harm IS NULL, NULL, worst) AS most_affected_lga"),
        expr("most_harm AS most_affected_lga_ksi_crashes"),
    )


def dashboard_slicer_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute crash measures for every combination of year, area, severity and vehicle filters.

    Null means the filter is not applied. The cube is built from a small pre-aggregated DataFrame
    rather than from individual crash rows.
    """
    metrics = ("crashes", "ksi_crashes", "persons_killed")
    additive_keys = ("year", "lga_name", "severity_code")
    base_totals = _aggregate_by_vehicle_filter(
        open_warehouse(spark, source), ["year", "severity_code"], metrics
    )
    grouping_sets = [
        [*active_keys, "vehicle_category"]
        for size in range(len(additive_keys) + 1)
        for active_keys in combinations(additive_keys, size)
    ]
    return (
        base_totals.filter(dates.in_years(COMPLETE_YEARS))
        .fillna(UNKNOWN_KEY, ["severity_code"])
        .groupingSets(grouping_sets, *additive_keys, "vehicle_category")
        .agg(*rollup_aggregates(*metrics))
    )


def _aggregate_by_vehicle_filter(
    warehouse: Warehouse, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate ``metrics`` by area, ``keys`` and vehicle category, where null means unfiltered.

    A crash is counted once for each vehicle category involved, and once under null.
    """
    category_bits = {
        name: 1 << i
        for i, name in enumerate([*categories.VEHICLE_CATEGORIES, categories.OTHER])
    }
    category_bit = categories.first_match(
        (f"vehicle_category = '{name}'", bit) for name, bit in category_bits.items()
    )
    category_masks = (
        warehouse.vehicle_details()
        .groupBy("crash_id")
        .agg(bit_or(category_bit).alias("involved"))
    )
    crashes = warehouse.crashes().join(
        disable_broadcast(category_masks), "crash_id", "left"
    )
    category_conditions = [
        (name, expr(f"(involved & {bit}) > 0")) for name, bit in category_bits.items()
    ]
    exploded = explode_into_rows(
        warehouse.tally_by_area(crashes, ["lga_name", *keys, "involved"], metrics),
        ("vehicle_category", "selects"),
        [*category_conditions, (None, True)],
        keep=["lga_name", *keys, *metrics],
    )
    return summarise(
        exploded.filter("selects"),
        ["vehicle_category", "lga_name", *keys],
        rollup_aggregates(*metrics),
    )


def cross_fact_risk_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute person and vehicle severity measures by weather, surface, speed band and time band.

    People and vehicles are aggregated per crash before joining to avoid join fan-out.
    """
    warehouse = open_warehouse(spark, source)
    condition_columns = (
        "weather_category",
        "surface_category",
        "speed_limit_kmh",
        "hour",
    )
    person_metrics = ("people", "people_killed", "people_ksi")
    people = (
        warehouse.person_details()
        .groupBy("crash_id")
        .agg(*metric_aggregates(*person_metrics))
    )
    vehicles = (
        warehouse.vehicle_details()
        .groupBy("crash_id")
        .agg(*metric_aggregates("vehicles_involved"))
    )
    per_crash = (
        warehouse.crashes(WEATHER, SURFACE)
        .filter(dates.in_years(COMPLETE_YEARS))
        .select("crash_id", "severity_code", *condition_columns)
        .join(disable_broadcast(people), "crash_id", "left")
        .join(disable_broadcast(vehicles), "crash_id", "left")
    )
    condition_totals = summarise(
        per_crash,
        condition_columns,
        [
            *metric_aggregates("crashes"),
            *rollup_aggregates(*person_metrics, "vehicles_involved"),
            expr(
                f"sum(IF({IS_KSI_CRASH}, vehicles_involved, 0)) AS vehicles_in_ksi_crash"
            ),
        ],
    )
    factors = [
        ("weather", col("weather_category")),
        ("surface", col("surface_category")),
        ("speed_band", categories.speed_band("speed_limit_kmh")),
        ("time_band", dates.time_band("hour")),
    ]
    metrics = ("crashes", *person_metrics, "vehicles_involved", "vehicles_in_ksi_crash")
    unpivoted = explode_into_rows(
        condition_totals, ("factor", "member"), factors, keep=metrics
    )
    return (
        unpivoted.groupBy("factor", "member")
        .agg(*rollup_aggregates(*metrics))
        .select(
            "factor",
            "member",
            "crashes",
            expr("people AS people_involved"),
            "people_killed",
            "people_ksi",
            ratio("people_ksi", "people").alias("people_ksi_share"),
            ratio("people_killed", "people", per=1000).alias("killed_per_1000"),
            "vehicles_involved",
            ratio("vehicles_in_ksi_crash", "vehicles_involved").alias(
                "vehicles_in_ksi_share"
            ),
        )
    )


def lga_ksi_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each area's annual KSI crashes per 100,000 residents with the statewide rate.

    KSI crashes are fatal or serious-injury crashes. They are attributed to where they occur and
    residents to where they live, so through traffic inflates an area's rate. Areas without
    population data are excluded from both the numerator and denominator of the statewide rate.
    """
    warehouse = open_warehouse(spark, source)
    metrics = ("crashes", "ksi_crashes")
    yearly_totals = warehouse.tally_by_area(
        warehouse.crashes(), ["current_lga_name", "year"], metrics
    )
    complete_year_sums = (
        expr(f"sum(IF(year <= {LAST_COMPLETE_YEAR}, {m}, 0)) AS {m}") for m in metrics
    )
    area_totals = (
        append_literal_rows(yearly_totals, {"current_lga_name": UNKNOWN})
        .coalesce(1)
        .groupBy(col("current_lga_name").alias("lga_name"))
        .agg(*complete_year_sums, dates.last_complete_year().alias("last_year"))
        .withColumn("last_year", expr("max(last_year) OVER ()"))
    )
    in_period = f"year BETWEEN {FIRST_YEAR} AND last_year"
    with_population = summarise(
        area_totals.join(warehouse.populations(), "lga_name", "left"),
        ["lga_name", *metrics],
        [
            expr(f"sum(population) FILTER (WHERE {in_period}) AS person_years"),
            expr("IF(count(population) > 0, ksi_crashes, 0) AS rated_crashes"),
        ],
    )
    state_rate = ratio(
        "sum(rated_crashes) OVER ()", "sum(person_years) OVER ()", PER_RESIDENTS
    )
    rates = with_population.select(
        "lga_name",
        *metrics,
        "person_years",
        ratio("ksi_crashes", "person_years", PER_RESIDENTS).alias("ksi_per_100k"),
        state_rate.alias("state_ksi_per_100k"),
    )
    return rates.withColumns(
        {
            "rate_vs_state": relative_change("ksi_per_100k", "state_ksi_per_100k"),
            "rate_rank": when(
                expr("ksi_per_100k IS NOT NULL"), rank_by("ksi_per_100k")
            ),
        }
    )


def deaths_target_path(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly road deaths with strategy targets and add the required annual reduction."""
    yearly_deaths = summarise(
        open_warehouse(spark, source).crashes(),
        ["year"],
        metric_aggregates("persons_killed"),
    )
    series = yearly_deaths.agg(
        expr("map_from_entries(collect_list((year, persons_killed))) AS deaths"),
        dates.last_complete_year().alias("last_year"),
    )
    trajectory = (
        series.withColumn("year", expr(f"explode(sequence({FIRST_YEAR}, {GOAL_YEAR}))"))
        .selectExpr(
            "year",
            "IF(year <= last_year, deaths[year], NULL) AS deaths_actual",
            f"deaths[{BASELINE_YEAR}] AS baseline_deaths",
            "year <=> last_year AS is_latest_complete_year",
        )
        .withColumn("target_deaths", target.target_deaths("baseline_deaths", "year"))
    )
    required_reduction = target.required_annual_reduction(
        "baseline_deaths", "deaths_actual", "year"
    )
    return trajectory.select(
        "year",
        "deaths_actual",
        "baseline_deaths",
        "target_deaths",
        relative_change("deaths_actual", "target_deaths").alias("deaths_vs_target"),
        "is_latest_complete_year",
        when(col("is_latest_complete_year"), required_reduction).alias(
            "required_annual_reduction"
        ),
    )


def crash_map_points(spark: SparkSession, source: Source, top: int = 500) -> DataFrame:
    """Return the ``top`` locations with coordinates by crash count, including ties."""
    warehouse = open_warehouse(spark, source)
    crashes = get_located_crashes(warehouse, COMPLETE_YEARS)
    counts = crashes.groupBy("node_id").agg(
        *metric_aggregates("crashes", "ksi_crashes")
    )
    location_columns = (
        "node_id",
        "location_label",
        "lga_name",
        "latitude",
        "longitude",
    )
    geocoded_locations = (
        warehouse.locations().filter("has_coordinates").select(*location_columns)
    )
    points = geocoded_locations.join(disable_broadcast(counts), "node_id")
    top_points = top_with_ties(materialise(points, "map-points"), "crashes", top)
    return top_points.withColumn("ksi_share", ratio("ksi_crashes", "crashes"))


def weekday_hour_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot average crashes per day into a weekday-by-hour matrix; empty cells are null."""
    cells = aggregate_with_calendar(
        open_warehouse(spark, source).crashes(),
        {"weekday": dates.weekday_number("crash_date"), "hour": col("hour")},
        ["crashes"],
    )
    hour_exprs = (f"hourly[{hour}] / days AS hour_{hour:02d}" for hour in range(24))
    return (
        cells.groupBy("weekday")
        .agg(
            expr("map_from_entries(collect_list((hour, crashes))) AS hourly"),
            expr("any_value(calendar) AS calendar"),
            *rollup_aggregates("crashes"),
        )
        .withColumns(
            {
                "days": dates.count_weekdays("calendar", "weekday"),
                "day_name": dates.day_name("weekday"),
            }
        )
        .orderBy("weekday")
        .selectExpr("day_name", *hour_exprs, "crashes / days AS all_hours")
    )
