"""Reconcile a built warehouse internally, against its source and against the publisher's extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, lit

from kerbline.analyses.hotspots import HOTSPOT_TABLE, rank_locations
from kerbline.functions import categories, parsing
from kerbline.functions.dates import calendar_days
from kerbline.functions.tallies import rollup_aggregates
from kerbline.operators.keys import diff_rows, join_many_to_one
from kerbline.operators.summaries import count_where, summarise, union_all
from kerbline.quality.constraints import require_empty
from kerbline.quality.invariants import star_offences
from kerbline.reports import views
from kerbline.session import map_concurrently
from kerbline.settings import (
    COMPLETE_YEARS,
    NOT_APPLICABLE,
    NOT_APPLICABLE_KEY,
    UNKNOWN_KEY,
)
from kerbline.sources.runs import publish_run
from kerbline.warehouse import star
from kerbline.warehouse.access import (
    Source,
    Warehouse,
    open_warehouse,
    open_with_tables,
)
from kerbline.warehouse.tables import STAR_TABLES

# Maps each invariant name to the view whose crash total must match the valid crash count.
_CRASH_VIEWS = {
    "summary_view": views.yearly_crash_summary,
    "trend_view": views.monthly_severity_trend,
    "lga_view": views.crashes_by_lga_year,
    "time_view": views.crashes_by_year_weekday_hour,
}


def warehouse_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the totals of a load, publish the results and return one row per total.

    The structural invariant checks are published too. An invariant violation always indicates a
    bug, so it raises an error, but only after all results have been written.
    """
    warehouse = open_with_tables(spark, source, *STAR_TABLES)
    checks = {
        "reconciled_totals": reconciled_totals,
        "invariants": warehouse_invariants,
    }
    with publish_run(spark, output_dir, "reconciliation") as run:
        totals, invariants = map_concurrently(
            spark,
            lambda name: run.write_audit(name, checks[name](spark, warehouse)),
            checks,
        )
    require_empty(
        invariants.filter("NOT ok"), f"all invariants in {run.folder} to hold"
    )
    return totals


def reconciled_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual totals from the facts, dimensions and views with their expected values.

    The three comparisons with the raw files may differ on a healthy load, because the raw files
    include rejected crashes and have errors of their own.
    """
    warehouse = open_with_tables(spark, source, *STAR_TABLES)
    totals_by_side = {
        "expected": _compute_expected_totals(warehouse),
        "actual": _compute_actual_totals(warehouse),
    }
    metrics = union_all(
        totals_df.unpivot([], None, "invariant", side)
        for side, dfs in totals_by_side.items()
        for totals_df in dfs
    )
    return _compare_totals(metrics)


def _compute_expected_totals(warehouse: Warehouse) -> list[DataFrame]:
    def count_rows(table: str, *invariants: str) -> DataFrame:
        return warehouse.table(table).selectExpr(
            *(f"count(*) AS {name}" for name in invariants)
        )

    return [
        count_rows("valid_crash", "fact_crash_rows", *_CRASH_VIEWS),
        count_rows("vehicle", "fact_vehicle_rows", "vehicle_view_vehicles"),
        count_rows("person", "fact_person_rows", "vehicle_view_people"),
        warehouse.valid_crashes.select(
            array_size(calendar_days("max(year)")).alias("calendar_days"),
            lit(len(star.DIMENSIONS_WITH_UNKNOWN)).alias("unknown_members"),
        ),
        warehouse.table("extract_totals").selectExpr(
            "sum(fatal_crashes) AS lite_fatal_crashes",
            "sum(persons_killed) AS lite_persons_killed",
        ),
    ]


def _compute_actual_totals(warehouse: Warehouse) -> list[DataFrame]:
    spark, table = warehouse.spark, warehouse.table
    crashes = table("fact_crash")
    calendar = table("dim_date")
    unknown_members = union_all(
        table(dim.table)
        .filter(f"{dim.key} = {UNKNOWN_KEY}")
        .selectExpr(f"'{dim.table}' AS dimension")
        for dim in star.DIMENSIONS_WITH_UNKNOWN
    )
    actual_weekdays = crashes.join(calendar, "date_key").select("crash_id", "day_name")
    return [
        *(
            table(fact.table).selectExpr(f"count(*) AS {fact.table}_rows")
            for fact in star.FACTS
        ),
        *(
            view(spark, warehouse, expose=False).selectExpr(f"sum(crashes) AS {name}")
            for name, view in _CRASH_VIEWS.items()
        ),
        views.vehicle_type_year_outcomes(spark, warehouse, expose=False).selectExpr(
            "sum(vehicles_involved) AS vehicle_view_vehicles",
            "sum(people) AS vehicle_view_people",
        ),
        calendar.selectExpr("count(DISTINCT full_date) AS calendar_days"),
        count_where(
            unknown_members.groupBy("dimension").count(),
            {"unknown_members": "count = 1"},
        ),
        crashes.join(table("dim_severity"), "severity_key").selectExpr(
            "count_if(is_fatal) AS lite_fatal_crashes",
            "sum(persons_killed) AS lite_persons_killed",
        ),
        count_where(
            join_many_to_one(table("stated_weekday"), actual_weekdays, ["crash_id"]),
            {"weekday_mismatches": "day_week_desc <> day_name"},
        ),
    ]


def warehouse_invariants(spark: SparkSession, source: Source) -> DataFrame:
    """Count invariant violations in the star schema and its views; all counts should be zero."""
    warehouse = open_with_tables(spark, source, *STAR_TABLES)
    table = warehouse.table
    first_year, last_year = COMPLETE_YEARS

    def is_invalid_category(column: str, *allowed: str) -> str:
        return f"{column} IS NULL OR {column} NOT IN {(*allowed, categories.OTHER)}"

    violation_conditions = {
        "dim_location": {"placeholder_nodes": "node_id <= 0"},
        "vehicle": {
            "placeholder_years": f"year_manufactured IN {parsing.PLACEHOLDER_YEARS}"
        },
        "dim_date": {
            "analysis_period": f"is_analysis_period <> (year BETWEEN {first_year} AND {last_year})"
        },
        "dim_weather": {
            "weather_categories": is_invalid_category(
                "weather_category", *categories.WEATHER_CATEGORIES
            )
        },
        "dim_road_surface": {
            "surface_categories": is_invalid_category(
                "surface_category", *categories.SURFACE_CATEGORIES
            )
        },
        "dim_vehicle_type": {
            "vehicle_categories": is_invalid_category(
                "vehicle_category", *categories.VEHICLE_CATEGORIES, NOT_APPLICABLE
            )
        },
        "fact_person": {
            "not_applicable_non_pedestrians": f"vehicle_type_key = {NOT_APPLICABLE_KEY}"
            f" AND road_user_type_desc IS DISTINCT FROM '{categories.PEDESTRIANS}'"
        },
    }
    counts = [
        count_where(table(name), conditions)
        for name, conditions in violation_conditions.items()
    ]
    hotspots = recomputed_hotspots = rank_locations(warehouse)
    stale_hotspots = recomputed_hotspots.limit(0)
    if warehouse.holds(HOTSPOT_TABLE):
        hotspots = table(HOTSPOT_TABLE)
        stale_hotspots = diff_rows(hotspots, recomputed_hotspots)
    counts += [
        stale_hotspots.selectExpr("count(*) AS stale_hotspots"),
        *_count_view_violations(warehouse),
    ]
    metrics = union_all(
        counts_df.unpivot([], None, "invariant", "actual") for counts_df in counts
    )
    metrics = metrics.union(star_offences(warehouse, hotspots))
    return _compare_totals(metrics.withColumn("expected", lit(0)))


def _count_view_violations(warehouse: Warehouse) -> list[DataFrame]:
    yearly_summary = views.yearly_crash_summary(
        warehouse.spark, warehouse, expose=False
    )
    has_yoy_change = "coalesce(crashes_yoy_pct, ksi_yoy_pct) IS NOT NULL"
    trend_by_year = (
        views.monthly_severity_trend(warehouse.spark, warehouse, expose=False)
        .groupBy("year")
        .agg(
            expr("count(*) AS months"),
            expr("sum(crashes) AS crashes"),
            expr("max_by(crashes_rolling_12m, month_number) AS rolling"),
        )
    )
    return [
        count_where(
            yearly_summary,
            {
                "changes_in_incomplete_years": f"NOT is_complete_year AND {has_yoy_change}"
            },
        ),
        count_where(
            trend_by_year, {"wrong_rolling_sums": "months = 12 AND rolling <> crashes"}
        ),
    ]


def _compare_totals(metrics: DataFrame) -> DataFrame:
    totals = summarise(metrics, ["invariant"], rollup_aggregates("expected", "actual"))
    return totals.withColumn("ok", expr("expected = actual")).orderBy("invariant")


def lga_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare warehouse crash counts per LGA with row counts from the publisher's flat extract.

    An LGA missing from one side has a null count for that side.
    """
    warehouse = open_warehouse(spark, source)
    warehouse_counts = warehouse.tally_by_area(
        warehouse.crashes(), ["lga_name"], ["crashes"]
    )
    count_dfs = [
        warehouse_counts,
        warehouse.table("extract_totals").selectExpr("lga_name", "crashes AS listed"),
    ]
    aggregates = [
        expr("sum(crashes) AS warehouse_crashes"),
        expr("sum(listed) AS source_crashes"),
    ]
    return (
        summarise(union_all(count_dfs), ["lga_name"], aggregates)
        .withColumn("matches", expr("warehouse_crashes <=> source_crashes"))
        .orderBy("lga_name")
    )
