"""Build the dataset for each dashboard visual, with the user's filters applied."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.dashboard import datasets
from kerbline.dashboard.measures import (
    COMPLETE_YEARS_ONLY,
    evaluate_measures,
    get_reused_tables,
    build_fact_totals,
)
from kerbline.dashboard.selection import Selection
from kerbline.dashboard.totals import FactTotals
from kerbline.operators.ordering import top_with_ties
from kerbline.operators.summaries import create_literal_df, cross_join_all, union_all
from kerbline.session import map_concurrently
from kerbline.sources.runs import publish_run
from kerbline.warehouse.access import Source, open_with_tables
from kerbline.warehouse.tables import STAR_TABLES


@dataclass(frozen=True)
class Visual:
    """Query definition for a dashboard visual.

    ``measures`` and ``by`` are space-separated names. ``top`` keeps the top N rows by the first
    measure, including ties.
    """

    measures: str
    by: str = ""
    top: int | None = None
    filters: Mapping[str, object] = field(default_factory=dict)

    def evaluation(
        self, filters: Mapping[str, object] | None
    ) -> tuple[list[str], Selection]:
        """Return the measure names and selection, with ``filters`` applied to complete years."""
        all_filters = {**COMPLETE_YEARS_ONLY, **(filters or {}), **self.filters}
        return self.measures.split(), Selection(tuple(self.by.split()), all_filters)

    def rows(
        self, totals: FactTotals, filters: Mapping[str, object] | None
    ) -> DataFrame:
        measure_names, selection = self.evaluation(filters)
        df = evaluate_measures(totals, measure_names, selection)
        return df if self.top is None else top_with_ties(df, measure_names[0], self.top)


_LOCATION_ATTRIBUTES = "node_id location_label lga_name latitude longitude"
_HAS_COORDINATES_FILTER = {"has_coordinates": True}

PAGES: dict[str, dict[str, Visual]] = {
    "overview": {
        "headline": Visual(
            "total_crashes fatal_crashes serious_injury_crashes crashes_yoy yoy_label"
            " most_affected_lga"
        ),
        "yearly_trend": Visual("total_crashes ksi_crashes", "year"),
        "severity_mix": Visual("total_crashes", "severity_desc"),
        "overview_map": Visual(
            "total_crashes ksi_crashes ksi_share",
            _LOCATION_ATTRIBUTES,
            500,
            _HAS_COORDINATES_FILTER,
        ),
        "week_rhythm": Visual("crashes_per_day", "day_of_week_number day_name hour"),
    },
    "place_and_time": {
        "detailed_map": Visual(
            "total_crashes ksi_crashes ksi_share",
            _LOCATION_ATTRIBUTES,
            1000,
            _HAS_COORDINATES_FILTER,
        ),
        "busiest_areas": Visual("total_crashes ksi_share", "lga_name", 15),
        "busiest_locations": Visual(
            "total_crashes ksi_crashes",
            _LOCATION_ATTRIBUTES,
            20,
            _HAS_COORDINATES_FILTER,
        ),
        "hours": Visual("total_crashes ksi_share", "hour"),
        "time_bands": Visual("crashes_per_day", "day_type time_band_sort time_band"),
        "months": Visual("crashes_per_day", "month_number month_name season"),
    },
    "risk_factors": {
        "weather": Visual("ksi_share total_crashes", "weather_category"),
        "surface": Visual(
            "ksi_share total_crashes", "speed_band_sort speed_band surface_category"
        ),
        "light": Visual("ksi_share fatal_share total_crashes", "light_condition_desc"),
        "vehicles": Visual(
            "vehicles_in_ksi_share vehicles_involved", "vehicle_category"
        ),
        "road_users": Visual("people_ksi_share killed_per_1000", "road_user_type_desc"),
        "ages": Visual("people_ksi_share people_involved", "age_group_sort age_group"),
    },
    "rates": {
        "state_rate": Visual(
            "state_ksi_per_100k ksi_crashes_in_populated_lgas person_years"
        ),
        "highest_rates": Visual(
            "ksi_per_100k ksi_crashes_in_populated_lgas rate_vs_state",
            "current_lga_name",
            15,
        ),
        "all_rates": Visual(
            "ksi_per_100k ksi_crashes_in_populated_lgas rate_vs_state total_crashes",
            "current_lga_name",
        ),
    },
    "strategy_goal": {
        "progress": Visual(
            "deaths_latest_year target_deaths_latest_year deaths_vs_target"
            " required_annual_reduction baseline_deaths"
        ),
        "path": Visual("deaths_actual target_deaths", "target_year"),
    },
}
_PAGE_BY_VISUAL = {name: page for page, visuals in PAGES.items() for name in visuals}


def dashboard_visual(
    spark: SparkSession,
    source: Source,
    name: str,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the dataset for one visual, with ``filters`` applied to complete years."""
    if name not in _PAGE_BY_VISUAL:
        raise ValueError(
            f"unknown visual {name!r}; choose from {list(_PAGE_BY_VISUAL)}"
        )
    visual = PAGES[_PAGE_BY_VISUAL[name]][name]
    evaluation = visual.evaluation(filters)
    warehouse = open_with_tables(spark, source, *get_reused_tables(*evaluation))
    return visual.rows(build_fact_totals(warehouse, [evaluation]), filters)


def dashboard_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Publish the datasets for all five dashboard pages in one run and return their index."""
    warehouse = open_with_tables(spark, source, *STAR_TABLES)
    visuals = {name: PAGES[page][name] for name, page in _PAGE_BY_VISUAL.items()}
    totals = build_fact_totals(
        warehouse, (visual.evaluation(filters) for visual in visuals.values())
    )
    with publish_run(spark, output_dir, "dashboard") as run:

        def publish_visual(name: str) -> dict[str, object]:
            page = _PAGE_BY_VISUAL[name]
            written_df = run.write(page, name, visuals[name].rows(totals, filters))
            return {"page": page, "visual": name, "row_count": written_df.count()}

        entries = map_concurrently(spark, publish_visual, _PAGE_BY_VISUAL)
        index = create_literal_df(
            spark, entries, "struct<page string, visual string, row_count bigint>"
        )
        return run.write("dashboard", "index", index, file_format="json")


def dashboard_model_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile twelve star-schema KPIs against the same values computed without the star schema.

    A mismatch indicates a problem with the dimension keys or the bridges between fact tables.
    """
    warehouse = open_with_tables(spark, source, *STAR_TABLES)
    count_measures = [
        "total_crashes",
        "fatal_crashes",
        "serious_injury_crashes",
        "ksi_crashes",
    ]
    overview_measures = [
        *count_measures,
        "persons_killed",
        "crashes_yoy",
        "most_affected_lga",
    ]
    target_measures = ["deaths_vs_target", "required_annual_reduction"]
    overall_selection = Selection(filters=COMPLETE_YEARS_ONLY)
    motorcycle_selection = Selection(
        filters={**COMPLETE_YEARS_ONLY, "vehicle_category": "Motorcycle"}
    )
    evaluations = [
        (
            [*overview_measures, "person_years", "ksi_per_100k", *target_measures],
            overall_selection,
        ),
        (["total_crashes"], motorcycle_selection),
    ]
    totals = build_fact_totals(warehouse, evaluations)
    overall_df, motorcycle_df = (
        evaluate_measures(totals, *evaluation) for evaluation in evaluations
    )
    actual = [overall_df, motorcycle_df.toDF("motorcycle_crashes")]
    format_category_expr = "max({}) FILTER (WHERE vehicle_category = '{}') AS {}".format
    expected = [
        datasets.dashboard_overview_kpis(spark, warehouse)
        .selectExpr(
            *(format_category_expr(name, "All", name) for name in overview_measures),
            format_category_expr("total_crashes", "Motorcycle", "motorcycle_crashes"),
        )
        .fillna(0, [*count_measures, "persons_killed", "motorcycle_crashes"]),
        datasets.lga_ksi_rates(spark, warehouse).selectExpr(
            "sum(person_years) AS person_years",
            "max(state_ksi_per_100k) AS ksi_per_100k",
        ),
        datasets.deaths_target_path(spark, warehouse)
        .filter("is_latest_complete_year")
        .select(target_measures),
    ]

    def unpivot_as_strings(dfs: list[DataFrame], value_column: str) -> DataFrame:
        wide_df = cross_join_all(dfs)
        string_df = wide_df.selectExpr(
            *(f"string({name}) AS {name}" for name in wide_df.columns)
        )
        return string_df.unpivot([], None, "measure", value_column)

    return (
        union_all(
            [
                unpivot_as_strings(expected, "expected"),
                unpivot_as_strings(actual, "actual"),
            ]
        )
        .groupBy("measure")
        .agg(expr("max(expected) AS expected"), expr("max(actual) AS actual"))
        .withColumn("ok", expr("expected <=> actual"))
    )
