"""Intermediate aggregates (terms) used to calculate measures.

A term's grain is the subset of the selection's grouping attributes that affect it, which may be
empty. Its value columns have names that are unique across terms.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank

from kerbline.dashboard.selection import TARGET_YEAR, Selection, filter_dimension
from kerbline.dashboard.totals import FactTotals, Request
from kerbline.functions.dates import last_complete_year
from kerbline.operators.combinations import concat_sorted_values
from kerbline.settings import BASELINE_YEAR, FIRST_YEAR, GOAL_YEAR, UNKNOWN
from kerbline.warehouse import star
from kerbline.warehouse.access import Warehouse


@dataclass(frozen=True, eq=False)
class Term:
    """Definition of an intermediate aggregate and the dimensions it always requires.

    Filters and groupings on the attributes in ``without`` are ignored. If ``fact`` is set,
    ``finish`` also receives that fact's totals, additionally grouped by ``also_by``.
    """

    finish: Callable[..., DataFrame]
    dimensions: tuple[star.Dimension, ...] = ()
    fact: star.Fact | None = None
    also_by: str | None = None
    without: tuple[str, ...] = ()

    def requests(self, selection: Selection) -> list[Request]:
        term_selection = selection.without(*self.without)
        fact_selection = (
            term_selection.also_by(self.also_by) if self.also_by else term_selection
        )
        return [(self.fact, fact_selection)] if self.fact else []

    def compute(self, totals: FactTotals, selection: Selection) -> DataFrame:
        fact_dfs = (totals.of(*request) for request in self.requests(selection))
        return self.finish(
            totals.warehouse, selection.without(*self.without), *fact_dfs
        )


def _passthrough_totals(_: Warehouse, __: Selection, totals: DataFrame) -> DataFrame:
    return totals


def _roll_up(df: DataFrame, selection: Selection, *aggregates: str) -> DataFrame:
    """Roll up ``df`` to the grouping attributes of ``selection`` that it contains."""
    group_keys = [name for name in selection.by if name in df.columns]
    return df.groupBy(*group_keys).agg(*map(expr, aggregates))


def _make_yearly_term(
    metric: str, name: str, ignored_attributes: tuple[str, ...], *extra_aggregates: str
) -> Term:
    """Build a term with a year-to-value map of a crash metric, plus ``extra_aggregates``."""

    def collect_by_year(
        _: Warehouse, selection: Selection, yearly_totals: DataFrame
    ) -> DataFrame:
        year_map_expr = f"map_from_entries(collect_list((year, {metric}))) AS {name}"
        return _roll_up(yearly_totals, selection, year_map_expr, *extra_aggregates)

    return Term(collect_by_year, (star.DATE,), star.CRASH, "year", ignored_attributes)


def _aggregate_calendar(warehouse: Warehouse, selection: Selection) -> DataFrame:
    days = filter_dimension(warehouse, star.DATE, selection)
    return _roll_up(days, selection, "count(*) AS days", "max(year) AS latest_year")


def _last_complete_year(warehouse: Warehouse, _: Selection) -> DataFrame:
    return warehouse.table(star.DATE.table).agg(last_complete_year().alias("last_year"))


def get_target_years(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the years on the strategy target axis that match the selection."""
    years = warehouse.spark.range(FIRST_YEAR, GOAL_YEAR + 1, numPartitions=1)
    return selection.keep(years.selectExpr(f"int(id) AS {TARGET_YEAR}"), [TARGET_YEAR])


def _target_axis(warehouse: Warehouse, selection: Selection) -> DataFrame:
    years = get_target_years(warehouse, selection)
    return _roll_up(years, selection, f"collect_list({TARGET_YEAR}) AS path_years")


def _top_ksi_area(_: Warehouse, selection: Selection, areas: DataFrame) -> DataFrame:
    group_keys = [name for name in selection.by if name in areas.columns]
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("ksi_crashes"))
    return (
        areas.filter(f"lga_name <> '{UNKNOWN}' AND ksi_crashes > 0")
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .groupBy(*group_keys)
        .agg(
            concat_sorted_values("lga_name", ", ").alias("worst"),
            expr("max(ksi_crashes) AS worst_ksi"),
        )
    )


def _compute_person_years(
    warehouse: Warehouse, selection: Selection, name: str = "residents"
) -> DataFrame:
    """Sum the populations of the selected locations' areas over the selected years."""
    populations = warehouse.populations().selectExpr(
        "year", "lga_name AS current_lga_name", "population"
    )
    for dimension, join_key in (
        (star.DATE, "year"),
        (star.LOCATION, "current_lga_name"),
    ):
        dimension_df = filter_dimension(warehouse, dimension, selection)
        distinct_keys = dimension_df.select(
            *selection.also_by(join_key).grouped_in(dimension)
        ).distinct()
        populations = distinct_keys.join(populations, join_key)
    return _roll_up(populations, selection, f"sum(population) AS {name}")


def _count_populated_area_ksi(
    warehouse: Warehouse,
    selection: Selection,
    areas: DataFrame,
    name: str = "rated_ksi",
) -> DataFrame:
    """Count KSI crashes only in areas with population data, to match the rate's denominator."""
    populated_areas = warehouse.populations().selectExpr("lga_name AS current_lga_name")
    matched_areas = areas.join(populated_areas, "current_lga_name", "left_semi")
    return _roll_up(matched_areas, selection, f"sum(ksi_crashes) AS {name}")


def _make_statewide_term(term: Term, name: str) -> Term:
    return replace(
        term, finish=partial(term.finish, name=name), without=star.LOCATION.attributes
    )


CRASHES = Term(_passthrough_totals, fact=star.CRASH)
PEOPLE = Term(_passthrough_totals, fact=star.PERSON)
VEHICLES = Term(_passthrough_totals, fact=star.VEHICLE)
# Variants of the base terms that return their groups for every year, ignoring the year filter.
ALL_YEARS_TERMS = {
    term: replace(term, dimensions=(star.DATE,), also_by="year", without=("year",))
    for term in (CRASHES, PEOPLE)
}
YEARLY_CRASHES = _make_yearly_term("crashes", "yearly_crashes", ("year",))
YEARLY_DEATHS = _make_yearly_term("persons_killed", "yearly_deaths", ("year",))
WHOLE_YEAR_DEATHS = _make_yearly_term(
    "persons_killed",
    "whole_year_deaths",
    star.DATE.attributes,
    f"max(persons_killed) FILTER (WHERE year = {BASELINE_YEAR}) AS baseline",
)
CALENDAR = Term(_aggregate_calendar, (star.DATE,))
LAST_YEAR = Term(_last_complete_year, (star.DATE,))
TARGET_AXIS = Term(_target_axis)
TOP_KSI_AREA = Term(_top_ksi_area, (star.LOCATION,), star.CRASH, "lga_name")
RESIDENTS = Term(_compute_person_years, (star.DATE, star.LOCATION))
POPULATED_AREA_KSI = Term(
    _count_populated_area_ksi, (star.LOCATION,), star.CRASH, "current_lga_name"
)
STATE_RESIDENTS = _make_statewide_term(RESIDENTS, "state_residents")
STATE_KSI = _make_statewide_term(POPULATED_AREA_KSI, "state_ksi")
