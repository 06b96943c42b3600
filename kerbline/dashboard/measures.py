"""Define the dashboard's 32 measures and evaluate them for arbitrary filters and groupings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    size,
    struct,
    try_divide,
    when,
)

from kerbline.dashboard import terms
from kerbline.dashboard.datasets import PER_RESIDENTS
from kerbline.dashboard.selection import TARGET_YEAR, Selection
from kerbline.dashboard.terms import Term
from kerbline.dashboard.totals import FactTotals
from kerbline.functions import target
from kerbline.functions.ratios import ratio, relative_change
from kerbline.operators.summaries import union_all
from kerbline.settings import LAST_COMPLETE_YEAR
from kerbline.warehouse import star
from kerbline.warehouse.access import Source, Warehouse, open_with_tables

COMPLETE_YEARS_ONLY = MappingProxyType({"is_analysis_period": True})


@dataclass(frozen=True, eq=False)
class Measure:
    """A column expression and the terms (intermediate aggregates) it depends on."""

    formula: Column
    terms: tuple[Term, ...]


def _make_measure(formula: Column | str, *required_terms: Term) -> Measure:
    return Measure(
        expr(formula) if isinstance(formula, str) else formula, required_terms
    )


def _count_measure(name: str, term: Term) -> Measure:
    return _make_measure(f"coalesce({name}, 0)", term)


def _comparison_measure(value: Measure, reference: Measure) -> Measure:
    relative_diff = try_divide(value.formula - reference.formula, reference.formula)
    return _make_measure(relative_diff, *value.terms, *reference.terms)


def _crash_measures() -> dict[str, Measure]:
    yoy_change = relative_change(
        "coalesce(yearly_crashes[latest_year], 0)", "yearly_crashes[latest_year - 1]"
    )
    complete_year_yoy = when(col("latest_year") <= LAST_COMPLETE_YEAR, yoy_change)
    count_names = (
        "fatal_crashes",
        "serious_injury_crashes",
        "ksi_crashes",
        "persons_killed",
    )
    per_day = ratio("coalesce(crashes, 0)", "days")
    return {
        "total_crashes": _count_measure("crashes", terms.CRASHES),
        **{name: _count_measure(name, terms.CRASHES) for name in count_names},
        "ksi_share": _make_measure(ratio("ksi_crashes", "crashes"), terms.CRASHES),
        "fatal_share": _make_measure(ratio("fatal_crashes", "crashes"), terms.CRASHES),
        "crashes_per_day": _make_measure(per_day, terms.CRASHES, terms.CALENDAR),
        "crashes_yoy": _make_measure(
            complete_year_yoy, terms.YEARLY_CRASHES, terms.CALENDAR
        ),
        "yoy_label": _make_measure(
            "concat(latest_year, ' vs ', latest_year - 1)", terms.CALENDAR
        ),
        "most_affected_lga": _make_measure(
            "IF(worst_ksi > 0, worst, NULL)", terms.TOP_KSI_AREA
        ),
        "most_affected_lga_ksi_crashes": _make_measure("worst_ksi", terms.TOP_KSI_AREA),
    }


def _road_user_measures() -> dict[str, Measure]:
    vehicle_ksi_share = ratio("vehicles_in_ksi_crash", "vehicles_involved")
    return {
        "people_involved": _count_measure("people", terms.PEOPLE),
        "people_killed": _count_measure("people_killed", terms.PEOPLE),
        "people_ksi": _count_measure("people_ksi", terms.PEOPLE),
        "people_ksi_share": _make_measure(ratio("people_ksi", "people"), terms.PEOPLE),
        "killed_per_1000": _make_measure(
            ratio("people_killed", "people", per=1000), terms.PEOPLE
        ),
        "vehicles_involved": _count_measure("vehicles_involved", terms.VEHICLES),
        "vehicles_in_ksi_share": _make_measure(vehicle_ksi_share, terms.VEHICLES),
    }


def _rate_measures() -> dict[str, Measure]:
    local_formula = ratio("coalesce(rated_ksi, 0)", "residents", PER_RESIDENTS)
    state_formula = ratio("coalesce(state_ksi, 0)", "state_residents", PER_RESIDENTS)
    local_rate = _make_measure(local_formula, terms.POPULATED_AREA_KSI, terms.RESIDENTS)
    state_rate = _make_measure(state_formula, terms.STATE_KSI, terms.STATE_RESIDENTS)
    return {
        "person_years": _make_measure("residents", terms.RESIDENTS),
        "ksi_crashes_in_populated_lgas": _count_measure(
            "rated_ksi", terms.POPULATED_AREA_KSI
        ),
        "ksi_per_100k": local_rate,
        "state_ksi_per_100k": state_rate,
        "rate_vs_state": _comparison_measure(local_rate, state_rate),
    }


def _target_measures() -> dict[str, Measure]:
    whole_year_terms = (terms.WHOLE_YEAR_DEATHS, terms.LAST_YEAR)
    latest_deaths_expr = "whole_year_deaths[last_year]"
    latest_deaths = _make_measure(latest_deaths_expr, *whole_year_terms)
    latest_target = _make_measure(
        target.target_deaths("baseline", "last_year"), *whole_year_terms
    )
    selected_deaths_expr = (
        "map_values(map_filter(yearly_deaths, (y, _) -> array_contains(path_years, y)))"
    )
    actual_deaths_expr = f"aggregate({selected_deaths_expr}, bigint(NULL), (total, more) -> coalesce(total, 0) + more)"
    single_year_target = when(
        size("path_years") == 1, target.target_deaths("baseline", "path_years[0]")
    )
    required_reduction = target.required_annual_reduction(
        "baseline", latest_deaths_expr, "last_year"
    )
    return {
        "deaths_actual": _make_measure(
            actual_deaths_expr, terms.YEARLY_DEATHS, terms.TARGET_AXIS
        ),
        "baseline_deaths": _make_measure("baseline", terms.WHOLE_YEAR_DEATHS),
        "target_deaths": _make_measure(
            single_year_target, terms.WHOLE_YEAR_DEATHS, terms.TARGET_AXIS
        ),
        "latest_complete_year": _make_measure("last_year", terms.LAST_YEAR),
        "deaths_latest_year": latest_deaths,
        "target_deaths_latest_year": latest_target,
        "deaths_vs_target": _comparison_measure(latest_deaths, latest_target),
        "required_annual_reduction": _make_measure(
            required_reduction, *whole_year_terms
        ),
    }


@cache
def all_measures() -> Mapping[str, Measure]:
    """Return all measures by name. When no rows match, counts are zero and ratios are null."""
    return {
        **_crash_measures(),
        **_road_user_measures(),
        **_rate_measures(),
        **_target_measures(),
    }


def ad_hoc_measure_query(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = ("current_lga_name", "speed_band"),
    filters: Mapping[str, object] = COMPLETE_YEARS_ONLY,
) -> DataFrame:
    """Evaluate ``measures`` (all by default), grouped by the attributes in ``by``.

    ``by`` and ``filters`` accept ``target_year`` and any attribute of the fourteen dimensions.
    A filter is a value, a list of values or a ``Between``.
    """
    measure_names = list(all_measures() if measures is None else measures)
    selection = Selection(tuple(dict.fromkeys(by)), filters)
    warehouse = open_with_tables(
        spark, source, *get_reused_tables(measure_names, selection)
    )
    return evaluate_measures(
        build_fact_totals(warehouse, [(measure_names, selection)]),
        measure_names,
        selection,
    )


def build_fact_totals(
    warehouse: Warehouse, evaluations: Iterable[tuple[Sequence[str], Selection]]
) -> FactTotals:
    """Build the fact aggregates shared by several ``(measure_names, selection)`` evaluations."""
    requests = (
        request
        for measure_names, selection in evaluations
        for term in _get_required_terms(measure_names, selection)
        for request in term.requests(selection)
    )
    return FactTotals(warehouse, requests)


def evaluate_measures(
    totals: FactTotals, measure_names: Sequence[str], selection: Selection
) -> DataFrame:
    """Return one row per group with the named measures, computing shared terms only once.

    Terms at the full grouping grain determine the output rows. Coarser-grained terms are then
    joined on the grouping attributes they depend on.
    """
    group_keys = [name for name in selection.by if name != TARGET_YEAR]
    term_dfs = {
        term: term.compute(totals, selection)
        for term in _get_required_terms(measure_names, selection)
    }
    for term in term_dfs.keys() & terms.ALL_YEARS_TERMS.values():
        term_dfs[term] = _shift_groups_to_next_year(
            term_dfs[term], term_dfs[terms.CALENDAR]
        ).select(group_keys)
    dfs_with_keys = [
        (df, [n for n in selection.by if n in df.columns]) for df in term_dfs.values()
    ]
    result = _full_outer_join_all(
        [df for df, keys in dfs_with_keys if keys == group_keys], group_keys
    )
    if TARGET_YEAR in selection.by:
        target_years = terms.get_target_years(totals.warehouse, selection)
        years_array = target_years.agg(collect_list(TARGET_YEAR)).scalar()
        result = result.withColumn("_axis", years_array).withColumn(
            TARGET_YEAR, explode("_axis")
        )
    for df, keys in dfs_with_keys:
        if keys != group_keys:
            result = _join_coarser_grain(result, df, keys)
    return result.select(
        *selection.by,
        *(all_measures()[name].formula.alias(name) for name in measure_names),
    )


def get_reused_tables(measure_names: Sequence[str], selection: Selection) -> list[str]:
    """Return the tables that an evaluation reads more than once."""
    required_dimensions = (
        dimension
        for term in _get_required_terms(measure_names, selection)
        for dimension in term.dimensions
    )
    return [
        "valid_crash",
        *(d.table for d in (*selection.touched(star.DIMENSIONS), *required_dimensions)),
    ]


def _get_required_terms(
    measure_names: Sequence[str], selection: Selection
) -> list[Term]:
    """Return the measures' terms, preceded by a full-grain base term that supplies the groups."""
    if unknown := set(measure_names) - set(all_measures()):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(all_measures())}"
        )
    person_keys = selection.grouped_in(star.ROAD_USER, star.INJURY, star.DEMOGRAPHIC)
    base_term = terms.PEOPLE if person_keys else terms.CRASHES
    required_terms = [
        base_term,
        *(term for name in measure_names for term in all_measures()[name].terms),
    ]
    if terms.YEARLY_CRASHES in required_terms and selection.grouped_in(
        *star.DIMENSIONS
    ):
        required_terms.append(terms.ALL_YEARS_TERMS[base_term])
    return list(dict.fromkeys(required_terms))


def _shift_groups_to_next_year(groups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shift prior-year groups into the comparison year so groups that drop to zero still appear."""
    shifted = groups.withColumn("year", col("year") + 1)
    join_keys = [name for name in calendar.columns if name in groups.columns]
    is_comparison_year = f"year = latest_year AND year <= {LAST_COMPLETE_YEAR}"
    return _join_coarser_grain(shifted, calendar, join_keys).filter(is_comparison_year)


def _full_outer_join_all(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join of all DataFrames in a single shuffle."""
    unioned = union_all(dfs)
    value_columns = [name for name in unioned.columns if name not in join_keys]
    return unioned.groupBy(*join_keys).agg(
        *(expr(f"any_value({c}, true) AS {c}") for c in value_columns)
    )


def _join_coarser_grain(
    df: DataFrame, coarser_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    if not join_keys:
        with_scalar = df.withColumn("_term", coarser_df.select(struct("*")).scalar())
        return with_scalar.select(*df.columns, "_term.*")
    key_aliases = {name: f"_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = df.join(
        coarser_df.withColumnsRenamed(key_aliases), expr(join_condition), "left"
    )
    return joined.drop(*key_aliases.values())
