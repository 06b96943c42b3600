"""Warehouse table definitions: derivation, load step, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from kerbline.functions.tallies import IS_FATAL_CRASH
from kerbline.quality.flags import build_crash_flags
from kerbline.sources.population import parse_council_populations, read_population_sheet
from kerbline.warehouse import (
    conditions,
    core,
    dimensions,
    facts,
    locations,
    lookups,
    source_totals,
    star,
)
from kerbline.warehouse.conditions import SURFACE, WEATHER

if TYPE_CHECKING:
    from kerbline.warehouse.access import Warehouse

# Tables within a step are written in parallel and depend on tables from earlier steps.
SCREENING, CORE, DIMENSIONS, FACTS = STEPS = (
    "screening",
    "core",
    "dimensions",
    "facts",
)
LAYERS = {SCREENING: "work", CORE: "core", DIMENSIONS: "analytics", FACTS: "analytics"}

POPULATION_TABLE = "lga_population"
FATAL_CRASH_TABLE = "fatal_crash"
TIME_SUMMARY_TABLE = "crash_rhythm"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Partitioning and sort order enable pruning and Parquet data skipping."""

    step: str
    derive: Callable[[Warehouse], DataFrame]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def layer(self) -> str:
        return LAYERS[self.step]

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing, as configured for this table.

        Without the rebalance, every task would write a small file to every partition. Rebalancing
        co-locates each partition's rows, and adaptive query execution splits skewed partitions.
        """
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            sort_columns = [name for name in self.sort_by if name in df.columns]
            df = df.sortWithinPartitions(*self.partition_by, *sort_columns)
        return df


def _define_lookup_table(lookup: lookups.Lookup) -> TableSpec:
    return TableSpec(
        CORE,
        lambda w: lookups.build_lookup_table(w.code_descriptions(lookup.name), lookup),
    )


def _define_condition_table(condition: conditions.Condition) -> TableSpec:
    return TableSpec(
        CORE,
        lambda w: conditions.build_condition_table(
            w.staged, w.valid_crashes, condition, w.orphans
        ),
    )


def _define_coded_dimension(dimension: star.Dimension, lookup_name: str) -> TableSpec:
    source = lookups.LOOKUPS[lookup_name].table
    return TableSpec(
        DIMENSIONS,
        lambda w: dimensions.build_coded_dimension(w.table(source), dimension),
    )


def _build_crash_fact(w: Warehouse) -> DataFrame:
    """Build the crash fact table, adding area columns if the same run has built the node table."""
    crashes_df = w.fact(star.CRASH)
    return facts.with_areas(crashes_df, w.areas()) if w.holds("node") else crashes_df


def _build_fatal_crashes(w: Warehouse) -> DataFrame:
    """Build a small, separate table of fatal crashes for the fatal crash register."""
    columns = (
        "accident_no",
        "crash_date",
        "crash_time",
        "persons_killed",
        "speed_limit_kmh",
    )
    fatal_df = w.valid_crashes.filter(IS_FATAL_CRASH).select(
        "crash_id", "node_id", *columns
    )
    return facts.with_areas(fatal_df, w.areas())


def _build_populations(w: Warehouse) -> DataFrame:
    return parse_council_populations(read_population_sheet(w.spark, w.staged.folder))


TABLES: dict[str, TableSpec] = {
    "valid_crash": TableSpec(SCREENING, lambda w: w.crashes(WEATHER, SURFACE)),
    "code_description": TableSpec(
        SCREENING, lambda w: w.code_descriptions(*lookups.LOOKUPS)
    ),
    "source_rows": TableSpec(
        SCREENING, lambda w: source_totals.count_source_rows(w.staged)
    ),
    "extract_totals": TableSpec(
        SCREENING, lambda w: source_totals.compute_extract_totals(w.staged)
    ),
    "stated_weekday": TableSpec(
        SCREENING, lambda w: source_totals.get_stated_weekdays(w.staged)
    ),
    "crash": TableSpec(
        CORE, lambda w: core.build_crash_table(w.staged, w.valid_crashes)
    ),
    "node": TableSpec(
        CORE, lambda w: locations.build_node_table(w.staged, w.valid_crashes, w.orphans)
    ),
    "person": TableSpec(
        CORE, lambda w: core.join_valid_crashes(w.occupant_details(), w.valid_crashes)
    ),
    "vehicle": TableSpec(
        CORE, lambda w: core.join_valid_crashes(w.vehicle_details(), w.valid_crashes)
    ),
    "crash_flag": TableSpec(
        CORE, lambda w: build_crash_flags(w.staged, w.valid_crashes)
    ),
    **{
        condition.table: _define_condition_table(condition)
        for condition in conditions.CONDITIONS
    },
    **{
        lookup.table: _define_lookup_table(lookup)
        for lookup in lookups.LOOKUPS.values()
    },
    "dim_location": TableSpec(
        DIMENSIONS,
        lambda w: dimensions.build_location_dimension(w.locations()),
        sort_by=("road_name_lower",),
    ),
    "dim_date": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_date_dimension(w.crashes())
    ),
    "dim_time": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_time_dimension(w.spark)
    ),
    **{
        d.table: _define_coded_dimension(d, lookup)
        for d, lookup in dimensions.CODED_DIMENSIONS.items()
    },
    "dim_speed_zone": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_speed_zone_dimension(w.crashes())
    ),
    "dim_weather": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_weather_dimension(w.crashes(WEATHER))
    ),
    "dim_road_surface": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_surface_dimension(w.crashes(SURFACE))
    ),
    "dim_road_user_type": TableSpec(
        DIMENSIONS,
        lambda w: dimensions.build_road_user_dimension(
            w.code_descriptions("road_user_type")
        ),
    ),
    "dim_person_demographic": TableSpec(
        DIMENSIONS, lambda w: dimensions.build_demographic_dimension(w.people())
    ),
    "dim_vehicle_type": TableSpec(
        DIMENSIONS,
        lambda w: dimensions.build_vehicle_type_dimension(w.table("ref_vehicle_type")),
    ),
    POPULATION_TABLE: TableSpec(DIMENSIONS, _build_populations),
    "fact_crash": TableSpec(
        FACTS, _build_crash_fact, ("year",), ("lga_name", "node_id", "crash_date")
    ),
    TIME_SUMMARY_TABLE: TableSpec(
        FACTS, lambda w: facts.build_crash_time_summary(w.valid_crashes)
    ),
    FATAL_CRASH_TABLE: TableSpec(FACTS, _build_fatal_crashes),
    "fact_person": TableSpec(FACTS, lambda w: w.fact(star.PERSON), ("year",)),
    "fact_vehicle": TableSpec(FACTS, lambda w: w.fact(star.VEHICLE), ("year",)),
}

# The star schema tables and their shared upstream dependencies.
STAR_TABLES = (
    "code_description",
    "node",
    *(fact.source for fact in star.FACTS),
    *(dimension.table for dimension in star.DIMENSIONS),
    *(fact.table for fact in star.FACTS),
)
