"""Jobs that rebuild one warehouse table, or a few related tables, from the staged files.

Each job publishes a new version in ``output_dir``, which replaces the previous one for readers, and
returns the stored rows. The full load builds the same tables from the same definitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.keys import diff_rows, count_rows_by_key
from kerbline.operators.summaries import union_all
from kerbline.quality.constraints import require_empty
from kerbline.quality.screening import INJURY_COUNT_COLUMNS
from kerbline.settings import UNKNOWN
from kerbline.sources.staged import StagedSource
from kerbline.warehouse import star
from kerbline.warehouse.access import Warehouse, building
from kerbline.warehouse.conditions import CONDITIONS
from kerbline.warehouse.core import CRASH_COLUMNS, CRASH_CONTEXT_COLUMNS
from kerbline.warehouse.dimensions import CODED_DIMENSIONS
from kerbline.warehouse.lookups import LOOKUPS

logger = logging.getLogger(__name__)


def code_lookups(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the eleven code lookup tables.

    Each code must have exactly one description. Violations are logged and written to the audit
    table ``lookup_violation``; in a full load they block publishing.
    """
    with building(spark, source, output_dir, "lookups") as warehouse:
        warehouse.store(
            "code_description", *(lookup.table for lookup in LOOKUPS.values())
        )
        codes = union_all(
            warehouse.table(lookup.table).selectExpr(
                f"'{name}' AS lookup",
                "string(code) AS code",
                "description",
                "descriptions",
            )
            for name, lookup in LOOKUPS.items()
        )
        violations = warehouse.run.write_audit(
            "lookup_violation", codes.filter("descriptions <> 1")
        )
        if violation_count := violations.count():
            logger.warning(
                "%d codes do not have exactly one description", violation_count
            )
    return codes


def core_node(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the node table: one record per location, with validated coordinates."""
    return _rebuild_table(spark, source, output_dir, "node")


def core_crash(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed crash table, and publish it only if ``accident_no`` is unique."""
    with building(spark, source, output_dir, "crash") as warehouse:
        warehouse.store("crash")
        crashes = warehouse.table("crash").selectExpr(*CRASH_COLUMNS)
        duplicate_keys = count_rows_by_key(crashes, ["accident_no"]).filter(
            "row_count > 1"
        )
        require_empty(duplicate_keys, "unique crash numbers")
    return crashes


def core_vehicle(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed vehicle table, nulling placeholder and future years of manufacture."""
    vehicles = _rebuild_table(spark, source, output_dir, "vehicle")
    vehicle_columns = vehicles.drop(
        "crash_id", "vehicle_category", *CRASH_CONTEXT_COLUMNS
    ).columns
    return vehicles.selectExpr("accident_no", *vehicle_columns)


def core_person(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed person table, resolving and flagging references to vehicles."""
    return _rebuild_table(spark, source, output_dir, "person").selectExpr(
        "accident_no",
        "person_id",
        "vehicle_id",
        "sex",
        "age_group",
        "injury_level_code",
        "road_user_type_code",
        "seating_position",
        "helmet_belt_worn_code",
        "licence_state",
        "taken_to_hospital",
        "ejected_code",
        "dq_flags",
    )


def core_crash_conditions(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-crash weather, road surface and detailed movement code tables."""
    with building(spark, source, output_dir, "conditions") as warehouse:
        warehouse.store(*(condition.table for condition in CONDITIONS))
    return union_all(
        warehouse.table(condition.table).selectExpr(
            f"'{condition.source}' AS source_table",
            "accident_no",
            "code",
            "sequence_no",
        )
        for condition in CONDITIONS
    )


def dim_date(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension."""
    return _rebuild_table(spark, source, output_dir, "dim_date")


def dim_location(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the location dimension."""
    locations = _rebuild_table(spark, source, output_dir, "dim_location")
    return locations.drop("current_lga_name", "road_name_lower")


def dim_coded_attributes(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five simple code dimensions and return the union of their members."""
    with building(spark, source, output_dir, "coded-dimensions") as warehouse:
        warehouse.store(*(dimension.table for dimension in CODED_DIMENSIONS))

    def select_members(dimension: star.Dimension, name: str) -> DataFrame:
        code_col, description_col = dimension.attributes[:2]
        rename_map = {
            dimension.key: "member_key",
            code_col: "code",
            description_col: "description",
        }
        members = warehouse.table(dimension.table).withColumnsRenamed(rename_map)
        return members.selectExpr(f"'{name}' AS dimension", "* EXCEPT (sort_order)")

    return union_all(select_members(*item) for item in CODED_DIMENSIONS.items())


def dim_speed_zone(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the speed zone dimension."""
    return _rebuild_table(spark, source, output_dir, "dim_speed_zone")


def dim_weather(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of observed weather combinations."""
    return _rebuild_table(spark, source, output_dir, "dim_weather")


def dim_road_surface(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of observed road surface combinations."""
    return _rebuild_table(spark, source, output_dir, "dim_road_surface")


def dim_road_user_type(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the road user dimension."""
    return _rebuild_table(spark, source, output_dir, "dim_road_user_type")


def dim_person_demographic(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the demographic dimension (age group by sex)."""
    return _rebuild_table(spark, source, output_dir, "dim_person_demographic")


def dim_vehicle_type(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle type dimension."""
    return _rebuild_table(spark, source, output_dir, "dim_vehicle_type")


def fact_crash(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the crash fact table and return it with its dimension attributes."""
    return _rebuild_fact(spark, source, output_dir, star.CRASH).selectExpr(
        "accident_no",
        "date_key",
        "hour_key",
        "hour_label",
        "time_band",
        "location_key",
        "node_id",
        "severity_code",
        "accident_type_code",
        "light_condition_code",
        "road_geometry_code",
        "speed_zone_code",
        "weather_desc",
        "surface_desc",
        *INJURY_COUNT_COLUMNS,
        "persons_involved",
        "vehicles_involved",
    )


def fact_vehicle(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the vehicle fact table and return it with its dimension attributes."""
    return _rebuild_fact(spark, source, output_dir, star.VEHICLE).selectExpr(
        "accident_no",
        "vehicle_id",
        "date_key",
        "node_id",
        "severity_code",
        "vehicle_type_code",
        "vehicle_category",
        "occupants",
        "vehicle_age_years",
    )


def fact_person(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the person fact table and return it with its dimension attributes.

    The road user type comes from the person record, because a description that never appears with
    a parseable code has no dimension member.
    """
    people = _rebuild_fact(
        spark, source, output_dir, star.PERSON, unresolved=star.ROAD_USER
    )
    return people.fillna(UNKNOWN, ["road_user_type_desc"]).selectExpr(
        "accident_no",
        "person_id",
        "date_key",
        "node_id",
        "severity_code",
        "injury_level_code",
        "road_user_type_desc",
        "age_group",
        "sex_desc",
        "vehicle_type_code",
        "vehicle_category",
        "taken_to_hospital",
    )


def _rebuild_table(
    spark: SparkSession, source: StagedSource, output_dir: str | None, name: str
) -> DataFrame:
    with building(spark, source, output_dir, name) as warehouse:
        warehouse.store(name)
    return warehouse.table(name)


def _rebuild_fact(
    spark: SparkSession,
    source: StagedSource,
    output_dir: str | None,
    fact: star.Fact,
    unresolved: star.Dimension | None = None,
) -> DataFrame:
    """Write a fact table and its dimensions with generated surrogate keys, then join them.

    Date and location keys are stable across loads, so those dimensions are rebuilt separately.
    """
    dimensions = [d for d in fact.dimensions if d not in (star.DATE, star.LOCATION)]
    with building(spark, source, output_dir, fact.table) as warehouse:
        warehouse.store(
            fact.source, *(dimension.table for dimension in dimensions), fact.table
        )
        _validate_fact_grain(warehouse, fact)
    fact_df = warehouse.table(fact.table)
    for dimension in dimensions:
        if dimension != unresolved:
            dimension_df = warehouse.table(dimension.table).selectExpr(
                dimension.key, *dimension.attributes
            )
            fact_df = fact_df.drop(*dimension.attributes).join(
                dimension_df, dimension.key
            )
    return fact_df


def _validate_fact_grain(warehouse: Warehouse, fact: star.Fact) -> None:
    actual, expected = (
        warehouse.table(t).select(*fact.grain) for t in (fact.table, fact.source)
    )
    require_empty(
        diff_rows(actual, expected), f"one {fact.table} row per {fact.source} row"
    )
