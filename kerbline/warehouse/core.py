"""Builders for the typed crash, vehicle and person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from kerbline.functions import parsing
from kerbline.functions.categories import PEDESTRIANS, vehicle_category
from kerbline.operators.keys import (
    deduplicate_keep_first,
    disable_broadcast,
    join_many_to_one,
)
from kerbline.quality.flags import PERSON_FLAGS, evaluate_flags
from kerbline.quality.screening import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    select_unique_details,
    with_crash_id,
)
from kerbline.settings import NOT_APPLICABLE
from kerbline.sources.schemas import ROW_NUMBER
from kerbline.sources.staged import StagedTables

CRASH_COLUMNS = (
    "accident_no",
    "crash_date",
    "crash_time",
    "node_id",
    *CODE_COLUMNS,
    "speed_zone_code",
    "speed_limit_kmh",
    "road_management_authority",
    "deg_urban_name",
    "distance_from_node_m",
    "direction_from_node",
    *COUNT_COLUMNS,
)

# Crash columns denormalised onto vehicle and person rows. Checking that the crash is valid already
# requires a join, so keeping these columns avoids a second join when building the fact tables.
CRASH_CONTEXT_COLUMNS = (
    "accident_no",
    "crash_date",
    "year",
    "node_id",
    "severity_code",
)


def build_crash_table(staged: StagedTables, crashes: DataFrame) -> DataFrame:
    """Enrich the valid crashes from the three location files.

    Each file is reduced to one row per crash first, so duplicates cannot cause join fan-out. The
    urban class comes from the flat extract, falling back to the node file if all of its rows for
    the crash agree.
    """

    def select_first_per_crash(table: str, *columns: str) -> DataFrame:
        df = with_crash_id(staged[table]).selectExpr("crash_id", ROW_NUMBER, *columns)
        return deduplicate_keep_first(df, "crash_id", ROW_NUMBER)

    urban_name_sql = (
        "IF(min(deg_urban_name) = max(deg_urban_name), min(deg_urban_name), NULL)"
    )
    sources = (
        select_first_per_crash("crash_lite", "deg_urban_name AS extract_urban_name"),
        select_first_per_crash(
            "accident_location", "distance_location", "direction_location"
        ),
        with_crash_id(staged["accident_node"])
        .groupBy("crash_id")
        .agg(expr(f"{urban_name_sql} AS node_urban_name")),
    )
    for source in sources:
        crashes = crashes.join(disable_broadcast(source), "crash_id", "left")
    derived_cols = {
        "deg_urban_name": coalesce("extract_urban_name", "node_urban_name"),
        "distance_from_node_m": parsing.number("distance_location"),
        "direction_from_node": col("direction_location"),
    }
    return crashes.withColumns(derived_cols).selectExpr("crash_id", *CRASH_COLUMNS)


def vehicle_details(staged: StagedTables) -> DataFrame:
    """Return typed vehicle rows with unique keys, not yet joined to the valid crashes."""
    columns = {
        "vehicle_type_code": "vehicle_type",
        "year_manufactured": parsing.manufacture_year(
            "vehicle_year_manuf", staged.run_date.year
        ),
        "body_style": "vehicle_body_style",
        "make": "vehicle_make",
        "registration_state": "reg_state",
        "fuel_type_code": "fuel_type",
        "road_surface_type": "road_surface_type_desc",
        "traffic_control": "traffic_control_desc",
        "total_occupants": parsing.number("total_no_occupants"),
        "level_of_damage_code": parsing.number("level_of_damage"),
        "towed_away_code": parsing.number("towed_away_flag"),
        "caught_fire_code": parsing.number("caught_fire"),
    }
    vehicles = select_unique_details(staged, "vehicle", columns)
    return vehicles.withColumn(
        "vehicle_category", vehicle_category("vehicle_type_code")
    )


def person_details(staged: StagedTables) -> DataFrame:
    """Return typed person rows with unique keys, not yet joined to crashes or vehicles."""
    columns = {
        "vehicle_id": "vehicle_id",
        "sex": "sex",
        "age_group": "age_group",
        "seating_position": "seating_position",
        "licence_state": "licence_state",
        "road_user_type_desc": "road_user_type_desc",
        "injury_level_code": parsing.number("inj_level"),
        "road_user_type_code": parsing.number("road_user_type"),
        "helmet_belt_worn_code": parsing.number("helmet_belt_worn"),
        "taken_to_hospital": parsing.yes_no("taken_hospital"),
        "ejected_code": parsing.number("ejected_code"),
    }
    return select_unique_details(staged, "person", columns)


def join_vehicle_types(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add each person's vehicle type, setting unmatched ``vehicle_id`` values to null."""
    vehicle_types = vehicles.selectExpr(
        "crash_id", "vehicle_id", "vehicle_type_code", "true AS has_vehicle"
    )
    is_pedestrian = expr(
        f"has_vehicle IS NULL AND road_user_type_desc = '{PEDESTRIANS}'"
    )
    category = when(is_pedestrian, NOT_APPLICABLE).otherwise(
        vehicle_category("vehicle_type_code")
    )
    derived_cols = {
        "vehicle_id": expr("IF(has_vehicle, vehicle_id, NULL)"),
        "vehicle_category": category,
        "dq_flags": evaluate_flags(PERSON_FLAGS),
    }
    joined_df = join_many_to_one(
        people, vehicle_types, ["crash_id", "vehicle_id"], "left"
    )
    return joined_df.withColumns(derived_cols).drop("has_vehicle")


def join_valid_crashes(details: DataFrame, crashes: DataFrame) -> DataFrame:
    """Keep the detail rows that match a valid crash and add the crash context columns."""
    return join_many_to_one(
        details, crashes.selectExpr("crash_id", *CRASH_CONTEXT_COLUMNS), ["crash_id"]
    )
