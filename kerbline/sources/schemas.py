"""Schema definitions and schema drift validation for the raw input."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import LongType, StringType, StructField, StructType

ROW_NUMBER = "source_row_number"

# The columns of the ten source files, in file order. All are staged as strings.
_PUBLISHED_COLUMNS = {
    "accident": """
        accident_no accident_date accident_time accident_type accident_type_desc day_of_week
        day_week_desc dca_code dca_desc light_condition node_id no_of_vehicles no_persons_killed
        no_persons_inj_2 no_persons_inj_3 no_persons_not_inj no_persons police_attend road_geometry
        road_geometry_desc severity speed_zone rma""",
    "accident_event": """
        accident_no event_seq_no event_type event_type_desc vehicle_1_id vehicle_1_coll_pt
        vehicle_1_coll_pt_desc vehicle_2_id vehicle_2_coll_pt vehicle_2_coll_pt_desc person_id
        object_type object_type_desc""",
    "accident_location": """
        accident_no node_id road_route_1 road_name road_type road_name_int road_type_int
        distance_location direction_location""",
    "accident_node": """
        accident_no node_id node_type amg_x amg_y lga_name lga_name_all deg_urban_name latitude
        longitude postcode_crash""",
    "atmospheric_cond": "accident_no atmosph_cond atmosph_cond_seq atmosph_cond_desc",
    "road_surface_cond": "accident_no surface_cond surface_cond_desc surface_cond_seq",
    "sub_dca": "accident_no sub_dca_code sub_dca_seq sub_dca_code_desc",
    "person": """
        accident_no person_id vehicle_id sex age_group inj_level inj_level_desc seating_position
        helmet_belt_worn road_user_type road_user_type_desc licence_state taken_hospital
        ejected_code""",
    "vehicle": """
        accident_no vehicle_id vehicle_year_manuf vehicle_dca_code initial_direction
        road_surface_type road_surface_type_desc reg_state vehicle_body_style vehicle_make
        vehicle_model vehicle_power vehicle_type vehicle_type_desc vehicle_weight construction_type
        fuel_type no_of_wheels no_of_cylinders seating_capacity tare_weight total_no_occupants
        carry_capacity cubic_capacity final_direction driver_intent vehicle_movement trailer_type
        vehicle_colour_1 vehicle_colour_2 caught_fire initial_impact lamps level_of_damage
        towed_away_flag traffic_control traffic_control_desc""",
    "crash_lite": """
        accident_no accident_date accident_time accident_type day_of_week dca_code
        dca_code_description light_condition police_attend road_geometry severity speed_zone
        run_offroad road_name road_type road_route_1 lga_name dtp_region latitude longitude grid_x
        grid_y total_persons inj_or_fatal fatality seriousinjury otherinjury noninjured males
        females bicyclist passenger driver pedestrian pillion motorcyclist unknown_users
        ped_cyclist_5_12 ped_cyclist_13_18 old_ped_65_and_over old_driver_75_and_over
        young_driver_18_25 no_of_vehicles heavyvehicle passengervehicle motorcycle pt_vehicle
        deg_urban_name srns rma divided stat_div_name""",
}
STAGED_COLUMNS = {
    table: tuple(names.split()) for table, names in _PUBLISHED_COLUMNS.items()
}

# Maps each detail table to the key column that identifies a row within a crash.
DETAIL_KEYS = {
    "person": "person_id",
    "vehicle": "vehicle_id",
    "atmospheric_cond": "atmosph_cond",
    "road_surface_cond": "surface_cond",
    "sub_dca": "sub_dca_code",
}

# The only escape sequence is a doubled quote inside a quoted field. This overrides Spark's default
# escape characters, backslash and NUL.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# An RFC 4180 field. Possessive quantifiers keep matching to linear time and constant stack space.
CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
HEADER_SEPARATOR_PATTERN = "[^a-z0-9]+"


class SchemaDriftError(ValueError):
    """Raised when a source file or staged table does not match its declared columns."""


def get_declared_columns(table: str) -> tuple[str, ...]:
    """Return a source file's declared columns in order, or raise if the table is unknown."""
    if table not in STAGED_COLUMNS:
        raise SchemaDriftError(
            f"{table!r} is none of the staged tables {sorted(STAGED_COLUMNS)}"
        )
    return STAGED_COLUMNS[table]


def build_text_schema(table: str) -> StructType:
    """Build the all-string schema of a source file."""
    return StructType(
        [StructField(name, StringType()) for name in get_declared_columns(table)]
    )


def build_staged_schema(table: str) -> StructType:
    """Build a staged table's schema: the source row number followed by the file's columns."""
    return StructType(
        [StructField(ROW_NUMBER, LongType()), *build_text_schema(table).fields]
    )


def column_name(header: str) -> str:
    """Normalize a header to a lowercase, underscore-separated column name."""
    return re.sub(HEADER_SEPARATOR_PATTERN, "_", header.lower()).strip("_")


def require_columns(table: str, actual: Sequence[str], expected: Sequence[str]) -> None:
    """Raise unless ``actual`` equals ``expected``. Order matters: fields are read by position."""
    if tuple(actual) == tuple(expected):
        return
    drift = {"new": set(actual) - set(expected), "missing": set(expected) - set(actual)}
    errors = [
        f"{kind} columns {sorted(names)}" for kind, names in drift.items() if names
    ]
    raise SchemaDriftError(f"{table} has {' and '.join(errors) or 'reordered columns'}")
