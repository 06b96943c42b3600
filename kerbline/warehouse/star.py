"""Star schema definition: three fact tables that share fourteen dimensions.

The load, the constraint checks and the dashboard measures are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    """A dimension table.

    ``natural_key`` lists the columns used to look up a fact row's dimension member. It is empty if
    the key can be computed from the row. ``attributes`` are the columns to filter and group by.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class Fact:
    """A fact table, defined by its grain, source table and dimensions."""

    table: str
    grain: tuple[str, ...]
    source: str
    dimensions: tuple[Dimension, ...]


def _define_dimension(
    name: str, natural_key: str, attributes: str, key: str | None = None
) -> Dimension:
    key_columns = tuple(natural_key.split())
    return Dimension(
        f"dim_{name}",
        key or f"{name}_key",
        key_columns,
        (*key_columns, *attributes.split()),
    )


DATE = _define_dimension(
    "date",
    "",
    "full_date year quarter month_number month_name year_month day_of_month day_of_week_number"
    " day_name is_weekend day_type season is_analysis_period",
)
TIME = _define_dimension(
    "time", "", "hour hour_label time_band time_band_sort", key="hour_key"
)
LOCATION = _define_dimension(
    "location",
    "",
    "node_id node_type_code node_type_desc latitude longitude lga_name current_lga_name dtp_region"
    " postcode road_name intersecting_road_name location_label is_unincorporated has_coordinates",
)
SEVERITY = _define_dimension(
    "severity", "severity_code", "severity_desc is_fatal is_fatal_or_serious"
)
ACCIDENT_TYPE = _define_dimension(
    "accident_type", "accident_type_code", "accident_type_desc"
)
LIGHT = _define_dimension(
    "light_condition", "light_condition_code", "light_condition_desc is_dark"
)
GEOMETRY = _define_dimension(
    "road_geometry", "road_geometry_code", "road_geometry_desc is_intersection"
)
SPEED_ZONE = _define_dimension(
    "speed_zone",
    "speed_zone_code",
    "speed_zone_desc speed_limit_kmh speed_band speed_band_sort",
)
WEATHER = _define_dimension(
    "weather",
    "weather_desc",
    "weather_category has_clear has_rain has_snow has_fog has_smoke has_dust has_strong_winds",
)
SURFACE = _define_dimension(
    "road_surface",
    "surface_desc",
    "surface_category has_dry has_wet has_muddy has_icy has_snowy",
)
ROAD_USER = _define_dimension("road_user_type", "road_user_type_desc", "")
INJURY = _define_dimension("injury_level", "injury_level_code", "injury_level_desc")
DEMOGRAPHIC = _define_dimension(
    "person_demographic", "age_group sex_code", "age_group_sort sex_desc"
)
VEHICLE_TYPE = _define_dimension(
    "vehicle_type", "vehicle_type_code", "vehicle_type_desc vehicle_category"
)

_CONFORMED_DIMENSIONS = (DATE, LOCATION, SEVERITY)
CRASH = Fact(
    "fact_crash",
    ("crash_id",),
    "valid_crash",
    (
        *_CONFORMED_DIMENSIONS,
        TIME,
        ACCIDENT_TYPE,
        LIGHT,
        GEOMETRY,
        SPEED_ZONE,
        WEATHER,
        SURFACE,
    ),
)
VEHICLE = Fact(
    "fact_vehicle",
    ("crash_id", "vehicle_id"),
    "vehicle",
    (*_CONFORMED_DIMENSIONS, VEHICLE_TYPE),
)
PERSON = Fact(
    "fact_person",
    ("crash_id", "person_id"),
    "person",
    (*_CONFORMED_DIMENSIONS, ROAD_USER, INJURY, DEMOGRAPHIC, VEHICLE_TYPE),
)

FACTS = (CRASH, VEHICLE, PERSON)
DIMENSIONS = tuple(
    dict.fromkeys(dimension for fact in FACTS for dimension in fact.dimensions)
)
# Every valid crash has a date and a time, so those two dimensions need no Unknown member.
DIMENSIONS_WITH_UNKNOWN = tuple(d for d in DIMENSIONS if d not in (DATE, TIME))
