"""Builders for the fact tables.

Fact rows store natural keys and main categories alongside the surrogate keys. Dictionary encoding
makes the storage overhead negligible, and most analyses can then filter and group without joining
a dimension. Each builder looks up surrogate keys for the dimensions passed in ``members``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, trunc

from kerbline.functions.dates import date_key, weekday_number
from kerbline.functions.tallies import SEVERITY_METRICS, metric_aggregates
from kerbline.operators.keys import join_many_to_one, build_null_safe_condition
from kerbline.operators.summaries import summarise
from kerbline.quality.screening import COUNT_COLUMNS
from kerbline.settings import NOT_APPLICABLE, NOT_APPLICABLE_KEY, UNKNOWN_KEY
from kerbline.warehouse import star
from kerbline.warehouse.core import CRASH_CONTEXT_COLUMNS
from kerbline.warehouse.star import Dimension, Fact

DimensionMembers = Mapping[Dimension, DataFrame]

_CRASH_ATTRIBUTES = (
    "hour AS hour_key",
    "hour",
    "crash_time",
    "speed_limit_kmh",
    "weather_count",
    "weather_category",
    "surface_count",
    "surface_category",
)


def crash_fact(crashes: DataFrame, members: DimensionMembers) -> DataFrame:
    """Build one fact row per valid crash. Counts come from the crash record, not detail rows."""
    return _build_fact_rows(
        crashes, star.CRASH, members, *_CRASH_ATTRIBUTES, *COUNT_COLUMNS
    )


def vehicle_fact(vehicles: DataFrame, members: DimensionMembers) -> DataFrame:
    """Build one fact row per valid vehicle.

    Vehicle age is clamped to a minimum of zero because next year's models are sold early.
    """
    age_sql = (
        "IF(year_manufactured > year, 0, year - year_manufactured) AS vehicle_age_years"
    )
    return _build_fact_rows(
        vehicles,
        star.VEHICLE,
        members,
        "vehicle_category",
        "total_occupants AS occupants",
        age_sql,
    )


def person_fact(people: DataFrame, members: DimensionMembers) -> DataFrame:
    """Build one fact row per valid person.

    Pedestrians without a vehicle map to the "Not applicable" vehicle type.
    """
    renamed_df = people.withColumnRenamed("sex", "sex_code")
    fact_df = _build_fact_rows(
        renamed_df, star.PERSON, members, "vehicle_category", "taken_to_hospital"
    )
    return fact_df.withColumnRenamed("sex_code", "sex")


FACT_BUILDERS = {
    star.CRASH: crash_fact,
    star.VEHICLE: vehicle_fact,
    star.PERSON: person_fact,
}


def with_areas(crashes: DataFrame, areas: DataFrame) -> DataFrame:
    """Denormalise each location's area and region onto its crashes.

    Joining once at load time avoids a shuffle by location in every downstream area query.
    """
    return join_many_to_one(crashes, areas, ["node_id"], "left")


def build_crash_time_summary(crashes: DataFrame) -> DataFrame:
    """Count crashes by severity per month, weekday and hour (at most 2,016 rows per year)."""
    month = trunc("crash_date", "month").alias("month_start")
    weekday = weekday_number("crash_date").alias("day_of_week_number")
    return summarise(
        crashes, ["year", month, weekday, "hour"], metric_aggregates(*SEVERITY_METRICS)
    )


def _build_fact_rows(
    df: DataFrame, fact: Fact, members: DimensionMembers, *measures: str
) -> DataFrame:
    """Select the fact's grain, resolved dimension keys, crash context, natural keys and measures."""
    derived_keys = {
        star.DATE.key: date_key("crash_date"),
        star.LOCATION.key: coalesce("node_id", lit(UNKNOWN_KEY)),
    }
    df = df.withColumns(derived_keys)
    for dimension, dim_df in members.items():
        df = _look_up_dimension_key(df, dimension, dim_df)
    foreign_keys = [*derived_keys, *(dimension.key for dimension in members)]
    natural_keys = [
        name for dimension in fact.dimensions for name in dimension.natural_key
    ]
    return df.selectExpr(
        *dict.fromkeys(
            [
                *fact.grain,
                *foreign_keys,
                *CRASH_CONTEXT_COLUMNS,
                *natural_keys,
                *measures,
            ]
        )
    )


def _look_up_dimension_key(
    df: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Look up the surrogate key with a null-safe join, as valid natural keys can contain nulls."""
    aliased_keys = [f"{name} AS _member_{name}" for name in dimension.natural_key]
    regular_members = members.filter(f"{dimension.key} > 0").selectExpr(
        dimension.key, *aliased_keys
    )
    join_condition = build_null_safe_condition(
        {name: f"_member_{name}" for name in dimension.natural_key}
    )
    fallback = str(UNKNOWN_KEY)
    if dimension == star.VEHICLE_TYPE:
        fallback = f"IF(vehicle_category = '{NOT_APPLICABLE}', {NOT_APPLICABLE_KEY}, {UNKNOWN_KEY})"
    joined_df = df.join(regular_members, join_condition, "left")
    return joined_df.withColumn(
        dimension.key, expr(f"coalesce({dimension.key}, {fallback})")
    )
