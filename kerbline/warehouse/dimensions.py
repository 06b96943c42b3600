"""Builders for the dimension tables.

Dimensions are rebuilt on every load, with surrogate keys assigned in the members' natural order.
Unmatched fact rows map to an Unknown member with key -1, so joins never drop rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    explode,
    expr,
    least,
    lit,
    max_by,
    quarter,
    struct,
    year,
)

from kerbline.functions import categories, dates
from kerbline.functions.tallies import IS_FATAL_CRASH, IS_KSI_CRASH
from kerbline.operators.summaries import append_literal_rows
from kerbline.settings import NOT_APPLICABLE, NOT_APPLICABLE_KEY, UNKNOWN, UNKNOWN_KEY
from kerbline.warehouse import star
from kerbline.warehouse.star import Dimension

# Maps each simple code dimension to its source lookup.
CODED_DIMENSIONS = {
    star.SEVERITY: "severity",
    star.ACCIDENT_TYPE: "accident_type",
    star.LIGHT: "light_condition",
    star.GEOMETRY: "road_geometry",
    star.INJURY: "inj_level",
}

# Flag columns of the two combination dimensions, mapped to the description that sets each flag.
WEATHER_FLAGS = {
    "has_clear": "Clear",
    "has_rain": "Raining",
    "has_snow": "Snowing",
    "has_fog": "Fog",
    "has_smoke": "Smoke",
    "has_dust": "Dust",
    "has_strong_winds": "Strong winds",
}
SURFACE_FLAGS = {
    "has_dry": "Dry",
    "has_wet": "Wet",
    "has_muddy": "Muddy",
    "has_icy": "Icy",
    "has_snowy": "Snowy",
}

UNKNOWN_SORT_ORDER = 99


def build_date_dimension(crashes: DataFrame) -> DataFrame:
    """Build one row per day through the latest crash year, so rates include zero-crash days."""
    days = crashes.agg(F.max("year").alias("last_year")).select(
        explode(dates.calendar_days("last_year")).alias("full_date")
    )
    month = "month(full_date)"
    weekday = "(weekday(full_date) + 1)"
    return days.select(
        dates.date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month_number"),
        dates.month_name(month).alias("month_name"),
        dates.year_month("full_date").alias("year_month"),
        day("full_date").alias("day_of_month"),
        dates.weekday_number("full_date").alias("day_of_week_number"),
        dates.day_name(weekday).alias("day_name"),
        dates.is_weekend(weekday).alias("is_weekend"),
        dates.day_type(weekday).alias("day_type"),
        dates.season(month).alias("season"),
        dates.is_complete_year("year(full_date)").alias("is_analysis_period"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension with one row per hour of the day."""
    hours = spark.range(0, 24, 1, 1).selectExpr(
        "int(id) AS hour_key", "int(id) AS hour"
    )
    return hours.withColumns(
        {
            "hour_label": dates.hour_label("hour"),
            "time_band": dates.time_band("hour"),
            "time_band_sort": dates.time_band_sort("hour"),
        }
    )


def build_location_dimension(locations: DataFrame) -> DataFrame:
    """Return the labelled locations plus an Unknown member for crashes without a location."""
    unknown_member = {
        **dict.fromkeys(
            ("node_type_desc", "lga_name", "current_lga_name", "dtp_region"), UNKNOWN
        ),
        "location_key": UNKNOWN_KEY,
        "location_label": "Unknown location",
        "is_unincorporated": False,
        "has_coordinates": False,
    }
    return append_literal_rows(locations, unknown_member)


def build_coded_dimension(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension with one member per lookup code."""
    code_col, desc_col = dimension.attributes[:2]
    members = lookup.selectExpr(f"code AS {code_col}", f"description AS {desc_col}")
    dim_df = _assign_surrogate_keys(members, dimension, code_col, {desc_col: UNKNOWN})
    sort_order = coalesce(code_col, lit(UNKNOWN_SORT_ORDER))
    return dim_df.withColumns(
        {**_build_coded_attributes(dimension, code_col), "sort_order": sort_order}
    )


def _build_coded_attributes(dimension: Dimension, code_col: str) -> dict[str, Column]:
    if dimension == star.SEVERITY:
        return {
            "is_fatal": expr(f"({IS_FATAL_CRASH}) IS TRUE"),
            "is_fatal_or_serious": expr(f"({IS_KSI_CRASH}) IS TRUE"),
        }
    if dimension == star.LIGHT:
        return {"is_dark": categories.is_dark(code_col)}
    if dimension == star.GEOMETRY:
        return {"is_intersection": categories.is_intersection(code_col)}
    return {}


def build_speed_zone_dimension(crashes: DataFrame) -> DataFrame:
    """Build a dimension of observed speed zones, distinguishing limits from special codes."""
    desc_sql = (
        "coalesce(speed_limit_kmh || ' km/h', 'Special code ' || speed_zone_code)"
    )
    members = (
        crashes.select("speed_zone_code", "speed_limit_kmh")
        .filter("speed_zone_code IS NOT NULL")
        .distinct()
        .selectExpr(
            "speed_zone_code", f"{desc_sql} AS speed_zone_desc", "speed_limit_kmh"
        )
    )
    dim_df = _assign_surrogate_keys(
        members, star.SPEED_ZONE, "speed_zone_code", {"speed_zone_desc": UNKNOWN}
    )
    return dim_df.withColumns(
        {
            "speed_band": categories.speed_band("speed_limit_kmh"),
            "speed_band_sort": categories.speed_band_sort("speed_limit_kmh"),
        }
    )


def build_weather_dimension(crashes: DataFrame) -> DataFrame:
    """Build a dimension with one member per observed combination of weather conditions."""
    return _build_combination_dimension(crashes, star.WEATHER, "weather", WEATHER_FLAGS)


def build_surface_dimension(crashes: DataFrame) -> DataFrame:
    """Build a dimension with one member per observed combination of surface conditions."""
    return _build_combination_dimension(crashes, star.SURFACE, "surface", SURFACE_FLAGS)


def _build_combination_dimension(
    crashes: DataFrame, dimension: Dimension, name: str, flags: Mapping[str, str]
) -> DataFrame:
    desc_col = f"{name}_desc"
    category_col = f"{name}_category"
    members = (
        crashes.filter(f"{desc_col} IS NOT NULL")
        .groupBy(desc_col, category_col)
        .agg(F.min(f"{name}_count").alias("condition_count"))
    )
    unknown_attrs = {
        desc_col: UNKNOWN,
        category_col: categories.NOT_KNOWN,
        "condition_count": 0,
    }
    return _assign_surrogate_keys(members, dimension, desc_col, unknown_attrs).select(
        dimension.key,
        desc_col,
        "condition_count",
        *(
            col(desc_col).contains(keyword).alias(flag)
            for flag, keyword in flags.items()
        ),
        (col(category_col) == categories.NOT_KNOWN).alias("is_not_known"),
        category_col,
    )


def build_road_user_dimension(code_descriptions: DataFrame) -> DataFrame:
    """Build the road user dimension, merging codes with the same description into one member."""
    members = (
        code_descriptions.filter("description IS NOT NULL")
        .groupBy(col("description").alias("road_user_type_desc"))
        .agg(expr("min(try_cast(code AS INT)) AS sort_order"))
    )
    unknown_attrs = {"road_user_type_desc": UNKNOWN, "sort_order": UNKNOWN_SORT_ORDER}
    return _assign_surrogate_keys(
        members, star.ROAD_USER, "sort_order, road_user_type_desc", unknown_attrs
    )


def build_demographic_dimension(people: DataFrame) -> DataFrame:
    """Build a dimension with one member per observed age group and sex.

    A null sex gets its own member; only a null age group maps to the Unknown member.
    """
    members = (
        people.selectExpr("age_group", "sex AS sex_code")
        .filter("age_group IS NOT NULL")
        .distinct()
        .select(
            "age_group",
            categories.age_group_sort("age_group").alias("age_group_sort"),
            "sex_code",
            categories.sex_desc("sex_code").alias("sex_desc"),
        )
    )
    order_by = "age_group_sort, sex_code NULLS LAST, age_group"
    unknown_attrs = {
        "age_group": UNKNOWN,
        "age_group_sort": categories.MISSING_AGE_SORT,
        "sex_desc": UNKNOWN,
    }
    return _assign_surrogate_keys(members, star.DEMOGRAPHIC, order_by, unknown_attrs)


def build_vehicle_type_dimension(lookup: DataFrame) -> DataFrame:
    """Build the vehicle type dimension, with a "Not applicable" member for pedestrians."""
    members = lookup.select(
        col("code").alias("vehicle_type_code"),
        col("description").alias("vehicle_type_desc"),
        categories.vehicle_category("code").alias("vehicle_category"),
    )
    unknown_attrs = {"vehicle_type_desc": UNKNOWN, "vehicle_category": UNKNOWN}
    pedestrian_member = {
        star.VEHICLE_TYPE.key: NOT_APPLICABLE_KEY,
        "vehicle_type_desc": f"{NOT_APPLICABLE} (pedestrian)",
        "vehicle_category": NOT_APPLICABLE,
    }
    return _assign_surrogate_keys(
        members,
        star.VEHICLE_TYPE,
        "vehicle_type_code",
        unknown_attrs,
        pedestrian_member,
    )


def preserve_surrogate_keys(
    rebuilt_df: DataFrame, previous_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert a rebuilt dimension into ``previous_df``, preserving existing surrogate keys.

    New members get keys above the current maximum. No members are deleted.
    """
    key = dimension.key
    attribute_cols = [name for name in previous_df.columns if name != dimension.key]
    versions = previous_df.withColumn("is_new", lit(False)).unionByName(
        rebuilt_df.withColumn("is_new", lit(True))
    )
    members = versions.groupBy(*dimension.natural_key, least(key, lit(0))).agg(
        expr(f"max({key}) FILTER (WHERE NOT is_new) AS kept_key"),
        expr(f"max({key}) AS place"),
        max_by(struct(attribute_cols), "is_new").alias("member"),
    )
    next_key = "greatest(max(kept_key) OVER (), 0) + row_number() OVER (ORDER BY kept_key, place)"
    dim_df = members.repartition(1).selectExpr(
        f"coalesce(kept_key, {next_key}) {key}", "member.*"
    )
    return dim_df.select(previous_df.columns)


def _assign_surrogate_keys(
    members: DataFrame,
    dimension: Dimension,
    order_by: str,
    unknown_attrs: Mapping[str, object],
    *special_members: Mapping[str, object],
) -> DataFrame:
    """Assign sequential surrogate keys from 1, then append the Unknown and special members."""
    dim_df = members.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS {dimension.key}", "*"
    )
    unknown_member = {dimension.key: UNKNOWN_KEY, **unknown_attrs}
    return append_literal_rows(dim_df, unknown_member, *special_members).coalesce(1)
