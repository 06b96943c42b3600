"""Crash involvement and injury outcomes by vehicle and road user, for complete years only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode_outer, expr

from kerbline.functions.categories import age_group_sort
from kerbline.functions.dates import in_years
from kerbline.functions.ratios import (
    percent,
    percent_of_total,
    rank_by,
    ratio,
    rounded_ratio,
)
from kerbline.functions.tallies import rollup_aggregates, metric_aggregates
from kerbline.operators.keys import disable_broadcast, count_rows_by_key
from kerbline.operators.summaries import summarise
from kerbline.settings import COMPLETE_YEARS, UNKNOWN
from kerbline.warehouse.access import Source, open_warehouse

NO_OTHER_VEHICLE = "No other vehicle"


def vehicle_involvement(
    spark: SparkSession, source: Source, min_vehicles: int = 100
) -> DataFrame:
    """Return involvement counts and crash severity by vehicle category.

    Severity is measured per crash: a truck that seriously injures a cyclist is in a serious crash.
    """
    vehicles = open_warehouse(spark, source).vehicles().filter(in_years(COMPLETE_YEARS))
    aggregates = metric_aggregates(
        "vehicles_involved", "vehicles_in_ksi_crash", "vehicles_in_fatal_crash"
    )
    fatal_crash_rate = rounded_ratio(
        "vehicles_in_fatal_crash", "vehicles_involved", per=1000
    )
    return (
        summarise(vehicles, ["vehicle_category"], aggregates)
        .filter(col("vehicles_involved") >= min_vehicles)
        .select(
            "vehicle_category",
            "vehicles_involved",
            percent_of_total("vehicles_involved").alias("share_pct"),
            percent("vehicles_in_ksi_crash", "vehicles_involved").alias(
                "in_ksi_crash_pct"
            ),
            fatal_crash_rate.alias("in_fatal_crash_per_1000"),
            rank_by("vehicles_in_ksi_crash / vehicles_involved").alias("ksi_rank"),
        )
        .orderBy(desc("vehicles_involved"), "vehicle_category")
    )


def occupant_injury_by_vehicle(
    spark: SparkSession, source: Source, min_people: int = 100
) -> DataFrame:
    """Return the share of occupants killed or seriously injured, by vehicle category."""
    return (
        _summarise_outcomes(
            open_warehouse(spark, source).occupants(), "vehicle_category"
        )
        .filter(col("people") >= min_people)
        .select(
            "vehicle_category",
            "people",
            "killed",
            col("people_ksi").alias("killed_or_seriously_injured"),
            "ksi_pct",
            rank_by("people_ksi / people").alias("ksi_rank"),
        )
    )


def harm_to_others_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return injury outcomes by a person's own vehicle category and the counterpart's category.

    A person counts once per category among the other vehicles in their crash. Both sides are
    pre-aggregated by crash and category to avoid join fan-out on multi-vehicle crashes. The person
    side determines which crashes are included, so vehicles need no join to the crash table.
    """
    warehouse = open_warehouse(spark, source)
    vehicle_counts = (
        count_rows_by_key(warehouse.vehicle_details(), ["crash_id", "vehicle_category"])
        .groupBy("crash_id")
        .agg(expr("collect_list(struct(vehicle_category AS kind, row_count)) AS fleet"))
    )
    person_counts = (
        warehouse.table("person")
        .filter(in_years(COMPLETE_YEARS))
        .withColumnRenamed("vehicle_category", "person_category")
        .groupBy(
            "crash_id", "person_category", expr("vehicle_id IS NOT NULL AS is_aboard")
        )
        .agg(*metric_aggregates("people", "people_killed", "people_ksi"))
    )
    counterparts_sql = "filter(fleet, f -> f.row_count > int(is_aboard AND f.kind = person_category)).kind"
    category_pairs = (
        person_counts.join(disable_broadcast(vehicle_counts), "crash_id", "left")
        .withColumn("counterpart_category", explode_outer(expr(counterparts_sql)))
        .fillna(NO_OTHER_VEHICLE, ["counterpart_category"])
    )
    group_cols = ["person_category", "counterpart_category"]
    crash_count = expr("count(DISTINCT crash_id) AS crashes")
    return (
        summarise(
            category_pairs,
            group_cols,
            [crash_count, *rollup_aggregates("people", "people_killed", "people_ksi")],
        )
        .withColumnRenamed("people_killed", "killed")
        .withColumn("people_ksi_share", ratio("people_ksi", "people"))
        .withColumn("killed_per_1000", ratio("killed", "people", per=1000))
        .orderBy(group_cols)
    )


def age_group_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each age group's share of the people involved and its injury outcomes."""
    return (
        _summarise_outcomes(open_warehouse(spark, source).people(), "age_group")
        .select(
            "age_group",
            age_group_sort("age_group").alias("age_group_sort"),
            "people",
            percent_of_total("people").alias("share_pct"),
            "killed",
            "ksi_pct",
        )
        .fillna(UNKNOWN, ["age_group"])
        .orderBy("age_group_sort", "age_group")
    )


def road_user_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each road user type's share of the people involved with its share of deaths."""
    people = (
        open_warehouse(spark, source).people().fillna(UNKNOWN, ["road_user_type_desc"])
    )
    return _summarise_outcomes(people, "road_user_type_desc").select(
        "road_user_type_desc",
        "people",
        percent_of_total("people").alias("share_of_people_pct"),
        "killed",
        percent_of_total("killed").alias("share_of_deaths_pct"),
        rounded_ratio("killed", "people", per=1000).alias("killed_per_1000"),
        "ksi_pct",
        rank_by("people_ksi / people").alias("ksi_rank"),
    )


def _summarise_outcomes(people: DataFrame, group_col: str) -> DataFrame:
    complete_year_people = people.filter(in_years(COMPLETE_YEARS))
    return (
        summarise(
            complete_year_people,
            [group_col],
            metric_aggregates("people", "people_killed", "people_ksi"),
        )
        .withColumnRenamed("people_killed", "killed")
        .withColumn("ksi_pct", percent("people_ksi", "people"))
    )
