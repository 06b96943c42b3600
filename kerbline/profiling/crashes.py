"""Profile anomalies and inconsistencies in the raw crash, person and vehicle files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, greatest, substring

from kerbline.functions import parsing
from kerbline.operators.keys import join_many_to_one, count_rows_by_key
from kerbline.operators.summaries import count_where, cross_join_all, explode_into_rows
from kerbline.quality.screening import COUNT_COLUMNS, INJURY_COUNT_COLUMNS
from kerbline.settings import UNKNOWN
from kerbline.sources.staged import StagedTables, StagedSource, open_staged


def crash_field_histograms(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Compute four histograms of the raw crash file in a single scan.

    They show the year offset between the crash number and the date, clustering of times on round
    minutes, low volumes in the latest months, and mismatches between weekday codes and names.
    """
    crash_date = col("crash_date")
    has_id_and_date = (
        parsing.matches("accident_no", parsing.CRASH_NUMBER) & crash_date.isNotNull()
    )
    has_valid_time = parsing.matches("accident_time", parsing.TIME)
    year_offset = expr(
        "string(try_cast(substring(accident_no, 2, 4) AS INT) - year(crash_date))"
    )
    histograms = [
        ("weekday_code", True, col("day_of_week"), col("day_week_desc")),
        ("id_year_offset", has_id_and_date, year_offset, None),
        ("minute", has_valid_time, substring("accident_time", 4, 2), None),
        ("month", crash_date.isNotNull(), substring("accident_date", 1, 7), None),
    ]
    crashes = open_staged(spark, source)["accident"]
    with_date = crashes.withColumn("crash_date", parsing.calendar_date("accident_date"))
    buckets = explode_into_rows(
        with_date, ("profile", "applies", "bucket", "sub_bucket"), histograms
    )
    return count_rows_by_key(
        buckets.filter("applies"), ["profile", "bucket", "sub_bucket"]
    )


def raw_consistency_counts(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Return one row of inconsistency and placeholder counts, ignoring unparseable numbers."""
    staged = open_staged(spark, source)
    manufacture_year = parsing.number("vehicle_year_manuf")
    vehicle_year_checks = {
        "year_blank": "vehicle_year_manuf IS NULL",
        "year_zero": manufacture_year == 0,
        "year_future": manufacture_year > staged.run_date.year,
    }
    person_checks = {
        "age_unknown": f"age_group = '{UNKNOWN}'",
        "sex_unknown": "sex = 'U'",
    }
    return cross_join_all(
        [
            _count_inconsistencies(staged),
            _count_people_with_unmatched_vehicle(staged),
            count_where(staged["person"], person_checks),
            count_where(staged["vehicle"], vehicle_year_checks),
        ]
    )


def _count_inconsistencies(staged: StagedTables) -> DataFrame:
    crashes = staged["accident"].withColumns(
        {
            **{
                name: parsing.number(raw).cast("bigint")
                for name, raw in COUNT_COLUMNS.items()
            },
            "severity_code": parsing.number("severity"),
            "has_negative": greatest(
                *(parsing.matches(raw, "-[0-9]+") for raw in COUNT_COLUMNS.values())
            ),
        }
    )
    fatality_count = count_if(parsing.number("inj_level") == 1).alias("killed_rows")
    people = staged["person"].groupBy("accident_no")
    vehicles = staged["vehicle"].groupBy("accident_no")
    detail_counts = (
        people.agg(expr("count(*) AS person_rows"), fatality_count)
        .join(vehicles.agg(expr("count(*) AS vehicle_rows")), "accident_no", "left")
        .fillna(0)
    )
    return count_where(
        join_many_to_one(crashes, detail_counts, ["accident_no"], "left"),
        {
            "negative_counts": "has_negative",
            "total_mismatch": f"persons_involved <> {' + '.join(INJURY_COUNT_COLUMNS)}",
            "zero_vehicles": "vehicles_involved = 0",
            "fatal_without_death": "severity_code = 1 AND persons_killed = 0",
            "death_not_fatal": "persons_killed > 0 AND severity_code <> 1",
            "serious_without_injury": "severity_code = 2 AND persons_seriously_injured = 0",
            "person_rows_differ": "persons_involved <> person_rows",
            "killed_rows_differ": "persons_killed <> killed_rows",
            "vehicle_rows_differ": "vehicles_involved <> vehicle_rows",
        },
    )


def _count_people_with_unmatched_vehicle(staged: StagedTables) -> DataFrame:
    join_keys = ["accident_no", "vehicle_id"]
    person_counts = count_rows_by_key(
        staged["person"].filter("vehicle_id IS NOT NULL"), join_keys
    )
    unmatched = person_counts.join(
        staged["vehicle"].select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unmatched.selectExpr("coalesce(sum(row_count), 0) AS vehicle_not_found")
