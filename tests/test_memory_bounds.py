"""Tables that grow with the input must not be loaded in full on the driver or in a single task."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from kerbline.analyses.hotspots import rank_locations
from kerbline.catalog import JOBS
from kerbline.models.injury_risk import build_model_inputs
from kerbline.operators.keys import build_null_safe_condition
from kerbline.warehouse.access import Warehouse, open_warehouse
from kerbline.warehouse.conditions import CONDITIONS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.settings import spark_settings
from tests.test_query_plans import plan_of


@pytest.fixture
def staged(spark, sample_folder) -> Iterator[Warehouse]:
    """Open the sample warehouse with an auto-broadcast threshold above every table's size."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        yield open_warehouse(spark, sample_folder)


def find_unbounded_broadcast_keys(df: DataFrame) -> list[str]:
    """Return the crash and location keys used as broadcast join keys in the physical plan."""
    key_pattern = "crash_id|accident_no|node_id|location_key"
    return re.findall(
        rf"BroadcastHashJoin \[(?:coalesce\(|xxhash64\()?({key_pattern})#", plan_of(df)
    )


@pytest.mark.parametrize("table", [condition.table for condition in CONDITIONS])
def test_condition_joins_do_not_broadcast_crashes(staged, table):
    assert not find_unbounded_broadcast_keys(staged.table(table))


def test_vehicle_outcomes_do_not_broadcast_crashes_or_vehicles(spark, staged):
    assert not find_unbounded_broadcast_keys(
        JOBS["vehicle_type_year_outcomes"](spark, staged, expose=False)
    )


def test_fact_person_broadcasts_only_code_lookups(staged):
    assert not find_unbounded_broadcast_keys(staged.table("fact_person"))


def test_person_joins_do_not_broadcast_crashes_or_vehicles(staged):
    assert not find_unbounded_broadcast_keys(staged.table("person"))


@pytest.mark.parametrize("table", ["valid_crash", "crash", "vehicle", "node"])
def test_core_tables_do_not_broadcast_crashes_or_locations(staged, table):
    assert not find_unbounded_broadcast_keys(staged.table(table))


def test_screened_once_avoids_rescanning_crash_file(staged):
    screened = staged.screened_once()
    assert "/accident.parquet" not in plan_of(screened.table("vehicle"))
    assert_same_rows(screened.valid_crashes.collect(), staged.valid_crashes.collect())


def test_harm_matrix_does_not_broadcast_vehicles_or_per_crash_aggregates(spark, staged):
    assert not find_unbounded_broadcast_keys(
        JOBS["harm_to_others_matrix"](spark, staged)
    )


def test_occupant_injuries_do_not_broadcast_crashes_or_vehicles(spark, staged):
    assert not find_unbounded_broadcast_keys(
        JOBS["occupant_injury_by_vehicle"](spark, staged)
    )


def test_lga_ranking_does_not_broadcast_locations(spark, staged):
    assert not find_unbounded_broadcast_keys(JOBS["lga_crash_ranking"](spark, staged))


@pytest.mark.parametrize(
    "name", ["dashboard_overview_kpis", "cross_fact_risk_measures"]
)
def test_vehicle_filter_does_not_broadcast_crash_level_rows(spark, staged, name):
    assert not find_unbounded_broadcast_keys(JOBS[name](spark, staged))


def test_hotspot_ranking_does_not_broadcast_locations(staged):
    assert not find_unbounded_broadcast_keys(rank_locations(staged))


def test_risk_model_does_not_broadcast_crashes_or_vehicles(staged):
    assert not find_unbounded_broadcast_keys(build_model_inputs(staged))


def get_broadcast_keys(df: DataFrame) -> list[str]:
    """Return the build-side keys of the broadcast hash joins in the physical plan."""
    return re.findall(r"HashedRelationBroadcastMode\(List\((.*)\),false\)", plan_of(df))


def is_single_hash_key(key: str) -> bool:
    return re.fullmatch(r"xxhash64\([^()]*\)", key) is not None


def test_null_safe_join_handles_hash_collisions(spark):
    # A null leaves a hash unchanged, so the first two rows collide.
    rows = [("a", None), (None, "a"), (None, None), ("a", "a")]
    left_df, right_df = (
        make_df(spark, f"{prefix}1 string, {prefix}2 string", rows) for prefix in "xy"
    )
    joined_df = left_df.join(
        right_df, build_null_safe_condition({"x1": "y1", "x2": "y2"})
    )
    assert_same_rows(joined_df.collect(), [row * 2 for row in rows])
