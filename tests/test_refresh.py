"""Check that an incremental refresh matches a full rebuild from the amended files."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from kerbline.plans import refresh
from kerbline.plans.refresh import apply_deliveries, incremental_star_refresh
from kerbline.sources.deliveries import RECORD_KEYS
from kerbline.sources.landing import open_landing
from kerbline.sources.runs import RunStore
from kerbline.warehouse.access import open_warehouse
from tests.builders import RawFiles, make_crash_csv, make_crash_number, make_table_csv
from tests.comparison import assert_same_rows, query_reference_rows
from tests.plain_python import apply_amendments
from tests.test_query_plans import plan_of

AREA_YEARS_SQL = """
    SELECT year, lga_name, count(*), count_if(is_ksi), sum(killed), count(DISTINCT node_id),
        sum(v), sum(p), sum(v * is_ksi::INT), sum(p * is_ksi::INT)
    FROM placed_crash AS c,
        (SELECT count(*) AS v FROM kept_vehicle WHERE accident_no = c.accident_no),
        (SELECT count(*) AS p FROM kept_person WHERE accident_no = c.accident_no)
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> tuple[str, str, list]:
    """Run two refreshes and return the staged folder, warehouse root and second refresh result."""
    files = RawFiles()
    late_crash = make_crash_number(99)
    # These orphan rows come first, so they determine the LGA once their parent crash arrives.
    files.add("accident_node", late_crash, lga_name="OSTRAVALE")
    files.add("person", late_crash, age_group="18-21")
    unchanged_crash = files.whole_crash()
    moved_crash = files.whole_crash(node_id="101")
    files.add("vehicle", moved_crash)
    files.whole_crash(node_id="102")

    newer_update = {
        "accident_no": moved_crash,
        "node_id": "102",
        "accident_date": "2022-03-07",
    }
    files.download(
        "accident.csv",
        make_crash_csv(newer_update),
        source_last_modified=datetime(2026, 1, 1),
    )
    bus = {"accident_no": moved_crash, "vehicle_type": "08", "vehicle_type_desc": "Bus"}
    files.download(
        "vehicle.csv", make_table_csv("vehicle", bus, {**bus, "vehicle_id": ""})
    )
    files.download("person.csv", "ACCIDENT_NO\n")
    invalid_update = {"accident_no": unchanged_crash, "node_id": "tbc"}
    stale_update = {"accident_no": moved_crash}
    late_insert = {"accident_no": late_crash}
    files.download(
        "accident.csv", make_crash_csv(stale_update, late_insert, invalid_update)
    )

    source = files.write(tmp_path_factory.mktemp("in"))
    root = str(tmp_path_factory.mktemp("out"))
    incremental_star_refresh(
        spark, source, root, open_landing(spark, source).filter("file_id < 4")
    )
    return source, root, incremental_star_refresh(spark, source, root).collect()


def test_lga_totals_reflect_moved_crashes_and_resolved_orphans(refreshed):
    assert refreshed[2] == [
        (2021, "KELVARRA", 3, 1, 0, 0, 1, 1, 1, 0, 0),
        (2021, "OSTRAVALE", 0, 2, 0, 0, 1, 1, 2, 0, 0),
        (2022, "KELVARRA", 0, 1, 0, 0, 1, 1, 1, 0, 0),
    ]


def test_refresh_updates_dimensions_and_hotspots_with_stable_surrogate_keys(
    spark, refreshed
):
    read_table = open_warehouse(spark, refreshed[1]).table
    demographics_df = read_table("dim_person_demographic").select(
        "person_demographic_key", "age_group"
    )
    assert_same_rows(
        demographics_df.collect(), [(-1, "Unknown"), (1, "30-39"), (2, "18-21")]
    )
    assert sorted(
        row.vehicle_type_key for row in read_table("fact_vehicle").collect()
    ) == [1, 1, 2]
    assert sorted(row.location_key for row in read_table("dim_location").collect()) == [
        -1,
        100,
        102,
    ]
    hotspots_df = read_table("location_hotspots").select(
        "node_id", "crashes_all_years", "recent_to_year"
    )
    assert_same_rows(hotspots_df.collect(), [(100, 2, 2022), (102, 2, 2022)])


def test_refresh_writes_only_patches_and_is_idempotent(spark, refreshed):
    source, root, _ = refreshed
    store = RunStore(spark, root)
    warehouse = open_warehouse(spark, root)
    assert apply_deliveries(warehouse, open_landing(spark, source)) is warehouse
    assert store.published_ids() == [1, 2, 3]
    assert warehouse.run.path("fact_crash").startswith(store.folder_of(1))
    assert warehouse.table("fact_crash_patch").count() == 3
    assert [row.file_id for row in store.history("refused_file").collect()] == [3]
    rejected_df = store.history("unusable_record").select(
        "file_id", "source_row_number"
    )
    assert_same_rows(rejected_df.collect(), [(2, 2), (4, 3)])


def test_deliveries_are_upserted_into_affected_slice_only(
    spark, refreshed, tmp_path, monkeypatch
):
    warehouse = open_warehouse(spark, refreshed[1])
    monkeypatch.setattr(refresh, "materialise", lambda df, purpose, **options: df)
    with RunStore(spark, str(tmp_path)).new_run() as run:
        for name in (f"delivered_{table}" for table in RECORD_KEYS):
            run.write("deliveries", name, warehouse.table(name))
        vehicles_df = refresh._build_amended_slice(run, warehouse.staged)["vehicle"]
    joins_outermost_first = re.findall(
        r"Join .*(LeftAnti|LeftSemi)", plan_of(vehicles_df)
    )
    assert joins_outermost_first == ["LeftAnti", "LeftSemi"]
    assert [row.vehicle_type_desc for row in vehicles_df.collect()] == ["Bus"]


def compute_full_refresh(folder: str, tmp_dir) -> list[tuple]:
    before = {row[:2]: row[2] for row in query_reference_rows(folder, AREA_YEARS_SQL)}
    amended_folder = apply_amendments(folder).write(tmp_dir)
    after = {
        row[:2]: row[2:] for row in query_reference_rows(amended_folder, AREA_YEARS_SQL)
    }
    return [
        (*key, before.get(key, 0), *after.get(key, [0] * 8)) for key in before | after
    ]


def test_incremental_refresh_matches_full_rebuild(spark, sample_folder, tmp_path):
    result = incremental_star_refresh(spark, sample_folder).collect()
    assert_same_rows(result, compute_full_refresh(sample_folder, tmp_path))
