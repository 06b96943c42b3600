"""Test the core and star schema table builders on small, hand-written datasets."""

from __future__ import annotations

from kerbline.plans import rebuilds
from kerbline.sources.runs import read_published
from tests.builders import make_crash_number
from tests.comparison import assert_same_rows


def test_node_coordinates_come_from_single_source(spark, files, tmp_path):
    files.whole_crash(node_id="1")
    files.add("crash_lite", files.crash(node_id="2"), latitude=None, lga_name="FIRST")
    files.add(
        "crash_lite", files.crash(node_id="02"), latitude="-36", lga_name="(PLACED)"
    )
    files.crash(node_id="3")
    invalid_coords_crash_no = files.crash(node_id="4")
    files.add("accident_node", make_crash_number(999), node_id="4", lga_name="ORPHAN")
    files.add(
        "accident_node",
        invalid_coords_crash_no,
        node_id="4",
        latitude="0",
        lga_name=None,
    )
    files.add("accident_node", invalid_coords_crash_no, node_id="4", lga_name="LATER")
    files.add("accident_node", invalid_coords_crash_no, node_id="5")
    files.add("crash_lite", invalid_coords_crash_no)
    files.whole_crash(node_id="-1")
    nodes_df = rebuilds.core_node(spark, files.write(tmp_path))
    columns = (
        "latitude",
        "coordinate_source",
        "dq_flags",
        "lga_name",
        "is_unincorporated",
    )
    assert_same_rows(
        nodes_df.select("node_id", *columns).collect(),
        [
            (1, -37.5, "node", [], "KELVARRA", False),
            (2, -36.0, "lite", [], "(PLACED)", True),
            (3, None, "none", ["DQ13"], None, None),
            (4, None, "none", ["DQ14"], "KELVARRA", False),
        ],
    )


def test_location_labels_are_built_from_road_names(spark, files, tmp_path):
    files.whole_crash(node_id="1", road_name_int="HIGH", road_type_int="STREET")
    files.whole_crash(node_id="2", road_type_int="STREET")
    files.whole_crash(node_id="3", road_name=None)
    locations_df = rebuilds.dim_location(spark, files.write(tmp_path))
    assert_same_rows(
        locations_df.select("location_key", "road_name", "location_label").collect(),
        [
            (1, "QUILL ROAD", "QUILL ROAD / HIGH STREET"),
            (2, "QUILL ROAD", "QUILL ROAD"),
            (3, "ROAD", "Unnamed road (node 3)"),
            (-1, None, "Unknown location"),
        ],
    )


def test_multiple_conditions_do_not_duplicate_crash_facts(spark, files, tmp_path):
    multi_weather_crash_no = files.crash()
    no_weather_crash_no = files.crash(node_id="-1", severity="x")
    files.add(
        "atmospheric_cond",
        multi_weather_crash_no,
        atmosph_cond="7",
        atmosph_cond_desc="Strong winds",
    )
    files.add(
        "atmospheric_cond",
        multi_weather_crash_no,
        atmosph_cond="2",
        atmosph_cond_desc="Raining",
    )
    output = str(tmp_path / "out")
    resolved_df = rebuilds.fact_crash(spark, files.write(tmp_path / "in"), output)
    assert_same_rows(
        resolved_df.select("accident_no", "weather_desc").collect(),
        [
            (multi_weather_crash_no, "Raining + Strong winds"),
            (no_weather_crash_no, "Unknown"),
        ],
    )
    published_df = read_published(spark, output, "fact_crash")
    assert_same_rows(
        published_df.select(
            "date_key", "location_key", "severity_key", "weather_key"
        ).collect(),
        [(20210301, 100, 1, 1), (20210301, -1, -1, -1)],
    )
    assert read_published(spark, output, "dim_time").count() == 24


def test_person_facts_map_to_special_dimension_members(spark, files, tmp_path):
    crash_no = files.whole_crash()
    pedestrian_fields = {"road_user_type": "1", "road_user_type_desc": "Pedestrians"}
    files.add(
        "person",
        crash_no,
        person_id="B",
        vehicle_id=None,
        age_group="Unknown",
        sex=None,
        **pedestrian_fields,
    )
    files.add(
        "person",
        crash_no,
        person_id="C",
        vehicle_id="Z",
        age_group=None,
        **pedestrian_fields,
    )
    files.add("person", crash_no, person_id="D", vehicle_id="Z")
    output = str(tmp_path / "out")
    rebuilds.fact_person(spark, files.write(tmp_path / "in"), output)
    facts_df = read_published(spark, output, "fact_person")
    assert_same_rows(
        facts_df.select(
            "person_id", "vehicle_type_key", "person_demographic_key"
        ).collect(),
        [("A", 1, 1), ("B", -2, 2), ("C", -2, -1), ("D", -1, 1)],
    )
    assert_same_rows(
        read_published(spark, output, "person")
        .select("vehicle_id", "dq_flags")
        .collect(),
        [("A", []), (None, []), (None, ["DQ19", "DQ20"]), (None, ["DQ19"])],
    )


def test_vehicle_age_is_clamped_to_zero_and_null_for_invalid_years(
    spark, files, tmp_path
):
    age_by_year = {"2015": 6, "2022": 0, "1900": None, "2027": None, None: None}
    expected = {
        files.whole_crash(vehicle_year_manuf=year): age
        for year, age in age_by_year.items()
    }
    vehicles_df = rebuilds.fact_vehicle(spark, files.write(tmp_path))
    assert (
        dict(vehicles_df.select("accident_no", "vehicle_age_years").collect())
        == expected
    )


def test_codes_with_missing_or_conflicting_descriptions_are_reported(
    spark, files, tmp_path, caplog
):
    files.whole_crash()
    files.whole_crash(accident_type="01", accident_type_desc="Crash")
    files.crash(severity="4")
    rebuilds.code_lookups(spark, files.write(tmp_path / "in"), str(tmp_path / "out"))
    violations_df = read_published(
        spark, str(tmp_path / "out"), "lookup_violation"
    ).drop("run_id")
    assert_same_rows(
        violations_df.collect(),
        [("accident_type", "1", "Collision", 2), ("severity", "4", None, 0)],
    )
    assert "2 codes" in caplog.text
