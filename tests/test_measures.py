"""Test measures under various filters against reference SQL that bypasses the star schema."""

from __future__ import annotations

import pytest

from kerbline.crosscheck import build_crosscheck_sql
from kerbline.dashboard.measures import ad_hoc_measure_query, all_measures
from kerbline.dashboard.pages import dashboard_model_check, dashboard_publish
from kerbline.warehouse import star
from tests.comparison import assert_same_rows, connect_duckdb, query_reference_rows


@pytest.fixture
def stated(sample_folder):
    def query_crosscheck(job_name: str, columns: str, condition: str = "true") -> list:
        select_list = ", ".join(columns.split())
        query = f"SELECT {select_list} FROM ({build_crosscheck_sql(job_name)}) WHERE {condition}"
        return connect_duckdb(sample_folder).execute(query).fetchall()

    return query_crosscheck


@pytest.mark.parametrize(
    "by", [["year", "lga_name"], ["lga_name"], ["lga_name", "sex_desc"]]
)
def test_yoy_includes_groups_that_drop_to_zero(spark, files, tmp_path, by):
    files.whole_crash(accident_date="2023-05-01", node_id="101", lga_name="OSTRAVALE")
    files.whole_crash(accident_date="2024-05-01")
    result_df = ad_hoc_measure_query(
        spark, files.write(tmp_path), ["crashes_yoy"], by, {"year": 2024}
    )
    changes = [(row.lga_name, row.crashes_yoy) for row in result_df.collect()]
    assert sorted(changes) == [("KELVARRA", None), ("OSTRAVALE", -1.0)]


def test_all_measures_evaluate_directly_from_messy_files(spark, messy_folder):
    result_df = ad_hoc_measure_query(spark, messy_folder)
    assert result_df.columns[2:] == list(all_measures()) and len(all_measures()) == 32
    assert_same_rows(
        [
            (*row[:2], row.total_crashes, row.people_involved)
            for row in result_df.collect()
        ],
        query_reference_rows(
            messy_folder,
            "SELECT current_lga, speed_band, count(DISTINCT accident_no), count(person_id)"
            " FROM placed_crash LEFT JOIN kept_person USING (accident_no)"
            " WHERE year <= 2024 GROUP BY ALL",
        ),
    )
