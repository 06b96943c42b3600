"""Test that wide rows are not sorted or shuffled when keys or aggregates are sufficient."""

from __future__ import annotations

import re

import pytest

from kerbline.operators.comparison import diff_row_digests
from kerbline.plans.analysis_batch import analysis_batch_publish
from kerbline.plans.audits import quality_report_summary
from kerbline.sources.schemas import DETAIL_KEYS
from kerbline.warehouse.access import Warehouse, open_warehouse
from kerbline.warehouse.conditions import CONDITIONS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.test_query_plans import get_executed_plan, plan_of


class JobInterrupted(Exception):
    """Raised to abort a job just before it stores its first tables."""


def capture_detail_plans(job, spark, source_dir: str, monkeypatch) -> str:
    """Return the person and vehicle query plans at the job's first `Warehouse.store` call."""

    def interrupt(warehouse: Warehouse, *_: str) -> None:
        detail_dfs = (warehouse.person_details(), warehouse.vehicle_details())
        raise JobInterrupted("".join(map(plan_of, detail_dfs)))

    monkeypatch.setattr(Warehouse, "store", interrupt)
    with pytest.raises(JobInterrupted) as exc_info:
        job(spark, source_dir)
    return str(exc_info.value)


def is_filtered_scan(plan: str) -> bool:
    return "FileScan" in plan and "Sort" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("are_few", [True, False])
def test_precomputing_unusable_keys_does_not_change_results(
    spark, messy_folder, monkeypatch, are_few
):
    if not are_few:
        monkeypatch.setattr("kerbline.operators.keys.MAX_BROADCAST_KEYS", 0)
    baseline = open_warehouse(spark, messy_folder)
    precomputed = Warehouse(baseline.staged)
    precomputed.find_unusable_keys(*DETAIL_KEYS)
    assert not baseline.staged.unusable_keys
    for get_details in (Warehouse.person_details, Warehouse.vehicle_details):
        assert ("Broadcast" in plan_of(get_details(precomputed))) == are_few
        assert_same_rows(
            get_details(precomputed).collect(), get_details(baseline).collect()
        )


def test_diff_of_equal_tables_does_not_shuffle_digests(spark):
    df = spark.range(5000).selectExpr("string(id % 4000) AS a", "string(NULL) AS b")
    diff_df = diff_row_digests(df, df.select("b", "a"))
    assert "hashpartitioning" not in get_executed_plan(diff_df)
    assert diff_df.collect() == []


def test_diff_detects_changed_missing_and_duplicate_rows(spark):
    common_df = spark.range(5000).selectExpr("string(id) AS a", "'x' AS b")
    left_df = make_df(
        spark,
        "a string, b string",
        [("1", "x"), ("1", "x"), ("lost", "x"), ("e", None)],
    )
    right_df = make_df(spark, "a string, b string", [("e", "")])
    diff_df = diff_row_digests(common_df.union(left_df), common_df.union(right_df))
    assert sorted(row.surplus for row in diff_df.collect()) == [-1, 1, 1, 2]


def test_analysis_batch_does_not_sort_or_shuffle_detail_rows(
    spark, messy_folder, monkeypatch
):
    plans = capture_detail_plans(
        analysis_batch_publish, spark, messy_folder, monkeypatch
    )
    assert is_filtered_scan(plans)


def test_quality_report_does_not_sort_or_shuffle_detail_rows(
    spark, messy_folder, monkeypatch
):
    plans = capture_detail_plans(
        quality_report_summary, spark, messy_folder, monkeypatch
    )
    assert is_filtered_scan(plans)
