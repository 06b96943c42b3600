"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from kerbline.catalog import JOBS
from kerbline.operators.keys import join_many_to_one, count_rows_by_key
from kerbline.operators.ordering import rank_by_counts
from tests.settings import spark_settings

# Simulate large inputs: disable auto-broadcast and lower the skewed partition threshold to 10 KB.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": "32",
}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if (parameters := inspect.signature(job).parameters)["source"].annotation
    == "Source"
    and not {"output_dir", "model_dir", "name"} & set(parameters)
]


def plan_of(rows: DataFrame) -> str:
    with spark_settings(rows.sparkSession, FULL_PATHS_CONF):
        return rows._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(rows: DataFrame) -> str:
    with spark_settings(rows.sparkSession, FULL_PATHS_CONF):
        rows.collect()
    return plan_of(rows).split("\n+- == Initial Plan ==")[0]


def test_many_to_one_join_splits_skewed_partition(spark):
    with spark_settings(spark, AT_SCALE_CONF):
        skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
        )
        parents_df = count_rows_by_key(spark.range(300_000).toDF("k"), ["k"])
        joined_df = join_many_to_one(skewed_df, parents_df, ["k"]).distinct()
        assert "skew=true" in get_executed_plan(
            joined_df.selectExpr("sum(v * row_count)")
        )


@pytest.mark.parametrize(
    "name", ["yearly_crash_summary", "hotspot_locations", "lga_ksi_rates"]
)
def test_crash_file_is_scanned_only_once(spark, sample_folder, name):
    with spark_settings(spark, AT_SCALE_CONF):
        plan = get_executed_plan(JOBS[name](spark, sample_folder))
    assert plan.count("/accident.parquet") == 1


def test_analysis_scans_only_required_staged_files_and_columns(spark, sample_folder):
    plan = plan_of(JOBS["age_group_outcomes"](spark, sample_folder))
    assert sorted(re.findall(r"/(\w+)\.parquet", plan)) == ["accident", "person"]
    assert (
        "struct<accident_no:string,person_id:string,age_group:string,inj_level:string>"
        in plan
    )


def test_ranking_splits_partition_skewed_by_ties(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 1, id % 900) AS crashes"
    )
    with spark_settings(spark, AT_SCALE_CONF):
        ranked_df = rank_by_counts(skewed_df, ["crashes"], {"place": []}).distinct()
        assert "skew=true" in get_executed_plan(ranked_df.selectExpr("sum(id * place)"))
