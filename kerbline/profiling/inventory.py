"""Inventory of a raw delivery: an initial profile of every file, before any modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.profiling.columns import build_column_profile, raw_value_frequencies
from kerbline.profiling.coverage import child_table_coverage
from kerbline.profiling.keys import RAW, raw_candidate_keys
from kerbline.session import run_concurrently
from kerbline.sources.runs import publish_run
from kerbline.sources.staged import StagedSource, open_staged


def raw_file_inventory(
    spark: SparkSession, source: StagedSource, output_dir: str | None = None
) -> DataFrame:
    """Publish column profiles, keys, value frequencies and coverage; return one row per file."""
    staged = open_staged(spark, source)
    with publish_run(spark, output_dir, "inventory") as run:
        column_profile, key_profile, *_ = run_concurrently(
            spark,
            lambda: run.write("inventory", "columns", build_column_profile(staged)),
            lambda: run.write(
                "inventory", "keys", raw_candidate_keys(spark, staged, [RAW])
            ),
            lambda: run.write(
                "inventory", "frequencies", raw_value_frequencies(spark, staged)
            ),
            lambda: run.write(
                "inventory", "coverage", child_table_coverage(spark, staged)
            ),
        )
        file_summary = (
            column_profile.join(key_profile, "table_name")
            .groupBy("table_name", "row_count")
            .agg(
                expr("int(count(*)) AS column_count"),
                expr("max(row_count - distinct_rows) AS duplicate_rows"),
                expr("sum(nulls) AS null_cells"),
                expr("int(count_if(nulls = row_count)) AS empty_columns"),
                expr("int(count_if(nulls = 0)) AS complete_columns"),
            )
        )
        return run.write("inventory", "files", file_summary)
