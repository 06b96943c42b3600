"""Sessionize the crash stream by location to detect crashes that occur in quick succession."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.operators.recurrence import merge_intervals
from kerbline.operators.summaries import create_empty_like
from kerbline.quality.screening import parse_valid_crashes
from kerbline.settings import DEFAULT_RUN_DATE
from kerbline.sources.files import resolve_output_folder
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.runs import Run, RunStore
from kerbline.streaming import feeds

RUNS_TABLE = "location_runs"
MAX_GAP_DAYS = 30


def stream_location_crash_runs(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
    min_crashes: int = 3,
) -> DataFrame:
    """Update and return crash runs: consecutive crashes at one location at most 30 days apart.

    Runs below ``min_crashes`` are also stored, since a late-arriving crash may extend or merge
    them. The table holds at most 12 runs per location and year, regardless of the crash count.
    """
    store = RunStore(spark, resolve_output_folder(spark, output_dir, "crash-runs"))
    table = KeyedTable(store, RUNS_TABLE, "node_id")
    stream_df = feeds.read_feed(spark, source, "accident", files_per_batch)
    valid_df = parse_valid_crashes(stream_df, run_date).filter("node_id IS NOT NULL")
    deduped_df = feeds.deduplicate_stream_keys(
        valid_df, ["node_id", "crash_date", "crash_id"]
    )

    def upsert_batch(run: Run, batch_df: DataFrame) -> None:
        new_crashes_df = run.write("work", "new_crash", batch_df)
        table.upsert(
            run, _merge_location_runs(new_crashes_df, table.matching(new_crashes_df))
        )

    feeds.finish(feeds.write_stream_to_runs(deduped_df, store, "update", upsert_batch))
    runs_df = (
        table.current()
        if store.latest()
        else _merge_location_runs(create_empty_like(deduped_df), None)
    )
    return runs_df.selectExpr("node_id", "inline(runs)").filter(
        col("crashes") >= min_crashes
    )


def _merge_location_runs(
    new_crashes_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Merge new crashes into existing runs and return all runs for the affected locations."""
    intervals_df = (
        new_crashes_df.groupBy("node_id", "crash_date")
        .count()
        .selectExpr(
            "node_id",
            "crash_date AS first_date",
            "crash_date AS last_date",
            "count AS crashes",
        )
    )
    if existing_df is not None:
        intervals_df = intervals_df.unionByName(
            existing_df.selectExpr("node_id", "inline(runs)")
        )
    return (
        merge_intervals(intervals_df, "node_id", "crashes", MAX_GAP_DAYS)
        .groupBy("node_id")
        .agg(expr("collect_list(struct(first_date, last_date, crashes)) AS runs"))
    )
