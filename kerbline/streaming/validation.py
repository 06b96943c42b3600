"""Streaming validation of crash records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from kerbline.functions import parsing
from kerbline.functions.dates import year_month
from kerbline.functions.tallies import IS_FATAL_CRASH, IS_KSI_CRASH
from kerbline.operators.summaries import create_empty_like
from kerbline.quality.screening import failed_rules, is_valid_crash
from kerbline.settings import DEFAULT_RUN_DATE
from kerbline.sources.files import resolve_output_folder
from kerbline.sources.runs import RunStore
from kerbline.streaming import feeds

TOTALS_TABLE = "monthly_totals"


def stream_crash_validation(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate new crash rows, quarantine invalid ones and return the monthly totals.

    Validation is row-level, so duplicate crash numbers are not detected. Valid rows are written to
    ``rows/verdict=accepted``; invalid rows go to ``rows/verdict=quarantined`` with their
    ``failed_rules``.
    """
    output_path = resolve_output_folder(spark, output_dir, "crash-validation")
    feed = feeds.read_feed(spark, source, "accident", files_per_batch)
    validated_df = feed.withColumn("is_sound", is_valid_crash(run_date))
    classified_df = validated_df.withColumns(
        {
            "failed_rules": when(~col("is_sound"), failed_rules(run_date)),
            "verdict": expr("IF(is_sound, 'accepted', 'quarantined')"),
        }
    ).drop("is_sound")
    writer = classified_df.writeStream.format("parquet").partitionBy("verdict")
    totals = _aggregate_monthly_totals(validated_df)
    store = RunStore(spark, f"{output_path}/totals")
    feeds.finish(
        feeds.start(
            writer.option("path", f"{output_path}/rows"),
            f"{output_path}/rows_checkpoint",
        ),
        feeds.write_stream_to_runs(
            totals,
            store,
            "complete",
            lambda run, df: run.write("tables", TOTALS_TABLE, df),
        ),
    )
    return (
        store.open().read(TOTALS_TABLE) if store.latest() else create_empty_like(totals)
    )


def _aggregate_monthly_totals(validated_df: DataFrame) -> DataFrame:
    typed_df = validated_df.withColumns(
        {
            "crash_date": parsing.calendar_date("accident_date"),
            "severity_code": parsing.number("severity"),
            "killed": parsing.number("no_persons_killed"),
        }
    )
    month = coalesce(year_month("crash_date"), lit("unknown"))
    return typed_df.groupBy(month.alias("year_month")).agg(
        expr("count(*) AS rows_seen"),
        expr("count_if(NOT is_sound) AS rows_quarantined"),
        expr("count_if(is_sound) AS rows_accepted"),
        expr(f"count_if(is_sound AND {IS_FATAL_CRASH}) AS fatal_rows"),
        expr(f"count_if(is_sound AND {IS_KSI_CRASH}) AS ksi_rows"),
        expr("sum(IF(is_sound, killed, 0)) AS persons_killed"),
    )
