"""Streaming reconciliation of the crash feed with the late-arriving person feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions import parsing
from kerbline.functions.categories import first_match
from kerbline.operators.summaries import create_empty_like, union_all
from kerbline.sources.files import resolve_output_folder
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.runs import RunStore
from kerbline.sources.schemas import ROW_NUMBER
from kerbline.streaming import feeds

STATUS_TABLE = "crash_status"


def stream_crash_person_match(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each crash's completeness status and return the status table.

    Uses a union and aggregation instead of a stream-stream join. State is limited to a few numbers
    per crash rather than every row of both feeds, and either side can arrive arbitrarily late.
    """
    store = RunStore(spark, resolve_output_folder(spark, output_dir, "person-match"))
    status_table = KeyedTable(store, STATUS_TABLE, "accident_no")
    crashes = feeds.read_feed(spark, source, "accident", files_per_batch).select(
        "accident_no",
        col(ROW_NUMBER).alias("crash_row"),
        parsing.number("no_persons").alias("declared_persons"),
    )
    people = feeds.read_feed(spark, source, "person", files_per_batch).select(
        "accident_no"
    )
    status = first_match(
        [
            ("crash_rows = 0", "orphan"),
            ("person_rows = 0", "awaiting_people"),
            ("person_rows = declared_persons", "complete"),
        ],
        "mismatch",
    )
    status_updates = (
        union_all([crashes, people])
        .filter("accident_no IS NOT NULL")
        .groupBy("accident_no")
        .agg(
            expr("count(crash_row) AS crash_rows"),
            expr("count_if(crash_row IS NULL) AS person_rows"),
            expr("min_by(declared_persons, crash_row) AS declared_persons"),
        )
        .withColumn("status", status)
    )
    feeds.finish(
        feeds.write_stream_to_runs(status_updates, store, "update", status_table.upsert)
    )
    return (
        status_table.current() if store.latest() else create_empty_like(status_updates)
    )
