"""Upsert corrections and late-arriving crash records into a stored crash table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, struct

from kerbline.quality.screening import (
    failed_rules,
    is_valid_crash,
    parse_valid_crashes,
    valid_crashes,
)
from kerbline.session import run_concurrently
from kerbline.sources import landing
from kerbline.sources.files import materialise, resolve_output_folder
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.landing import LandingSource, open_landing
from kerbline.sources.runs import RunStore
from kerbline.sources.schemas import ROW_NUMBER
from kerbline.sources.staged import StagedTables, StagedSource, open_staged

APPLIED_FILES_TABLE = "applied_file"

_VALUE_COLUMNS = (
    "crash_date",
    "crash_time",
    "node_id",
    "severity_code",
    "persons_killed",
    "persons_seriously_injured",
)
# Sort key for selecting the latest record. Nulls sort first, so snapshot rows, where all of these
# columns are null, have the lowest precedence.
_PRECEDENCE_COLUMNS = {
    "source_last_modified": "timestamp_ntz",
    "file_id": "bigint",
    ROW_NUMBER: "bigint",
}


def crash_amendment_upsert(
    spark: SparkSession,
    source: StagedSource,
    output_dir: str | None = None,
    deliveries: LandingSource | None = None,
    batches: int = 3,
) -> DataFrame:
    """Apply the delivered ``accident.csv`` files that are still pending, and return the table.

    The table starts as the valid crashes of ``source``, whose folder also holds the deliveries
    unless they are given. Files are applied in up to ``batches`` steps by download time. Each step
    commits its changes, its quarantine and its list of files at once, so a restart resumes after
    the last step. Every stored row remembers its precedence, which makes the outcome independent of
    the order and batching of the files.
    """
    staged = open_staged(spark, source)
    store = RunStore(spark, resolve_output_folder(spark, output_dir, "amendments"))
    table = KeyedTable(store, "crash", "accident_no")
    files = open_landing(spark, staged.folder if deliveries is None else deliveries)
    pending_files = files.filter("file_name = 'accident.csv'")
    latest_run = store.latest()
    if latest_run is not None and APPLIED_FILES_TABLE in latest_run:
        pending_files = pending_files.join(
            store.history(APPLIED_FILES_TABLE), "file_id", "left_anti"
        )

    def write_initial_snapshot() -> None:
        if latest_run is None:
            with store.new_run() as run:
                table.upsert(run, _build_snapshot_rows(staged))

    _, record_batches = run_concurrently(
        spark,
        write_initial_snapshot,
        lambda: _batch_by_download_time(pending_files, batches),
    )
    for records in record_batches:
        _upsert_amendments(table, records, staged)
    return table.current().select("accident_no", "origin", "file_id", *_VALUE_COLUMNS)


def _build_snapshot_rows(staged: StagedTables) -> DataFrame:
    null_precedence_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _PRECEDENCE_COLUMNS.items()
    )
    return valid_crashes(staged).selectExpr(
        "accident_no", "'snapshot' AS origin", *null_precedence_exprs, *_VALUE_COLUMNS
    )


def _batch_by_download_time(files: DataFrame, batches: int) -> list[DataFrame]:
    """Split records into roughly equal batches by download time, keeping each file in one batch."""
    records = materialise(landing.split_into_records(files), "records")
    epoch_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', downloaded_at)"
    )
    percentiles = [i / batches for i in range(batches + 1)]
    earliest, *upper_bounds = records.agg(
        percentile_approx(epoch_seconds, percentiles)
    ).first()[0] or [0]
    bounds = [earliest - 1, *sorted(set(upper_bounds))]
    return [
        records.filter((epoch_seconds > start) & (epoch_seconds <= end))
        for start, end in pairwise(bounds)
    ]


def _upsert_amendments(
    table: KeyedTable, records: DataFrame, staged: StagedTables
) -> None:
    parsed_rows = landing.parse_staged_records(
        records, "accident", "source_last_modified"
    )
    amendments = parse_valid_crashes(parsed_rows, staged.run_date, *_PRECEDENCE_COLUMNS)
    invalid_rows = parsed_rows.filter(~is_valid_crash(staged.run_date))
    applied_files = records.filter(f"{ROW_NUMBER} = 0").select(
        "file_id", "downloaded_at", "refusal"
    )
    with table.store.new_run() as run:
        run_concurrently(
            staged.spark,
            lambda: table.upsert(
                run, _resolve_latest_rows(amendments, table.matching(amendments))
            ),
            lambda: run.write_audit(APPLIED_FILES_TABLE, applied_files),
            lambda: run.write_audit(
                "refused_file", landing.get_rejected_files(records)
            ),
            lambda: run.write_audit(
                "unsound_record",
                invalid_rows.withColumn("failed_rules", failed_rules(staged.run_date)),
            ),
        )


def _resolve_latest_rows(amendments: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return the latest record for each amended crash among its amendments and existing row."""
    incoming_rows = amendments.selectExpr(
        "accident_no", "'inserted' AS origin", *_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS
    )
    return (
        incoming_rows.unionByName(existing_rows)
        .groupBy("accident_no")
        .agg(
            expr("IF(bool_and(origin = 'inserted'), 'inserted', 'updated') AS origin"),
            F.max(struct(*_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS)).alias("latest"),
        )
        .select("accident_no", "origin", "latest.*")
    )
