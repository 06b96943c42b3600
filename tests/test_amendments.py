"""Tests for upserting amendments into the stored crash table."""

from __future__ import annotations

from datetime import datetime

import pytest

from kerbline.plans.amendments import APPLIED_FILES_TABLE, crash_amendment_upsert
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.landing import open_landing
from kerbline.sources.runs import RunStore
from kerbline.sources.schemas import STAGED_COLUMNS
from tests.builders import make_crash_csv
from tests.comparison import assert_same_rows, query_reference_rows
from tests.plain_python import read_delivered_records, parse_valid_crash


def apply_amendments_sequentially(folder: str) -> list[tuple]:
    snapshot = query_reference_rows(
        folder,
        "SELECT accident_no, 'snapshot', NULL, crash_date, crash_time, node_id, severity_code,"
        " killed, seriously_hurt FROM valid_crash",
    )
    rows_by_key = {row[0]: row for row in snapshot}
    snapshot_keys = set(rows_by_key)
    amendments = sorted(
        (
            file["source_last_modified"] or datetime.min,
            file["file_id"],
            record_number,
            fields,
        )
        for file, record_number, fields in read_delivered_records(folder)
        if file["file_name"] == "accident.csv"
    )
    for _, file_id, _, fields in amendments:
        if values := parse_valid_crash(dict(zip(STAGED_COLUMNS["accident"], fields))):
            origin = "updated" if fields[0] in snapshot_keys else "inserted"
            rows_by_key[fields[0]] = (fields[0], origin, file_id, *values)
    return list(rows_by_key.values())


def test_upsert_keeps_latest_amendment_per_crash(spark, sample_folder):
    merged_rows = crash_amendment_upsert(spark, sample_folder).collect()
    assert {row.origin for row in merged_rows} == {"snapshot", "updated", "inserted"}
    assert_same_rows(merged_rows, apply_amendments_sequentially(sample_folder))


def test_upsert_is_idempotent_and_independent_of_order_and_batching(
    spark, messy_folder, tmp_path
):
    output = str(tmp_path)
    latest_files_df = open_landing(spark, messy_folder).filter("file_id > 32")
    crash_amendment_upsert(
        spark, messy_folder, output, deliveries=latest_files_df, batches=1
    )
    crash_amendment_upsert(spark, messy_folder, output, batches=2)
    run_ids = RunStore(spark, output).published_ids()
    merged_df = crash_amendment_upsert(spark, messy_folder, output)
    assert RunStore(spark, output).published_ids() == run_ids
    assert_same_rows(merged_df.collect(), apply_amendments_sequentially(messy_folder))


def test_restart_resumes_and_quarantines_exactly_once(
    spark, files, tmp_path, monkeypatch
):
    accident_no = files.crash()
    valid_file_id = files.download(
        "accident.csv", make_crash_csv({"accident_no": accident_no, "severity": "2"})
    )
    bad_record_file_id = files.download(
        "accident.csv", make_crash_csv({"accident_no": accident_no, "node_id": "tbc"})
    )
    malformed_file_id = files.download(
        "accident.csv", make_crash_csv({"accident_no": accident_no}) + "a,b\n"
    )
    source = files.write(tmp_path / "in")
    output = str(tmp_path / "out")
    original_upsert = KeyedTable.upsert

    def fail_on_second_batch(table, run, df):
        original_upsert(table, run, df)
        if run.run_id == 3:
            raise OSError("connection lost")

    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_batch)
    with pytest.raises(OSError):
        crash_amendment_upsert(spark, source, output)
    merged_df = crash_amendment_upsert(spark, source, output)

    store = RunStore(spark, output)
    assert_same_rows(
        merged_df.select("origin", "file_id").collect(), [("updated", valid_file_id)]
    )
    assert_same_rows(
        store.history(APPLIED_FILES_TABLE).select("file_id").collect(),
        [(1,), (2,), (3,)],
    )
    assert_same_rows(
        store.history("refused_file").select("file_id").collect(),
        [(malformed_file_id,)],
    )
    quarantined_df = store.history("unsound_record").select(
        "file_id", "node_id", "failed_rules"
    )
    assert_same_rows(quarantined_df.collect(), [(bad_record_file_id, "tbc", ["DQ30"])])
