"""Each stream must reach the batch answer whatever the order, batching and interruptions."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.catalog import JOB_GROUPS
from kerbline.sources.runs import SUCCEEDED, RunStore
from kerbline.streaming.crash_runs import stream_location_crash_runs
from kerbline.streaming.node_dedup import stream_node_dedup
from kerbline.streaming.person_match import stream_crash_person_match
from kerbline.streaming.validation import stream_crash_validation
from tests.builders import RawFiles, read_rows, write_rows
from tests.comparison import assert_matches_sql, assert_same_rows

FEEDS = ("accident", "accident_node", "person")


def write_delivery(folder: Path, name: str, rows: dict[str, list[dict]]) -> str:
    for table in FEEDS:
        write_rows(folder / f"{table}.parquet" / f"{name}.parquet", table, rows[table])
    return str(folder)


def write_incremental_delivery(folder: Path, name: str, files: RawFiles) -> str:
    source = write_delivery(folder, name, files.rows)
    for table in FEEDS:
        files.rows[table].clear()
    return source


@pytest.mark.parametrize("job", JOB_GROUPS["streaming"])
def test_a_stream_resumes_without_losing_or_doubling(
    spark, messy_folder, tmp_path, monkeypatch, job
):
    whole = {table: read_rows(messy_folder, table) for table in FEEDS}
    output = str(tmp_path / "out")
    append = RunStore._append

    def deliver_part(part: int) -> str:
        return write_delivery(
            tmp_path / "in", str(part), {t: rows[part::3] for t, rows in whole.items()}
        )

    def die_before_one_commit_and_after_the_next(store, record):
        if (record.run_id, record.status) == (2, SUCCEEDED):
            raise OSError("stopped with the batch written but not published")
        append(store, record)
        if (record.run_id, record.status) == (3, SUCCEEDED):
            raise OSError("stopped with the batch published but not checkpointed")

    monkeypatch.setattr(RunStore, "_append", die_before_one_commit_and_after_the_next)
    deliver_part(2)
    source = deliver_part(0)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped with the batch"):
            job(spark, source, output, files_per_batch=1)
    deliver_part(1)
    assert_matches_sql(
        job(spark, source, output, files_per_batch=1), job.__name__, messy_folder
    )


@pytest.mark.parametrize("job", JOB_GROUPS["streaming"])
def test_a_stream_has_no_rows_before_its_first_file(spark, tmp_path, job):
    for table in FEEDS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOB_GROUPS["streaming"])
def test_a_missing_feed_is_an_error(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="has no feed"):
        job(spark, str(tmp_path / "mistyped"))


def test_unsound_rows_are_quarantined_with_their_rules(spark, files, tmp_path):
    sound = files.crash()
    unsound = files.crash(accident_time="noon", node_id="tbc")
    stream_crash_validation(spark, files.write(tmp_path / "in"), str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert_same_rows(
        rows.select("verdict", "accident_no", "failed_rules").collect(),
        [("accepted", sound, None), ("quarantined", unsound, ["DQ03", "DQ30"])],
    )


def test_dropped_repeats_are_logged(spark, files, tmp_path, caplog):
    caplog.set_level(logging.INFO, "kerbline.streaming")
    for name, latitudes in (
        ("first", ["-37", "-37", None]),
        ("second", ["-37", None, "-37.0"]),
    ):
        for latitude in latitudes:
            files.add("accident_node", "T1", latitude=latitude)
        source = write_incremental_delivery(tmp_path / "in", name, files)
        distinct = stream_node_dedup(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        distinct.select("latitude").collect(), [("-37",), (None,), ("-37.0",)]
    )
    assert [message for message in caplog.messages if message.startswith("batch")] == [
        "batch 0: dropped 1 repeated node rows",
        "batch 1: dropped 2 repeated node rows",
    ]


def test_a_status_changes_when_the_other_feed_catches_up(spark, files, tmp_path):
    def statuses(name: str) -> list:
        source = write_incremental_delivery(tmp_path / "in", name, files)
        table = stream_crash_person_match(spark, source, str(tmp_path / "out"))
        return [row.status for row in sorted(table.collect())]

    files.add("accident", "A")
    files.add("person", "B")
    assert statuses("first") == ["awaiting_people", "orphan"]
    files.add("person", "A")
    files.add("accident", "B", no_persons="2")
    assert statuses("second") == ["complete", "mismatch"]


def test_a_late_crash_joins_two_runs(spark, files, tmp_path):
    def runs_after(name: str, *days: str) -> list:
        for day in days:
            files.crash(accident_date=f"2021-{day}")
        source = write_incremental_delivery(tmp_path / "in", name, files)
        return stream_location_crash_runs(
            spark, source, str(tmp_path / "out")
        ).collect()

    first = runs_after("first", "01-01", "01-01", "01-02", "03-03", "03-04")
    assert_same_rows(first, [(100, date(2021, 1, 1), date(2021, 1, 2), 3)])
    assert_same_rows(
        runs_after("late", "02-01"), [(100, date(2021, 1, 1), date(2021, 3, 4), 6)]
    )
