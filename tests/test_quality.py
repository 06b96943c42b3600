"""Test data quality rules, flags and quarantine using synthetic invalid rows."""

from __future__ import annotations

import json
from datetime import date

from kerbline.plans import audits
from kerbline.quality import flags
from kerbline.quality.screening import valid_crashes
from kerbline.sources.schemas import ROW_NUMBER, STAGED_COLUMNS
from kerbline.sources.staged import StagedTables
from tests.builders import make_crash_number, read_rows
from tests.comparison import assert_same_rows, query_reference_rows


def test_rejections_list_all_failed_rules_and_cascade_to_child_rows(
    spark, files, tmp_path
):
    valid_crash = files.crash()
    invalid_crash = files.crash(accident_date="2020-02-30", no_persons="2")
    duplicate_crash = files.crash()
    files.add("accident", duplicate_crash, accident_time="25:00:00")
    files.add("accident", None, node_id="abc")
    for accident_no in (valid_crash, invalid_crash, make_crash_number(999)):
        files.add("person", accident_no)
    files.add("vehicle", valid_crash)
    files.add("vehicle", valid_crash, vehicle_type="13")
    rejected_df = audits.rejected_records(spark, files.write(tmp_path))
    assert_same_rows(
        rejected_df.select("source_table", "accident_no", "rule_id").collect(),
        [
            ("accident", invalid_crash, "DQ02"),
            ("accident", invalid_crash, "DQ07"),
            ("accident", duplicate_crash, "DQ01"),
            ("accident", duplicate_crash, "DQ01"),
            ("accident", duplicate_crash, "DQ03"),
            ("accident", None, "DQ01"),
            ("accident", None, "DQ30"),
            ("person", invalid_crash, "DQ16"),
            ("person", make_crash_number(999), "DQ16"),
            ("vehicle", valid_crash, "DQ27"),
            ("vehicle", valid_crash, "DQ27"),
        ],
    )


def test_quarantine_preserves_raw_records(spark, messy_folder):
    rejected_rows = audits.rejected_records(spark, messy_folder).collect()
    assert_same_rows(
        [row[:4] for row in rejected_rows],
        query_reference_rows(messy_folder, "FROM rejection"),
    )
    raw_records = {
        (table, row.pop(ROW_NUMBER)): row
        for table in STAGED_COLUMNS
        for row in read_rows(messy_folder, table)
    }
    assert all(
        json.loads(row.raw_record) == raw_records[row[:2]] for row in rejected_rows
    )
    reasons = {
        (row.source_table, row.rule_id, row.reason)
        for row in rejected_rows
        if row.reason
    }
    assert len(reasons) == len({reason[:2] for reason in reasons}) == 17


def test_future_date_check_uses_run_date(spark, files, tmp_path):
    files.crash(accident_date="2026-07-01")
    staged = StagedTables(spark, files.write(tmp_path))
    assert valid_crashes(staged).count() == 0
    assert valid_crashes(staged.as_of(date(2026, 7, 1))).count() == 1


def test_crashes_with_quality_warnings_are_flagged_but_not_rejected(
    spark, files, tmp_path
):
    expected = {
        files.whole_crash(): [],
        files.whole_crash(accident_time="00:00"): [],
        files.whole_crash(accident_time="00:00:00", node_id="0"): ["DQ04", "DQ29"],
        files.whole_crash(no_of_vehicles="0", severity="1"): ["DQ08", "DQ09", "DQ21"],
        files.crash(): ["DQ17", "DQ18"],
    }
    flagged_df = audits.crash_quality_flags(spark, files.write(tmp_path))
    assert dict(flagged_df.select("accident_no", "dq_flags").collect()) == expected
