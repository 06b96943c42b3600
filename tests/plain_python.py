"""Pure-Python reference implementations of selected jobs, for small datasets."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from datetime import date, datetime

from kerbline.sources.schemas import (
    DETAIL_KEYS,
    ROW_NUMBER,
    STAGED_COLUMNS,
    column_name,
)
from tests.builders import RawFiles, read_rows


def read_delivered_records(folder: str) -> Iterator[tuple[dict, int, list[str | None]]]:
    """Yield (file, record number, fields) for each record in the valid landing files."""
    for file in {
        row["file_id"]: row for row in read_rows(folder, "landing_file")
    }.values():
        table, _, extension = file["file_name"].rpartition(".")
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        header, *records = list(csv.reader(buffer)) or [[]]
        matches_schema = extension == "csv" and STAGED_COLUMNS.get(table) == tuple(
            map(column_name, header)
        )
        if matches_schema and all(len(record) == len(header) for record in records):
            for record_number, record in enumerate(records, start=1):
                yield file, record_number, [field or None for field in record]


def parse_int(text: str | None, pattern: str = "[0-9]{1,9}") -> int | None:
    return int(text) if re.fullmatch(pattern, text or "") else None


def parse_valid_crash(row: dict[str, str | None]) -> tuple | None:
    """Return (date, time, node, severity, deaths, serious injuries), or None for an invalid row."""
    counts = {
        name: parse_int(text) for name, text in row.items() if name.startswith("no_")
    }
    node_id = parse_int(row["node_id"], "-?[0-9]{1,18}")
    patterns = {
        "accident_no": "T[0-9]{11}",
        "accident_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "accident_time": "([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}",
    }
    if not all(
        re.fullmatch(pattern, row[name] or "") for name, pattern in patterns.items()
    ):
        return None
    if (
        None in (node_id, *counts.values())
        or not "2012" < row["accident_date"] <= "2026-06-30"
    ):
        return None
    if counts["no_persons"] != sum(
        n for name, n in counts.items() if "persons_" in name
    ):
        return None
    try:
        crash_date = date.fromisoformat(row["accident_date"])
    except ValueError:
        return None
    casualties = (counts["no_persons_killed"], counts["no_persons_inj_2"])
    crash_time = f"{row['accident_time']}:00"[:8]
    return (
        crash_date,
        crash_time,
        node_id if node_id > 0 else None,
        parse_int(row["severity"]),
        *casualties,
    )


def apply_amendments(folder: str) -> RawFiles:
    """Return the staged tables after upserting the latest valid delivered record for each key."""

    def get_sort_key(record: tuple) -> tuple:
        file, record_number, _ = record
        return (
            file["source_last_modified"] or datetime.min,
            file["file_id"],
            record_number,
        )

    def get_merge_key(table: str, row: dict) -> tuple:
        return row["accident_no"], row[DETAIL_KEYS.get(table, "accident_no")]

    latest = {table: {} for table in STAGED_COLUMNS}
    for index, (file, _, fields) in enumerate(
        sorted(read_delivered_records(folder), key=get_sort_key)
    ):
        table = file["file_name"].removesuffix(".csv")
        row = {ROW_NUMBER: -index - 1, **dict(zip(STAGED_COLUMNS[table], fields))}
        has_detail_key = table in DETAIL_KEYS and None not in get_merge_key(table, row)
        if has_detail_key or table == "accident" and parse_valid_crash(row):
            latest[table][get_merge_key(table, row)] = row
    files = RawFiles()
    for table, updates in latest.items():
        unchanged = [
            row
            for row in read_rows(folder, table)
            if get_merge_key(table, row) not in updates
        ]
        files.rows[table] = [*unchanged, *updates.values()]
    return files
