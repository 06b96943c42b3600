"""Builders for small staged test datasets. All crashes, people and places are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.summaries import create_literal_df
from kerbline.sources.schemas import ROW_NUMBER, STAGED_COLUMNS

_SHEET_COLUMNS = [f"column_{position}" for position in range(1, 28)]

SCHEMAS = {
    **{
        table: pa.schema(
            [(ROW_NUMBER, pa.int64()), *((name, pa.string()) for name in columns)]
        )
        for table, columns in STAGED_COLUMNS.items()
    },
    "population_sheet": pa.schema(
        [("sheet_row", pa.int64()), *((name, pa.string()) for name in _SHEET_COLUMNS)]
    ),
    "landing_file": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "url": pa.string(),
            "listed_bytes": pa.int64(),
            "source_last_modified": pa.timestamp("us"),
            "downloaded_at": pa.timestamp("us"),
            "content": pa.string(),
        }
    ),
}

# One default row per table; together they describe a crash that passes every data quality rule.
CLEAN_ROWS = {
    "accident": {
        "accident_date": "2021-03-01",
        "accident_time": "08:30:00",
        "accident_type": "1",
        "accident_type_desc": "Collision",
        "day_of_week": "2",
        "day_week_desc": "Monday",
        "dca_code": "110",
        "dca_desc": "Cross traffic",
        "light_condition": "1",
        "node_id": "100",
        "no_of_vehicles": "1",
        "no_persons_killed": "0",
        "no_persons_inj_2": "0",
        "no_persons_inj_3": "1",
        "no_persons_not_inj": "0",
        "no_persons": "1",
        "road_geometry": "1",
        "road_geometry_desc": "Crossroads",
        "severity": "3",
        "speed_zone": "060",
    },
    "accident_event": {"event_seq_no": "1", "event_type": "C"},
    "accident_location": {"node_id": "100", "road_name": "QUILL", "road_type": "ROAD"},
    "accident_node": {
        "node_id": "100",
        "node_type": "I",
        "lga_name": "KELVARRA",
        "deg_urban_name": "TOWN",
        "latitude": "-37.5",
        "longitude": "145.0",
        "postcode_crash": "9000",
    },
    "atmospheric_cond": {"atmosph_cond": "1", "atmosph_cond_desc": "Clear"},
    "road_surface_cond": {"surface_cond": "1", "surface_cond_desc": "Dry"},
    "sub_dca": {"sub_dca_code": "A01", "sub_dca_code_desc": "Straight ahead"},
    "person": {
        "person_id": "A",
        "vehicle_id": "A",
        "sex": "F",
        "age_group": "30-39",
        "inj_level": "3",
        "inj_level_desc": "Hurt",
        "road_user_type": "2",
        "road_user_type_desc": "Motorists",
    },
    "vehicle": {
        "vehicle_id": "A",
        "vehicle_year_manuf": "2015",
        "vehicle_type": "01",
        "vehicle_type_desc": "Car",
    },
    "crash_lite": {
        "light_condition": "Day",
        "severity": "Some harm",
        "lga_name": "KELVARRA",
        "dtp_region": "EAST",
        "latitude": "-37.5",
        "longitude": "145.0",
        "fatality": "0",
    },
}


def make_crash_number(serial: int) -> str:
    return f"T2021{serial:07d}"


class RawFiles:
    """Collects raw rows and writes them as a staged folder."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}
        self._serials = count(1)
        self._row_numbers = count(1)

    def add(self, table: str, accident_no: str | None, **overrides: str | None) -> None:
        """Add the table's default row with ``overrides`` applied."""
        row = {**CLEAN_ROWS[table], "accident_no": accident_no, **overrides}
        self.rows[table].append({**row, ROW_NUMBER: next(self._row_numbers)})

    def crash(self, **overrides: str | None) -> str:
        """Add a row to the accident table only and return its crash number."""
        accident_no = make_crash_number(next(self._serials))
        self.add("accident", accident_no, **overrides)
        return accident_no

    def whole_crash(self, **overrides: str | None) -> str:
        """Add a crash with one row per staged table, applying ``overrides`` to matching columns."""
        accident_no = make_crash_number(next(self._serials))
        for table, columns in STAGED_COLUMNS.items():
            description_columns = (
                ("severity", "light_condition") if table == "crash_lite" else ()
            )
            table_overrides = {
                k: v
                for k, v in overrides.items()
                if k in columns and k not in description_columns
            }
            self.add(table, accident_no, **table_overrides)
        return accident_no

    def population(
        self, code: str | None, name: str | None, cells: list[str | None]
    ) -> None:
        sheet = self.rows["population_sheet"]
        sheet.append(
            {
                "sheet_row": len(sheet) + 1,
                **dict(zip(_SHEET_COLUMNS, [code, name, *cells])),
            }
        )

    def download(self, file_name: str, content: str, **overrides: object) -> int:
        """Add a downloaded file dated one day after the previous one and return its id."""
        file_id = len(self.rows["landing_file"]) + 1
        self.rows["landing_file"].append(
            {
                "file_id": file_id,
                "file_name": file_name,
                "url": f"https://portal.example/{file_name}",
                "downloaded_at": datetime(2026, 3, 1) + timedelta(days=file_id),
                "content": content,
                **overrides,
            }
        )
        return file_id

    def write(self, folder: Path) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for table, rows in self.rows.items():
            write_rows(folder / f"{table}.parquet", table, rows)
        return str(folder)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_crash_csv(*row_overrides: dict[str, str]) -> str:
    return make_table_csv("accident", *row_overrides)


def make_table_csv(table: str, *row_overrides: dict[str, str]) -> str:
    """Return CSV text with one record per set of overrides, based on the table's default row."""
    columns = STAGED_COLUMNS[table]
    rows = ({**CLEAN_ROWS[table], **overrides} for overrides in row_overrides)
    records = (",".join(row.get(name, "") for name in columns) for row in rows)
    return "\n".join([",".join(columns).upper(), *records]) + "\n"


def write_snapshot(builder: RawFiles, folder: Path) -> None:
    folder.mkdir()
    for table, columns in STAGED_COLUMNS.items():
        with open(
            folder / f"{table}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            records = (
                [row.get(name) for name in columns] for row in builder.rows[table]
            )
            csv.writer(file).writerows([[name.upper() for name in columns], *records])


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, spread over three partitions."""
    columns = [field.split()[0] for field in schema.split(",")]
    records = [dict(zip(columns, row)) for row in rows]
    return create_literal_df(spark, records, f"struct<{schema}>").repartition(3)
