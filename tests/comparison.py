"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbline.crosscheck import build_crosscheck_sql, with_shared_ctes


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, job_name: str, folder: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as the job's cross-check query."""
    with connect_duckdb(folder) as connection:
        expected = connection.execute(build_crosscheck_sql(job_name))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def query_reference_rows(folder: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB with the shared cross-check CTEs available and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(with_shared_ctes(query)).fetchall()
