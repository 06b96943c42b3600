"""Test profiling jobs that have no plain SQL equivalent against brute-force results."""

from __future__ import annotations

import random
from decimal import Context, Decimal
from itertools import combinations

import pytest

from kerbline.functions.parsing import differ_beyond_tolerance
from kerbline.profiling.columns import approx_column_cardinality, raw_value_frequencies
from kerbline.profiling.keys import raw_candidate_keys
from kerbline.sources.schemas import STAGED_COLUMNS
from tests.builders import make_df, read_rows
from tests.comparison import assert_matches_sql, assert_same_rows, query_reference_rows

SCOPES = {
    "raw": "SELECT table_name, cells FROM raw_row",
    "kept": """
        SELECT table_name, cells FROM raw_row AS r SEMI JOIN valid_crash USING (accident_no)
        ANTI JOIN rejection AS j
            ON j.source_table = r.table_name AND j.source_row_number = r.source_row_number""",
}


def brute_force_candidate_keys(rows: set[tuple], columns: tuple[str, ...]) -> list[str]:
    non_null_indices = [
        i for i in range(len(columns)) if all(row[i] is not None for row in rows)
    ]
    for key_size in (1, 2):
        keys = [
            ",".join(columns[i] for i in key)
            for key in combinations(non_null_indices, key_size)
            if len({(row[key[0]], row[key[-1]]) for row in rows}) == len(rows)
        ]
        if keys:
            return keys[:3]
    return []


@pytest.mark.parametrize("data", ["messy_folder", "sample_folder", "empty_folder"])
def test_candidate_keys_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = []
    for scope, query in SCOPES.items():
        scope_rows = query_reference_rows(folder, query)
        for table, columns in STAGED_COLUMNS.items():
            rows = {tuple(cells) for name, cells in scope_rows if name == table}
            expected.append(
                (table, scope, len(rows), brute_force_candidate_keys(rows, columns))
            )
    assert_same_rows(raw_candidate_keys(spark, folder).collect(), expected)


@pytest.mark.parametrize("data", ["messy_folder", "sample_folder", "empty_folder"])
def test_estimated_cardinalities_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    tables = {table: read_rows(folder, table) for table in STAGED_COLUMNS}
    estimates = approx_column_cardinality(spark, folder).collect()
    assert len(estimates) == sum(map(len, STAGED_COLUMNS.values()))
    for table, column, non_null_count, distinct_count in estimates:
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert non_null_count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05)


def test_values_first_seen_late_in_file_count_towards_cardinality_limit(
    spark, files, tmp_path
):
    for i in range(1500):
        tail_value = max(0, i - 1487)
        files.add(
            "sub_dca",
            None,
            sub_dca_code=str(tail_value),
            sub_dca_seq=str(tail_value) if tail_value else None,
        )
    folder = files.write(tmp_path)
    frequencies_df = raw_value_frequencies(spark, folder)
    profiled_columns = {row.column_name for row in frequencies_df.collect()}
    assert "sub_dca_seq" in profiled_columns and "sub_dca_code" not in profiled_columns
    assert_matches_sql(frequencies_df, "raw_value_frequencies", folder)


def test_tolerance_check_is_exact_at_arbitrary_precision(spark):
    rng = random.Random(3)
    decimal_ctx = Context(prec=200)
    pairs = [
        ("1000000000.0001", "1000000000"),
        ("-37.500100000000000000000000002", "-37.500000000000000000000000001"),
        ("-0.00005", "000.00005"),
        ("-0.00005", "0.000051"),
        ("9" * 45 + ".99995", "1" + "0" * 45),
    ]
    for _ in range(300):
        base = Decimal(f"{rng.randint(-(10**40), 10**40)}e-{rng.randint(0, 45)}")
        delta = decimal_ctx.add(Decimal("0.0001"), Decimal(f"{rng.randint(-1, 1)}e-50"))
        pairs.append(rng.sample([f"{base:f}", f"{decimal_ctx.add(base, delta):f}"], 2))
    df = make_df(spark, "a string, b string", pairs)
    for a, b, exceeds_tolerance in df.select(
        "*", differ_beyond_tolerance("a", "b", "0.0001")
    ).collect():
        assert exceeds_tolerance == (
            decimal_ctx.abs(decimal_ctx.subtract(Decimal(a), Decimal(b)))
            > Decimal("0.0001")
        )
