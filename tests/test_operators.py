"""Test the DataFrame operators against naive Python implementations."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from kerbline.operators import candidate_keys as key_search
from kerbline.operators.combinations import (
    build_combination_signature,
    find_most_common_combination,
)
from kerbline.operators.keys import (
    diff_rows,
    deduplicate_keep_first,
    filter_unique_keys,
)
from kerbline.operators.ordering import (
    add_row_numbers,
    rank_by_counts,
    top_with_ties,
    with_previous_row,
)
from kerbline.operators.recurrence import compute_gap_frequencies, merge_intervals
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.settings import spark_settings


def date_from_offset(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def test_filter_unique_keys_drops_all_rows_with_duplicate_keys(spark):
    df = make_df(
        spark, "k int, v string", [(1, "a"), (1, "a"), (2, None), (3, "b"), (3, "c")]
    )
    assert_same_rows(filter_unique_keys(df, ["k"]).collect(), [(2, None)])


def test_deduplicate_keep_first_preserves_nulls_in_first_row(spark):
    df = make_df(
        spark,
        "k int, n int, a string, b string",
        [(1, 5, "x", "y"), (1, -2, None, "z")],
    )
    assert_same_rows(deduplicate_keep_first(df, "k", "n").collect(), [(1, None, "z")])


def test_diff_rows_reports_count_differences_in_both_directions(spark):
    left_df = make_df(spark, "v string", [("a",), ("a",), (None,), ("b",)])
    right_df = make_df(spark, "v string", [("a",), (None,), ("b",), ("c",)])
    assert_same_rows(diff_rows(left_df, right_df).collect(), [("a", 1), ("c", -1)])


def test_rank_by_counts_matches_brute_force_ranks(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice("xy"), rng.randrange(4), rng.randrange(3)) for i in range(200)
    ]
    ranked_df = rank_by_counts(
        make_df(spark, "id int, area string, a int, b int", rows),
        ["a", "b"],
        {"overall": [], "local": ["area"]},
    )
    expected = [
        (
            row[0],
            1 + sum(other[2:] > row[2:] for other in rows),
            1 + sum(other[2:] > row[2:] for other in rows if other[1] == row[1]),
        )
        for row in rows
    ]
    assert_same_rows(ranked_df.select("id", "overall", "local").collect(), expected)


@pytest.mark.parametrize(
    ("count", "kept"), [(1, [9]), (2, [9, 5, 5]), (10, [9, 5, 5, 1])]
)
def test_top_with_ties_keeps_ties_at_cutoff(spark, count, kept):
    df = make_df(spark, "n int", [(1,), (5,), (9,), (5,), (None,)])
    assert_same_rows(top_with_ties(df, "n", count).collect(), [(n,) for n in kept])


def test_row_numbers_are_consecutive_across_blocks(spark):
    values = random.Random(2).sample(range(1000), 300)
    df = make_df(spark, "v int", [(v,) for v in values])
    numbered_df = add_row_numbers(df, expr("v DIV 37"), ["v"], "position")
    assert_same_rows(
        numbered_df.collect(), [(v, i) for i, v in enumerate(sorted(values), start=1)]
    )


def test_with_previous_row_crosses_range_partitions_but_not_keys(spark):
    keys = "a" + "b" * 150 + "c" * 3
    rows = [(key, i, i % 3 or None) for i, key in enumerate(keys)]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lagged_df = with_previous_row(
            make_df(spark, "k string, at int, v int", rows), "k", ["at"], ["v"]
        )
    expected = [
        (i, *rows[i - 1][1:]) if key == keys[i - 1] else (i, None, None)
        for key, i, _ in rows
    ]
    assert_same_rows(
        lagged_df.selectExpr("at", "predecessor.at", "predecessor.v").collect(),
        expected,
    )


def test_same_day_events_have_zero_day_gaps(spark):
    daily_counts_df = make_df(
        spark,
        "k int, d date, n bigint",
        [
            (1, date_from_offset(0), 3),
            (1, date_from_offset(10), 1),
            (2, date_from_offset(4), 1),
        ],
    )
    gaps_df = compute_gap_frequencies(daily_counts_df, "k", "d", "n").select(
        "k", "gap_days", "gaps"
    )
    assert_same_rows(
        gaps_df.collect(), [(1, None, 1), (1, 0, 2), (1, 10, 1), (2, None, 1)]
    )


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [(0, 100, 5), (10, 10, 1), (130, 130, 1), (161, 161, 2)]
    rows = [
        (1, date_from_offset(start), date_from_offset(end), n)
        for start, end, n in intervals
    ]
    intervals_df = make_df(
        spark, "k int, first_date date, last_date date, n bigint", rows
    )
    assert_same_rows(
        merge_intervals(intervals_df, "k", "n", 30).collect(),
        [
            (1, date_from_offset(0), date_from_offset(130), 7),
            (1, date_from_offset(161), date_from_offset(161), 2),
        ],
    )


def test_combinations_with_same_concatenated_string_are_counted_together(spark):
    values_by_owner = [
        ["a", "b+c"],
        ["a", "b+c"],
        ["a+b", "c"],
        ["a+b", "c"],
        *[["x", "y"]] * 3,
    ]
    rows = [
        ("spelt", owner, value, 1)
        for owner, values in enumerate(values_by_owner)
        for value in values
    ]
    rows += [("tied", 1, "b", 2), ("tied", 2, "a", 3)]
    rows += [("blank", 1, None, 2), ("blank", 2, "", 1), ("blank", 2, None, 1)]
    rows += [("blank", 3, "z", 2), ("blank", 4, "z", 2)]
    values = make_df(
        spark, "subject string, owner int, value string, times bigint", rows
    )
    signatures_df = values.groupBy("subject", "owner").agg(
        *build_combination_signature("+")
    )
    assert_same_rows(
        find_most_common_combination(values, signatures_df, "+").collect(),
        [("spelt", "a+b+c", 4), ("tied", "a+a+a", 1), ("blank", "", 2)],
    )


def test_key_search_rejects_key_with_duplicate_in_last_row(spark):
    last_id = 6_000
    df = spark.range(0, last_id + 1, 1, 1).selectExpr(
        f"string(id % {last_id}) AS nearly",
        "string(id DIV 2) AS half",
        "string(id % 2) AS side",
    )
    assert key_search.candidate_keys(df.union(df)) == (
        last_id + 1,
        [("nearly", "half"), ("half", "side")],
    )


def test_key_search_needs_no_extra_pass_for_leading_duplicates(spark, monkeypatch):
    passes, original_spread = [], key_search._spread
    monkeypatch.setattr(
        key_search, "_spread", lambda *args: passes.append(1) or original_spread(*args)
    )
    column_exprs = (
        f"string(greatest(id, 0) DIV {n + 1} % 10) AS c{n}" for n in range(12)
    )
    df = spark.range(-3_000, 100, 1, 1).selectExpr(*column_exprs)
    assert key_search.candidate_keys(df) == (100, [("c0", "c9")]) and len(passes) == 2


def test_key_search_skips_counting_columns_with_known_duplicates_or_nulls(
    spark, monkeypatch
):
    counted_keys = []
    original_spread = key_search._spread
    monkeypatch.setattr(
        key_search,
        "_spread",
        lambda df, keys: counted_keys.extend(keys) or original_spread(df, keys),
    )
    df = spark.range(100).selectExpr("id % 7 AS a", "nullif(id, 3) AS b", "id AS c")
    assert key_search.candidate_keys(df) == (100, [("c",)]) and counted_keys == [("c",)]


def test_key_search_rejects_key_with_duplicate_or_null_outside_sample(spark):
    last_id = 2 * key_search.SAMPLE_ROWS + 1
    df = spark.range(0, last_id + 1, 1, 1).selectExpr(
        f"id % {last_id} AS a", f"nullif(id, {last_id}) AS b", "id % 2 AS c", "0L AS d"
    )
    assert key_search.candidate_keys(df) == (last_id + 1, [("a", "c")])
