"""Candidate key discovery: find the columns or column pairs that uniquely identify rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from kerbline.operators.keys import count_rows_by_key

Key = tuple[str, ...]

# Number of rows sampled to prune candidates. Affects performance only, not the result.
SAMPLE_ROWS = 5_000


def candidate_keys(
    rows: DataFrame, max_keys: int = 3, may_repeat: bool = True
) -> tuple[int, list[Key]]:
    """Return the distinct row count and the first ``max_keys`` unique, non-null keys.

    Any null, or any duplicate key across distinct rows, rules out a candidate, so a sample of the
    first rows prunes most of them. The rest are validated against the full table. One pass checks
    single-column keys, and pairs are tried only if none is found. A pair can be unique only if
    each column's cardinality is at least the other's highest value frequency, which prunes more
    pairs. A second pass validates all remaining pairs together.
    """
    single_keys = [(name,) for name in rows.columns]
    sample = [row.asDict() for row in set(rows.take(SAMPLE_ROWS))]
    if not sample:
        return 0, single_keys[:max_keys]
    single_candidates = [
        key for key in single_keys if _is_unique_in_sample(key, sample)
    ]
    pair_candidates = [
        (a, b)
        for a, b in combinations(single_keys, 2)
        if _is_unique_in_sample(a + b, sample)
    ]
    # Skip profiling for pairs with a nearly unique column, as the stats would rarely prune them.
    pair_columns = (
        key
        for pair in pair_candidates
        if set(pair).isdisjoint(single_candidates)
        for key in pair
    )
    keys_to_profile = (
        list(dict.fromkeys([*single_candidates, *pair_columns])) or single_keys[:1]
    )
    column_stats = _spread(rows.distinct() if may_repeat else rows, keys_to_profile)
    total_rows = column_stats[keys_to_profile[0]].total

    def filter_valid_keys(
        candidates: Sequence[Key], stats: Mapping[Key, Row]
    ) -> list[Key]:
        return [
            key
            for key in candidates
            if stats[key].filled and stats[key].values == total_rows
        ]

    def can_form_key(a: Key, b: Key) -> bool:
        cardinality = column_stats[b].values if b in column_stats else total_rows
        return (
            a not in column_stats
            or column_stats[a].filled
            and column_stats[a].commonest <= cardinality
        )

    if keys := filter_valid_keys(single_candidates, column_stats):
        return total_rows, keys[:max_keys]
    viable_pairs = [
        a + b for a, b in pair_candidates if can_form_key(a, b) and can_form_key(b, a)
    ]
    pair_stats = _spread(rows, viable_pairs) if viable_pairs else {}
    return total_rows, filter_valid_keys(viable_pairs, pair_stats)[:max_keys]


def _is_unique_in_sample(key: Key, sample: Sequence[Mapping[str, object]]) -> bool:
    """Return whether the key is non-null and unique in a sample of distinct rows."""
    seen = set()
    for row in sample:
        values = tuple(row[name] for name in key)
        if None in values or values in seen:
            return False
        seen.add(values)
    return True


def _spread(rows: DataFrame, candidates: Sequence[Key]) -> dict[Key, Row]:
    """Profile each candidate key.

    The stats are its distinct count (``values``), highest value frequency (``commonest``), row
    count (``total``) and whether it has no nulls (``filled``).
    """
    stack_args = ", ".join(
        f"{index}, {', '.join(key)}" for index, key in enumerate(candidates)
    )
    stacked_df = rows.selectExpr(f"stack({len(candidates)}, {stack_args})")
    counts_by_candidate = count_rows_by_key(stacked_df, stacked_df.columns).groupBy(
        "col0"
    )
    not_null_expr = " AND ".join(
        f"{name} IS NOT NULL" for name in stacked_df.columns[1:]
    )
    stats_df = counts_by_candidate.agg(
        expr("count(*) AS values"),
        expr("max(row_count) AS commonest"),
        expr("sum(row_count) AS total"),
        expr(f"every({not_null_expr}) AS filled"),
    )
    return {candidates[row.col0]: row for row in stats_df.collect()}
