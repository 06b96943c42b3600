"""Candidate key discovery for the raw files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.candidate_keys import candidate_keys
from kerbline.operators.summaries import create_literal_df
from kerbline.quality.screening import get_accepted_rows, valid_crashes
from kerbline.session import map_concurrently
from kerbline.sources.files import materialise
from kerbline.sources.schemas import DETAIL_KEYS, ROW_NUMBER, STAGED_COLUMNS
from kerbline.sources.staged import StagedSource, open_staged

RAW, KEPT = "raw", "kept"

_SCHEMA = "struct<table_name string, scope string, distinct_rows bigint, candidate_keys array<string>>"


def raw_candidate_keys(
    spark: SparkSession, source: StagedSource, scopes: Sequence[str] = (RAW, KEPT)
) -> DataFrame:
    """Find up to three one- or two-column candidate keys per file, for raw and accepted rows.

    Exact duplicate rows are counted once.
    """
    staged = open_staged(spark, source)
    valid_ids = None
    if KEPT in scopes:
        valid_ids = materialise(
            valid_crashes(staged).select("crash_id"), "valid-crashes"
        )

    def discover_keys(table_and_scope: tuple[str, str]) -> dict[str, object]:
        table, scope = table_and_scope
        df = (
            get_accepted_rows(staged, table, valid_ids)
            if scope == KEPT
            else staged[table]
        )
        is_deduplicated = scope == KEPT and table in ("accident", *DETAIL_KEYS)
        distinct_rows, keys = candidate_keys(
            df.drop(ROW_NUMBER), may_repeat=not is_deduplicated
        )
        return {
            "table_name": table,
            "scope": scope,
            "distinct_rows": distinct_rows,
            "candidate_keys": [",".join(key) for key in keys],
        }

    return create_literal_df(
        spark,
        map_concurrently(spark, discover_keys, product(STAGED_COLUMNS, scopes)),
        _SCHEMA,
    )
