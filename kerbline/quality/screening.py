"""Validate raw rows before they are loaded into the warehouse.

A *valid crash* is a row that passes row-level validation and has a unique crash number. A row of
another table is *accepted* if its crash is valid and, in a detail table, its key is unique within
that crash. All rows with a duplicate key are rejected, because there is no way to tell which one is
correct.

Tables are joined on ``crash_id``, the digits of the crash number as a bigint, which is much cheaper
to hash, sort and shuffle than the string.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbline.functions import parsing
from kerbline.functions.categories import matching_names
from kerbline.functions.dates import clock_text
from kerbline.operators.keys import (
    allow_broadcast_if_small,
    disable_broadcast,
    join_many_to_one,
    count_rows_by_key,
    build_null_safe_condition,
    filter_unique_keys,
)
from kerbline.session import map_concurrently
from kerbline.settings import FIRST_DATE
from kerbline.sources.files import materialise
from kerbline.sources.schemas import DETAIL_KEYS
from kerbline.sources.staged import StagedTables

CRASH_ID_EXPR = "try_cast(substring(accident_no, 2, 11) AS BIGINT)"
CRASH_NUMBER_EXPR = "concat('T', lpad(crash_id, 11, '0'))"
DETAIL_KEY_COLUMNS = ("accident_no", "detail_key")

# Mappings from typed crash columns to their raw source columns.
INJURY_COUNT_COLUMNS = {
    "persons_killed": "no_persons_killed",
    "persons_seriously_injured": "no_persons_inj_2",
    "persons_other_injury": "no_persons_inj_3",
    "persons_not_injured": "no_persons_not_inj",
}
COUNT_COLUMNS = {
    "vehicles_involved": "no_of_vehicles",
    **INJURY_COUNT_COLUMNS,
    "persons_involved": "no_persons",
}
CODE_COLUMNS = {
    "accident_type_code": "accident_type",
    "dca_code": "dca_code",
    "light_condition_code": "light_condition",
    "road_geometry_code": "road_geometry",
    "severity_code": "severity",
    "police_attend_code": "police_attend",
}

# SQL expressions for the crash fields that nearly every analysis uses. They assume a validated row.
_CORE_FIELD_EXPRS = {
    "crash_date": "try_cast(accident_date AS DATE)",
    "node_id": "try_cast(node_id AS BIGINT)",
    "severity_code": "severity_code",
    "persons_killed": "try_cast(no_persons_killed AS INT)",
    "persons_seriously_injured": "try_cast(no_persons_inj_2 AS INT)",
}

# Maps each staged table name to its materialised ``count_orphaned_ids`` result.
OrphansByTable = Mapping[str, DataFrame]


@dataclass(frozen=True)
class _ValidationRule:
    """Patterns that raw columns must match, and a SQL condition that their values must satisfy."""

    patterns: Mapping[str, str]
    condition: str = "true"


def _build_validation_rules(run_date: date) -> dict[str, _ValidationRule]:
    """Return the row-level crash validation rules, keyed by rule id."""
    cast_count = "bigint(try_cast({} AS INT))".format
    person_counts_match = f"{cast_count('no_persons')} = {' + '.join(map(cast_count, INJURY_COUNT_COLUMNS.values()))}"
    date_in_range = f"{_CORE_FIELD_EXPRS['crash_date']} BETWEEN DATE'{FIRST_DATE}' AND DATE'{run_date:%Y-%m-%d}'"
    return {
        "DQ01": _ValidationRule({"accident_no": parsing.CRASH_NUMBER}),
        "DQ02": _ValidationRule({"accident_date": parsing.DATE}, date_in_range),
        "DQ03": _ValidationRule({"accident_time": parsing.TIME}),
        "DQ07": _ValidationRule(
            dict.fromkeys(COUNT_COLUMNS.values(), parsing.NUMBER), person_counts_match
        ),
        "DQ30": _ValidationRule({"node_id": parsing.NODE_ID}),
    }


def _satisfies_rules(*rules: _ValidationRule) -> Column:
    patterns = {
        name: pattern for rule in rules for name, pattern in rule.patterns.items()
    }
    conditions = " AND ".join(rule.condition for rule in rules)
    return parsing.all_match(patterns) & F.expr(f"({conditions}) IS TRUE")


def is_valid_crash(run_date: date) -> Column:
    """Return whether a raw crash row passes row-level validation; never null."""
    return _satisfies_rules(*_build_validation_rules(run_date).values())


def build_violation_conditions(run_date: date) -> dict[str, Column]:
    """Map each rule id to a non-null condition that is true when a raw crash row violates it."""
    return {
        rule_id: ~_satisfies_rules(rule)
        for rule_id, rule in _build_validation_rules(run_date).items()
    }


def failed_rules(run_date: date) -> Column:
    """Return the ids of the validation rules that a raw crash row fails."""
    return matching_names(build_violation_conditions(run_date))


def try_parse_crash_id() -> Column:
    """Parse a raw row's ``crash_id``, returning null if its crash number is null or malformed."""
    return when(
        parsing.matches("accident_no", parsing.CRASH_NUMBER), F.expr(CRASH_ID_EXPR)
    )


def with_crash_id(df: DataFrame) -> DataFrame:
    """Add ``crash_id``, dropping the rows whose crash number is null or malformed.

    The coalesce marks the id as non-nullable, so Spark does not add null filters when joining on it.
    """
    well_formed_df = df.filter(parsing.matches("accident_no", parsing.CRASH_NUMBER))
    return well_formed_df.selectExpr(f"coalesce({CRASH_ID_EXPR}, 0) AS crash_id", "*")


def parse_valid_crashes(
    df: DataFrame, run_date: date, *passthrough_columns: str
) -> DataFrame:
    """Parse the raw crash rows that pass row-level validation, without checking for duplicates."""
    return _drop_invalid_crashes(_cast_crash_rows(df, run_date, *passthrough_columns))


def valid_crashes(staged: StagedTables) -> DataFrame:
    """Return one typed row per valid crash, using one scan and one shuffle."""
    return _drop_invalid_crashes(
        filter_unique_keys(
            _cast_crash_rows(staged["accident"], staged.run_date), ["crash_id"]
        )
    )


@cache
def _parse_crash_fields() -> Mapping[str, Column]:
    return {
        **{
            name: parsing.number(raw_name)
            for name, raw_name in (CODE_COLUMNS | COUNT_COLUMNS).items()
        },
        "clock": parsing.clock_number("accident_time"),
        "at_midnight": F.expr("accident_time = '00:00:00'"),
        "speed_zone_code": col("speed_zone"),
        "speed_limit_kmh": parsing.speed_limit("speed_zone"),
        "road_management_authority": col("rma"),
    }


def _cast_crash_rows(
    df: DataFrame, run_date: date, *passthrough_columns: str
) -> DataFrame:
    """Cast raw crash rows. Invalid rows get null core fields but remain for duplicate detection."""
    non_key_rules = [
        rule
        for rule_id, rule in _build_validation_rules(run_date).items()
        if rule_id != "DQ01"
    ]
    fields = _parse_crash_fields()
    flagged_df = with_crash_id(df).withColumns(
        {**fields, "is_sound": _satisfies_rules(*non_key_rules)}
    )
    core_exprs = (
        f"IF(is_sound, {expr}, NULL) AS {name}"
        for name, expr in _CORE_FIELD_EXPRS.items()
    )
    other_columns = (name for name in fields if name not in _CORE_FIELD_EXPRS)
    return flagged_df.selectExpr(
        "crash_id", *core_exprs, *other_columns, *passthrough_columns
    )


def _drop_invalid_crashes(typed_df: DataFrame) -> DataFrame:
    """Drop rows whose core fields are all null and add the derived columns.

    Filtering on every core field prevents column pruning from removing any of them. A query that
    uses the crashes several times then has identical shuffles, which Spark runs once and reuses.
    """
    derived_columns = {
        "accident_no": F.expr(CRASH_NUMBER_EXPR),
        "year": F.expr("year(crash_date)"),
        "hour": F.expr("CAST(clock DIV 10000 AS INT)"),
        "crash_time": clock_text("clock"),
        "node_id": F.expr("IF(node_id > 0, node_id, NULL)"),
    }
    return (
        typed_df.dropna(how="all", subset=list(_CORE_FIELD_EXPRS))
        .withColumns(derived_columns)
        .drop("clock")
    )


def find_invalid_detail_keys(df: DataFrame) -> DataFrame:
    """Return each ``detail_key`` that is null or duplicated within a crash, with its ``row_count``."""
    is_duplicate = "accident_no IS NOT NULL AND row_count > 1"
    return count_rows_by_key(df, DETAIL_KEY_COLUMNS).filter(
        f"detail_key IS NULL OR {is_duplicate}"
    )


def with_invalid_keys(staged: StagedTables, tables: Sequence[str]) -> StagedTables:
    """Return a copy of ``staged`` with invalid keys precomputed for the given detail ``tables``."""

    def materialise_invalid_keys(table: str) -> DataFrame:
        keys = (
            staged[table]
            .select("accident_no", DETAIL_KEYS[table])
            .toDF(*DETAIL_KEY_COLUMNS)
        )
        invalid_keys = find_invalid_detail_keys(keys).hint("rebalance")
        return allow_broadcast_if_small(materialise(invalid_keys, "unusable-keys"))

    staged_copy = staged.with_tables({})
    staged_copy.unusable_keys.update(
        zip(tables, map_concurrently(staged.spark, materialise_invalid_keys, tables))
    )
    return staged_copy


def select_unique_details(
    staged: StagedTables, table: str, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Select ``crash_id``, the key and ``columns`` from detail rows with a unique, non-null key.

    Each column is an expression or the name of a raw column to pass through. Invalid crashes are
    filtered out by the join that every caller already performs. If the table's invalid keys are
    precomputed and small enough to broadcast, its rows are neither sorted nor shuffled.
    """
    key = DETAIL_KEYS[table]
    keyed_df = with_crash_id(staged[table]).filter(f"{key} IS NOT NULL")
    column_exprs = {
        name: F.expr(column) if isinstance(column, str) else column
        for name, column in columns.items()
    }
    selected_df = keyed_df.withColumns(column_exprs).selectExpr(
        "crash_id", key, *columns
    )
    if table not in staged.unusable_keys:
        return filter_unique_keys(selected_df, ["crash_id", key])
    invalid_keys = with_crash_id(staged.unusable_keys[table]).selectExpr(
        "crash_id AS _id", "detail_key"
    )
    return selected_df.join(
        invalid_keys,
        build_null_safe_condition({"crash_id": "_id", key: "detail_key"}),
        "left_anti",
    )


def count_orphaned_ids(df: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each ``crash_id``, including null, that matches no valid crash."""
    id_counts = count_rows_by_key(
        df.select(try_parse_crash_id().alias("crash_id")), ["crash_id"]
    )
    return id_counts.join(disable_broadcast(crashes), "crash_id", "left_anti")


def find_orphans(
    staged: StagedTables, tables: Sequence[str], crashes: DataFrame
) -> OrphansByTable:
    """Materialise the orphaned ids of each of ``tables``, given the valid ``crashes``."""

    def materialise_orphans(table: str) -> DataFrame:
        orphans = count_orphaned_ids(staged[table], crashes).hint("rebalance")
        return allow_broadcast_if_small(materialise(orphans, "orphans"))

    return dict(
        zip(tables, map_concurrently(staged.spark, materialise_orphans, tables))
    )


def drop_orphans(
    df: DataFrame, crashes: DataFrame, orphans: DataFrame | None
) -> DataFrame:
    """Drop rows without a valid crash, avoiding a shuffle if ``orphans`` is given and is small."""
    if orphans is None:
        return join_many_to_one(df, crashes.select("crash_id"), ["crash_id"])
    return df.join(orphans, "crash_id", "left_anti")


def get_accepted_rows(
    staged: StagedTables, table: str, crashes: DataFrame
) -> DataFrame:
    """Return the raw rows of ``table`` accepted into the warehouse, given the valid ``crashes``.

    Rejected keys are computed from the key columns only and materialised. If they are small enough
    to broadcast, the result is a filtered scan that is cheap to read several times.
    """
    keys = ["crash_id", DETAIL_KEYS[table]] if table in DETAIL_KEYS else ["crash_id"]
    keyed_df = with_crash_id(staged[table]).dropna(subset=keys)
    valid_ids = crashes.selectExpr("crash_id", "true AS is_valid")
    rejected_keys = join_many_to_one(
        count_rows_by_key(keyed_df, keys), valid_ids, ["crash_id"], "left"
    ).filter(
        "is_valid IS NULL OR row_count > 1"
        if table in DETAIL_KEYS
        else "is_valid IS NULL"
    )
    materialised_keys = allow_broadcast_if_small(
        materialise(rejected_keys.select(keys), "unwanted-keys")
    )
    accepted_df = keyed_df.join(materialised_keys, keys, "left_anti")
    return accepted_df.selectExpr(*staged[table].columns)
