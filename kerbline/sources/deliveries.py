"""Upsert delivered crash and detail records into the staged tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_json

from kerbline.operators.summaries import union_all
from kerbline.quality.screening import is_valid_crash
from kerbline.sources.landing import parse_staged_records
from kerbline.sources.schemas import DETAIL_KEYS, ROW_NUMBER, STAGED_COLUMNS

# The key columns of each table that deliveries can update.
RECORD_KEYS = {
    "accident": ["accident_no"],
    **{table: ["accident_no", key] for table, key in DETAIL_KEYS.items()},
}
# Deduplication keeps the record that sorts last by these columns; nulls sort first.
_PRECEDENCE_COLUMNS = ("source_last_modified", "file_id", ROW_NUMBER)


def get_latest_records(
    records: DataFrame, table: str, run_date: date, previous_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid ``table`` record per key across ``records`` and ``previous_df``."""
    valid_df = parse_staged_records(records, table, "source_last_modified").filter(
        _is_valid_record(table, run_date)
    )
    if previous_df is not None:
        valid_df = valid_df.unionByName(previous_df)
    latest_record = F.max(struct(*_PRECEDENCE_COLUMNS, *STAGED_COLUMNS[table])).alias(
        "latest"
    )
    return valid_df.groupBy(RECORD_KEYS[table]).agg(latest_record).select("latest.*")


def get_invalid_records(records: DataFrame, run_date: date) -> DataFrame:
    """Return invalid crash records and detail records with null keys, with their values as JSON."""
    return union_all(
        parse_staged_records(records, table, "table_name")
        .filter(~_is_valid_record(table, run_date))
        .withColumn("record", to_json(struct(*STAGED_COLUMNS[table])))
        .select("file_id", "table_name", ROW_NUMBER, "record")
        for table in RECORD_KEYS
    )


def upsert_latest_records(
    staged_df: DataFrame, table: str, latest_df: DataFrame
) -> DataFrame:
    """Upsert ``latest_df`` into ``staged_df``, replacing all staged rows with a matching key."""
    unmatched_df = staged_df.join(latest_df, RECORD_KEYS[table], "left_anti")
    return unmatched_df.select(staged_df.columns).union(
        latest_df.select(staged_df.columns)
    )


def _is_valid_record(table: str, run_date: date) -> Column:
    if table == "accident":
        return is_valid_crash(run_date)
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RECORD_KEYS[table]))
