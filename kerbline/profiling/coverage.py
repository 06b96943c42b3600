"""Profile coverage and referential integrity between the raw crash table and its child tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions import parsing
from kerbline.operators.keys import count_rows_by_key
from kerbline.operators.summaries import (
    explode_into_rows,
    summarise,
    union_all,
    append_literal_rows,
)
from kerbline.sources.schemas import STAGED_COLUMNS
from kerbline.sources.staged import StagedTables, StagedSource, open_staged

# From this date on, missing detail rows may just be late-arriving data.
RECENT_START_DATE = date(2025, 8, 1)

_CHILD_TABLES = [table for table in STAGED_COLUMNS if table != "accident"]


def child_table_coverage(
    spark: SparkSession, source: StagedSource, recent_from: date = RECENT_START_DATE
) -> DataFrame:
    """Report each child table's orphan keys, crashes with no rows, and when those gaps occur."""
    unpivoted = explode_into_rows(
        _count_rows_per_crash(open_staged(spark, source)),
        ("table_name", "child_rows"),
        [(table, col(table)) for table in _CHILD_TABLES],
        keep=["crash_date", "crash_rows"],
    ).withColumn("gap_date", expr("IF(child_rows = 0, crash_date, NULL)"))
    monthly_stats = summarise(
        unpivoted,
        ["table_name", expr("left(string(gap_date), 7) AS month")],
        [
            expr("count_if(crash_rows = 0 AND child_rows > 0) AS orphans"),
            expr("max(child_rows) AS most_rows"),
            expr("sum(IF(child_rows = 0, crash_rows, 0)) AS gaps"),
            expr(
                f"sum(IF(gap_date >= DATE'{recent_from:%Y-%m-%d}', crash_rows, 0)) AS recent"
            ),
            expr("min(gap_date) AS first_gap"),
            expr("max(gap_date) AS last_gap"),
        ],
    )
    months_expr = "collect_list(struct(-gaps, month)) FILTER (WHERE month IS NOT NULL)"
    return (
        append_literal_rows(
            monthly_stats, *({"table_name": table} for table in _CHILD_TABLES)
        )
        .coalesce(1)
        .groupBy("table_name")
        .agg(
            expr("sum(orphans) AS orphan_keys"),
            expr("max(most_rows) AS max_rows_per_crash"),
            expr("sum(gaps) AS crashes_without_rows"),
            expr("min(first_gap) AS missing_date_min"),
            expr("max(last_gap) AS missing_date_max"),
            expr("sum(recent) AS missing_recent"),
            expr(
                f"slice(sort_array({months_expr}).month, 1, 3) AS busiest_missing_months"
            ),
        )
        .fillna(0)
    )


def _count_rows_per_crash(staged: StagedTables) -> DataFrame:
    """Count rows in the crash table and in each child table, per crash number and date."""
    child_keys = union_all(
        staged[table].selectExpr("accident_no", f"{position} AS source")
        for position, table in enumerate(_CHILD_TABLES)
    )
    count_exprs = (
        expr(f"count_if(source = {i}) AS {table}")
        for i, table in enumerate(_CHILD_TABLES)
    )
    child_counts = (
        child_keys.filter("accident_no IS NOT NULL")
        .groupBy("accident_no")
        .agg(*count_exprs)
    )
    crashes = staged["accident"].withColumn(
        "crash_date", parsing.calendar_date("accident_date")
    )
    crash_counts = count_rows_by_key(
        crashes.filter("accident_no IS NOT NULL"), ["accident_no", "crash_date"]
    )
    return (
        crash_counts.withColumnRenamed("row_count", "crash_rows")
        .join(child_counts, "accident_no", "full")
        .fillna(0)
    )
