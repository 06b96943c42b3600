"""Gaps-and-islands operators for recurring events.

Both operators take at most one row per key and day, so window partition size is bounded by the
number of calendar days, regardless of how many events a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, lag


def compute_gap_frequencies(
    daily_counts: DataFrame, key_col: str, date_col: str, count_col: str
) -> DataFrame:
    """Compute the gaps in days between consecutive events per key, from daily event counts.

    Each date contributes the gap since the key's previous date, plus a gap of 0 for each additional
    event on that date. Adds ``gap_days`` and its frequency, ``gaps``. A key's first date produces a
    null gap, so every key has exactly one such row.
    """
    days_since_previous = datediff(
        date_col, lag(date_col).over(Window.partitionBy(key_col).orderBy(date_col))
    )
    stack_expr = (
        f"stack(2, _since_previous, 1L, 0, {count_col} - 1L) AS (gap_days, gaps)"
    )
    with_gaps = daily_counts.withColumn("_since_previous", days_since_previous)
    return with_gaps.selectExpr(*daily_counts.columns, stack_expr).filter("gaps > 0")


def merge_intervals(
    intervals: DataFrame, key_col: str, count_col: str, max_gap_days: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_days`` apart.

    Intervals run from ``first_date`` to ``last_date``. Merging is associative, so previously merged
    intervals can be passed back in along with new single-day intervals.
    """
    window = Window.partitionBy(key_col).orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_breaks", datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(key_col, "_run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(count_col).alias(count_col),
        )
        .drop("_run")
    )
