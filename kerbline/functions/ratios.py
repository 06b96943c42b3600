"""Ratios of counts with exact rounding.

Operands are column names or SQL expressions. Division by zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return the unrounded ratio, optionally as a rate per ``per`` units of the denominator."""
    return expr(f"try_divide(({numerator}) * {per}, {denominator})")


def relative_change(current: str, previous: str) -> Column:
    """Return the unrounded change from ``previous`` to ``current`` as a fraction."""
    return ratio(f"({current}) - ({previous})", previous)


def rounded_ratio(
    numerator: str, denominator: str, places: int = 1, per: int = 1
) -> Column:
    """Return the ratio of two integers to ``places`` decimals, rounding half away from zero.

    Uses integer division because a floating-point quotient can round ties incorrectly. The cast
    to decimal is needed because the intermediate products overflow a bigint on large datasets.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"CAST({numerator} AS DECIMAL(38, 0)) * {per * scale_factor}"
    return expr(f"round({scaled} DIV nullif({denominator}, 0), -1) / {scale_factor}")


def percent(part: str, total: str, places: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return rounded_ratio(part, total, places, per=100)


def percent_change(current: str, previous: str) -> Column:
    """Return the rounded percentage change from ``previous`` to ``current``."""
    return percent(f"({current}) - ({previous})", previous)


def percent_of_total(count: str, within: str | None = None, places: int = 1) -> Column:
    """Return a summary row's count as a percentage of the grand or ``within`` partition total."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return percent(count, f"sum({count}) OVER ({partition_clause})", places)


def rank_by(value: str) -> Column:
    """Rank summary rows by ``value`` in descending order; ties share a rank and leave gaps."""
    return expr(f"rank() OVER (ORDER BY {value} DESC)")
