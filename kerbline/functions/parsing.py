"""Strict parsers for staged string columns.

Each parser takes a column name and returns null unless the entire value matches. Spark's built-in
casts are more lenient: they trim whitespace, accept ``+5`` and parse ``2017`` as a date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, least, when

from kerbline.settings import LATITUDE_RANGE, LONGITUDE_RANGE

CRASH_NUMBER = "T[0-9]{11}"
NUMBER = "[0-9]{1,9}"
NODE_ID = "-?[0-9]{1,18}"
DECIMAL = "-?[0-9]+(?:[.][0-9]+)?"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"

# Sentinel speed zone codes meaning "other", "off road" and "not known" rather than a limit.
SPECIAL_SPEED_ZONES = ("777", "888", "999")
# Placeholders the source uses for a missing year of manufacture.
PLACEHOLDER_YEARS = ("0", "1900")
EARLIEST_MANUFACTURE_YEAR = 1901

EXACT_PLACES = 24
_GROUP_DIGITS = 15


def _matches_sql(name: str, pattern: str) -> str:
    return rf"{name} RLIKE r'\A(?:{pattern})\z'"


def _is_digits_sql(name: str, min_digits: int, max_digits: int) -> str:
    """Build a SQL check for a short string of ASCII digits; three times as fast as a regex."""
    return (
        f"octet_length({name}) BETWEEN {min_digits} AND {max_digits}"
        f" AND trim(LEADING '0123456789' FROM {name}) = ''"
    )


def _read(name: str, is_valid: str, data_type: str) -> Column:
    return expr(f"IF({is_valid}, try_cast({name} AS {data_type}), NULL)")


def matches(name: str, pattern: str) -> Column:
    """Return whether the entire value matches ``pattern``, or null for null input."""
    return expr(_matches_sql(name, pattern))


def all_match(patterns: Mapping[str, str]) -> Column:
    """Return whether every column matches its pattern; never null. No pattern may match a space.

    One regex match on the concatenated values is cheaper than one per column.
    """
    concatenated = " || ' ' || ".join(patterns)
    return expr(f"({_matches_sql(concatenated, ' '.join(patterns.values()))}) IS TRUE")


def number(name: str) -> Column:
    """Parse one to nine digits as an int."""
    return _read(name, _is_digits_sql(name, 1, 9), "INT")


def node_id(name: str) -> Column:
    """Parse a signed integer of up to eighteen digits as a bigint."""
    return _read(name, _matches_sql(name, NODE_ID), "BIGINT")


def decimal(name: str) -> Column:
    """Parse a plain decimal string as a double."""
    return _read(name, _matches_sql(name, DECIMAL), "DOUBLE")


def calendar_date(name: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _read(name, _matches_sql(name, DATE), "DATE")


def clock_number(name: str) -> Column:
    """Parse ``HH:mm`` or ``HH:mm:ss`` as an HHmmss integer, which is fixed-width in shuffles."""
    return _read(f"rpad(replace({name}, ':'), 6, '0')", _matches_sql(name, TIME), "INT")


def yes_no(name: str) -> Column:
    """Parse ``Y`` as true and ``N`` as false."""
    return expr(f"CASE {name} WHEN 'Y' THEN true WHEN 'N' THEN false END")


def speed_limit(name: str) -> Column:
    """Parse a three-digit speed zone code as a limit in km/h; null for sentinel codes."""
    return _read(
        name,
        f"{_is_digits_sql(name, 3, 3)} AND {name} NOT IN {SPECIAL_SPEED_ZONES}",
        "INT",
    )


def manufacture_year(name: str, latest_year: int) -> Column:
    """Parse a four-digit year of manufacture; null for placeholders and future years."""
    in_range = f"{name} BETWEEN '{EARLIEST_MANUFACTURE_YEAR}' AND '{latest_year}'"
    return _read(name, f"{_is_digits_sql(name, 4, 4)} AND {in_range}", "INT")


def exact_decimal(name: str) -> Column:
    """Parse a decimal string as a fixed-point value; null if it has over nine integer digits.

    Digits beyond the scale collapse into a sticky last digit, so the value still compares
    correctly against any bound with fewer decimal places.
    """
    rounded = rf"regexp_replace({name}, '([.][0-9]{{{EXACT_PLACES - 1}}})0*[1-9][0-9]*', r'$1\1')"
    return _read(
        rounded,
        _matches_sql(name, DECIMAL),
        f"DECIMAL({EXACT_PLACES + 9}, {EXACT_PLACES})",
    )


def differ_beyond_tolerance(left: str, right: str, tolerance: str) -> Column:
    """Return whether two decimal strings differ by more than ``tolerance``, at arbitrary precision.

    The operands are zero-padded to the same width and subtracted in digit groups, most significant
    first. Later groups of three operands cannot offset a carry of 3, so it is clamped to [-3, 3].
    """
    operands = (left, right, f"'{tolerance}'")
    int_parts = [f"split_part(ltrim('-', {operand}), '.', 1)" for operand in operands]
    frac_parts = [f"split_part({operand}, '.', 2)" for operand in operands]

    def padded_width_sql(parts: list[str]) -> str:
        max_length = f"greatest({', '.join(f'length({part})' for part in parts)})"
        return f"int(ceil({max_length} / {_GROUP_DIGITS})) * {_GROUP_DIGITS}"

    def digit_groups_sql(operand: str, int_part: str, frac_part: str) -> str:
        digits = f"lpad({int_part}, {padded_width_sql(int_parts)}, '0') || rpad({frac_part}, {padded_width_sql(frac_parts)}, '0')"
        apply_sign = f"part -> IF(startswith({operand}, '-'), -1, 1) * bigint(part)"
        return f"transform(regexp_extract_all({digits}, '.{{{_GROUP_DIGITS}}}', 0), {apply_sign})"

    a, b, tol = map(digit_groups_sql, operands, int_parts, frac_parts)
    carry = f"(lead, part) -> greatest(least(lead * {10**_GROUP_DIGITS} + part, 3), -3)"
    excess = (
        f"zip_with(zip_with({a}, {b}, (x, y) -> way * (x - y)), {tol}, (d, t) -> d - t)"
    )
    exceeds_tolerance = (
        f"exists(array(1, -1), way -> aggregate({excess}, 0L, {carry}) > 0)"
    )
    is_valid = f"{_matches_sql(left, DECIMAL)} AND {_matches_sql(right, DECIMAL)}"
    return expr(f"IF({is_valid}, {left} <> {right} AND {exceeds_tolerance}, NULL)")


def _is_within_bounds(name: str, bounds: tuple[float, float]) -> Column:
    """Check bounds using doubles, falling back to exact decimals if the value rounds to a bound."""
    low, high = bounds
    margin = least(decimal(name) - low, high - decimal(name))
    exact_check = exact_decimal(name).between(expr(f"{low}BD"), expr(f"{high}BD"))
    return when(margin == 0, exact_check).otherwise(margin > 0)


def is_inside_state(latitude: str, longitude: str) -> Column:
    """Return whether both strings are decimals within the state's bounding box; never null."""
    in_bounds = _is_within_bounds(latitude, LATITUDE_RANGE) & _is_within_bounds(
        longitude, LONGITUDE_RANGE
    )
    return in_bounds.eqNullSafe(True)
