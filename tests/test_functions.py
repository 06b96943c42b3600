"""Tests for parsing, labelling and rounding functions. The malformed values are synthetic."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest

from kerbline.functions import categories, dates, parsing
from kerbline.functions.geo import distance_m
from kerbline.functions.ratios import percent, ratio
from tests.builders import make_df


def weather_precedence(name: str):
    return categories.condition_precedence(name, categories.WEATHER_CATEGORIES)


def weather_category(name: str):
    return categories.condition_category(name, categories.WEATHER_CATEGORIES)


def made_by_2026(name: str):
    return parsing.manufacture_year(name, 2026)


PARSING_CASES = [
    (
        parsing.number,
        {"0": 0, "01": 1, "999999999": 999999999},
        ["", " 1", "1\n", "+1", "-1", "1.0", "1e3", "١", "0000000001"],
    ),
    (
        parsing.node_id,
        {"-10": -10, "007": 7, "9" * 18: int("9" * 18)},
        ["-", "9" * 19, "7.0", "７"],
    ),
    (
        parsing.decimal,
        {"-37.5": -37.5, "145": 145.0},
        ["-37.", ".5", "1e2", "NaN", "-37,5", "1d"],
    ),
    (
        parsing.calendar_date,
        {"2020-02-29": date(2020, 2, 29)},
        ["2019-02-29", "2020", "2020-1-5", "20200105", "2020-01-05 ", "0000-01-01"],
    ),
    (
        parsing.clock_number,
        {"00:00": 0, "08:15": 81500, "23:59:59": 235959},
        ["24:00", "8:15", "08:60", "08:15:60", "08:15:00.5"],
    ),
    (
        parsing.speed_limit,
        {"060": 60, "000": 0, "110": 110},
        ["60", "777", "888", "999", "0600"],
    ),
    (
        made_by_2026,
        {"1901": 1901, "2026": 2026},
        ["0", "1900", "2027", "02015", "19x5", "200"],
    ),
    (parsing.yes_no, {"Y": True, "N": False}, ["y", ""]),
]
LABEL_CASES = [
    (weather_precedence, {"Fog + Raining": 3, "Dust": 6, "fog": 8, None: None}),
    (
        categories.vehicle_category,
        {"13": "Bicycle", "1": "Other", "99": "Unknown", None: "Unknown"},
    ),
    (
        categories.age_group_sort,
        {"70+": 70, "05-12": 5, "Unknown": 998, "1" * 10: 998, None: 999},
    ),
    (categories.sex_desc, {"F": "Female", "f": "Not recorded", None: "Not recorded"}),
    (categories.current_lga, {"DUNMARROW": "TELLA-MIR", "Dunmarrow": "Dunmarrow"}),
]


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(("reader", "readable", "unreadable"), PARSING_CASES)
def test_parser_accepts_only_full_matches(spark, reader, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert apply_to_values(spark, reader, expected) == expected


@pytest.mark.parametrize(("label", "expected"), LABEL_CASES)
def test_maps_strings_to_labels(spark, label, expected):
    assert apply_to_values(spark, label, expected) == expected


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (
            dates.season,
            {12: "Summer", 2: "Summer", 3: "Autumn", 8: "Winter", 11: "Spring"},
        ),
        (dates.month_name, {1: "January", 12: "December", None: None}),
        (dates.time_band_sort, {0: 1, 5: 1, 6: 2, 14: 3, 15: 4, 23: 5}),
        (dates.hour_label, {8: "08:00-08:59"}),
        (dates.clock_text, {0: "00:00:00", 81509: "08:15:09"}),
        (categories.speed_band_sort, {50: 1, 51: 2, 75: 3, 91: 4, None: 5}),
        (
            weather_category,
            {3: "Fog", 6: "Smoke or dust", 8: "Other", None: "Not known"},
        ),
        (categories.is_dark, {2: False, 3: True, 9: None, None: None}),
    ],
)
def test_maps_integers_to_labels(spark, label, expected):
    assert apply_to_values(spark, label, expected, "int") == expected


def test_state_bounding_box_is_inclusive_and_exact(spark):
    expected = {
        "-39.3": True,
        "-33.90000": True,
        "-39.3" + "0" * 40 + "1": False,
        "-39.2" + "9" * 40: True,
        "-33.8" + "9" * 40: False,
        "9" * 400: False,
        "n/a": False,
        None: False,
    }
    assert (
        apply_to_values(
            spark, lambda name: parsing.is_inside_state(name, "'145'"), expected
        )
        == expected
    )


def test_all_match_rejects_embedded_spaces_and_nulls(spark):
    cases = {
        ("1", "2"): True,
        ("1 2", None): False,
        (None, "1 2"): False,
        ("1", ""): False,
    }
    both_match = parsing.all_match({"a": parsing.NUMBER, "b": parsing.NUMBER})
    rows = (
        make_df(spark, "a string, b string", cases)
        .select("a", "b", both_match)
        .collect()
    )
    assert {(a, b): is_match for a, b, is_match in rows} == cases


def test_percent_rounds_half_away_from_zero_at_any_magnitude(spark):
    pairs = [(a, b) for a in range(-40, 41) for b in (3, 16, 80, 400, 2000)]
    pairs += [(10**15 - 1, 2 * 10**18), (9 * 10**18, 9 * 10**18 - 1)]
    df = make_df(spark, "a bigint, b bigint", pairs).select("a", "b", percent("a", "b"))
    for a, b, rounded in df.collect():
        tenths = math.floor(abs(Fraction(1000 * a, b)) + Fraction(1, 2))
        assert rounded == math.copysign(tenths, a) / 10


def test_zero_denominator_returns_null(spark):
    result_df = spark.range(1).select(percent("1", "id"), ratio("1", "id"))
    assert tuple(result_df.first()) == (None, None)


def test_distance_per_degree_of_longitude_decreases_with_latitude(spark):
    distances = [distance_m(latitude, "0", latitude, "1") for latitude in ("0", "60")]
    assert tuple(spark.range(1).select(distances).first()) == pytest.approx(
        (111_195, 55_597), abs=1
    )
