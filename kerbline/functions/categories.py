"""Map source codes and descriptions to reporting categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from kerbline.settings import RENAMED_LGAS, UNKNOWN

PEDESTRIANS = "Pedestrians"
NOT_KNOWN = "Not known"
OTHER = "Other"

# Speed bands in display order, mapped to their inclusive upper bound in km/h.
SPEED_BANDS = {
    "50 km/h or less": 50,
    "60-70 km/h": 70,
    "75-90 km/h": 90,
    "100-110 km/h": 999,
}
UNKNOWN_SPEED_BAND = "Special code / unknown"

# Categories in order of precedence, mapped to the source descriptions they match.
WEATHER_CATEGORIES = {
    NOT_KNOWN: ("Not known",),
    "Snow": ("Snowing",),
    "Fog": ("Fog",),
    "Rain": ("Raining",),
    "Strong winds": ("Strong winds",),
    "Smoke or dust": ("Smoke", "Dust"),
    "Clear": ("Clear",),
}
SURFACE_CATEGORIES = {
    NOT_KNOWN: ("Unk.",),
    "Icy or snowy": ("Icy", "Snowy"),
    "Wet or muddy": ("Wet", "Muddy"),
    "Dry": ("Dry",),
}

# Vehicle categories, mapped to their source vehicle type codes.
VEHICLE_CATEGORIES = {
    "Light passenger vehicle": ("01", "02", "03"),
    "Light commercial vehicle": ("04", "05", "71"),
    "Heavy vehicle": ("06", "07", "60", "61", "62", "63", "72"),
    "Bus": ("08", "09"),
    "Motorcycle": ("10", "11", "12"),
    "Bicycle": ("13",),
    "Electric device": ("21",),
    "Tram / train": ("15", "16"),
    UNKNOWN: ("18", "99"),
}

# Labels for the source's letter codes.
NODE_TYPES = {"I": "Intersection", "N": "Non-intersection", "O": "Other"}
SEXES = {"M": "Male", "F": "Female", "U": UNKNOWN}

# Sort keys for age labels without a leading number, and for null labels.
NON_NUMERIC_AGE_SORT = 998
MISSING_AGE_SORT = 999


def first_match(
    cases: Iterable[tuple[str, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(SQL condition, value)`` pairs."""
    (condition, value), *remaining_cases = cases
    case_expr = when(expr(condition), value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(expr(condition), value)
    return case_expr.otherwise(otherwise)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def nth_name(position: str, names: Sequence[str]) -> Column:
    """Return the name at the 1-based ``position``."""
    return expr(f"elt({position}, {', '.join(map(repr, names))})")


def _map_codes_to_labels(
    name: str, labels: Mapping[str, str], otherwise: object
) -> Column:
    return first_match(
        ((f"{name} = {code!r}", label) for code, label in labels.items()), otherwise
    )


def speed_band(limit: str) -> Column:
    """Return the band for a speed limit, or ``UNKNOWN_SPEED_BAND`` if the limit is null."""
    cases = (
        (f"{limit} <= {upper_bound}", band) for band, upper_bound in SPEED_BANDS.items()
    )
    return first_match(cases, UNKNOWN_SPEED_BAND)


def speed_band_sort(limit: str) -> Column:
    """Return the 1-based sort key of a speed limit's band."""
    bands = enumerate(SPEED_BANDS.values(), start=1)
    cases = ((f"{limit} <= {upper_bound}", position) for position, upper_bound in bands)
    return first_match(cases, len(SPEED_BANDS) + 1)


def condition_precedence(
    description: str, categories: Mapping[str, Sequence[str]]
) -> Column:
    """Return the 1-based position of the first matching category, or null for a null description.

    When a crash has several conditions, the lowest position determines its category.
    """
    cases = [
        (f"contains({description}, {keyword!r})", position)
        for position, keywords in enumerate(categories.values(), start=1)
        for keyword in keywords
    ]
    return first_match([*cases, (f"{description} IS NOT NULL", len(categories) + 1)])


def condition_category(
    precedence: str, categories: Mapping[str, Sequence[str]]
) -> Column:
    """Map a precedence value to its category; a crash with no conditions gets ``NOT_KNOWN``."""
    return coalesce(nth_name(precedence, [*categories, OTHER]), lit(NOT_KNOWN))


def vehicle_category(type_code: str) -> Column:
    """Map a vehicle type code to its category. Codes are compared as strings."""
    cases = [
        (f"{type_code} IN ({', '.join(map(repr, codes))})", category)
        for category, codes in VEHICLE_CATEGORIES.items()
    ]
    return first_match([(f"{type_code} IS NULL", UNKNOWN), *cases], OTHER)


def is_dark(light_code: str) -> Column:
    """Return whether the light code indicates darkness, or null if unknown."""
    return first_match(
        [(f"{light_code} IN (1, 2)", False), (f"{light_code} IN (3, 4, 5, 6)", True)]
    )


def is_intersection(geometry_code: str) -> Column:
    """Return whether the geometry code indicates an intersection, or null if unknown."""
    return first_match(
        [
            (f"{geometry_code} BETWEEN 1 AND 4", True),
            (f"{geometry_code} BETWEEN 5 AND 8", False),
        ]
    )


def node_type_desc(node_type: str) -> Column:
    """Map a node type code to its label."""
    return _map_codes_to_labels(node_type, NODE_TYPES, UNKNOWN)


def sex_desc(sex: str) -> Column:
    """Map a sex code to its label, distinguishing "recorded as unknown" from "not recorded"."""
    return _map_codes_to_labels(sex, SEXES, "Not recorded")


def current_lga(lga_name: str) -> Column:
    """Return the LGA's current name, so crashes before and after a rename aggregate together."""
    return _map_codes_to_labels(lga_name, RENAMED_LGAS, col(lga_name))


def age_group_sort(age_group: str) -> Column:
    """Return the leading age of a label such as ``5-12`` or ``70+`` as its sort key."""
    leading_age = (
        f"try_cast(regexp_substr({age_group}, '^[0-9]{{1,9}}(?![0-9])') AS INT)"
    )
    sort_key = f"coalesce({leading_age}, {NON_NUMERIC_AGE_SORT})"
    return expr(f"IF({age_group} IS NULL, {MISSING_AGE_SORT}, {sort_key})")
