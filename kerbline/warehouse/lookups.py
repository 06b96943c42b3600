"""Code lookup tables derived from the raw files.

Rejected rows are included because a code's meaning does not depend on the rest of its row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbline.functions import parsing
from kerbline.operators.keys import disable_broadcast
from kerbline.operators.summaries import explode_into_rows, union_all
from kerbline.sources.staged import StagedTables

# Crash rows joined to the flat extract, which has two code descriptions that the crash file lacks.
_EXTRACT_SOURCE = "accident with crash_lite"


@dataclass(frozen=True)
class Lookup:
    """A lookup definition: the raw code column, its source table and its description column."""

    name: str
    source: str
    description: str
    numeric: bool = True

    @property
    def table(self) -> str:
        return f"ref_{self.name}"

    def code(self) -> Column:
        """Return the code as a string, stripping leading zeros from numeric codes."""
        return (
            parsing.number(self.name).cast("string") if self.numeric else col(self.name)
        )


LOOKUPS = {
    lookup.name: lookup
    for lookup in (
        Lookup("accident_type", "accident", "accident_type_desc"),
        Lookup("dca_code", "accident", "dca_desc"),
        Lookup("road_geometry", "accident", "road_geometry_desc"),
        Lookup("severity", _EXTRACT_SOURCE, "severity_desc"),
        Lookup("light_condition", _EXTRACT_SOURCE, "light_condition_desc"),
        Lookup("atmosph_cond", "atmospheric_cond", "atmosph_cond_desc"),
        Lookup("surface_cond", "road_surface_cond", "surface_cond_desc"),
        Lookup("sub_dca_code", "sub_dca", "sub_dca_code_desc", numeric=False),
        Lookup("vehicle_type", "vehicle", "vehicle_type_desc", numeric=False),
        Lookup("road_user_type", "person", "road_user_type_desc"),
        Lookup("inj_level", "person", "inj_level_desc"),
    )
}


def code_descriptions(staged: StagedTables, names: Sequence[str]) -> DataFrame:
    """Return the distinct (``lookup``, ``code``, ``description``) rows for the named lookups."""
    selected_lookups = [LOOKUPS[name] for name in names]

    def extract_pairs(source: str) -> DataFrame:
        lookups = [lookup for lookup in selected_lookups if lookup.source == source]
        source_df = (
            _join_extract(staged, lookups)
            if source == _EXTRACT_SOURCE
            else staged[source]
        )
        pairs = [
            (lookup.name, lookup.code(), col(lookup.description)) for lookup in lookups
        ]
        return explode_into_rows(source_df, ("lookup", "code", "description"), pairs)

    sources = dict.fromkeys(lookup.source for lookup in selected_lookups)
    return union_all(map(extract_pairs, sources)).filter("code IS NOT NULL").distinct()


def with_new_codes(existing_df: DataFrame, updates: StagedTables) -> DataFrame:
    """Merge the code-description pairs from ``updates`` into ``existing_df``.

    The flat extract is never updated, so its stale descriptions must not create conflicts when a
    row is corrected to a code that already exists.
    """
    extract_lookups = [
        name for name, lookup in LOOKUPS.items() if lookup.source == _EXTRACT_SOURCE
    ]
    extract_codes_df = existing_df.filter(col("lookup").isin(extract_lookups))
    new_df = code_descriptions(updates, list(LOOKUPS)).join(
        extract_codes_df, ["lookup", "code"], "left_anti"
    )
    return existing_df.unionByName(new_df).distinct()


def _join_extract(staged: StagedTables, lookups: Sequence[Lookup]) -> DataFrame:
    """Join crash codes to the extract's descriptions, deduplicating first to avoid join fan-out."""
    codes_df = staged["accident"].selectExpr(
        "accident_no", *(lookup.name for lookup in lookups)
    )
    descriptions_df = staged["crash_lite"].selectExpr(
        "accident_no", *(f"{lookup.name} AS {lookup.description}" for lookup in lookups)
    )
    return codes_df.distinct().join(
        disable_broadcast(descriptions_df.distinct()), "accident_no", "left"
    )


def resolve_code_descriptions(pairs_df: DataFrame) -> DataFrame:
    """Return the minimum description per code, with the candidate count in ``descriptions``."""
    return pairs_df.groupBy("lookup", "code").agg(
        F.min("description").alias("description"),
        count("description").alias("descriptions"),
    )


def build_lookup_table(pairs_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Build a table from a single lookup's pairs, casting the code to match the core tables."""
    code_expr = "try_cast(code AS INT) AS code" if lookup.numeric else "code"
    return resolve_code_descriptions(pairs_df).selectExpr(
        code_expr, "description", "descriptions"
    )
