"""Flag suspect rows without dropping them. Query with ``array_contains(dq_flags, 'DQ08')``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbline.functions.categories import PEDESTRIANS, matching_names
from kerbline.operators.keys import disable_broadcast
from kerbline.operators.summaries import union_all
from kerbline.quality.screening import with_crash_id
from kerbline.sources.staged import StagedTables


@dataclass(frozen=True)
class QualityFlag:
    """A data quality warning for a cleaned row. It is not set if the condition evaluates to null."""

    rule_id: str
    description: str
    condition: str


CRASH_FLAGS = (
    QualityFlag(
        "DQ04",
        "The time is exactly midnight, which often stands for unknown",
        "at_midnight",
    ),
    QualityFlag("DQ29", "The place of the crash is unknown", "node_id IS NULL"),
    QualityFlag("DQ08", "No vehicle is counted", "vehicles_involved = 0"),
    QualityFlag(
        "DQ09",
        "The severity is worse than any counted injury",
        "severity_code = 1 AND persons_killed = 0"
        " OR severity_code = 2 AND persons_seriously_injured = 0",
    ),
    QualityFlag(
        "DQ17",
        "Person, vehicle or weather rows have not arrived",
        "least(person_rows, vehicle_rows, atmospheric_cond_rows) = 0",
    ),
    QualityFlag("DQ18", "No finer movement code is recorded", "sub_dca_rows = 0"),
    QualityFlag(
        "DQ21",
        "The counts of people or vehicles differ from the detail rows",
        "person_rows NOT IN (0, persons_involved) OR vehicle_rows NOT IN (0, vehicles_involved)",
    ),
)
PERSON_FLAGS = (
    QualityFlag(
        "DQ19",
        "The person's vehicle is not among the crash's vehicles",
        "vehicle_id IS NOT NULL AND has_vehicle IS NULL",
    ),
    QualityFlag(
        "DQ20",
        "A pedestrian names a vehicle, or another road user names none",
        f"(road_user_type_desc = '{PEDESTRIANS}') = (vehicle_id IS NOT NULL)",
    ),
)
NODE_FLAGS = (
    QualityFlag("DQ13", "No source gives coordinates", "latitude_text IS NULL"),
    QualityFlag(
        "DQ14",
        "The coordinates given are unreadable or outside the state",
        "latitude_text IS NOT NULL AND NOT has_coordinates",
    ),
)
UNINCORPORATED_FLAG = QualityFlag(
    "DQ15", "The place belongs to no council", "is_unincorporated"
)

_COUNTED_DETAIL_TABLES = ("person", "vehicle", "atmospheric_cond", "sub_dca")


def evaluate_flags(flags: Sequence[QualityFlag]) -> Column:
    """Return an array of the rule IDs that match a row; empty, never null, if none match."""
    return matching_names({flag.rule_id: expr(flag.condition) for flag in flags})


def build_crash_flags(staged: StagedTables, crashes: DataFrame) -> DataFrame:
    """Return the quality flags and raw person and vehicle row counts for each valid crash."""
    count_columns = {
        f"{table}_rows": source for source, table in enumerate(_COUNTED_DETAIL_TABLES)
    }
    details = union_all(
        with_crash_id(staged[table]).selectExpr("crash_id", f"{source} AS source")
        for source, table in enumerate(_COUNTED_DETAIL_TABLES)
    )
    detail_counts = details.groupBy("crash_id").agg(
        *(
            expr(f"count_if(source = {source}) AS {name}")
            for name, source in count_columns.items()
        )
    )
    return (
        crashes.join(disable_broadcast(detail_counts), "crash_id", "left")
        .fillna(0, list(count_columns))
        .withColumn("dq_flags", evaluate_flags(CRASH_FLAGS))
        .select("crash_id", "accident_no", "person_rows", "vehicle_rows", "dq_flags")
    )
