"""Additive metrics shared by all analyses, views and measures.

KSI stands for "killed or seriously injured": a crash of severity 1 or 2, or a person with injury
level 1 or 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

IS_FATAL_CRASH = "severity_code = 1"
IS_KSI_CRASH = "severity_code IN (1, 2)"
IS_KSI_PERSON = "injury_level_code IN (1, 2)"

METRICS = {
    # Crash-level metrics.
    "crashes": "count(*)",
    "fatal_crashes": f"count_if({IS_FATAL_CRASH})",
    "serious_injury_crashes": "count_if(severity_code = 2)",
    "other_injury_crashes": "count_if(severity_code = 3)",
    "ksi_crashes": f"count_if({IS_KSI_CRASH})",
    "high_speed_crashes": "count_if(speed_limit_kmh >= 100)",
    "persons_killed": "sum(persons_killed)",
    "persons_seriously_injured": "sum(persons_seriously_injured)",
    # Person-level metrics.
    "people": "count(*)",
    "people_killed": "count_if(injury_level_code = 1)",
    "people_ksi": f"count_if({IS_KSI_PERSON})",
    # Vehicle-level metrics.
    "vehicles_involved": "count(*)",
    "vehicles_in_ksi_crash": f"count_if({IS_KSI_CRASH})",
    "vehicles_in_fatal_crash": f"count_if({IS_FATAL_CRASH})",
}
SEVERITY_METRICS = (
    "crashes",
    "fatal_crashes",
    "serious_injury_crashes",
    "other_injury_crashes",
    "ksi_crashes",
)


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named metrics from detail rows."""
    return [expr(f"{METRICS[name]} AS {name}") for name in names]


def rollup_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that roll metrics up to a coarser grain, defaulting to zero."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
