"""Multi-valued crash conditions: weather, road surface and detailed movement codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbline.functions import parsing
from kerbline.functions.categories import (
    SURFACE_CATEGORIES,
    WEATHER_CATEGORIES,
    condition_category,
    condition_precedence,
)
from kerbline.operators.combinations import concat_sorted_values
from kerbline.operators.keys import disable_broadcast
from kerbline.quality.screening import (
    CRASH_NUMBER_EXPR,
    OrphansByTable,
    select_unique_details,
    drop_orphans,
)
from kerbline.sources.schemas import DETAIL_KEYS
from kerbline.sources.staged import StagedTables

SEPARATOR = " + "


@dataclass(frozen=True)
class Condition:
    """A multi-valued condition, defined by its staged table, sequence column and core table."""

    name: str
    source: str
    sequence: str
    table: str

    @property
    def code(self) -> str:
        return DETAIL_KEYS[self.source]

    @property
    def description(self) -> str:
        return f"{self.code}_desc"


WEATHER = Condition(
    "weather", "atmospheric_cond", "atmosph_cond_seq", "crash_atmospheric_cond"
)
SURFACE = Condition(
    "surface", "road_surface_cond", "surface_cond_seq", "crash_surface_cond"
)
MOVEMENT = Condition("movement", "sub_dca", "sub_dca_seq", "crash_sub_dca")
CONDITIONS = (WEATHER, SURFACE, MOVEMENT)
CATEGORIES = {WEATHER: WEATHER_CATEGORIES, SURFACE: SURFACE_CATEGORIES}


def build_condition_table(
    staged: StagedTables,
    crashes: DataFrame,
    condition: Condition,
    orphans: OrphansByTable | None = None,
) -> DataFrame:
    """Return the valid rows for one condition, with source codes unchanged."""
    columns = {
        "sequence_no": parsing.number(condition.sequence),
        "is_described": col(condition.description).isNotNull(),
    }
    details = select_unique_details(staged, condition.source, columns)
    valid_df = drop_orphans(details, crashes, (orphans or {}).get(condition.source))
    return valid_df.withColumn("accident_no", expr(CRASH_NUMBER_EXPR)).selectExpr(
        "crash_id",
        "accident_no",
        f"{condition.code} AS code",
        "sequence_no",
        "is_described",
    )


def with_combined_conditions(
    crashes: DataFrame, staged: StagedTables, condition: Condition
) -> DataFrame:
    """Aggregate weather or surface rows to one value per crash to avoid double counting.

    Adds ``<name>_desc`` (sorted, concatenated descriptions), ``<name>_count`` and
    ``<name>_category``. The first two are null if there are no descriptions. A crash has at most
    one valid row per code. The category does not depend on the concatenated string, so queries
    that need only the category skip the concatenation.
    """
    name = condition.name
    categories = CATEGORIES[condition]
    columns = {
        "value": condition.description,
        "precedence": condition_precedence(condition.description, categories),
    }
    combinations = (
        select_unique_details(staged, condition.source, columns)
        .filter("precedence IS NOT NULL")
        .groupBy("crash_id")
        .agg(
            concat_sorted_values("value", SEPARATOR).alias(f"{name}_desc"),
            expr(f"int(count(*)) AS {name}_count"),
            expr("min(precedence) AS precedence"),
        )
    )
    return (
        crashes.join(disable_broadcast(combinations), "crash_id", "left")
        .withColumn(f"{name}_category", condition_category("precedence", categories))
        .drop("precedence")
    )
