"""Publish the standard analyses as one batch, each with the question it answers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.analyses import areas, conditions, hotspots, road_users, timing, trends
from kerbline.operators.summaries import create_literal_df
from kerbline.session import map_concurrently
from kerbline.sources.runs import publish_run
from kerbline.warehouse.access import Source, open_with_tables

_INDEX_SCHEMA = (
    "struct<analysis string, position int, question string, row_count bigint,"
    " notes string, caveats string>"
)
_SHARED_TABLES = ("valid_crash", "person", "vehicle", "node")

_EXPOSURE_CAVEAT = "Counts are not adjusted for how much people travel."
_CAUSALITY_CAVEAT = (
    "Shares describe the crashes that happened; they do not show what caused them."
)
_SINGLE_NODE_CAVEAT = (
    "A location is one node, so a long dangerous stretch shows as many small locations."
)


@dataclass(frozen=True)
class Analysis:
    """An analysis function and its published metadata. ``notes`` is the function's docstring."""

    answer: Callable[[SparkSession, Source], DataFrame]
    question: str
    caveats: str

    @property
    def name(self) -> str:
        return self.answer.__name__

    @property
    def notes(self) -> str:
        return " ".join((self.answer.__doc__ or "").split())


ANALYSES = (
    Analysis(
        trends.crashes_by_year,
        "How did crashes and deaths move from one year to the next?",
        "Years that are still being reported are left out.",
    ),
    Analysis(
        trends.long_term_trend,
        "Over the whole period, is road trauma growing or shrinking?",
        "Deaths are few, so their trend is easily swayed by chance.",
    ),
    Analysis(
        timing.crashes_by_hour,
        "Are the busiest hours also the most dangerous ones?",
        "Unknown times are often recorded as midnight, which inflates hour 0.",
    ),
    Analysis(
        timing.crashes_by_weekday,
        "How do the days of the week compare?",
        _EXPOSURE_CAVEAT,
    ),
    Analysis(
        timing.weekend_vs_weekday,
        "Do weekend crashes follow another daily rhythm than weekday crashes?",
        "Public holidays count as the weekday that they fall on.",
    ),
    Analysis(
        timing.monthly_seasonality,
        "Which months lie above or below the average day?",
        _EXPOSURE_CAVEAT,
    ),
    Analysis(
        areas.lga_crash_ranking,
        "Which areas have had the most crashes in recent years?",
        "Populous areas lead on counts; see the rates per resident.",
    ),
    Analysis(
        areas.lga_severity_share,
        "In which areas is a crash most likely to be fatal or serious?",
        "Minor crashes may be reported less completely in remote areas.",
    ),
    Analysis(
        hotspots.hotspot_locations,
        "Which single locations have the most crashes?",
        _SINGLE_NODE_CAVEAT,
    ),
    Analysis(
        hotspots.hotspot_recurrence,
        "How long do the worst locations go without a crash?",
        _SINGLE_NODE_CAVEAT,
    ),
    Analysis(
        hotspots.location_concentration,
        "How much would be gained by treating only the worst locations?",
        "Only places that have had a crash count as locations.",
    ),
    Analysis(
        conditions.weather_severity,
        "In what weather are crashes most severe?",
        _CAUSALITY_CAVEAT,
    ),
    Analysis(
        conditions.surface_severity_by_speed,
        "At the same speed limit, are crashes worse on wet roads than on dry ones?",
        _CAUSALITY_CAVEAT,
    ),
    Analysis(
        conditions.light_condition_severity,
        "Are crashes in the dark worse, or are the dark roads just faster?",
        _CAUSALITY_CAVEAT,
    ),
    Analysis(
        road_users.vehicle_involvement,
        "Which kinds of vehicle end up in the most severe crashes?",
        "Being involved does not mean being at fault.",
    ),
    Analysis(
        road_users.occupant_injury_by_vehicle,
        "Which kinds of vehicle protect their own occupants least?",
        "A crash is recorded only if someone is hurt, which for a lone rider is the rider.",
    ),
    Analysis(
        road_users.age_group_outcomes,
        "At what ages are people involved and hurt?",
        _EXPOSURE_CAVEAT,
    ),
    Analysis(
        road_users.road_user_outcomes,
        "Which road users bear more than their share of the deaths?",
        _EXPOSURE_CAVEAT,
    ),
)


def analysis_batch_publish(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run every standard analysis on one load, and atomically publish the results and index."""
    warehouse = open_with_tables(spark, source, *_SHARED_TABLES)
    with publish_run(spark, output_dir, "analyses") as run:

        def write_analysis(analysis: Analysis) -> dict[str, object]:
            result = run.write(
                "results", analysis.name, analysis.answer(spark, warehouse)
            )
            return {
                "analysis": analysis.name,
                "position": ANALYSES.index(analysis) + 1,
                "question": analysis.question,
                "row_count": result.count(),
                "notes": analysis.notes,
                "caveats": analysis.caveats,
            }

        entries = create_literal_df(
            spark, map_concurrently(spark, write_analysis, ANALYSES), _INDEX_SCHEMA
        )
        index = run.write("results", "index", entries, file_format="json")
    return index.drop("notes", "caveats")
