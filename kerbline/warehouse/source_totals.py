"""Source totals and values captured at load time, for reconciliation after the source changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbline.functions import parsing
from kerbline.operators.summaries import summarise, union_all
from kerbline.quality.screening import with_crash_id
from kerbline.settings import UNKNOWN
from kerbline.sources.schemas import STAGED_COLUMNS
from kerbline.sources.staged import StagedTables


def count_source_rows(staged: StagedTables) -> DataFrame:
    """Count the rows in each staged table."""
    return union_all(
        staged[table].selectExpr(
            f"'{table}' AS source_table", "count(*) AS source_rows"
        )
        for table in STAGED_COLUMNS
    ).coalesce(1)


def compute_extract_totals(staged: StagedTables) -> DataFrame:
    """Aggregate crashes, fatal crashes and deaths by LGA from the publisher's flat extract."""
    aggregations = [
        expr("count(*) AS crashes"),
        expr("count_if(severity = 'Fatal accident') AS fatal_crashes"),
        F.sum(parsing.number("fatality")).alias("persons_killed"),
    ]
    return summarise(
        staged["crash_lite"].fillna(UNKNOWN, ["lga_name"]), ["lga_name"], aggregations
    )


def get_stated_weekdays(staged: StagedTables) -> DataFrame:
    """Return the weekday recorded in each source crash row."""
    return with_crash_id(staged["accident"]).select("crash_id", "day_week_desc")
