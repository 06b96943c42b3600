"""Linear target trajectory from the baseline year's road deaths to the strategy goal.

Arguments are column names or SQL expressions; nulls propagate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kerbline.settings import BASELINE_YEAR, GOAL_SHARE, GOAL_YEAR


def target_deaths(baseline: str, year: str) -> Column:
    """Return the target number of deaths for ``year``, or null before the baseline year."""
    reduction = (
        f"{1 - GOAL_SHARE}D * ({year} - {BASELINE_YEAR}) / {GOAL_YEAR - BASELINE_YEAR}"
    )
    return expr(f"IF({year} >= {BASELINE_YEAR}, {baseline} * (1 - {reduction}), NULL)")


def required_annual_reduction(baseline: str, deaths: str, year: str) -> Column:
    """Return the compound annual reduction needed to reach the goal from ``deaths`` in ``year``."""
    rate = f"1 - pow({baseline} * {GOAL_SHARE}D / {deaths}, 1 / ({GOAL_YEAR} - {year}))"
    return expr(f"IF({deaths} > 0 AND {year} < {GOAL_YEAR}, {rate}, NULL)")
