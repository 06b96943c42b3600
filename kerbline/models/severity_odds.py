"""Odds ratios of a fatal or serious outcome for each crash condition, adjusted for the others."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbline.functions import categories, dates
from kerbline.functions.tallies import metric_aggregates
from kerbline.operators.summaries import create_literal_df
from kerbline.settings import COMPLETE_YEARS, UNKNOWN
from kerbline.warehouse.access import Source, open_warehouse
from kerbline.warehouse.conditions import SURFACE, WEATHER

logger = logging.getLogger(__name__)

# Maps each factor to the reference level that its other levels are compared against.
REFERENCE_LEVELS = {
    "speed_band": "60-70 km/h",
    "weather": "Clear",
    "surface": "Dry",
    "day_type": "Weekday",
    "light": "Not dark",
}
INTERCEPT = ("intercept", "intercept")

_SCHEMA = "struct<factor string, member string, crashes bigint, odds_ratio double>"
_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-12


def adjusted_severity_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate KSI odds ratios for five factors by logistic regression with a unit ridge penalty.

    The factors have fixed levels, giving 1,200 combinations. Crash counts per combination are
    sufficient statistics, so Spark aggregates them in one scan and the exact fit runs on the
    driver. The ``intercept`` row holds the baseline odds. The result is empty unless both
    outcomes occur.
    """
    crashes = open_warehouse(spark, source).crashes(WEATHER, SURFACE)
    cells = (
        crashes.filter(dates.in_years(COMPLETE_YEARS))
        .withColumns(_build_factor_columns())
        .groupBy(*REFERENCE_LEVELS)
        .agg(*metric_aggregates("crashes", "ksi_crashes"))
        .collect()
    )
    cells.sort()
    trials = np.array([cell.crashes for cell in cells])
    events = np.array([cell.ksi_crashes for cell in cells])
    if not 0 < events.sum() < trials.sum():
        return create_literal_df(spark, [], _SCHEMA)

    observed_levels = sorted(
        {(factor, cell[factor]) for cell in cells for factor in REFERENCE_LEVELS}
    )
    indicators = {INTERCEPT: np.ones(len(cells), dtype=bool)} | {
        (factor, level): np.array([cell[factor] == level for cell in cells])
        for factor, level in observed_levels
    }
    model_terms = [term for term in indicators if term not in REFERENCE_LEVELS.items()]
    design = np.column_stack([indicators[term] for term in model_terms]).astype(float)
    odds_ratios = dict(
        zip(model_terms, np.exp(fit_ridge_logistic(design, events, trials)))
    )
    result_rows = [
        {
            "factor": factor,
            "member": level,
            "crashes": int(trials[mask].sum()),
            "odds_ratio": float(odds_ratios.get((factor, level), 1)),
        }
        for (factor, level), mask in indicators.items()
    ]
    return create_literal_df(spark, result_rows, _SCHEMA)


def fit_ridge_logistic(
    design: np.ndarray, events: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to grouped data using Newton's method.

    The first coefficient, the intercept, is not penalised. Steps are damped so that no group's
    log-odds change by more than one; within that range the Hessian varies too little to overshoot.
    """
    penalty = np.diag([0.0, *[1.0] * (design.shape[1] - 1)])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (trials * probability - events) + penalty @ coefficients
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        coefficients -= step / max(1.0, max_logit_change)
        if max_logit_change < _CONVERGENCE_TOLERANCE:
            return coefficients
    logger.warning(
        "the odds have not converged; the last step moved them by %.2g",
        max_logit_change,
    )
    return coefficients


def _build_factor_columns() -> dict[str, Column]:
    is_dark = categories.is_dark("light_condition_code")
    return {
        "speed_band": categories.speed_band("speed_limit_kmh"),
        "weather": col("weather_category"),
        "surface": col("surface_category"),
        "day_type": dates.day_type("weekday(crash_date) + 1"),
        "light": when(is_dark, "Dark").when(~is_dark, "Not dark").otherwise(UNKNOWN),
    }
