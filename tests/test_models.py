"""Test the models against row-level reference fits and on held-out data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from kerbline.models.injury_risk import (
    person_injury_risk_model,
    score_with_stored_model,
)
from kerbline.models.severity_odds import (
    REFERENCE_LEVELS,
    adjusted_severity_odds,
    fit_ridge_logistic,
)
from kerbline.models.shortfall import reporting_shortfall_forecast
from kerbline.sources.runs import read_published
from tests.builders import RawFiles
from tests.comparison import assert_same_rows, query_reference_rows


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean(np.sign(differences) + 1) / 2)


@pytest.mark.parametrize("data", ["messy_folder", "sample_folder"])
def test_severity_odds_minimise_crash_level_penalised_loss(spark, request, data):
    folder = request.getfixturevalue(data)
    terms = {row[:2]: row for row in adjusted_severity_odds(spark, folder).collect()}
    crashes = query_reference_rows(
        folder,
        """
        SELECT is_ksi, speed_band, weather, surface, day_type,
            CASE WHEN light_condition_code IN (1, 2) THEN 'Not dark'
                WHEN light_condition_code BETWEEN 3 AND 6 THEN 'Dark' ELSE 'Unknown' END
        FROM described_crash WHERE year <= 2024""",
    )
    counts, gradient = Counter(), Counter()
    for is_ksi, *levels in crashes:
        active_terms = [("intercept", "intercept"), *zip(REFERENCE_LEVELS, levels)]
        odds = math.prod(terms[term].odds_ratio for term in active_terms)
        counts.update(active_terms)
        gradient.update(dict.fromkeys(active_terms, odds / (1 + odds) - is_ksi))
    assert {term: row.crashes for term, row in terms.items()} == counts
    for term, row in terms.items():
        if term in REFERENCE_LEVELS.items():
            assert row.odds_ratio == 1
        else:
            penalty = 0 if row.factor == "intercept" else math.log(row.odds_ratio)
            assert gradient[term] + penalty == pytest.approx(0, abs=1e-8)


def test_severity_odds_are_empty_for_single_class_data(spark, files, tmp_path):
    files.crash(severity="1")
    assert adjusted_severity_odds(spark, files.write(tmp_path)).collect() == []


def test_ridge_logistic_converges_on_large_perfectly_separated_groups():
    design = np.array([[1.0, 0.0], [1.0, 1.0]])
    trials = np.array([1e11, 1e11])
    intercept, effect = fit_ridge_logistic(design, np.array([0, 1e11]), trials)
    assert effect == pytest.approx(-2 * intercept, rel=1e-5)
    assert 1e11 * math.exp(intercept) == pytest.approx(effect, rel=1e-4)


def test_risk_model_auc_is_comparable_to_logistic_baseline(
    spark, sample_folder, tmp_path
):
    people = query_reference_rows(
        sample_folder,
        """
        SELECT accident_no, person_id, c.year > 2022, is_harmed, road_user_type_desc, age_group,
            sex, helmet_belt_worn, vehicle_category, speed_band, light_condition, accident_type
        FROM involved_person JOIN valid_crash AS c USING (accident_no) WHERE c.year <= 2024""",
    )
    test_mask, labels = (np.array([person[i] for person in people]) for i in (2, 3))
    feature_levels = {(i, person[i]) for person in people for i in range(4, 12)}
    design = np.array(
        [
            [1, *(person[i] == value for i, value in feature_levels)]
            for person in people
        ],
        float,
    )
    baseline_coefs = fit_ridge_logistic(
        design[~test_mask], labels[~test_mask], np.ones((~test_mask).sum())
    )
    baseline_auc = area_under_roc(labels[test_mask], design[test_mask] @ baseline_coefs)

    scores = person_injury_risk_model(spark, sample_folder, str(tmp_path)).collect()
    assert_same_rows(
        [row[:3] for row in scores], [(*p[:2], p[3]) for p in people if p[2]]
    )
    assert all(0 < row.ksi_probability < 1 for row in scores)
    model_auc = area_under_roc(*(np.array([row[i] for row in scores]) for i in (2, 3)))
    assert model_auc > max(0.6, baseline_auc - 0.01)
    metrics = read_published(spark, str(tmp_path), "quality").first()
    assert metrics.area_under_roc == pytest.approx(model_auc, abs=1e-3)
    assert_same_rows(
        score_with_stored_model(spark, sample_folder, str(tmp_path)).collect(), scores
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def score_with_injury_level(injury_level: str) -> list:
        files = RawFiles()
        for i in range(12):
            files.whole_crash(sex="MF"[i % 2], inj_level="2322"[i % 4])
        for features in (
            {"sex": "M"},
            {"sex": "M"},
            {"sex": None, "age_group": "never seen"},
        ):
            files.whole_crash(
                accident_date="2023-06-01", inj_level=injury_level, **features
            )
        scored_df = person_injury_risk_model(
            spark, files.write(tmp_path / injury_level)
        )
        return [row.ksi_probability for row in sorted(scored_df.collect())]

    ksi_scores = score_with_injury_level("1")
    assert ksi_scores == score_with_injury_level("4")
    assert ksi_scores[0] == ksi_scores[1] != ksi_scores[2]


def test_risk_model_scores_people_without_training_data(spark, files, tmp_path):
    files.whole_crash(accident_date="2024-01-01")
    (prediction,) = person_injury_risk_model(spark, files.write(tmp_path)).collect()
    assert prediction.ksi_probability == pytest.approx(0.5)


def test_forecast_extrapolates_seasonality_and_trend_per_lga(spark, files, tmp_path):
    for year in range(2012, 2025):
        files.whole_crash(accident_date=f"{year}-03-15")
    for _ in range(3):
        files.whole_crash(accident_date="2025-04-02")
    # 13 crashes in January 2012 give a January mean of 1 and a trend of -1/28 a year in all months.
    for _ in range(13):
        files.whole_crash(
            accident_date="2012-01-10", node_id="200", lga_name="DUNMARROW"
        )

    rows = reporting_shortfall_forecast(spark, files.write(tmp_path)).collect()
    assert len(rows) == 2 * 18
    assert_same_rows(
        [row for row in rows if any(row[2:])],
        [
            ("KELVARRA", "2025-03", 1.0, 0, 1.0),
            ("KELVARRA", "2025-04", 0.0, 3, -3.0),
            ("KELVARRA", "2026-03", 1.0, 0, 1.0),
            ("TELLA-MIR", "2025-01", 0.75, 0, 0.75),
            ("TELLA-MIR", "2026-01", 0.714286, 0, 0.714286),
        ],
    )
