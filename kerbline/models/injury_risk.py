"""Model the probability that a person in a crash is killed or seriously injured (KSI)."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kerbline.functions.categories import speed_band
from kerbline.functions.dates import in_years
from kerbline.functions.ratios import ratio
from kerbline.functions.tallies import IS_KSI_PERSON
from kerbline.operators.keys import join_many_to_one, count_rows_by_key
from kerbline.operators.summaries import summarise, append_literal_rows
from kerbline.session import run_concurrently
from kerbline.settings import FIRST_YEAR, LAST_COMPLETE_YEAR
from kerbline.sources.files import materialise
from kerbline.sources.runs import RunStore, publish_run
from kerbline.warehouse.access import Source, Warehouse, open_warehouse

SCORING_YEARS = (LAST_COMPLETE_YEAR - 1, LAST_COMPLETE_YEAR)
TRAINING_YEARS = (FIRST_YEAR, SCORING_YEARS[0] - 1)
# Severity and hospital admission are excluded to avoid target leakage.
FEATURE_COLUMNS = (
    "road_user_type_desc",
    "age_group",
    "sex",
    "helmet_belt_worn_code",
    "vehicle_category",
    "speed_band",
    "light_condition_code",
    "accident_type_code",
)
# Feature hashing gives each categorical value an indicator without collecting a vocabulary.
NUM_HASHED_FEATURES = 2**14
SCORE_BINS = 100_000

logger = logging.getLogger(__name__)


def person_injury_risk_model(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train on the earlier years and score each person in the last two complete years.

    The model, scores and evaluation metrics for the held-out years are published together.
    """
    people = build_model_inputs(open_warehouse(spark, source))
    people = materialise(
        people.filter(in_years((TRAINING_YEARS[0], SCORING_YEARS[1]))), "people"
    )
    model = train(people.filter(in_years(TRAINING_YEARS)))
    with publish_run(spark, output_dir, "injury-risk") as run:
        scores, _ = run_concurrently(
            spark,
            lambda: run.write(
                "models", "score", score(model, people.filter(in_years(SCORING_YEARS)))
            ),
            lambda: model.save(f"{run.folder}/models/injury_risk"),
        )
        metrics = run.write(
            "models", "quality", evaluate_scores(scores), file_format="json"
        )
        logger.info("held-out quality: %s", metrics.first().asDict())
    return scores


def score_with_stored_model(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    years: tuple[int, int] = SCORING_YEARS,
) -> DataFrame:
    """Score the people in ``years`` with the latest model published to ``model_dir``."""
    run_dir = RunStore(spark, model_dir).open().folder
    model = LogisticRegressionModel.load(f"{run_dir}/models/injury_risk")
    return score(
        model, build_model_inputs(open_warehouse(spark, source)).filter(in_years(years))
    )


def build_model_inputs(warehouse: Warehouse) -> DataFrame:
    """Return each valid person's label and string features, with null as its own category."""
    crashes = warehouse.crashes().withColumn(
        "speed_band", speed_band("speed_limit_kmh")
    )
    return join_many_to_one(
        warehouse.occupant_details(), crashes, ["crash_id"]
    ).selectExpr(
        "accident_no",
        "person_id",
        "year",
        f"({IS_KSI_PERSON}) IS TRUE AS is_ksi",
        *(
            f"coalesce('=' || string({name}), 'null') AS {name}"
            for name in FEATURE_COLUMNS
        ),
    )


def train(people: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression.

    Rows with identical features and label are aggregated into one weighted row, so each optimiser
    iteration scans a table that barely grows with the data. One placeholder row per class keeps
    the fit well defined when a class is missing.
    """
    group_counts = count_rows_by_key(people, [*FEATURE_COLUMNS, "is_ksi"])
    placeholder_rows = ({"is_ksi": label, "row_count": 1} for label in (False, True))
    sorted_df = append_literal_rows(group_counts, *placeholder_rows).orderBy(
        *FEATURE_COLUMNS, "is_ksi"
    )
    training_df = materialise(
        sorted_df.withColumn("label", expr("double(is_ksi)")), "training"
    )
    total_weight = training_df.agg(F.sum("row_count")).first()[0]
    estimator = LogisticRegression(
        weightCol="row_count",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(_hash_features(training_df))
    if model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "the risk model has not converged in %d steps", estimator.getMaxIter()
        )
    return model


def score(model: LogisticRegressionModel, people: DataFrame) -> DataFrame:
    """Return each person's label and predicted KSI probability."""
    probability = vector_to_array(col("probability"))[1].alias("ksi_probability")
    predictions = model.transform(_hash_features(people))
    return predictions.select("accident_no", "person_id", "is_ksi", probability)


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, Brier score, and actual and predicted KSI counts.

    The AUC is computed from a fine-grained histogram to avoid sorting the scores.
    """
    histogram = summarise(
        scores,
        [expr(f"floor(ksi_probability * {SCORE_BINS}) AS bin")],
        [
            expr("count_if(is_ksi) AS hurt"),
            expr("count_if(NOT is_ksi) AS spared"),
            expr("sum(ksi_probability) AS predicted"),
            expr("sum(pow(ksi_probability - int(is_ksi), 2)) AS squared_error"),
        ],
    ).selectExpr("*", "sum(spared) OVER (ORDER BY bin) - spared / 2 AS spared_below")
    roc_auc = ratio("sum(hurt * spared_below)", "double(sum(hurt)) * sum(spared)")
    return histogram.agg(
        expr("coalesce(sum(hurt + spared), 0) AS people"),
        expr("coalesce(sum(hurt), 0) AS people_ksi"),
        expr("sum(predicted) AS predicted_ksi"),
        roc_auc.alias("area_under_roc"),
        ratio("sum(squared_error)", "sum(hurt + spared)").alias("brier_score"),
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)
