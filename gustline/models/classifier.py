"""Predict the probability that an hour is delayed from weather features alone."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, exp, lit

from gustline.models import levels
from gustline.operators.served import real_rows
from gustline.sources.tables import read_table
from gustline.sources.workspace import cached, new_temp_path, staged

log = logging.getLogger(__name__)

# Precision of the Gaussian prior on each coefficient (L2 regularisation). It stabilises the fit for
# rare levels and small tables, and its influence decreases as the table grows.
_PRIOR_PRECISION = 0.25

_CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class ClassifierMetrics:
    """Holdout metrics, with the stored severity score and observed delay rate for comparison."""

    area_under_roc: float | None
    severity_area_under_roc: float | None
    mean_probability: float | None
    delayed_share: float | None


def _encode_factor(factor: str) -> np.ndarray:
    """Return a factor's feature encoding matrix, with one row per level.

    Bands use cumulative (thermometer) encoding. Coefficients are then differences between
    adjacent bands, so a band with no training data behaves like the one below it.
    """
    encoding = np.eye(levels.LEVEL_COUNTS[factor])
    if factor in levels.BANDS:
        band_slice = slice(levels.FIRST_BAND, None)
        encoding[band_slice, band_slice] = np.tri(len(encoding) - levels.FIRST_BAND)
    return encoding


def train_classifier(hours_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression of ``is_delayed`` on the weather and save it to a new directory.

    Rows with the same levels and label are aggregated into weights in one pass, which yields the
    same model as the raw rows. A pseudocount of 0.5 per label keeps it defined if a label is absent.
    """
    level_columns = list(levels.LEVEL_COLUMNS.values())
    counts_df = (
        levels.with_levels(hours_df)
        .groupBy(*level_columns, col("is_delayed").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    prior_df = hours_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        *(f"{levels.MISSING} AS {name}" for name in level_columns),
        "id AS label",
        "0.5D AS weight",
    )
    features = concat(
        *(levels.lookup_by_level(f, _encode_factor(f)) for f in levels.LEVEL_COUNTS)
    )
    with cached(counts_df.unionByName(prior_df)) as cells_df:
        cell_count, row_count = cells_df.selectExpr("count(*)", "sum(weight)").first()
        train_df = cells_df.coalesce(1 + cell_count // _CELLS_PER_TASK).select(
            array_to_vector(features).alias("features"), "label", "weight"
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_PRECISION / row_count,
            standardization=False,
        )
        model = estimator.fit(train_df)
    if model.summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "the regression has not converged in %d steps", estimator.getMaxIter()
        )
    model.save(model_dir)


def with_delay_probability(hours_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``probability`` predicted by the saved model, using one array lookup per factor."""
    model = LogisticRegressionModel.load(model_dir)
    level_counts = list(levels.LEVEL_COUNTS.values())
    weights = np.split(model.coefficients.toArray(), np.cumsum(level_counts)[:-1])
    log_odds = lit(model.intercept)
    for factor, factor_weights in zip(levels.LEVEL_COUNTS, weights, strict=True):
        log_odds += levels.lookup_by_level(
            factor, _encode_factor(factor) @ factor_weights
        )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return levels.with_levels(hours_df).select(*hours_df.columns, probability)


def evaluate_classifier(scored_df: DataFrame) -> ClassifierMetrics:
    """Compute metrics from unbinned scores. The AUCs are None unless both labels are present."""
    label = col("is_delayed").cast("double").alias("label")
    severity = col("severity_score").cast("double").alias("severity")
    counts_df = scored_df.groupBy(label, severity, "probability").agg(
        count("*").alias("weight")
    )
    with staged(counts_df.dropna(), "scores") as cells_df:
        mean_exprs = (
            f"sum({name} * weight) / sum(weight)" for name in ("probability", "label")
        )
        mean_probability, delayed_share = cells_df.selectExpr(*mean_exprs).first()

        def compute_auc(score_column: str) -> float | None:
            if delayed_share in (None, 0, 1):
                return None
            evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
            return evaluator.setRawPredictionCol(score_column).evaluate(cells_df)

        return ClassifierMetrics(
            compute_auc("probability"),
            compute_auc("severity"),
            mean_probability,
            delayed_share,
        )


def delay_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 18, tzinfo=UTC),
) -> DataFrame:
    """Train on the real served hours before ``cutoff`` and score those at or after it."""
    hours_df = real_rows(read_table(spark, data_dir, "served_hours"))
    model_dir = new_temp_path(spark, "classifier")
    train_classifier(hours_df.filter(col("obs_time_utc") < cutoff), model_dir)
    scored_df = with_delay_probability(
        hours_df.filter(col("obs_time_utc") >= cutoff), model_dir
    )
    log.info(
        "the model in %s, on the hours from %s on: %s",
        model_dir,
        cutoff,
        evaluate_classifier(scored_df),
    )
    return scored_df.select(
        "airport_code", "obs_time_utc", "weather_main", "is_delayed", "probability"
    )
