"""Linear regression of delay minutes on weather condition, wind speed (m/s) and cloud cover (%)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, isnotnull, when

from gustline.functions.numeric import is_finite
from gustline.functions.scoring import CONDITION_POINTS
from gustline.operators.served import real_rows
from gustline.sources.tables import read_table, create_local_df

_CONDITIONS = tuple(CONDITION_POINTS)
_NUMERIC_COLUMNS = ("delay_minutes", "wind_speed", "clouds")
_VARIABLES = (*_NUMERIC_COLUMNS, *_CONDITIONS)
TERMS = ("intercept", *_VARIABLES[1:])

# The terms are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. Terms that could not be estimated have no entry in ``coefficients``."""

    coefficients: dict[str, float]
    row_count: int
    r_squared: float | None


def _moments_by_condition(hours_df: DataFrame) -> list[Row]:
    """Collect sufficient statistics per condition in one pass, returning at most six rows."""
    condition = col("weather_main")
    covariances = [
        covar_pop(*sorted([x, y])) for x in _NUMERIC_COLUMNS for y in _NUMERIC_COLUMNS
    ]
    return (
        hours_df.groupBy(
            when(condition.isin(*_CONDITIONS), condition).alias("condition")
        )
        .agg(
            count("*").alias("rows"),
            array(*map(avg, _NUMERIC_COLUMNS)).alias("means"),
            array(*map(F.min, _NUMERIC_COLUMNS)).alias("lows"),
            array(*map(F.max, _NUMERIC_COLUMNS)).alias("highs"),
            array(*covariances).alias("cov"),
        )
        .collect()
    )


def _pool_moments(groups: list[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the overall means, the covariance matrix and a mask of the non-constant variables."""
    indicators = [[group.condition == name for name in _CONDITIONS] for group in groups]
    means, minima, maxima = (
        np.hstack([[group[field] for group in groups], indicators])
        for field in ("means", "lows", "highs")
    )
    weights = [group.rows for group in groups]
    covariance = np.cov(means.T, aweights=weights, ddof=0)
    within_group_cov = np.average(
        [group.cov for group in groups], axis=0, weights=weights
    )
    numeric_count = len(_NUMERIC_COLUMNS)
    covariance[:numeric_count, :numeric_count] += within_group_cov.reshape(
        numeric_count, numeric_count
    )
    has_variance = minima.min(axis=0) < maxima.max(axis=0)
    return np.average(means, axis=0, weights=weights), covariance, has_variance


def fit_linear(hours_df: DataFrame) -> LinearFit:
    """Fit an OLS regression of delay on wind, cloud cover and one indicator per scored condition.

    Only rows with finite wind speed and non-null cloud cover are used. Constant terms are dropped,
    and no coefficients are returned if the solution is still not unique.
    """
    groups = _moments_by_condition(
        hours_df.filter(is_finite("wind_speed") & isnotnull("clouds"))
    )
    row_count = sum(group.rows for group in groups)
    empty_fit = LinearFit({}, row_count, None)
    if not groups:
        return empty_fit

    means, covariance, has_variance = _pool_moments(groups)
    term_indices = 1 + np.flatnonzero(has_variance[1:])
    stddevs = np.sqrt(np.diag(covariance)[term_indices])
    correlations = covariance[np.ix_(term_indices, term_indices)] / np.outer(
        stddevs, stddevs
    )
    if (
        not np.isfinite(correlations).all()
        or (np.linalg.eigvalsh(correlations) < _COLLINEARITY_TOLERANCE).any()
    ):
        return empty_fit

    slopes = (
        np.linalg.solve(correlations, covariance[term_indices, 0] / stddevs) / stddevs
    )
    coefficients = {
        _VARIABLES[i]: float(slope)
        for i, slope in zip(term_indices, slopes, strict=True)
    }
    coefficients["intercept"] = float(means[0] - slopes @ means[term_indices])
    r_squared = (
        float(slopes @ covariance[term_indices, 0] / covariance[0, 0])
        if has_variance[0]
        else None
    )
    return LinearFit(coefficients, row_count, r_squared)


def delay_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay model on the serving table's real rows and return one row per term."""
    fit = fit_linear(real_rows(read_table(spark, data_dir, "served_hours")))
    return create_local_df(
        spark,
        [
            (term, fit.coefficients.get(term), fit.row_count, fit.r_squared)
            for term in TERMS
        ],
        "term string, coefficient double, row_count long, r_squared double",
    )
