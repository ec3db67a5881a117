"""Tests for the models against brute-force fits on the full dataset and on held-out hours."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from gustline.models import attribution, classifier, effects, kmeans, linear, regimes
from gustline.operators.served import real_rows
from gustline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    hours_after_start,
    write_data_folder,
    create_input_df,
    records,
    served_hour,
)

CUTOFF = hours_after_start(-7 * 24)


def _read_real_rows(spark, data_dir):
    return real_rows(read_table(spark, data_dir, "served_hours"))


def _one_hot(values):
    labels = list(dict.fromkeys(values))
    return labels, np.array(
        [[value == label for label in labels] for value in values], dtype=float
    )


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    "query",
    [
        effects.airport_weather_effects,
        regimes.weather_regimes,
        classifier.delay_classifier,
        attribution.delay_driver_attribution,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_linear_model_matches_numpy_least_squares(spark, filled_dir):
    rows = records(
        _read_real_rows(spark, filled_dir).dropna(subset=["wind_speed", "clouds"])
    )
    rows = [row for row in rows if math.isfinite(row["wind_speed"])]
    design_matrix = [
        [
            1,
            row["wind_speed"],
            row["clouds"],
            *(row["weather_main"] == t for t in linear.TERMS[3:]),
        ]
        for row in rows
    ]
    delays = np.array([row["delay_minutes"] for row in rows])
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(np.array(design_matrix), delays)
    fit_stats = {
        "row_count": len(rows),
        "r_squared": 1 - residual_ss / (len(rows) * delays.var()),
    }

    terms = zip(linear.TERMS, coefficients, strict=True)
    expected = [
        {"term": term, "coefficient": value} | fit_stats for term, value in terms
    ]
    assert_same_rows(linear.delay_linear_model(spark, filled_dir), expected)


def test_linear_model_omits_non_estimable_terms(spark):
    def fit(*rows):
        hours = [
            served_hour(weather_main=m, wind_speed=w, delay_minutes=d)
            for m, w, d in rows
        ]
        return linear.fit_linear(create_input_df(spark, "served_hours", hours))

    exact_fit = fit(("Rain", 0.1, 3), ("Rain", 1.1, 5), ("Rain", 2.1, 7))
    assert exact_fit.coefficients == pytest.approx({"intercept": 2.8, "wind_speed": 2})
    assert exact_fit.r_squared == pytest.approx(1)
    assert fit(*[("Rain", 0.1, 3)] * 7) == linear.LinearFit({"intercept": 3}, 7, None)
    collinear_fit = fit(
        ("Rain", 1.0, 3), ("Rain", 2.0, 4), ("Snow", 1.0, 9), ("Snow", 5.0, 9)
    )
    assert collinear_fit == linear.LinearFit({}, 4, None)
    assert fit() == linear.LinearFit({}, 0, None)


def _brute_force_effects(rows):
    delays = np.array([row["delay_minutes"] for row in rows], dtype=float)
    factors = {
        "airport": _one_hot([row["airport_code"] for row in rows]),
        "weather": _one_hot([row["weather_main"] for row in rows]),
    }
    solution = np.linalg.lstsq(
        np.hstack([indicators for _, indicators in factors.values()]), delays
    )[0]
    factor_coefs = np.split(solution, [len(factors["airport"][0])])
    return [
        {
            "factor": factor,
            "label": label,
            "row_count": int(column.sum()),
            "raw_mean": delays @ column / column.sum(),
            "adjusted_mean": effect + delays.mean() - (indicators @ coefs).mean(),
        }
        for (factor, (labels, indicators)), coefs in zip(
            factors.items(), factor_coefs, strict=True
        )
        for label, column, effect in zip(labels, indicators.T, coefs, strict=True)
    ]


def test_effects_match_numpy_least_squares(spark, filled_dir):
    rows = records(_read_real_rows(spark, filled_dir).filter("airport_code != 'UNK'"))
    assert_same_rows(
        effects.airport_weather_effects(spark, filled_dir), _brute_force_effects(rows)
    )


@pytest.mark.parametrize("max_direct", [0, 500])
def test_effects_match_least_squares_with_minimal_weather_overlap(
    spark, monkeypatch, max_direct
):
    monkeypatch.setattr(effects, "MAX_DIRECT_CONDITIONS", max_direct)
    conditions = [None, "", "Rain", "Snow", "Fog"]
    rows = [
        served_hour(
            airport_code=f"A{n}",
            weather_main=conditions[n + k],
            delay_minutes=n * n + k,
        )
        for n in range(4)
        for k in [0] * 30 + [1]
    ]
    result = effects.compute_adjusted_means(
        create_input_df(spark, "served_hours", rows)
    )
    assert_same_rows(result, _brute_force_effects(rows))


@pytest.mark.parametrize("max_direct", [0, 500])
def test_effects_fit_is_optimal_for_disconnected_groups(spark, monkeypatch, max_direct):
    monkeypatch.setattr(effects, "MAX_DIRECT_CONDITIONS", max_direct)
    cells = [("A", "Rain", 10), ("A", "Fog", 20), ("B", "Snow", 60)]
    rows = [
        served_hour(airport_code=a, weather_main=m, delay_minutes=d)
        for a, m, d in cells
    ]
    result = effects.compute_adjusted_means(
        create_input_df(spark, "served_hours", rows)
    )
    adjusted = {row.label: row.adjusted_mean for row in result.collect()}
    assert [adjusted[a] + adjusted[m] - 30 for a, m, _ in cells] == pytest.approx(
        [10, 20, 60]
    )


def _best_inertia(points):
    inertias = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            clusters = [points[labels == label] for label in np.unique(labels)]
            centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        inertias.append(
            sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        )
    return min(inertias)


def _check_regimes(spark, data_dir):
    valid_df = regimes.filter_plausible_readings(_read_real_rows(spark, data_dir))
    values = np.array(
        valid_df.select("temp_c", "wind_speed", "humidity", "clouds").collect()
    )
    scaled = (values - values.mean(axis=0)) / np.where(
        values.std(axis=0), values.std(axis=0), 1
    )

    result = (
        regimes.weather_regimes(spark, data_dir)
        .orderBy("mean_delay", "regime")
        .collect()
    )

    sizes = [row.row_count for row in result]
    assert [row.regime for row in result] == [1, 2, 3, 4, 5, 6]
    assert sum(sizes) == len(values)
    means = np.average([row[2:6] for row in result], axis=0, weights=sizes)
    assert means == pytest.approx(values.mean(axis=0))
    assert sum(row.spread for row in result) <= 1.05 * _best_inertia(scaled)


def test_regime_inertia_is_close_to_best_of_ten_kmeans_runs(spark, filled_dir):
    _check_regimes(spark, filled_dir)


def test_regimes_resolve_tightly_packed_clusters(spark, tmp_path):
    rng = Random(1)
    rows = [
        served_hour(temp_c=rng.choice([-40, 40]) + rng.random()) for _ in range(400)
    ]
    _check_regimes(spark, write_data_folder(tmp_path, served_hours=rows))


def test_regime_count_is_limited_by_distinct_points(spark, tmp_path):
    rows = [served_hour(temp_c=0.1)] * 7 + [
        served_hour(temp_c=0.1, clouds=9, delay_minutes=1)
    ]
    result = regimes.weather_regimes(
        spark, write_data_folder(tmp_path, served_hours=rows)
    ).collect()
    assert [(row.regime, row.row_count, row.spread) for row in result] == [
        (1, 1, 0),
        (2, 7, 0),
    ]


def _area_under_roc(rows, score_col):
    delayed = np.array([row[score_col] for row in rows if row["is_delayed"]])[:, None]
    on_time = np.array([row[score_col] for row in rows if not row["is_delayed"]])
    return (delayed > on_time).mean() + (delayed == on_time).mean() / 2


@pytest.mark.parametrize("training_rows", [1000, 100_000])
def test_classifier_holdout_auc_is_comparable_to_severity_baseline(
    spark, sample_dir, tmp_path, training_rows
):
    hours = _read_real_rows(spark, sample_dir)
    model_dir = str(tmp_path / "model")
    train_df = hours.filter(col("obs_time_utc") < CUTOFF).orderBy(
        xxhash64(*hours.columns)
    )
    classifier.train_classifier(train_df.limit(training_rows), model_dir)
    holdout_df = hours.filter(col("obs_time_utc") >= CUTOFF)
    scored = classifier.with_delay_probability(holdout_df, model_dir)

    metrics = classifier.evaluate_classifier(scored)
    rows = records(scored)

    assert metrics.area_under_roc == pytest.approx(_area_under_roc(rows, "probability"))
    assert metrics.severity_area_under_roc == pytest.approx(
        _area_under_roc(rows, "severity_score")
    )
    assert metrics.area_under_roc >= metrics.severity_area_under_roc - 0.02
    assert metrics.mean_probability == pytest.approx(metrics.delayed_share, abs=0.03)


def test_holdout_labels_do_not_leak_into_classifier(spark, tmp_path):
    train_rows = [
        served_hour(
            obs_time_utc=hours_after_start(-999),
            wind_speed=float(wind),
            is_delayed=wind > 9,
        )
        for wind in range(20)
    ]
    probabilities = []
    for delayed in (True, False):
        rows = train_rows + [served_hour(is_delayed=delayed)] * 50
        data_dir = write_data_folder(tmp_path / str(delayed), served_hours=rows)
        probabilities.append(
            classifier.delay_classifier(spark, data_dir).first().probability
        )
    assert probabilities[0] == pytest.approx(probabilities[1])
    assert probabilities[0] < 0.2


@pytest.mark.parametrize("cutoff", [hours_after_start(-1), hours_after_start(30)])
def test_edge_case_readings_get_valid_probabilities(spark, awkward_dir, cutoff):
    scored = classifier.delay_classifier(spark, awkward_dir, cutoff).collect()
    assert (
        len(scored)
        == _read_real_rows(spark, awkward_dir)
        .filter(col("obs_time_utc") >= cutoff)
        .count()
    )
    assert all(0 <= row.probability <= 1 for row in scored)


def test_attributions_sum_to_prediction_for_every_row(spark, filled_dir):
    rows = records(attribution.delay_driver_attribution(spark, filled_dir))
    terms = ("baseline", "condition", "wind", "cloud", "temperature", "humidity")
    assert len(rows) == read_table(spark, filled_dir, "served_hours").count()
    for row in rows:
        assert sum(row[f"{term}_minutes"] for term in terms) == pytest.approx(
            row["predicted_delay"]
        )


def test_r_squared_matches_row_level_residuals(spark, filled_dir):
    hours = _read_real_rows(spark, filled_dir)
    model = attribution.fit_curves(hours)
    r_squared_expr = "1 - avg(pow(unexplained_minutes, 2)) / var_pop(delay_minutes)"
    assert model.explain(hours).selectExpr(r_squared_expr).first()[0] == pytest.approx(
        model.r_squared
    )


def test_attribution_recovers_scoring_rules_and_generalizes_to_holdout(
    spark, sample_dir
):
    hours = _read_real_rows(spark, sample_dir).filter("delay_minutes < 60")
    model = attribution.fit_curves(hours.filter(col("obs_time_utc") < CUTOFF))
    holdout_df = model.explain(hours.filter(col("obs_time_utc") >= CUTOFF))
    rmse, spurious_attribution = holdout_df.selectExpr(
        "sqrt(avg(pow(predicted_delay - delay_minutes, 2)))",
        "avg(abs(temperature_minutes) + abs(humidity_minutes))",
    ).first()
    cases = [
        served_hour(),
        served_hour(wind_speed=11.0),
        served_hour(weather_main="Rain"),
    ]
    calm, windy, rainy = model.explain(
        create_input_df(spark, "served_hours", cases)
    ).collect()

    # The noise alone has a standard deviation of 3.6 minutes.
    assert rmse < 3.8
    assert spurious_attribution < 0.5
    assert windy.wind_minutes - calm.wind_minutes == pytest.approx(9, abs=1)
    assert rainy.condition_minutes - calm.condition_minutes == pytest.approx(
        12.5, abs=1
    )
    assert (windy.main_factor, rainy.main_factor) == ("wind", "condition")


def test_non_convergence_is_reported(spark, sample_dir, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 2)
    regimes.weather_regimes(spark, sample_dir)
    assert "have not converged in 2 steps" in caplog.text

    monkeypatch.setattr(effects, "MAX_DIRECT_CONDITIONS", 0)
    monkeypatch.setattr(effects, "STALLED_STEPS", 2)
    monkeypatch.setattr(effects, "_residual_size", lambda _: 1.0)
    with pytest.raises(effects.StalledFitError):
        effects.airport_weather_effects(spark, sample_dir)
