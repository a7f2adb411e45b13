"""Tests for model accuracy on held-out dates, data leakage, and agreement with brute-force reference results."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.brute_force import (
    LIVE,
    load_distinct_readings,
    load_normal_readings,
    roc_auc,
    z_scores,
)
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import create_df, make_reading
from volute.functions.arrow import create_local_df
from volute.models import (
    anomaly,
    clusters,
    failure_modes,
    forecast,
    supervised,
    virtual_sensor,
)
from volute.queries import models
from volute.schema import BROKEN, NORMAL, READING_KEY, RECOVERING


def to_indexed_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(READING_KEY).sort_index()


def load_labelled_readings(data_dir: str) -> pd.DataFrame:
    """Load deduplicated readings and add `is_test`, `is_down` and `rows_left` (rows until the next breakdown)."""
    readings = load_distinct_readings(data_dir)[["ts", "machine_status"]]
    dates = sorted(readings.ts.dropna().dt.floor("D").unique())
    breakdown_keys = list(readings.index[readings.machine_status == BROKEN])
    rows_left = [
        min(
            (
                broken_row_id - row_id
                for broken_machine_id, broken_row_id in breakdown_keys
                if broken_machine_id == machine_id and broken_row_id > row_id
            ),
            default=np.nan,
        )
        for machine_id, row_id in readings.index
    ]
    is_down = readings.machine_status.map({NORMAL: 0, BROKEN: 1, RECOVERING: 1})
    return readings.assign(
        is_test=readings.ts >= dates[-math.ceil(len(dates) / 4)],
        is_down=is_down,
        rows_left=rows_left,
    )


def test_breakdown_model_meets_auc_threshold_on_test_split(sample_readings, tmp_path):
    predictions = to_indexed_pandas(
        supervised.predict_breakdowns(sample_readings, str(tmp_path))
    )
    auc = roc_auc(predictions.risk, predictions.label)
    assert auc >= 0.75
    assert json.loads((tmp_path / "quality.json").read_text())[
        "roc_auc"
    ] == pytest.approx(auc, abs=0.01)


def test_remaining_life_model_beats_mean_baseline_on_test_split(
    sample_readings, sample_dir, tmp_path
):
    predictions = to_indexed_pandas(
        supervised.predict_remaining_life(sample_readings, str(tmp_path))
    ).dropna()
    train_readings = load_labelled_readings(sample_dir).query(
        "is_down == 0 and ts.notna() and not is_test"
    )
    baseline = train_readings.rows_left.clip(upper=240).mean()
    rmse = math.sqrt(
        ((predictions.predicted_rows - predictions.actual_rows) ** 2).mean()
    )
    baseline_rmse = math.sqrt(((baseline - predictions.actual_rows) ** 2).mean())
    assert rmse <= 0.95 * baseline_rmse
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (metrics["rmse"], metrics["constant_guess_rmse"]) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_status_model_reaches_90_percent_recall_per_class(sample_readings, tmp_path):
    predictions = to_indexed_pandas(
        supervised.predict_missing_status(sample_readings, str(tmp_path))
    ).dropna()
    is_correct = predictions.is_down == predictions.predicted_down
    assert list(is_correct.groupby(predictions.is_down).mean() >= 0.9) == [True, True]
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["running_right"] + metrics["down_right"] == is_correct.sum()


def test_every_test_reading_has_true_label_and_prediction(strained, odd_dir):
    readings = load_labelled_readings(odd_dir)
    test_readings = readings.query("is_test and is_down == 0")

    risk_predictions = to_indexed_pandas(
        models.breakdown_prediction_model(strained, odd_dir)
    )
    assert (
        risk_predictions.label.to_dict()
        == (test_readings.rows_left <= 30).astype(int).to_dict()
    )
    assert (
        risk_predictions.index.is_unique and risk_predictions.risk.between(0, 1).all()
    )

    life_predictions = to_indexed_pandas(models.remaining_life_model(strained, odd_dir))
    assert life_predictions.actual_rows.astype(float).equals(
        test_readings.rows_left.clip(upper=240)
    )
    assert life_predictions.predicted_rows.between(1, 240).all()

    status_predictions = to_indexed_pandas(
        models.missing_status_model(strained, odd_dir)
    )
    assert status_predictions.is_down.equals(
        readings.query("is_test or is_down.isna()").is_down
    )
    assert status_predictions.predicted_down.isin([0, 1]).all()


def test_held_out_data_does_not_leak_into_training(sample_readings, tmp_path):
    is_test = supervised.is_in_test_split(sample_readings)
    perturbed_df = sample_readings.withColumn(
        "sensor_04", F.when(is_test, 1e6).otherwise(F.col("sensor_04"))
    )
    weights = []
    for name, readings_df in {
        "original": sample_readings,
        "altered": perturbed_df,
    }.items():
        supervised.predict_breakdowns(readings_df, str(tmp_path / name))
        weights.append(
            json.loads((tmp_path / name / "model.json").read_text())["weights"]
        )
    assert weights[0] == pytest.approx(weights[1])


def test_forecast_beats_persistence_baseline_without_lookahead(
    sample_readings, tmp_path
):
    key_columns = ["machine_id", "sensor", "hour_start"]
    forecasts = (
        forecast.forecast_hours(sample_readings, str(tmp_path))
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    rmse = (
        forecasts[["forecast", "previous_mean"]].sub(forecasts.actual_mean, axis=0) ** 2
    ).groupby("sensor").mean() ** 0.5
    assert (rmse.forecast / rmse.previous_mean).mean() <= 0.93
    assert np.allclose(
        pd.read_parquet(tmp_path / "quality").sort_values("sensor")[
            ["rmse", "repeating_rmse"]
        ],
        rmse,
    )

    cutoff = forecasts.reset_index().hour_start.quantile(0.5, interpolation="lower")
    perturbed_df = sample_readings.withColumn(
        "sensor_04", F.expr(f"if(ts >= '{cutoff}', 2, 1) * sensor_04")
    )
    perturbed_forecasts = (
        forecast.forecast_hours(perturbed_df, str(tmp_path))
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert np.allclose(
        *(
            result.query(f"hour_start <= '{cutoff}'").forecast
            for result in (forecasts, perturbed_forecasts)
        )
    )


def test_forecast_is_finite_for_every_test_hour_with_previous_hour_data(
    strained, odd_dir
):
    normal_readings = load_normal_readings(odd_dir)
    hourly_means = (
        normal_readings.groupby(["machine_id", normal_readings.ts.dt.floor("h")])[LIVE]
        .mean()
        .stack()
        .dropna()
        .to_dict()
    )
    first_test_hour = (
        load_labelled_readings(odd_dir).query("is_test").ts.min().floor("D")
    )
    expected = [
        (machine_id, sensor, hour.to_pydatetime(), mean, hourly_means[previous_key])
        for (machine_id, hour, sensor), mean in hourly_means.items()
        if hour >= first_test_hour
        and (previous_key := (machine_id, hour - pd.Timedelta("1h"), sensor))
        in hourly_means
    ]
    actual = to_tuples(models.sensor_forecast_model(strained, odd_dir))
    assert actual and all(math.isfinite(row[-1]) for row in actual)
    assert_same_rows([row[:-1] for row in actual], expected)


def test_anomaly_scores_detect_outages_without_status_labels(sample_readings):
    scores = to_indexed_pandas(anomaly.anomaly_scores(sample_readings))
    assert roc_auc(scores.dropna().score, scores.dropna().is_down) >= 0.8
    masked_status_scores = to_indexed_pandas(
        anomaly.anomaly_scores(
            sample_readings.withColumn("machine_status", F.lit(BROKEN))
        )
    )
    assert np.allclose(masked_status_scores.score, scores.score)


def test_anomaly_scores_are_finite_for_edge_case_sensor_values(strained, odd_dir):
    scores = to_indexed_pandas(models.unsupervised_anomaly_scores(strained, odd_dir))
    assert scores.index.equals(load_distinct_readings(odd_dir).index)
    assert np.isfinite(scores.score).all() and (scores.score >= 0).all()


def test_mahalanobis_distance_ignores_missing_dimensions():
    covariance = np.cov(np.random.default_rng(1).normal(size=(4, 9)))
    deviations = np.array([[1.0, np.nan, -2.0, np.nan], [np.nan] * 4])
    observed_dims = [0, 2]
    squared_distance = (
        deviations[0, observed_dims]
        @ np.linalg.inv(covariance[np.ix_(observed_dims, observed_dims)])
        @ deviations[0, observed_dims]
    )
    assert anomaly.mahalanobis(deviations, np.linalg.inv(covariance)) == pytest.approx(
        [math.sqrt(squared_distance / 2), 0.0]
    )


def test_principal_components_match_eigenvectors_of_z_score_covariance(
    strained, odd_dir
):
    eigenvalues, eigenvectors = np.linalg.eigh(
        z_scores(load_normal_readings(odd_dir), odd_dir).fillna(0.0).cov()
    )
    actual = (
        models.sensor_principal_components(strained, odd_dir)
        .toPandas()
        .set_index(["component", "sensor"])
    )
    assert len(actual) == 5 * len(LIVE)
    for component in range(1, 6):
        loadings = actual.loading[component][LIVE]
        expected = eigenvectors[:, -component]
        assert np.allclose(loadings, expected * np.sign(loadings @ expected), atol=1e-7)
        assert np.allclose(
            actual.explained_share[component],
            eigenvalues[-component] / eigenvalues.sum(),
        )


@pytest.mark.parametrize("name", ["sample", "odd"])
def test_readings_are_assigned_to_nearest_of_three_saved_centroids(
    request, tmp_path, name
):
    readings_df = request.getfixturevalue(f"{name}_readings")
    data_dir = request.getfixturevalue(f"{name}_dir")
    assignments = to_indexed_pandas(
        clusters.operating_modes(readings_df, str(tmp_path))
    )
    points = z_scores(load_normal_readings(data_dir), data_dir).fillna(0.0)
    centroids = pd.read_parquet(tmp_path / "centres").pivot(
        index="mode_id", columns="sensor", values="z_score"
    )
    squared_distances = (
        (points.to_numpy()[:, None] - centroids[LIVE].to_numpy()) ** 2
    ).sum(axis=2)
    assert assignments.index.equals(points.index)
    assert (
        list(assignments.mode_id) == list(squared_distances.argmin(axis=1))
        and assignments.mode_id.nunique() == 3
    )
    assert np.allclose(assignments.squared_distance, squared_distances.min(axis=1))
    assert (
        assignments.squared_distance.sum()
        <= 0.88 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_virtual_sensor_matches_per_machine_least_squares_fit(strained, odd_dir):
    feature_columns, expected = [
        "sensor_37",
        "sensor_38",
        "sensor_39",
        "sensor_41",
        "one",
    ], []
    for _, machine_readings in (
        load_normal_readings(odd_dir)
        .assign(one=1.0)
        .dropna(subset=feature_columns)
        .groupby("machine_id")
    ):
        train_readings = machine_readings.dropna(subset="sensor_40")
        coefficients = np.linalg.lstsq(
            train_readings[feature_columns], train_readings.sensor_40
        )[0]
        expected += [
            (*key, estimate, len(train_readings))
            for key, estimate in (
                machine_readings[feature_columns] @ coefficients
            ).items()
        ]
    raw_readings = pd.read_parquet(f"{odd_dir}/readings.parquet")
    outage_keys = set(
        raw_readings[raw_readings.sensor_40.isna()].set_index(READING_KEY).index
    )
    expected = [row for row in expected if row[:2] in outage_keys and row[3] >= 30]
    assert expected
    assert_same_rows(models.virtual_sensor_model(strained, odd_dir), expected)


def test_virtual_sensor_requires_30_training_rows_and_non_collinear_features(spark):
    rows = []
    for machine_id, train_size, fourth_feature_fn in [
        (1, 30, math.sin),
        (2, 29, math.sin),
        (3, 40, lambda a: a / 3),
        (4, 40, bool),
    ]:
        for row_id, (a, b, c) in enumerate(
            np.random.default_rng(2).normal(size=(train_size + 1, 3))
        ):
            features = {
                "sensor_37": a,
                "sensor_38": b,
                "sensor_39": c,
                "sensor_41": float(fourth_feature_fn(a)),
            }
            rows.append(
                make_reading(
                    row_id,
                    machine_id=machine_id,
                    sensor_40=2.0 if row_id else None,
                    **features,
                )
            )
    assert_same_rows(
        virtual_sensor.impute_sensor_outages(create_df(spark, "readings", rows)),
        [(1, 0, 2.0, 30)],
    )


def test_discovers_injected_failure_modes_and_their_precursor_sensors(spark):
    shifts_by_machine = (
        [{"sensor_03": 40.0, "sensor_04": 15.0}] * 6
        + [{"sensor_20": -40.0}] * 4
        + [{}] * 2
    )
    rng, rows = np.random.default_rng(4), []
    for machine_id, shifts in enumerate(shifts_by_machine):
        for row_id, noise in enumerate(rng.normal(size=(301, len(LIVE)))):
            sensor_values = {
                name: value + shifts.get(name, 0.0) * (row_id >= 270)
                for name, value in zip(LIVE, noise)
            }
            rows.append(
                make_reading(
                    row_id,
                    BROKEN if row_id == 300 else NORMAL,
                    machine_id=machine_id,
                    **sensor_values,
                )
            )
    actual_df = failure_modes.discover_failure_modes(
        create_df(spark, "readings", rows)
    ).orderBy("machine_id")
    expected = (
        [(1, "sensor_03 up, sensor_04 up")] * 6
        + [(2, "sensor_20 down")] * 4
        + [(0, None)] * 2
    )
    assert to_tuples(actual_df.select("failure_mode", "announcing_sensors")) == expected


def test_clustering_finds_common_and_rare_modes_and_separates_outliers_from_symptomless_failures(
    spark,
):
    cluster_sizes = [*range(74, 50, -1), 3, 1]
    rng = np.random.default_rng(6)
    rows = [(-1, 0, None)]
    for cluster_id, size in enumerate(cluster_sizes):
        points = np.eye(len(LIVE))[2 * cluster_id] + rng.normal(
            scale=0.03, size=(size, len(LIVE))
        )
        rows += [
            (cluster_id, row_id, (point / np.linalg.norm(point)).tolist())
            for row_id, point in enumerate(points)
        ]
    actual_df = failure_modes.cluster_symptoms(
        create_local_df(
            spark, rows, "machine_id bigint, row_id bigint, point array<double>"
        )
    )
    expected = [
        (cluster_id, cluster_id + 1, f"{LIVE[2 * cluster_id]} up", size)
        for cluster_id, size in enumerate(cluster_sizes[:-1])
    ]
    expected += [
        (25, failure_modes.FITS_NO_KIND, None, 1),
        (-1, failure_modes.NO_SYMPTOMS, None, 1),
    ]
    assert_same_rows(
        actual_df.groupBy("machine_id", "failure_mode", "announcing_sensors").count(),
        expected,
    )


def test_clustering_finds_three_point_clusters_among_thousands_of_outliers(strained):
    rng = np.random.default_rng(7)
    centroids = np.vstack(
        [
            np.eye(len(LIVE))[:3],
            rng.choice([-1, 1], (3, len(LIVE))) / math.sqrt(len(LIVE)),
        ]
    )
    inliers = np.repeat(centroids, 3, axis=0) + rng.normal(
        scale=0.02, size=(18, len(LIVE))
    )
    points = np.vstack([inliers, rng.normal(size=(6000, len(LIVE)))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = [
        point
        for i, point in enumerate(points)
        if i < len(inliers) or (points[:i] @ point).max() < 0.47
    ]
    rows = [
        (i // 3 if i < len(inliers) else -1, i, point.tolist())
        for i, point in enumerate(points)
    ]
    symptoms_df = create_local_df(
        strained, rows, "machine_id bigint, row_id bigint, point array<double>"
    )
    outlier_group, *cluster_groups = sorted(
        to_tuples(
            failure_modes.cluster_symptoms(symptoms_df)
            .groupBy("machine_id", "failure_mode")
            .count()
        )
    )
    assert (
        outlier_group == (-1, failure_modes.FITS_NO_KIND, len(rows) - len(inliers))
        and outlier_group[2] > 3000
    )
    assert sorted((mode, size) for _, mode, size in cluster_groups) == [
        (mode, 3) for mode in range(1, 7)
    ]
