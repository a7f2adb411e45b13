"""Unsupervised multivariate anomaly detection for sensor readings; status labels are not used in training."""

import numpy as np
from pyspark.sql import DataFrame

from volute.functions.arrow import score_rows
from volute.functions.status import down_flag
from volute.models.linear import Scaling
from volute.operators.moments import collect_fleet_moments
from volute.operators.readings import pack_sensors
from volute.schema import LIVE_SENSORS, READING_KEY
from volute.sources.copies import materialize_deduplicated

# Readings with a higher mean squared z-score are excluded from the fit so that outages don't contaminate the baseline.
_INLIER_THRESHOLD = 1.5
# Lower bound on the eigenvalues, as a fraction of one sensor's variance; smaller estimates are unreliable.
_VARIANCE_FLOOR = 0.02


def anomaly_scores(readings: DataFrame) -> DataFrame:
    """Score each reading by its Mahalanobis distance from the fleet's inliers, scaled so a typical score is about 1.

    Missing sensor values are ignored. `is_down` is included for evaluation only and is not a model input.
    """
    num_sensors = len(LIVE_SENSORS)
    readings = materialize_deduplicated(readings)
    features = pack_sensors(readings).select("sensors")
    global_scaling = Scaling.of(collect_fleet_moments(features, num_sensors))
    max_squared_norm = _INLIER_THRESHOLD * np.count_nonzero(global_scaling.factors)
    inlier_moments = collect_fleet_moments(
        features,
        num_sensors,
        lambda values: (global_scaling.z_scores(values, 100.0) ** 2).sum(axis=1)
        <= max_squared_norm,
    )

    inlier_scaling = Scaling.of(inlier_moments)
    # Fall back to the global standard deviation for sensors that are constant among the inliers.
    scale_factors = np.where(
        inlier_scaling.factors, inlier_scaling.factors, global_scaling.factors
    )
    means = np.nan_to_num(inlier_moments.mean.diagonal())
    correlation = np.nan_to_num(
        inlier_moments.co_spread / np.maximum(inlier_moments.count, 1)
    ) * np.outer(scale_factors, scale_factors)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    precision = eigenvectors / np.maximum(eigenvalues, _VARIANCE_FLOOR) @ eigenvectors.T

    def score_batch(values: np.ndarray) -> np.ndarray:
        return mahalanobis(
            (np.where(np.isfinite(values), values, np.nan) - means) * scale_factors,
            precision,
        )

    return score_rows(pack_sensors(readings, down_flag()), score_batch).select(
        *READING_KEY, "is_down", "score"
    )


def mahalanobis(deviations: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Return each row's Mahalanobis distance over its non-NaN dimensions, divided by the square root of their count."""
    is_missing = np.isnan(deviations)
    deviations = np.where(is_missing, 0.0, np.clip(deviations, -1e100, 1e100))
    weighted_deviations = deviations @ precision
    squared_distances = (weighted_deviations * deviations).sum(axis=1)
    missing_counts = is_missing.sum(axis=1)
    # Marginalize out missing dimensions via the Schur complement, batching rows with the same number of missing values.
    for num_missing in np.unique(
        missing_counts[(missing_counts > 0) & (missing_counts < len(precision))]
    ):
        row_indices = np.flatnonzero(missing_counts == num_missing)
        missing_dims = np.nonzero(is_missing[row_indices])[1].reshape(
            len(row_indices), num_missing
        )
        rhs = weighted_deviations[row_indices[:, None], missing_dims]
        solution = np.linalg.solve(
            precision[missing_dims[:, :, None], missing_dims[:, None, :]],
            rhs[:, :, None],
        )
        squared_distances[row_indices] -= (rhs * solution[:, :, 0]).sum(axis=1)
    return np.sqrt(
        np.maximum(squared_distances, 0.0)
        / np.maximum(len(precision) - missing_counts, 1)
    )
