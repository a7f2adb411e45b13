"""Linear models over the sensor values of a single reading.

Ridge regression and linear discriminant analysis need only means and covariances, so training is a single pass over
the readings with no caching. A fitted model has a few parameters per sensor; it is serialized as JSON and applied
identically in batch and streaming jobs.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute import storage
from volute.functions.arrow import score_rows
from volute.operators.moments import Moments, collect_fleet_moments
from volute.schema import LIVE_SENSORS


@dataclass(frozen=True)
class Scaling:
    """Fleet-wide mean and inverse standard deviation of each live sensor; both are 0 for a sensor with no variance."""

    means: list[float]
    factors: list[float]

    @classmethod
    def of(cls, moments: Moments) -> "Scaling":
        """Derive the scaling parameters from fleet-wide moments."""
        count, mean, sum_sq = (
            matrix.diagonal()[: len(LIVE_SENSORS)] for matrix in moments[:3]
        )
        has_variance = np.isfinite(sum_sq) & (sum_sq > 0)
        return cls(
            np.where(has_variance, mean, 0.0).tolist(),
            np.sqrt(count / np.where(has_variance, sum_sq, np.inf)).tolist(),
        )

    def z_scores(self, values: np.ndarray, limit: float) -> np.ndarray:
        """Convert a matrix of sensor values to z-scores clipped to +/- `limit`. Missing values become 0 (the mean)."""
        return np.clip(
            np.where(np.isfinite(values), values - self.means, 0.0) * self.factors,
            -limit,
            limit,
        )


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of z-scores, each clipped to +/- `limit` so that a single spike cannot dominate the score."""

    scaling: Scaling
    weights: list[float]
    intercept: float
    limit: float = 10.0

    def scores(self, df: DataFrame) -> DataFrame:
        """Replace the packed `sensors` column with the model's `score`, which is never null."""
        return score_rows(
            df,
            lambda values: self.intercept
            + (self.scaling.z_scores(values, self.limit) * self.weights).sum(axis=1),
        )

    def risks(self, df: DataFrame) -> DataFrame:
        """Replace the packed `sensors` column with the classifier's predicted probability, `risk`."""
        return (
            self.scores(df)
            .withColumn("risk", 1 / (1 + F.exp(-F.col("score"))))
            .drop("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        storage.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model from a JSON file."""
        params = json.loads(storage.read_text(spark, path))
        return cls(Scaling(**params.pop("scaling")), **params)


def fit_regressor(train_df: DataFrame, reg_param: float = 0.03) -> LinearModel:
    """Fit a ridge regression of `label` on the packed `sensors`. The intercept is the mean label."""
    scaling, feature_cov, label_cov, mean_label = _compute_covariances(train_df)
    weights = np.linalg.solve(
        feature_cov + reg_param * np.eye(len(feature_cov)), label_cov
    )
    return LinearModel(scaling, weights.tolist(), mean_label)


def fit_classifier(
    train_df: DataFrame, balanced: bool = False, reg_param: float = 0.5
) -> LinearModel:
    """Fit a regularized linear discriminant for a binary `label`. The score is the log-odds of class 1.

    If `balanced` is true, use equal class priors.
    """
    scaling, feature_cov, label_cov, positive_rate = _compute_covariances(train_df)
    if not 0 < positive_rate < 1:
        return LinearModel(
            scaling, [0.0] * len(feature_cov), 10.0 if positive_rate else -10.0
        )
    mean_diff = label_cov / (positive_rate * (1 - positive_rate))
    within_class_cov = feature_cov - np.outer(label_cov, mean_diff)
    weights = np.linalg.solve(
        within_class_cov + reg_param * np.eye(len(feature_cov)), mean_diff
    )
    midpoint = mean_diff * (0.5 - positive_rate)
    prior_log_odds = 0.0 if balanced else math.log(positive_rate / (1 - positive_rate))
    limit = max(LinearModel.limit, 2 * float(np.abs(mean_diff).max()))
    return LinearModel(
        scaling, weights.tolist(), prior_log_odds - float(weights @ midpoint), limit
    )


def _compute_covariances(
    df: DataFrame,
) -> tuple[Scaling, np.ndarray, np.ndarray, float]:
    """Return the scaling, the z-score covariance matrix (missing as 0), covariances with the label, and mean label."""
    labeled_df = df.select(
        F.array_append("sensors", F.col("label").cast("double")).alias("sensors")
    )
    moments = collect_fleet_moments(labeled_df, len(LIVE_SENSORS) + 1)
    scaling = Scaling.of(moments)
    factors = np.array([*scaling.factors, 1.0])
    mean_shift = moments.mean - moments.mean.diagonal()[:, None]
    products = np.nan_to_num(
        moments.co_spread + moments.count * mean_shift * mean_shift.T
    ) * np.outer(factors, factors)
    covariance = products / max(moments.count[-1, -1], 1)
    return (
        scaling,
        covariance[:-1, :-1],
        covariance[:-1, -1],
        float(moments.mean[-1, -1]),
    )
