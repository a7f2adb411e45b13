"""Principal component analysis (PCA) of readings taken during normal operation."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.arrow import create_local_df
from volute.operators.correlation import compute_normal_pair_moments
from volute.schema import LIVE_SENSORS

_LOADINGS_SCHEMA = (
    "component int, sensor string, explained_share double, loading double"
)


def compute_principal_components(
    readings: DataFrame, num_components: int = 5
) -> DataFrame:
    """Return the leading eigenvectors of the fleet-wide covariance of per-machine z-scores (0 if missing).

    The z-score cross-product sums are derived from each machine's pairwise moments, so the readings are scanned once.
    Only the final matrix, with one entry per sensor pair, is collected to the driver.
    """
    pair_moments = compute_normal_pair_moments(readings).repartition("machine_id")
    is_valid_diagonal = (F.col("sensor_a") == F.col("sensor_b")) & (
        F.col("spread_a") > 0
    )
    stddev = F.sqrt(F.try_divide("spread_a", F.col("pair_count") - 1))
    sensor_stats = F.max(
        F.when(
            is_valid_diagonal,
            F.struct(F.col("mean_a").alias("mean"), stddev.alias("std")),
        )
    )
    pair_moments = pair_moments.withColumns(
        {
            side: sensor_stats.over(Window.partitionBy("machine_id", f"sensor_{side}"))
            for side in "ab"
        }
    )
    mean_correction = (
        F.col("pair_count")
        * (F.col("mean_a") - F.col("a.mean"))
        * (F.col("mean_b") - F.col("b.mean"))
    )
    cross_products = F.sum(
        (F.col("co_spread") + mean_correction) / F.col("a.std") / F.col("b.std")
    ).alias("products")
    scatter_matrix = np.zeros((len(LIVE_SENSORS), len(LIVE_SENSORS)))
    for a, b, total in (
        pair_moments.groupBy("sensor_a", "sensor_b")
        .agg(cross_products)
        .dropna()
        .collect()
    ):
        scatter_matrix[a, b] = scatter_matrix[b, a] = total

    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    loadings = []
    for component in range(1, num_components + 1 if scatter_matrix.any() else 1):
        eigenvector, variance_ratio = eigenvectors[:, -component], float(
            eigenvalues[-component] / np.trace(scatter_matrix)
        )
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        loadings += [
            (component, sensor, variance_ratio, loading)
            for sensor, loading in zip(LIVE_SENSORS, eigenvector.tolist())
        ]
    return create_local_df(readings.sparkSession, loadings, _LOADINGS_SCHEMA)
