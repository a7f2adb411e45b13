"""K-means clustering of readings into the fleet's operating modes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.arrow import (
    create_local_df,
    squared_distances,
    to_lists,
    to_matrix,
)
from volute.operators.baselines import compute_normal_z_scores
from volute.schema import LIVE_SENSORS, READING_KEY
from volute.sinks.folders import replace_folder
from volute.sources.copies import materialize_deduplicated
from volute.storage import materialize

_CENTROIDS_SCHEMA = "mode_id int, sensor string, z_score double"
_CLUSTERS_PER_BATCH = 32


def operating_modes(
    readings: DataFrame, folder: str, modes: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each NORMAL reading to the nearest fleet-wide k-means centroid, using per-machine z-scores (0 if missing).

    Readings are first reduced to weighted micro-clusters and k-means runs on those, so the readings are scanned twice
    regardless of the number of iterations. Writes `centres` and `assignments` under `folder`.
    """
    points = compute_normal_z_scores(materialize_deduplicated(readings)).select(
        *READING_KEY, F.col("sensors").alias("point")
    )
    micro_clusters = points.select("point").mapInArrow(
        _pre_cluster_batches, "point array<double>, weight double"
    )
    centroids = _fit_weighted_k_means(materialize(micro_clusters), modes, seed)
    nearest = points.select(*READING_KEY, _nearest_centre(centroids).alias("nearest"))
    assignments = nearest.selectExpr(
        *READING_KEY, "nearest.centre AS mode_id", "nearest.squared_distance"
    )
    saved_assignments = replace_folder(assignments, f"{folder}/assignments")
    centroid_rows = [
        (mode_id, *entry)
        for mode_id, centroid in enumerate(centroids.tolist())
        for entry in zip(LIVE_SENSORS, centroid)
    ]
    replace_folder(
        create_local_df(readings.sparkSession, centroid_rows, _CENTROIDS_SCHEMA),
        f"{folder}/centres",
    )
    return saved_assignments


def _pre_cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to micro-cluster centroids and sizes, using evenly spaced rows as seeds."""
    for batch in batches:
        points = np.nan_to_num(to_matrix(batch["point"]))
        centroids = points[
            np.linspace(0, len(points) - 1, _CLUSTERS_PER_BATCH).astype(int)
        ]
        for _ in range(2):
            labels = squared_distances(points, centroids).argmin(axis=1)
            membership = (np.unique(labels)[:, None] == labels).astype(float)
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        yield pa.record_batch(
            {
                "point": to_lists(centroids, np.ones(centroids.shape, bool)),
                "weight": membership.sum(axis=1),
            }
        )


def _fit_weighted_k_means(
    points: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit k-means on `point`, weighted by `weight`, and return at most `num_clusters` centroids.

    A single run can converge to a poor local optimum, so this tries both k-means|| and random initialization and keeps
    the model with the lower cost.
    """
    if points.isEmpty():
        return np.zeros((1, len(LIVE_SENSORS)))
    features = points.select(array_to_vector("point").alias("features"), "weight")
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters, seed=seed, tol=0.02, weightCol="weight", solver="row"
    )
    models = [
        estimator.setInitMode(init_mode).fit(features)
        for init_mode in ("k-means||", "random")
    ]
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def _nearest_centre(centroids: np.ndarray) -> Column:
    @F.arrow_udf("centre int, squared_distance double")
    def find_nearest_centroid(points: pa.Array) -> pa.Array:
        matrix = np.nan_to_num(to_matrix(points))
        sq_distances = np.stack(
            [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        fields = [
            sq_distances.argmin(axis=0).astype(np.int32),
            sq_distances.min(axis=0),
        ]
        return pa.StructArray.from_arrays(fields, names=["centre", "squared_distance"])

    return find_nearest_centroid("point")
