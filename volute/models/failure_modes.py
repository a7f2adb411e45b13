"""Discover the fleet's failure modes by clustering the sensor deviations that precede each breakdown."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.arrow import to_matrix
from volute.functions.sensors import string_array_literal
from volute.operators.precursors import build_run_up_profiles
from volute.schema import LIVE_SENSORS, READING_KEY
from volute.storage import materialize

NO_SYMPTOMS, FITS_NO_KIND = 0, -1
# Unassigned breakdowns sampled as seeds per round. Finding common clusters first leaves few points to compare pairwise.
_SEEDS_PER_ROUND = 256
# Approximate block size for the pairwise comparison of the remaining points; bounds memory use per task.
_BLOCK_POINTS = 2048


def discover_failure_modes(
    readings: DataFrame, z_threshold: float = 1.5, **options: float
) -> DataFrame:
    """Assign each breakdown to a failure mode; see `cluster_symptoms` for the output and options.

    A breakdown's symptoms are the amounts by which its NORMAL run-up means exceed `z_threshold` standard deviations.
    A load change alone rarely crosses that threshold.
    """
    excess = F.transform(
        "point", lambda z: F.signum(z) * F.greatest(F.abs(z) - z_threshold, F.lit(0.0))
    )
    direction = F.when(
        F.col("strength") >= z_threshold / 3,
        F.transform("point", lambda x: x / F.col("strength")),
    )
    symptoms = (
        build_run_up_profiles(readings, only_normal=True)
        .withColumn("point", excess)
        .withColumn(
            "strength",
            F.sqrt(F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x)),
        )
        .select(*READING_KEY, direction.alias("point"))
    )
    return cluster_symptoms(materialize(symptoms), **options)


def cluster_symptoms(
    symptoms: DataFrame, similarity_threshold: float = 0.5, min_cluster_size: int = 3
) -> DataFrame:
    """Cluster breakdowns by `point`, their unit symptom vector (null if they have no symptoms).

    Each round samples seeds from the unassigned breakdowns and groups all unassigned breakdowns around them. A
    candidate cluster is accepted if it has at least `min_cluster_size` members and their mean pairwise cosine
    similarity exceeds `similarity_threshold`, regardless of their share of the fleet. Once a sample yields no new
    cluster, every unassigned breakdown is tried as a seed until none yields one. This can find any number of clusters,
    however rare, but the final search is quadratic in the number of unassigned breakdowns.

    `failure_mode` numbers the clusters from 1 in descending order of final size. It is 0 for a breakdown without
    symptoms, such as a repeat failure, and -1 for one that matches no cluster. `similarity` is the cosine similarity
    between a breakdown and its cluster.
    """
    symptomatic = symptoms.filter(F.col("point").isNotNull())
    clusters = np.zeros((0, len(LIVE_SENSORS)))
    while True:
        unassigned = symptomatic.filter(
            _nearest_cluster_column(clusters, similarity_threshold)["kind"] < 0
        )
        seeds = (
            unassigned.orderBy(F.xxhash64(F.lit(len(clusters)), *READING_KEY))
            .limit(_SEEDS_PER_ROUND)
            .collect()
        )
        candidates = _merge_similar_clusters(
            np.array([seed.point for seed in seeds]).reshape(-1, len(LIVE_SENSORS)),
            similarity_threshold,
        )
        sums, sizes = _aggregate_clusters(unassigned, candidates, similarity_threshold)
        is_valid = _is_valid_cluster(
            sums, sizes, similarity_threshold, min_cluster_size
        )
        previous_count = len(clusters)
        clusters = _merge_similar_clusters(
            np.vstack([clusters, sums[is_valid]]), similarity_threshold
        )
        if len(clusters) <= previous_count:
            break
    while len(
        missed_clusters := _find_missed_clusters(
            symptomatic, clusters, similarity_threshold, min_cluster_size
        )
    ):
        clusters = np.vstack([clusters, missed_clusters])

    _, sizes = _aggregate_clusters(symptomatic, clusters, similarity_threshold)
    clusters = clusters[np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]]
    label = F.col("fit.kind")
    dominant_sensors = string_array_literal(
        ["", *map(_format_dominant_sensors, clusters)]
    )
    failure_mode = (
        F.when(F.col("point").isNull(), NO_SYMPTOMS)
        .when(label < 0, FITS_NO_KIND)
        .otherwise(label + 1)
    )
    return symptoms.withColumn(
        "fit", _nearest_cluster_column(clusters, similarity_threshold)
    ).select(
        *READING_KEY,
        failure_mode.alias("failure_mode"),
        F.when(label >= 0, dominant_sensors[label + 1]).alias("announcing_sensors"),
        F.when(label >= 0, F.col("fit.similarity")).alias("similarity"),
    )


def _is_valid_cluster(
    sums: np.ndarray,
    sizes: np.ndarray,
    similarity_threshold: float,
    min_cluster_size: int,
) -> np.ndarray:
    """Return a mask of the clusters with enough members and a mean pairwise cosine similarity above the threshold."""
    return (sizes >= min_cluster_size) & (
        (sums**2).sum(axis=1) - sizes > similarity_threshold * sizes * (sizes - 1)
    )


def _find_missed_clusters(
    symptomatic: DataFrame,
    clusters: np.ndarray,
    similarity_threshold: float,
    min_cluster_size: int,
) -> np.ndarray:
    """Try every unassigned breakdown as a seed and return the vector sums of any new clusters."""
    unassigned = materialize(
        symptomatic.filter(
            _nearest_cluster_column(clusters, similarity_threshold)["kind"] < 0
        )
    )
    if (num_unassigned := unassigned.count()) < max(min_cluster_size, 1):
        return clusters[:0]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sizes = 0
        for batch in batches:
            for seeds, points in zip(batch["seeds"], batch["points"]):
                points = to_matrix(points.values)
                is_similar = to_matrix(seeds.values) @ points.T > similarity_threshold
                sums = sums + is_similar @ points
                sizes = sizes + is_similar.sum(axis=1)
        candidates = _deduplicate_clusters(
            sums[
                _is_valid_cluster(sums, sizes, similarity_threshold, min_cluster_size)
            ],
            clusters,
            similarity_threshold,
        )
        yield pa.record_batch(
            {"total": pa.array(candidates.tolist(), pa.list_(pa.float64()))}
        )

    block_id = F.pmod(
        F.xxhash64(*READING_KEY), F.lit(math.ceil(num_unassigned / _BLOCK_POINTS))
    ).alias("block")
    blocks = materialize(
        unassigned.groupBy(block_id).agg(F.collect_list("point").alias("points"))
    )
    block_pairs = blocks.withColumnRenamed("points", "seeds").crossJoin(
        blocks.select("points")
    )
    candidates = (
        block_pairs.groupBy("block")
        .applyInArrow(find_candidates, "total array<double>")
        .collect()
    )
    return _deduplicate_clusters(
        np.array([row.total for row in candidates]).reshape(-1, len(LIVE_SENSORS)),
        clusters,
        similarity_threshold,
    )


def _deduplicate_clusters(
    sums: np.ndarray, clusters: np.ndarray, similarity_threshold: float
) -> np.ndarray:
    """Drop candidate sums that are similar to an existing cluster or to a retained candidate with a larger norm.

    Candidates share members, so they are dropped rather than merged.
    """
    sums = sums[
        _assign_clusters(_normalize_rows(sums), clusters, similarity_threshold)[0] < 0
    ]
    sums, unique_sums = (
        sums[np.argsort(-np.linalg.norm(sums, axis=1), kind="stable")],
        sums[:0],
    )
    while len(sums):
        unique_sums = np.vstack([unique_sums, sums[:1]])
        sums = sums[1:]
        sums = sums[
            _assign_clusters(
                _normalize_rows(sums), unique_sums[-1:], similarity_threshold
            )[0]
            < 0
        ]
    return unique_sums


def _assign_clusters(
    points: np.ndarray, clusters: np.ndarray, similarity_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cluster and cosine similarity; the label is -1 if none exceeds the threshold."""
    similarities = np.column_stack(
        [
            np.full(len(points), similarity_threshold),
            points @ _normalize_rows(clusters).T,
        ]
    )
    return similarities.argmax(axis=1).astype(np.int32) - 1, similarities.max(axis=1)


def _nearest_cluster_column(
    clusters: np.ndarray, similarity_threshold: float
) -> Column:
    @F.arrow_udf("kind int, similarity double")
    def find_nearest_cluster(points: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _assign_clusters(to_matrix(points), clusters, similarity_threshold),
            ["kind", "similarity"],
        )

    return find_nearest_cluster(
        F.coalesce("point", F.array_repeat(F.lit(0.0), len(LIVE_SENSORS)))
    )


def _aggregate_clusters(
    symptoms: DataFrame, clusters: np.ndarray, similarity_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and count of the points assigned to each cluster."""
    shape = len(clusters), len(LIVE_SENSORS) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = to_matrix(batch["point"])
            labels, _ = _assign_clusters(points, clusters, similarity_threshold)
            np.add.at(
                totals,
                labels[labels >= 0],
                np.column_stack([points, np.ones(len(points))])[labels >= 0],
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_totals = symptoms.select("point").mapInArrow(
        aggregate_partition, "place bigint, total double"
    )
    merged_totals = partial_totals.groupBy("place").sum("total").toArrow()
    totals = np.zeros(shape)
    totals.flat[merged_totals[0].to_numpy()] = merged_totals[1].to_numpy()
    return totals[:, :-1], totals[:, -1]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _merge_similar_clusters(
    sums: np.ndarray, similarity_threshold: float
) -> np.ndarray:
    """Repeatedly merge the two most similar cluster sums while their cosine similarity exceeds the threshold."""
    sums = sums.copy()
    while (
        similarities := np.triu(_normalize_rows(sums) @ _normalize_rows(sums).T, 1)
    ).max(initial=0) > similarity_threshold:
        target_index, source_index = np.unravel_index(
            similarities.argmax(), similarities.shape
        )
        sums[target_index] += sums[source_index]
        sums = np.delete(sums, source_index, axis=0)
    return sums


def _format_dominant_sensors(direction: np.ndarray) -> str:
    """Format the sensors with more than a quarter of the maximum weight, largest first, as `sensor_04 up, ...`."""
    weights = np.abs(direction)
    dominant_indices = [
        index for index in np.argsort(-weights) if weights[index] > weights.max() / 4
    ]
    return ", ".join(
        f"{LIVE_SENSORS[index]} {'up' if direction[index] > 0 else 'down'}"
        for index in dominant_indices
    )
