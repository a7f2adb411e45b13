"""Candidate pruning for oversized groups (larger than one tile) in which most members are already connected.

Outliers (`is_stray`) are the members outside a group's largest component. Comparing each with every member would be
quadratic, but members are variants of a centroid: the shingles most of them share. For an outlier to match a member,

- either the two share a shingle outside the centroid, which is rare,
- or their overlap is limited to the outlier's shingles inside the centroid. That meets the threshold only if the member
  has at most `inside / threshold - outside` shingles, and for most outliers no member does.

This holds for any centroid, so estimating it from a sample can cost time but never misses a match.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import flatten_bytes, parent_indices_and_positions, slice_batches
from volute.llm.repeats import find_duplicate_keys
from volute.llm.steps import materialise
from volute.llm.words import shingle_sets

_CANDIDATE_COLUMNS = ("pivot", "node", "bytes")


def remaining_candidates(
    members: DataFrame,
    samples: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> tuple[DataFrame, DataFrame]:
    """Return regrouped probe and target candidates that cover every cross-component match in an oversized group.

    `members` holds the candidates with their current `component`, and `samples` holds one tile per oversized group.
    """
    profiles = _build_member_profiles(members, samples, texts, width)

    n_shingles = profiles.agg(F.sum("n_outside")).first()[0] or 0
    overlaps = (
        find_duplicate_keys(profiles, "outside", _unpack_hashes, n_shingles)
        .select("pivot", "node")
        .distinct()
    )
    overlaps = _filter_multi_component_groups(
        overlaps.join(profiles.select("node", "bytes", "component").distinct(), "node")
    )

    max_target_size = F.floor(
        F.col("n_inside") * threshold.denominator / threshold.numerator
    ) - F.col("n_outside")
    probes = profiles.filter("is_stray").withColumn(
        "class", _size_bucket(max_target_size)
    )
    targets = profiles.join(
        materialise(probes.select("pivot", "class").distinct()), "pivot"
    )
    targets = targets.filter(
        _size_bucket(F.col("n_inside") + F.col("n_outside")) <= F.col("class")
    )

    def union_candidates(by_shingle: DataFrame, by_size: DataFrame) -> DataFrame:
        return by_shingle.select(*_CANDIDATE_COLUMNS).union(
            by_size.select(F.xxhash64("pivot", "class"), "node", "bytes")
        )

    return union_candidates(overlaps.filter("is_stray"), probes), union_candidates(
        overlaps, targets
    )


def _build_member_profiles(
    members: DataFrame, samples: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Merge groups with similar centroids, then return each member's shingles `outside` the centroid, with counts."""

    @F.arrow_udf("binary")
    def compute_centroids(tiles: pa.Array) -> pa.Array:
        stats = (
            (
                *np.unique(shingle_sets(tile.values, width)[0], return_counts=True),
                len(tile),
            )
            for tile in tiles
        )
        return pa.array(
            [shingles[2 * counts > size].tobytes() for shingles, counts, size in stats],
            pa.binary(),
        )

    @F.arrow_udf("outside binary, n_outside long, n_inside long")
    def compare_to_centroid(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch(list(pair), ["text", "centre"]) for pair in batches),
            "text",
        ):
            shingles, offsets = shingle_sets(batch["text"], width)
            pairs = zip(np.split(shingles, offsets[1:-1]), batch["centre"].to_pylist())
            outside = [
                np.setdiff1d(
                    hashes, np.frombuffer(centroid, np.uint64), assume_unique=True
                )
                for hashes, centroid in pairs
            ]
            counts = np.array([len(hashes) for hashes in outside])
            columns = [
                pa.array([hashes.tobytes() for hashes in outside]),
                counts,
                np.diff(offsets) - counts,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["outside", "n_outside", "n_inside"]
            )

    # Centroids are sorted hashes, so those that share their first four hashes are very likely similar.
    centroids = samples.select(
        "pivot", compute_centroids("members.text").alias("centre")
    )
    centroids = materialise(
        centroids.withColumn("crowd", F.xxhash64(F.substring("centre", 1, 32)))
    )
    merged = members.join(centroids, "pivot").select(
        F.col("crowd").alias("pivot"), "node", "bytes", "component"
    )
    largest_centroids = centroids.groupBy(F.col("crowd").alias("pivot")).agg(
        F.max_by("centre", F.length("centre")).alias("centre")
    )
    return materialise(
        _filter_multi_component_groups(merged.distinct())
        .join(texts, "node")
        .join(materialise(largest_centroids), "pivot")
        .withColumns(
            {
                "profile": compare_to_centroid("text", "centre"),
                "n_centre": F.shiftright(F.length("centre"), 3),
            }
        )
        .select(*_CANDIDATE_COLUMNS, "component", "is_stray", "n_centre", "profile.*")
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep the groups that span multiple components, and flag members outside the largest component."""
    members = materialise(members)
    sizes = members.groupBy("pivot", "component").count()
    stats = sizes.groupBy("pivot").agg(
        F.max_by("component", "count").alias("main"), F.count("*").alias("components")
    )
    filtered = members.join(materialise(stats.filter(F.col("components") > 1)), "pivot")
    return filtered.withColumn("is_stray", F.col("component") != F.col("main"))


def _size_bucket(size: Column) -> Column:
    """Map a size to a monotonic log-scale bucket. Bucket widths double with distance from the centroid size."""
    distance = size - F.col("n_centre")
    return (F.signum(distance) * F.ceil(F.log2(F.abs(distance) + 1))).cast("int")


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(np.uint64), parent_indices_and_positions(np.diff(offsets) // 8)[0]
