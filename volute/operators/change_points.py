"""Change point detection: split each sensor's history into segments with a constant mean.

Spark aggregates the readings to hourly means. This bounds each series at 8,760 points per year regardless of the
machine's sampling rate, so each one can be segmented exactly without being split across partitions.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import truncate_time
from volute.functions.sensors import sensor_name
from volute.functions.status import is_normal
from volute.operators.readings import SERIES_KEY, get_finite_values


def detect_level_segments(readings: DataFrame) -> DataFrame:
    """Split each series of hourly NORMAL means where that reduces squared error by over 2 ln(n) times the variance."""
    normal_df = readings.where(is_normal() & F.col("ts").isNotNull())
    # If all values are equal, use that value directly; rounding error in the sum would make a stuck sensor seem to vary.
    mean = F.when(F.min("value") < F.max("value"), F.avg("value")).otherwise(
        F.min("value")
    )
    series = (
        get_finite_values(normal_df, truncate_time("ts", 60).alias("hour"))
        .groupBy(*SERIES_KEY, "hour")
        .agg(mean.alias("mean"))
        # Fix the partition count: the data is small but compute-heavy, so AQE must not coalesce it by size.
        .repartition(
            int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *SERIES_KEY
        )
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("points"))
    )
    boundaries_df = series.withColumn(
        "edges",
        F.pandas_udf(_find_boundaries_per_series, "array<int>")(F.col("points.mean")),
    )
    segments = F.transform(
        F.slice("edges", 2, F.size("edges")),
        lambda end, idx: F.slice(
            "points", F.col("edges")[idx] + 1, end - F.col("edges")[idx]
        ),
    )
    return boundaries_df.select(
        *SERIES_KEY, F.explode(segments).alias("segment")
    ).select(
        "machine_id",
        sensor_name(),
        F.array_min("segment.hour").alias("first_hour"),
        F.array_max("segment.hour").alias("last_hour"),
        F.size("segment").cast("bigint").alias("hour_count"),
        (
            F.aggregate("segment.mean", F.lit(0.0), lambda acc, x: acc + x)
            / F.size("segment")
        ).alias("mean_value"),
    )


def find_optimal_boundaries(series: Sequence[np.ndarray]) -> list[list[int]]:
    """Return the segment boundaries, from 0 to the series length, that minimize each series' penalized cost.

    Implements optimal partitioning with functional pruning (Maidstone et al., 2017), vectorized across series. An index
    remains a candidate for the last change point only while it is optimal for some mean of the last segment. Few
    candidates survive pruning, even in a stationary series, so the running time is roughly linear.
    """
    lengths = np.array([len(points) for points in series])
    rows = np.arange(len(series))
    cumsums = np.zeros((lengths.max() + 1, len(rows)))
    last_change = np.zeros((lengths.max() + 1, len(rows)), int)
    for row, points in enumerate(series):
        offsets = points - points[0]
        scaled = (
            (offsets - offsets.mean()) / (offsets.std(ddof=1) or 1.0)
            if offsets.any()
            else offsets
        )
        # Pad shorter series to the common length by repetition; results for the padding are never read.
        cumsums[1:, row] = np.cumsum(np.resize(scaled, len(cumsums) - 1))
    penalty = 2 * np.log(np.maximum(lengths, 2))

    # State per series and candidate: its index, the cost and cumulative sum at that index, the interval of means where
    # it dominates all later candidates, and the interval where earlier ones dominate it. Empty slots have infinite cost.
    empty_slot = np.array([0, np.inf, 0, -np.inf, np.inf, np.inf, -np.inf])[
        :, None, None
    ].repeat(len(rows), axis=1)
    candidates = empty_slot.copy()
    candidates[1] = 0
    for end in range(1, len(cumsums)):
        start, prefix_cost, prefix_sum, low, high, dominated_low, dominated_high = (
            candidates
        )
        segment_length = end - start
        segment_mean = (cumsums[end][:, None] - prefix_sum) / segment_length
        # The sum of squares is the same for every segmentation, so it is omitted from the costs.
        costs = prefix_cost - segment_mean**2 * segment_length
        best_slot = costs.argmin(axis=1)
        best_cost, last_change[end] = (
            costs[rows, best_slot] + penalty,
            start[rows, best_slot],
        )

        radius = np.sqrt(np.maximum(best_cost[:, None] - costs, 0) / segment_length)
        new_low = segment_mean - radius
        new_high = segment_mean + radius
        np.maximum(low, new_low, out=low)
        np.minimum(high, new_high, out=high)
        prefix_cost[
            (low >= high) | ((dominated_low <= low) & (high <= dominated_high))
        ] = np.inf

        # A change point at `end` is dominated on the best candidate's interval of means, merged with overlapping ones.
        merged_low = new_low[rows, best_slot]
        merged_high = new_high[rows, best_slot]
        for _ in range(2):
            overlaps = (new_low <= merged_high[:, None]) & (
                new_high >= merged_low[:, None]
            )
            merged_low = new_low.min(axis=1, where=overlaps, initial=np.inf)
            merged_high = new_high.max(axis=1, where=overlaps, initial=-np.inf)
        if prefix_cost.max(axis=1).min() < np.inf:
            candidates = np.concatenate([candidates, empty_slot], axis=2)
        slots = candidates[1].argmax(axis=1)
        candidates[:, rows, slots] = np.broadcast_arrays(
            end, best_cost, cumsums[end], -np.inf, np.inf, merged_low, merged_high
        )

    boundaries = [[int(length)] for length in lengths]
    for row, series_boundaries in enumerate(boundaries):
        while series_boundaries[0]:
            series_boundaries.insert(0, int(last_change[series_boundaries[0], row]))
    return boundaries


def _find_boundaries_per_series(series: pd.Series) -> pd.Series:
    boundaries = {}
    for _, length_bucket in series.groupby(
        series.map(lambda points: len(points).bit_length())
    ):
        boundaries.update(
            zip(length_bucket.index, find_optimal_boundaries(length_bucket.tolist()))
        )
    return pd.Series([boundaries[row] for row in series.index])
