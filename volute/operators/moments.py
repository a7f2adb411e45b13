"""Means and sums of centred products for every sensor pair, used for correlations and linear models.

Unpivoting into pairs would turn each reading into 1,326 rows. Instead, each task computes partial aggregates with a
few matrix products, and Spark merges them. A pair uses exactly the readings in which both sensors are finite.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.arrow import to_matrix

# A spread below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
# A task flushes its oldest partial aggregate when it buffers more than this many machines.
_MAX_BUFFERED_MACHINES = 256


class Moments(NamedTuple):
    """Matrices whose entry `[a, b]` describes sensor `a` over the readings in which both `a` and `b` are finite."""

    count: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    co_spread: np.ndarray


RowFilter = Callable[[np.ndarray], np.ndarray]


def compute_pair_moments(
    df: DataFrame, row_filter: RowFilter | None = None
) -> DataFrame:
    """Compute moments from packed readings, returning one row per machine and pair `sensor_a <= sensor_b`.

    `row_filter` takes a matrix of sensor values and returns a boolean mask of the rows to include.
    """
    partials = df.select("machine_id", "sensors").mapInArrow(
        lambda batches: _compute_partition_moments(batches, row_filter),
        "machine_id bigint, sensor_a bigint, sensor_b bigint, pair_count double, mean_a double, mean_b double, "
        "spread_a double, spread_b double, co_spread double",
    )
    key = ["machine_id", "sensor_a", "sensor_b"]
    # Centre on the mean of the largest partial aggregate, so a constant sensor keeps a spread of exactly 0.
    largest_first = (
        Window.partitionBy(*key)
        .orderBy(F.desc("pair_count"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = partials.withColumns(
        {f"origin_{side}": F.first(f"mean_{side}").over(largest_first) for side in "ab"}
    )
    weight = F.col("pair_count")
    count = F.greatest(F.sum("pair_count"), F.lit(1))
    offset_a, offset_b = (
        F.col(f"mean_{side}") - F.col(f"origin_{side}") for side in "ab"
    )

    def merge_spread(column: str, x: Column, y: Column) -> Column:
        return (
            F.sum(F.col(column) + weight * x * y)
            - F.sum(weight * x) * F.sum(weight * y) / count
        ).alias(column)

    return partials.groupBy(*key).agg(
        F.sum(weight).cast("bigint").alias("pair_count"),
        (F.first("origin_a") + F.sum(weight * offset_a) / count).alias("mean_a"),
        (F.first("origin_b") + F.sum(weight * offset_b) / count).alias("mean_b"),
        merge_spread("spread_a", offset_a, offset_a),
        merge_spread("spread_b", offset_b, offset_b),
        merge_spread("co_spread", offset_a, offset_b),
    )


def collect_fleet_moments(
    df: DataFrame, num_sensors: int, row_filter: RowFilter | None = None
) -> Moments:
    """Collect fleet-wide moments to the driver, with one entry per pair of the `num_sensors` elements of `sensors`."""
    moments = Moments(*np.zeros((4, num_sensors, num_sensors)))
    for pair in compute_pair_moments(
        df.withColumn("machine_id", F.lit(0).cast("bigint")), row_filter
    ).collect():
        symmetric_idx = [pair.sensor_a, pair.sensor_b], [pair.sensor_b, pair.sensor_a]
        moments.count[symmetric_idx] = pair.pair_count
        moments.mean[symmetric_idx] = pair.mean_a, pair.mean_b
        moments.spread[symmetric_idx] = pair.spread_a, pair.spread_b
        moments.co_spread[symmetric_idx] = pair.co_spread
    return moments


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], row_filter: RowFilter | None
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, Moments] = {}
    for batch in batches:
        machine_ids = batch["machine_id"].to_numpy()
        values = to_matrix(batch["sensors"])
        mask = row_filter(values) if row_filter else np.ones(len(values), bool)
        for machine_id in np.unique(machine_ids[mask]):
            moments = _compute_moments(values[mask & (machine_ids == machine_id)])
            buffer[machine_id] = (
                _merge_moments(buffer[machine_id], moments)
                if machine_id in buffer
                else moments
            )
            if len(buffer) > _MAX_BUFFERED_MACHINES:
                oldest_id = next(iter(buffer))
                yield _to_pair_batch(oldest_id, buffer.pop(oldest_id))
    yield from (
        _to_pair_batch(machine_id, moments) for machine_id, moments in buffer.items()
    )


def _compute_moments(values: np.ndarray) -> Moments:
    is_finite = np.isfinite(values)
    origin = np.nan_to_num(
        values[np.argmax(is_finite, axis=0), np.arange(values.shape[1])],
        posinf=0.0,
        neginf=0.0,
    )
    indicator = is_finite.astype(float)
    offsets = np.where(is_finite, values - origin, 0.0)
    count = indicator.T @ indicator
    sums = offsets.T @ indicator
    sum_squares = (offsets**2).T @ indicator
    mean_offset = sums / np.maximum(count, 1)
    mean = origin[:, None] + mean_offset
    spread = sum_squares - sums * mean_offset
    co_spread = offsets.T @ offsets - sums * mean_offset.T

    for a, b in zip(*np.nonzero(spread < _CANCELLATION_THRESHOLD * sum_squares)):
        pair = values[:, [a, b]][is_finite[:, a] & is_finite[:, b]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        products = (pair - pair_mean).T @ (pair - pair_mean)
        mean[a, b], spread[a, b] = pair_mean[0], products[0, 0]
        co_spread[a, b] = co_spread[b, a] = products[0, 1]
    return Moments(count, mean, spread, co_spread)


def _merge_moments(old: Moments, new: Moments) -> Moments:
    new_fraction = new.count / np.maximum(old.count + new.count, 1)
    delta = new.mean - old.mean
    weight = old.count * new_fraction
    return Moments(
        old.count + new.count,
        np.where(old.count > 0, old.mean + delta * new_fraction, new.mean),
        old.spread + new.spread + weight * delta * delta,
        old.co_spread + new.co_spread + weight * delta * delta.T,
    )


def _to_pair_batch(machine_id: int, moments: Moments) -> pa.RecordBatch:
    # Always include the diagonal, so a machine with no finite values still appears in the output.
    a, b = np.nonzero(
        np.triu(moments.count > 0) | np.eye(len(moments.count), dtype=bool)
    )
    return pa.record_batch(
        {
            "machine_id": np.full(len(a), machine_id),
            "sensor_a": a,
            "sensor_b": b,
            "pair_count": moments.count[a, b],
            "mean_a": moments.mean[a, b],
            "mean_b": moments.mean[b, a],
            "spread_a": moments.spread[a, b],
            "spread_b": moments.spread[b, a],
            "co_spread": moments.co_spread[a, b],
        }
    )
