"""Rolling z-score outlier detection over a trailing one-hour window.

Spark recomputes a sliding frame for every row, which here would take up to 3,600 steps for each of 51 sensors.
However, the trailing hour is always a suffix of one clock hour plus a prefix of the next, and both can be computed
from cumulative moments. Spark partitions the readings into periods, each with a copy of the preceding hour, and NumPy
computes the cumulative moments for all sensors at once.

Skewed periods with too many rows for one task, e.g. from a high-frequency logger or a stuck clock, are split further.
Their readings are tested in shards against a history that Spark has pre-aggregated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.arrow import to_matrix
from volute.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros
from volute.functions.sensors import sensor_name
from volute.operators.readings import (
    deduplicate_in_blocks,
    explode_sensors_finite_or_null,
    pack_sensors,
    collect_sensor_arrays,
)
from volute.schema import READING_KEY
from volute.storage import materialize

_OUTLIERS_SCHEMA = "machine_id bigint, row_id bigint, sensor bigint, sensor_value double, history_count bigint, z_score double"
_PERIOD_KEY = ["machine_id", "period"]
_PERIOD_MICROS = 12 * MICROS_PER_HOUR
# Low-resolution sensors often score exactly at the limit; rounding error must not flag them as outliers.
_ROUNDING_TOLERANCE = 1e-9

Moments = tuple[np.ndarray, np.ndarray, np.ndarray]


def detect_rolling_outliers(
    readings: DataFrame,
    limit: float = 4.0,
    least_history: int = 30,
    task_rows: int = 50_000,
) -> DataFrame:
    """Return the values more than `limit` standard deviations from the mean of the preceding 60 minutes.

    A value is tested only if that window has at least `least_history` values and nonzero variance.
    """
    detect_outliers = partial(
        _detect_group_outliers,
        limit=limit + _ROUNDING_TOLERANCE,
        least_history=least_history,
    )
    packed = pack_sensors(
        readings.filter(F.col("ts").isNotNull()), epoch_micros().alias("micros")
    )
    period_start = _floor(F.col("micros"), _PERIOD_MICROS)
    periods = F.array_distinct(
        F.array(period_start, _floor(F.col("micros") + MICROS_PER_HOUR, _PERIOD_MICROS))
    )
    packed = packed.withColumn("period", F.explode(periods)).withColumn(
        "is_tested", F.col("period") == period_start
    )

    def detect_by_group(df: DataFrame, *keys: str) -> DataFrame:
        outliers = df.groupBy(*keys).applyInArrow(
            lambda group: detect_outliers(group), _OUTLIERS_SCHEMA
        )
        return outliers.withColumn("sensor", sensor_name())

    skewed_periods = materialize(
        packed.groupBy(*_PERIOD_KEY).count().filter(F.col("count") > task_rows)
    )
    if skewed_periods.isEmpty():
        return detect_by_group(packed, *_PERIOD_KEY)
    non_skewed_outliers = detect_by_group(
        packed.join(skewed_periods, _PERIOD_KEY, "left_anti"), *_PERIOD_KEY
    )
    shards = _shard_skewed_periods(
        packed.join(skewed_periods, _PERIOD_KEY, "left_semi"),
        shard_rows=task_rows // 8 + 1,
    )
    return non_skewed_outliers.unionByName(
        detect_by_group(shards, "machine_id", "minute", "shard")
    )


def _shard_skewed_periods(df: DataFrame, shard_rows: int) -> DataFrame:
    """Split skewed periods by minute and shard, replicating the pre-aggregated history to each shard.

    A minute's history needs per-timestamp aggregates only for that minute and the one an hour earlier. The minutes
    in between need one aggregate each.
    """
    df = materialize(deduplicate_in_blocks(df)).withColumn(
        "minute", _floor(F.col("micros"), MICROS_PER_MINUTE)
    )
    minute_key = [*_PERIOD_KEY, "minute"]
    tested = df.filter("is_tested")
    shard_counts = materialize(
        tested.groupBy(*minute_key).agg(
            F.ceil(F.count("*") / shard_rows).alias("shards")
        )
    )
    sharded = tested.join(shard_counts, minute_key).withColumn(
        "shard", F.pmod(F.xxhash64(*READING_KEY), F.col("shards"))
    )

    def replicate_to_minutes(summaries: DataFrame, minute_offsets: Column) -> DataFrame:
        minute = (
            _floor(F.col("micros"), MICROS_PER_MINUTE)
            + F.col("distance").cast("bigint") * MICROS_PER_MINUTE
        )
        return (
            summaries.withColumn("distance", F.explode(minute_offsets))
            .withColumn("minute", minute)
            .drop("distance")
        )

    timestamp_moments = replicate_to_minutes(
        _aggregate_moments(df, "micros"), F.array(F.lit(0), F.lit(60))
    )
    minute_moments = replicate_to_minutes(
        _aggregate_moments(df, "minute"), F.sequence(F.lit(1), F.lit(59))
    )
    history = (
        timestamp_moments.unionByName(minute_moments)
        .join(shard_counts, minute_key)
        .withColumn("is_tested", F.lit(False))
    )
    history = history.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return sharded.unionByName(history, allowMissingColumns=True)


def _aggregate_moments(df: DataFrame, time_column: str) -> DataFrame:
    """Compute each sensor's count, mean and sum of squared deviations per machine, period and `time_column`."""
    has_variance = F.min("value") < F.max("value")
    moments = (
        explode_sensors_finite_or_null(
            df.select(*_PERIOD_KEY, F.col(time_column).alias("micros"), "sensors")
        )
        .groupBy(*_PERIOD_KEY, "micros", "sensor")
        .agg(
            F.count("value").cast("double").alias("count"),
            F.when(has_variance, F.avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            F.when(has_variance, F.var_pop("value") * F.count("value"))
            .otherwise(0.0)
            .alias("spread"),
        )
    )
    keys = [*_PERIOD_KEY, "micros"]
    return collect_sensor_arrays(
        moments,
        keys,
        counts=F.col("count"),
        sensors=F.col("mean"),
        spreads=F.col("spread"),
    )


def _floor(micros: Column, interval: int) -> Column:
    return micros - F.pmod(micros, F.lit(interval))


def _detect_group_outliers(
    group: pa.Table, limit: float, least_history: int
) -> pa.Table:
    """Detect outliers against the group's pre-aggregated history if present, or else its deduplicated readings."""
    if "counts" in group.column_names:
        history = group.filter(group["counts"].is_valid()).sort_by("micros")
        moments = (
            to_matrix(history["counts"]),
            to_matrix(history["sensors"]),
            to_matrix(history["spreads"]),
        )
    else:
        group = history = group.take(
            np.unique(group["row_id"].to_numpy(), return_index=True)[1]
        ).sort_by("micros")
        history_values = to_matrix(history["sensors"])
        moments = (
            np.isfinite(history_values).astype(float),
            history_values,
            np.zeros_like(history_values),
        )

    tested = group.filter(group["is_tested"])
    values = to_matrix(tested["sensors"]) if len(tested) else moments[1][:0]
    count, mean, spread = _trailing_hour_moments(
        history["micros"].to_numpy(), moments, tested["micros"].to_numpy()
    )
    with np.errstate(all="ignore"):
        z = (values - mean) / np.sqrt(spread / (count - 1))
    row, sensor = np.nonzero(
        np.isfinite(values)
        & (count >= least_history)
        & (spread > 0)
        & (np.abs(z) > limit)
    )
    return pa.table(
        {
            "machine_id": tested["machine_id"].take(row),
            "row_id": tested["row_id"].take(row),
            "sensor": sensor,
            "sensor_value": values[row, sensor],
            "history_count": count[row, sensor].astype(np.int64),
            "z_score": z[row, sensor],
        }
    )


def _trailing_hour_moments(
    times: np.ndarray, moments: Moments, window_ends: np.ndarray
) -> Moments:
    """Combine the moments in `[end - 1 hour, end)` for each of `window_ends`. `times` must be sorted."""
    count, mean, spread = np.zeros((3, len(window_ends), moments[0].shape[1]))
    clock_hours = window_ends - window_ends % MICROS_PER_HOUR
    for hour in np.unique(clock_hours):
        in_hour = clock_hours == hour
        prev_start, hour_start, hour_end = np.searchsorted(
            times, [hour - MICROS_PER_HOUR, hour, hour + MICROS_PER_HOUR]
        )
        prev_lengths = hour_start - np.searchsorted(
            times, window_ends[in_hour] - MICROS_PER_HOUR
        )
        curr_lengths = np.searchsorted(times, window_ends[in_hour]) - hour_start
        prev_count, prev_mean, prev_spread = _prefix_moments(
            [moment[prev_start:hour_start][::-1] for moment in moments], prev_lengths
        )
        curr_count, curr_mean, curr_spread = _prefix_moments(
            [moment[hour_start:hour_end] for moment in moments], curr_lengths
        )
        curr_fraction = curr_count / np.maximum(prev_count + curr_count, 1)
        delta = curr_mean - prev_mean
        count[in_hour] = prev_count + curr_count
        mean[in_hour] = np.where(
            prev_count > 0, prev_mean + delta * curr_fraction, curr_mean
        )
        spread[in_hour] = (
            prev_spread + curr_spread + prev_count * curr_fraction * delta * delta
        )
    return count, mean, spread


def _prefix_moments(moments: list[np.ndarray], lengths: np.ndarray) -> Moments:
    """Combine the moments of the first `n` rows for each `n` in `lengths`.

    Sums are centred on each sensor's first value, which all prefixes share, so constant values have exactly 0 spread.
    """
    counts, means, spreads = (
        np.vstack([np.zeros(moment.shape[1]), moment]) for moment in moments
    )
    origin = means[np.argmax(counts > 0, axis=0), np.arange(means.shape[1])]
    offsets = np.where(counts > 0, means - origin, 0.0)
    count, offset_sum, sum_squares = (
        np.cumsum(terms, axis=0)[lengths]
        for terms in (counts, counts * offsets, spreads + counts * offsets**2)
    )
    mean_offset = offset_sum / np.maximum(count, 1)
    return count, origin + mean_offset, sum_squares - offset_sum * mean_offset
