"""Exact statistics of sensor values. Missing values are skipped, never treated as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import date_of, truncate_time, micros_between
from volute.functions.sensors import (
    is_finite,
    is_missing,
    sensor_name,
    string_array_literal,
)
from volute.functions.status import is_known, is_normal
from volute.operators import distributions
from volute.operators.readings import (
    BLOCK_KEY,
    SERIES_KEY,
    explode_sensors_finite_or_null,
    get_finite_values,
    pack_sensors,
    explode_sensors,
)
from volute.operators.sequences import block_bits
from volute.schema import SENSORS, STATUSES


def compute_stats_by_status(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median per sensor and known status."""
    keys = ["status", "sensor"]
    statuses = string_array_literal(STATUSES)
    # The status is hashed once per value, and an integer is cheaper to hash than a string.
    status_code = (
        F.array_position(statuses, F.col("machine_status")).cast("int").alias("status")
    )
    counts = distributions.compute_value_counts(
        get_finite_values(readings.filter(is_known()), status_code, sensors=SENSORS),
        keys,
    )
    # Safe to broadcast: there are at most three rows per sensor, one for each status.
    medians = F.broadcast(
        distributions.with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(distributions.median())
    )
    stat_cols = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    ]
    stats = distributions.describe_value_counts(counts.join(medians, keys), keys)
    status_name = F.element_at(statuses, F.col("status")).alias("machine_status")
    return stats.select(status_name, sensor_name(sensors=SENSORS), *stat_cols)


def build_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max, first and last value per machine, sensor and clock hour.

    Hours are pre-aggregated within label blocks, where a single integer can order values by time and label. Ordering
    by a struct would force Spark to use sort aggregation instead of hash aggregation on all values.
    """
    bits = block_bits(readings)
    hour_start = truncate_time("ts", 60)
    sort_key = F.shiftleft(micros_between(hour_start, F.col("ts")), bits) + F.pmod(
        "row_id", F.lit(1 << bits)
    )
    timestamped = readings.filter(F.col("ts").isNotNull())
    block_stats = (
        get_finite_values(
            timestamped,
            hour_start.alias("hour_start"),
            sort_key.alias("place"),
            sensors=SENSORS,
        )
        .groupBy(*BLOCK_KEY, "hour_start", "sensor")
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.min_by("value", "place").alias("first"),
            F.max_by("value", "place").alias("last"),
            F.shiftright(F.min("place"), bits).alias("first_at"),
            F.shiftright(F.max("place"), bits).alias("last_at"),
        )
    )
    hourly_stats = block_stats.groupBy("machine_id", "hour_start", "sensor").agg(
        F.sum("count").alias("value_count"),
        (F.sum("sum") / F.sum("count")).alias("mean_value"),
        F.min("min").alias("min_value"),
        F.max("max").alias("max_value"),
        F.min_by("first", F.struct("first_at", "block")).alias("first_value"),
        F.max_by("last", F.struct("last_at", "block")).alias("last_value"),
    )
    return hourly_stats.withColumn("sensor", sensor_name(sensors=SENSORS))


def compute_zero_fill_bias(readings: DataFrame) -> DataFrame:
    """Compute the bias that zero-filling adds to each sensor's mean. Duplicates count, as in the cleaned table."""
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    filled_count = F.count_if(is_missing(value))
    measured_count = F.count(finite_value)
    series_stats = (
        explode_sensors(pack_sensors(readings))
        .groupBy(*SERIES_KEY)
        .agg(
            filled_count.alias("filled_count"),
            measured_count.alias("measured_count"),
            F.count_if(value == 0).alias("true_zero_count"),
            F.try_divide(F.sum(finite_value), measured_count).alias("measured_mean"),
            F.try_divide(
                F.coalesce(F.sum(finite_value), F.lit(0.0)),
                measured_count + filled_count,
            ).alias("filled_mean"),
        )
    )
    return series_stats.filter(F.col("filled_count") > 0).withColumns(
        {"sensor": sensor_name(), "bias": F.col("filled_mean") - F.col("measured_mean")}
    )


def compute_drift(readings: DataFrame) -> DataFrame:
    """Fit a least-squares trend to the daily NORMAL means of each machine and sensor with at least two days of data."""
    values = get_finite_values(
        readings.filter(is_normal() & F.col("ts").isNotNull()), date_of()
    )
    daily_means = values.groupBy(*SERIES_KEY, "date").agg(F.avg("value").alias("mean"))
    trends = daily_means.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("day_count"),
        F.min_by("mean", "date").alias("first_mean"),
        F.max_by("mean", "date").alias("last_mean"),
        F.regr_slope("mean", F.unix_date("date")).alias("slope_per_day"),
    )
    return trends.filter(F.col("day_count") >= 2).withColumn("sensor", sensor_name())


def compute_histograms(readings: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a fleet-wide equal-width histogram per sensor, counting NORMAL and other readings separately."""
    # Duplicates don't affect min or max, so skip deduplication. One row per sensor is small enough to broadcast.
    ranges = (
        explode_sensors_finite_or_null(pack_sensors(readings, sensors=SENSORS))
        .groupBy("sensor")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )
    scaled_value = F.try_divide(
        F.col("value") - F.col("min_value"), F.col("max_value") - F.col("min_value")
    )
    bin_index = F.least(
        F.floor(F.coalesce(scaled_value, F.lit(0.0)) * bins), F.lit(bins - 1)
    ).cast("int")
    return (
        get_finite_values(readings, is_normal().alias("is_normal"), sensors=SENSORS)
        .join(F.broadcast(ranges), "sensor")
        .groupBy("sensor", bin_index.alias("bin"))
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.count_if("is_normal").alias("normal_count"),
            F.count_if(~F.col("is_normal")).alias("anomaly_count"),
        )
        .withColumn("sensor", sensor_name(sensors=SENSORS))
    )
