"""Low-cost approximations of the full table: mergeable sketches and deterministic sampling."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.arrow import to_lists, to_matrix
from volute.functions.clock import date_of
from volute.functions.sensors import FINITE_VALUE, sensor_array, sensor_name
from volute.functions.status import is_normal
from volute.operators.readings import pack_sensors, deduplicate
from volute.schema import NORMAL, READING_KEY, RECOVERING, SENSORS

PERCENTILES = (1, 25, 50, 75, 99)
SAMPLE_RATES = {NORMAL: 0.01, RECOVERING: 0.1}


def estimate_sensor_quantiles(
    readings: DataFrame, sketch_size: int = 1600
) -> DataFrame:
    """Estimate percentiles of NORMAL readings per machine and sensor.

    The rank error of a KLL sketch decreases with `sketch_size`; at 1,600 it is below 0.2% with 99% confidence.
    """
    normal_readings = deduplicate(
        pack_sensors(readings.filter(is_normal()), sensors=SENSORS)
    )
    # Unpivot after aggregating: Spark falls back to sort-based aggregation when a sketch aggregate has many groups.
    sketch_template = f"kll_sketch_agg_double({FINITE_VALUE}, {sketch_size})"
    aggregates = ", ".join(
        sketch_template.format(place=index) for index in range(len(SENSORS))
    )
    probabilities = F.lit([percent / 100 for percent in PERCENTILES])
    sketches = (
        normal_readings.groupBy("machine_id")
        .agg(F.expr(f"array({aggregates}) AS sketches"))
        .select("machine_id", F.posexplode("sketches").alias("sensor", "sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .withColumn(
            "estimates", F.kll_sketch_get_quantile_double("sketch", probabilities)
        )
    )
    estimates = [
        F.col("estimates")[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(PERCENTILES)
    ]
    return sketches.select(
        "machine_id", sensor_name(sensors=SENSORS), "value_count", *estimates
    )


def distinct_values(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate each sensor's distinct value count per day, per month and overall.

    Builds daily HyperLogLog sketches and merges them for longer periods. 14 bits give a standard error of 0.8%.
    """
    daily_sketches = (
        readings.filter(F.col("ts").isNotNull())
        .select(date_of(), sensor_array(SENSORS))
        .mapInArrow(
            _deduplicate_batch_values,
            "date date, sensor bigint, bit_patterns array<bigint>",
        )
        .withColumn("bits", F.explode("bit_patterns"))
        .groupBy("date", "sensor")
        .agg(F.hll_sketch_agg("bits", precision_bits).alias("sketch"))
    )
    periods_expr = "stack(3, 'day', date, 'month', trunc(date, 'month'), 'all', NULL) AS (grain, period_start)"
    return (
        daily_sketches.selectExpr("sensor", "sketch", periods_expr)
        .groupBy("sensor", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"))
        .withColumn("sensor", sensor_name(sensors=SENSORS))
    )


def stratified_sample(
    readings: DataFrame, rates: Mapping[str, float] = SAMPLE_RATES, seed: int = 0
) -> DataFrame:
    """Sample readings by status, keeping all rows of statuses not in `rates`. `weight` is the inverse sampling rate.

    Rows are selected by a hash of their key, so the sample doesn't depend on storage layout or task retries.
    """
    rate = F.lit(1.0)
    for status, fraction in rates.items():
        rate = F.when(F.col("machine_status") == status, fraction).otherwise(rate)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *READING_KEY), 11
    ) / float(2**53)
    return (
        readings.filter(uniform_hash < rate)
        .dropDuplicates(READING_KEY)
        .withColumn("weight", 1 / rate)
    )


def _deduplicate_batch_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each sensor's distinct finite values per batch and date. This is cheaper than sketching duplicates."""
    for batch in batches:
        # Adding 0.0 normalizes -0.0 to 0.0.
        dates = batch["date"].to_numpy(zero_copy_only=False)
        values = to_matrix(batch["sensors"]) + 0.0
        for date in np.unique(dates):
            sorted_values = np.sort(values[dates == date].T)
            keep_mask = np.isfinite(sorted_values)
            keep_mask[:, 1:] &= sorted_values[:, 1:] != sorted_values[:, :-1]
            columns = {
                "date": np.full(len(sorted_values), date),
                "sensor": np.arange(len(sorted_values)),
            }
            yield pa.record_batch(
                columns
                | {"bit_patterns": to_lists(sorted_values.view(np.int64), keep_mask)}
            )
