"""Per-machine sensor baselines under normal operation, and z-scores relative to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.sensors import (
    FINITE_VALUE,
    is_finite,
    build_sensor_expr,
    sensor_name,
    nonzero_stddev,
)
from volute.functions.status import is_normal
from volute.operators import distributions
from volute.operators.readings import (
    BLOCK_KEY,
    SERIES_KEY,
    explode_sensors_finite_or_null,
    get_finite_values,
    is_distinct,
    pack_sensors,
    collect_sensor_arrays,
    deduplicate,
)
from volute.operators.sequences import in_label_blocks
from volute.storage import materialize

BASELINE_SCHEMA = "machine_id bigint, means array<double>, stds array<double>"


def flag_normal_readings(readings: DataFrame) -> DataFrame:
    """Pack and deduplicate readings, adding `is_normal`. Downstream plan branches share at most one shuffle."""
    return deduplicate(pack_sensors(readings, is_normal().alias("is_normal")))


def compute_baselines(readings: DataFrame) -> DataFrame:
    """Return one row per machine with the `means` and `stds` of its live sensors over its NORMAL readings.

    A mean is null if there are no finite values. A standard deviation is null unless at least two values differ.
    """
    values_df = explode_sensors_finite_or_null(
        flag_normal_readings(readings).filter("is_normal")
    )
    stats = values_df.groupBy(*SERIES_KEY).agg(
        F.avg("value").alias("mean"), nonzero_stddev(F.col("value")).alias("std")
    )
    return collect_sensor_arrays(
        stats, ["machine_id"], means=F.col("mean"), stds=F.col("std")
    )


def with_baselines(readings: DataFrame) -> DataFrame:
    """Join the output of `flag_normal_readings` to per-machine baselines, dropping machines that have none.

    Readings that come directly from the scan join materialized baselines, which Spark broadcasts if they are small.
    Readings that needed a shuffle keep their block partitioning, and the baselines are replicated to each block.
    """
    flagged_df = flag_normal_readings(readings)
    baselines = compute_baselines(readings)
    if is_distinct(readings):
        return flagged_df.join(materialize(baselines), "machine_id")
    block_baselines = (
        in_label_blocks(readings)
        .select(*BLOCK_KEY)
        .distinct()
        .join(baselines, "machine_id")
    )
    return flagged_df.join(block_baselines.hint("shuffle_hash"), BLOCK_KEY)


def z_score(value: Column, sensor_idx: Column) -> Column:
    """Return the z-score of a value against its sensor's joined baseline, or null if it is undefined."""
    return F.when(
        is_finite(value),
        (value - F.col("means")[sensor_idx]) / F.col("stds")[sensor_idx],
    )


def compute_normal_z_scores(readings: DataFrame) -> DataFrame:
    """Return deduplicated NORMAL readings with their `block` and with `sensors` as z-scores (null if undefined)."""
    z_scores = build_sensor_expr(
        f"({FINITE_VALUE} - means[{{place}}]) / stds[{{place}}]", function="array"
    )
    return (
        with_baselines(readings)
        .filter("is_normal")
        .select(*BLOCK_KEY, "row_id", z_scores.alias("sensors"))
    )


def compute_clipped_baseline(
    readings: DataFrame, sigma: float = 3.0, max_passes: int = 5
) -> DataFrame:
    """Compute each sensor's NORMAL mean and standard deviation after iterative sigma clipping at `sigma` deviations.

    The readings are scanned once and reduced to value counts. The retained values of a series always form an interval,
    so each pass only narrows two bounds. Short series run all passes in one stage. If a series had to be split, the
    bounds are materialized after each pass so that they can be broadcast to its blocks.
    """
    counts = distributions.compute_value_counts(
        get_finite_values(readings.filter(is_normal())), SERIES_KEY
    )
    medians = (
        distributions.with_cumulative_counts(counts, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(distributions.median())
    )

    def join_counts(series_stats: DataFrame) -> DataFrame:
        is_split = "block" in counts.columns
        return counts.join(
            (
                materialize(series_stats)
                if is_split
                else series_stats.hint("shuffle_hash")
            ),
            SERIES_KEY,
        )

    value = F.col("value")
    is_outlier = F.abs(value - F.col("mean_value")) > sigma * F.col("std_value")
    is_inlier = value.between(
        F.col("min_value"), F.col("max_value")
    ) & ~is_outlier.eqNullSafe(True)
    stats = distributions.describe_value_counts(join_counts(medians), SERIES_KEY)
    stats = stats.withColumns({"at_start": F.col("value_count"), "rounds": F.lit(0)})
    for _ in range(max_passes):
        inliers = join_counts(stats.withColumnRenamed("value_count", "before")).filter(
            is_inlier
        )
        stats = distributions.describe_value_counts(
            inliers, [*SERIES_KEY, "at_start", "rounds", "before"]
        )
        stats = stats.withColumn(
            "rounds", F.expr("rounds + int(value_count < before)")
        ).drop("before")
    count_cols = F.col("at_start").alias("value_count"), F.col("value_count").alias(
        "kept_count"
    )
    return stats.select(
        "machine_id", sensor_name(), *count_cols, "rounds", "mean_value", "std_value"
    )
