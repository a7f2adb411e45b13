"""Imputation of missing sensor values and detection of missing or stuck runs.

Only a few values are needed, mainly the boundaries of gaps and long runs. Window functions over packed readings find
them using bitmasks with one bit per sensor, so only the selected values become separate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.sensors import is_missing, build_sensor_expr, sensor_name
from volute.operators.readings import (
    BLOCK_KEY,
    SERIES_KEY,
    deduplicate_in_blocks,
    pack_sensors,
    explode_sensors,
)
from volute.operators.sequences import Nearest, merge_runs, with_running_aggregates
from volute.schema import READING_KEY
from volute.storage import materialize

_ALL_SENSORS = -1
_NAN = "double('NaN')"


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Forward-fill and linearly interpolate each missing value from the nearest finite values, at any distance."""
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("row_id")
    with_masks = deduplicate_in_blocks(pack_sensors(readings)).withColumns(
        {
            "finite": _sensor_bitmask("abs(sensors[{place}]) < double('inf')"),
            "missing": _sensor_bitmask(f"isnan(coalesce(sensors[{{place}}], {_NAN}))"),
        }
    )
    # A finite value between two finite values never borders a gap, so it can be dropped.
    interior_mask = (
        F.lag("finite", 1, 0)
        .over(block_window)
        .bitwiseAND(F.lead("finite", 1, 0).over(block_window))
    )
    keep_mask = (
        F.col("finite")
        .bitwiseAND(F.bitwise_not(interior_mask))
        .bitwiseOR(F.col("missing"))
    )
    sensor_values = explode_sensors(
        with_masks.withColumn("wanted", keep_mask).filter(F.col("wanted") != 0)
    ).filter(_has_sensor("wanted"))
    sensor_values = materialize(
        sensor_values.select(*SERIES_KEY, "block", "row_id", "value")
    )

    nearest_finite = Nearest(
        F.when(~is_missing(F.col("value")), F.struct("row_id", "value"))
    )
    with_bounds = with_running_aggregates(
        sensor_values,
        SERIES_KEY,
        ["row_id"],
        before={"lower": nearest_finite},
        after={"upper": nearest_finite},
    )
    weight = (F.col("row_id") - F.col("lower.row_id")) / (
        F.col("upper.row_id") - F.col("lower.row_id")
    )
    return with_bounds.filter(is_missing(F.col("value"))).select(
        *READING_KEY,
        sensor_name(),
        F.col("lower.value").alias("carried_value"),
        F.col("lower.row_id").alias("carried_from"),
        (
            F.col("lower.value")
            + (F.col("upper.value") - F.col("lower.value")) * weight
        ).alias("interpolated_value"),
    )


def find_fault_runs(readings: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Find runs of at least `min_run_length` consecutive readings in which a sensor is missing or stuck."""
    if min_run_length < 2:
        raise ValueError("A fault run needs at least two readings.")
    runs = merge_runs(
        _find_block_runs(readings, min_run_length),
        SERIES_KEY,
        "value",
        {"reading_count": F.sum},
    )
    is_stuck = ~F.isnan("value")
    return runs.filter(F.col("reading_count") >= min_run_length).select(
        "machine_id",
        sensor_name(),
        "first_row_id",
        "last_row_id",
        F.when(is_stuck, "stuck").otherwise("missing").alias("fault"),
        "reading_count",
        F.when(is_stuck, F.col("value")).alias("stuck_value"),
        F.col("open_end").alias("is_ongoing"),
    )


def _find_block_runs(readings: DataFrame, min_run_length: int) -> DataFrame:
    """Find runs in each block that reach `min_run_length` or touch a block boundary. Missing values become NaN."""
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("row_id")
    change_mask = _sensor_bitmask(
        f"coalesce(sensors[{{place}}], {_NAN}) != coalesce(previous[{{place}}], {_NAN})"
    )
    with_changes = (
        deduplicate_in_blocks(pack_sensors(readings))
        .withColumns(
            {
                "previous": F.lag("sensors").over(block_window),
                "place": F.row_number().over(block_window),
            }
        )
        .withColumn("changed", F.when(F.col("place") > 1, change_mask).otherwise(0))
    )

    def build_unchanged_mask(start: int, end: int) -> Column:
        return F.bitwise_not(
            F.coalesce(
                F.bit_or("changed").over(block_window.rowsBetween(start, end)), F.lit(0)
            )
        )

    next_change_mask = F.lead("changed").over(block_window)
    start_mask = F.when(
        F.col("place") > 1,
        F.col("changed").bitwiseAND(build_unchanged_mask(1, min_run_length - 1)),
    ).otherwise(_ALL_SENSORS)
    end_mask = F.coalesce(
        next_change_mask.bitwiseAND(build_unchanged_mask(2 - min_run_length, 0)),
        F.lit(_ALL_SENSORS),
    )
    with_masks = with_changes.withColumns(
        {
            "opens": start_mask,
            "bounds": start_mask.bitwiseOR(end_mask),
            "is_last": next_change_mask.isNull(),
        }
    )
    boundaries = explode_sensors(
        with_masks.filter(F.col("bounds") != 0).drop("previous")
    ).filter(_has_sensor("bounds"))
    segment_id = F.count_if(_has_sensor("opens")).over(
        Window.partitionBy(*BLOCK_KEY, "sensor").orderBy("row_id")
    )
    return (
        boundaries.withColumn("piece", segment_id)
        .groupBy(*BLOCK_KEY, "sensor", "piece")
        .agg(
            F.coalesce(F.max("value"), F.expr(_NAN)).alias("value"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min("place") == 1).alias("open_start"),
            F.bool_or("is_last").alias("open_end"),
            (F.max("place") - F.min("place") + 1).alias("reading_count"),
        )
    )


def _sensor_bitmask(condition: str) -> Column:
    """Build a bitmask of the sensors that satisfy a SQL condition, where `{place}` is the sensor's array index."""
    return build_sensor_expr(f"if({condition}, shiftleft(1L, {{place}}), 0L)", " | ")


def _has_sensor(mask_col: str) -> Column:
    return F.bit_get(mask_col, "sensor") == 1
