"""Forecast each sensor's mean for the next hour of normal operation.

The forecast is the previous hour's mean, adjusted towards the series' long-run mean and towards that hour's last
value. The two weights are fitted per sensor across the whole fleet, so machines without training data also get a
forecast. Readings are first aggregated by hour in Spark, so the length of a series is bounded by its time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import truncate_time, minutes_interval
from volute.functions.sensors import is_finite, sensor_name
from volute.functions.status import is_normal
from volute.models.supervised import is_in_test_split
from volute.operators.readings import SERIES_KEY, get_finite_values
from volute.sinks.folders import replace_folder
from volute.storage import materialize


def forecast_hours(
    readings: DataFrame, folder: str, penalty: float = 0.05
) -> DataFrame:
    """Return the `forecast` and `actual_mean` for each hour in the test split whose preceding hour has data.

    Writes `weights` (per sensor), `predictions` and `quality` (test error per sensor) under `folder`.
    """
    features = materialize(_build_hourly_features(readings))
    is_test = is_in_test_split(readings)
    weights = replace_folder(
        _fit_ridge(features.filter(~is_test), penalty), f"{folder}/weights"
    )

    estimate = F.expr(
        "previous_mean + level_weight * to_level + close_weight * to_close"
    )
    forecast = (
        F.when(is_finite(estimate), estimate)
        .otherwise(F.col("previous_mean"))
        .alias("forecast")
    )
    test_features = (
        features.filter(is_test)
        .withColumnRenamed("ts", "hour_start")
        .join(F.broadcast(weights), "sensor", "left")
    )
    predictions = test_features.select(
        *SERIES_KEY, "hour_start", "actual_mean", "previous_mean", forecast
    )
    predictions = replace_folder(predictions, f"{folder}/predictions")

    def rmse(prediction_column: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual_mean")) ** 2))

    metrics = predictions.groupBy("sensor").agg(
        F.count("*").alias("test_hours"),
        rmse("forecast").alias("rmse"),
        rmse("previous_mean").alias("repeating_rmse"),
    )
    replace_folder(metrics, f"{folder}/quality")
    return predictions


def _build_hourly_features(readings: DataFrame) -> DataFrame:
    """Return hourly means with lag features.

    `previous_mean` is the previous hour's mean. `to_level` and `to_close` are the offsets from it to the long-run mean
    and to the previous hour's last value.
    """
    hourly = (
        get_finite_values(
            readings.filter(is_normal() & F.col("ts").isNotNull()),
            truncate_time("ts", 60).alias("ts"),
        )
        .groupBy(*SERIES_KEY, "ts")
        .agg(
            F.avg("value").alias("actual_mean"),
            F.max_by("value", "row_id").alias("close"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    previous_mean = F.lag("actual_mean").over(series_window)
    features = {
        "follows": F.lag("ts").over(series_window) + minutes_interval(60)
        == F.col("ts"),
        "previous_mean": previous_mean,
        "to_level": F.avg("actual_mean").over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        - previous_mean,
        "to_close": F.lag("close").over(series_window) - previous_mean,
    }
    return (
        hourly.withColumns(features)
        .filter("follows")
        .drop("follows", "close")
        .withColumn("sensor", sensor_name())
    )


def _fit_ridge(features: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression of the hourly change on the two offsets by Cramer's rule, clipping weights to [0, 1]."""
    level = F.col("to_level")
    close = F.col("to_close")
    change = F.col("actual_mean") - F.col("previous_mean")
    # A feature that is always 0 gets a weight of 0.
    gram_diagonal = (
        F.sum(feature * feature) * (1 + penalty) for feature in (level, close)
    )
    level_sum_sq, close_sum_sq = (
        F.when(sum_sq > 0, sum_sq).otherwise(1.0) for sum_sq in gram_diagonal
    )
    level_dot_close = F.sum(level * close)
    level_dot_change = F.sum(level * change)
    close_dot_change = F.sum(close * change)

    def solve_weight(numerator: Column) -> Column:
        weight = F.try_divide(
            numerator, level_sum_sq * close_sum_sq - level_dot_close**2
        )
        return F.least(F.greatest(weight, F.lit(0.0)), F.lit(1.0))

    return features.groupBy("sensor").agg(
        solve_weight(
            close_sum_sq * level_dot_change - level_dot_close * close_dot_change
        ).alias("level_weight"),
        solve_weight(
            level_sum_sq * close_dot_change - level_dot_close * level_dot_change
        ).alias("close_weight"),
    )
