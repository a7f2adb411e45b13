"""Queries that train a model on the readings and return its results."""

from pyspark.sql import DataFrame, SparkSession

from volute.models import (
    anomaly,
    clusters,
    components,
    failure_modes,
    forecast,
    supervised,
    virtual_sensor,
)
from volute.sources.tables import read_for_statistics, read_readings
from volute.storage import scratch_path


def breakdown_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a breakdown within the next 30 row IDs for NORMAL readings on the latest dates."""
    return supervised.predict_breakdowns(
        read_for_statistics(spark, data_dir), scratch_path(spark, "risk_model")
    )


def remaining_life_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remaining useful life (row IDs until the next breakdown) for NORMAL readings on the latest dates."""
    return supervised.predict_remaining_life(
        read_for_statistics(spark, data_dir), scratch_path(spark, "life_model")
    )


def missing_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict running or down from sensor values, for the latest dates and rows with a missing or invalid status."""
    return supervised.predict_missing_status(
        read_for_statistics(spark, data_dir), scratch_path(spark, "status_model")
    )


def sensor_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's next-hour mean under normal operation, for each hour of the latest dates."""
    return forecast.forecast_hours(
        read_for_statistics(spark, data_dir), scratch_path(spark, "forecast_model")
    )


def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components of the sensor values under normal operation."""
    return components.compute_principal_components(read_for_statistics(spark, data_dir))


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading, regardless of its reported status."""
    return anomaly.anomaly_scores(read_for_statistics(spark, data_dir))


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster NORMAL readings into three fleet-wide operating modes and return each reading's mode."""
    return clusters.operating_modes(
        read_for_statistics(spark, data_dir), scratch_path(spark, "operating_modes")
    )


def virtual_sensor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the unreliable `sensor_40` during outages from its four neighbouring sensors."""
    return virtual_sensor.impute_sensor_outages(read_readings(spark, data_dir))


def failure_mode_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breakdown's failure mode and the sensors that are leading indicators of that mode."""
    return failure_modes.discover_failure_modes(read_for_statistics(spark, data_dir))
