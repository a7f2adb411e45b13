"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression slows down building plans with per-sensor expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split join partitions skewed by a high-volume machine, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with the library's settings."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    )
