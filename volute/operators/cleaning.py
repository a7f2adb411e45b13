"""Cleaning rules for the readings table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import date_of
from volute.functions.evaluation import without_whole_stage_codegen
from volute.functions.status import anomaly_flag
from volute.schema import DEAD_SENSOR, SENSOR_PREFIX


def clean(
    readings: DataFrame, dead_sensors: Collection[str] = (DEAD_SENSOR,)
) -> DataFrame:
    """Drop the dead sensors, fill missing sensor values with 0, and add `date`, `hour` and `is_anomaly`.

    Sensor columns are identified by their name prefix, and other columns pass through. No rows are dropped, and the
    operation is idempotent.
    """
    select_exprs = [
        (
            f"nanvl(coalesce(`{name}`, 0D), 0D) AS `{name}`"
            if name.startswith(SENSOR_PREFIX)
            else f"`{name}`"
        )
        for name in readings.columns
        if name not in dead_sensors
    ]
    cleaned_df = with_calendar_and_anomaly(readings.selectExpr(*select_exprs))
    return cleaned_df.withColumn(
        "is_anomaly", without_whole_stage_codegen(F.col("is_anomaly"))
    )


def with_calendar_and_anomaly(readings: DataFrame) -> DataFrame:
    """Add `date`, `hour` and `is_anomaly`."""
    return readings.withColumns(
        {"date": date_of(), "hour": F.hour("ts"), "is_anomaly": anomaly_flag()}
    )
