"""End-to-end pipeline: CSV exports, topic, alerts and lake, daily batch, warehouse and dashboard views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.clock import parse_time
from volute.plans import marts
from volute.plans.daily_batch import refresh_from_readings
from volute.sinks.warehouse import Warehouse
from volute.streaming.ingest import LandInLake, PublishReadings


def run_end_to_end(
    line_stream: DataFrame, folder: str, warehouse: Warehouse
) -> DataFrame:
    """Run the available CSV files through every stage, and return the daily summary with alert counts.

    Each stage reads the previous stage's output, and a failure stops the pipeline. The streams resume from their
    checkpoints in `folder` and the batch overwrites its outputs, so reruns don't double-count.
    """
    spark = line_stream.sparkSession
    publisher = PublishReadings(spark, f"{folder}/publish")
    publisher.catch_up(line_stream)
    lake = LandInLake(spark, f"{folder}/lake", with_alerts=True)
    readings = lake.catch_up(publisher.topic.stream())
    refresh_from_readings(readings, f"{folder}/batch", warehouse)
    marts.publish_views(warehouse)

    alert_date = parse_time(F.col("timestamp")).cast("date").alias("date")
    alert_counts = (
        lake.alerts.read().groupBy(alert_date).agg(F.count("*").alias("alert_count"))
    )
    return (
        warehouse.read(marts.SUMMARY_VIEW)
        .join(alert_counts, "date", "left")
        .fillna({"alert_count": 0})
    )
