"""Capture Spark shuffle metrics for a block of code using a temporary event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: Counter
    bytes: Counter


@contextmanager
def shuffles_of(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield per-stage shuffle write metrics. The counters are only populated after the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ShuffleMetrics(Counter(), Counter())
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if write_metrics := event.get("Task Metrics", {}).get(
                "Shuffle Write Metrics"
            ):
                metrics.rows[event["Stage ID"]] += write_metrics[
                    "Shuffle Records Written"
                ]
                metrics.bytes[event["Stage ID"]] += write_metrics[
                    "Shuffle Bytes Written"
                ]
