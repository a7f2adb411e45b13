"""Streaming jobs that maintain aggregate tables. They set no watermark, so late messages are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.clock import date_of, truncate_time, minutes_interval
from volute.functions.sensors import sensor_name
from volute.functions.status import is_broken
from volute.operators import daily, messages
from volute.operators.readings import explode_sensors
from volute.schema import SENSORS
from volute.storage import cached
from volute.streaming.job import StreamJob, deduplicate_stream


class DailySummary(StreamJob):
    """Maintain daily breakdown metrics for the dashboard. The state has one row per date."""

    name = "daily_summary"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = "date date, total_count bigint, total_broken bigint, recovering_count bigint, broken_rate double"
        self.output = self.table("summary", schema, ["date"])

    def transform(self, stream: DataFrame) -> DataFrame:
        stats = {
            "date": date_of(),
            "count": F.lit(1),
            "broken_count": is_broken().cast("int"),
        }
        return daily.summarize_breakdowns(
            messages.decode_timestamped_messages(stream).withColumns(stats)
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch, batch_id)


class MachineStates(StreamJob):
    """Track each machine's latest message by event time, and its last breakdown. The state has one row per machine."""

    name = "machine_states"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.table(
            "machines",
            "machine_id bigint, message_id bigint, last_ts timestamp_ntz, machine_status string, "
            "last_broken_ts timestamp_ntz",
            ["machine_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_message = F.max(
            F.struct(F.col("ts").alias("last_ts"), "message_id", "machine_status")
        ).alias("newest")
        last_broken_ts = F.max(F.when(is_broken(), F.col("ts"))).alias("last_broken_ts")
        machines = (
            messages.decode_timestamped_messages(stream)
            .groupBy("machine_id")
            .agg(latest_message, last_broken_ts)
        )
        return machines.select("machine_id", "newest.*", "last_broken_ts")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch, batch_id)


class SensorWindows(StreamJob):
    """Compute per-machine sensor statistics over sliding windows of `length` minutes, starting every `slide` minutes.

    The state holds only payload digests, for deduplication. Each batch writes partial aggregates, which the table
    merges, so a late message requires no lookup of the window that it updates.
    """

    name = "sensor_windows"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        length: int = 10,
        slide: int = 5,
    ):
        if length % slide:
            raise ValueError("A period's length must be a multiple of its step.")
        super().__init__(spark, folder)
        self.length, self.step = length, slide
        self.output = self.table(
            "windows",
            "machine_id bigint, window_start timestamp_ntz, sensor string, value_count bigint, mean_value double, "
            "min_value double, max_value double",
            ["machine_id", "window_start", "sensor"],
            totals={
                "value_count": F.sum,
                "mean_value": lambda column: F.sum(F.col(column) * F.col("value_count"))
                / F.sum("value_count"),
                "min_value": F.min,
                "max_value": F.max,
            },
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        readings = messages.decode_timestamped_messages(stream, SENSORS).select(
            "machine_id", messages.payload_digest(), "ts", "sensors"
        )
        return deduplicate_stream(readings, ["machine_id", "digest"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        starts = F.array(
            *(
                truncate_time("ts", self.step) - minutes_interval(offset)
                for offset in range(0, self.length, self.step)
            )
        )
        with cached(batch):
            # Co-locate rows scattered by deduplication, so partial aggregation shrinks the per-sensor shuffle.
            readings = batch.repartitionByRange("machine_id", "ts", "digest")
            window_stats = (
                explode_sensors(
                    readings.select(
                        "machine_id", F.explode(starts).alias("window_start"), "sensors"
                    )
                )
                .filter(F.col("value").isNotNull())
                .groupBy(*self.output.keys)
                .agg(
                    F.count("*").alias("value_count"),
                    F.avg("value").alias("mean_value"),
                    F.min("value").alias("min_value"),
                    F.max("value").alias("max_value"),
                )
            )
            self.output.upsert(
                window_stats.withColumn("sensor", sensor_name(sensors=SENSORS)),
                batch_id,
            )
