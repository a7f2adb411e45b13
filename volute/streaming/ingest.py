"""Streaming ingestion jobs: publish CSV files to the topic, load the topic into the lake, and validate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators import csv_lines, messages
from volute.schema import SENSORS, TOPIC_MESSAGES_SCHEMA
from volute.sources.topic import FolderTopic, Topic
from volute.storage import cached
from volute.streaming.job import StreamJob


class PublishReadings(StreamJob):
    """Publish each line of standard-layout CSV files to a topic, by default one in the job's folder.

    The job's `output` is the quarantine of rejected lines.
    """

    name = "publish_readings"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, topic: Topic | None = None
    ):
        super().__init__(spark, folder)
        self.topic = topic or FolderTopic.create(spark, f"{self.folder}/topic")
        self.output = self.log("quarantine", csv_lines.REJECTED_LINES)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def write(self, batch: DataFrame, batch_id: int) -> None:
        validated_lines = csv_lines.validate_as_messages(batch)
        self.topic.publish(
            csv_lines.lines_to_messages(validated_lines),
            token=f"{self.folder} {batch_id}",
        )
        self.output.append(csv_lines.rejected_lines(validated_lines), batch_id)


class LandInLake(StreamJob):
    """Append each message that is a JSON object to the lake as a typed reading, partitioned by date.

    `with_alerts` also writes the breakdown `alerts`, which avoids reading and decoding the topic in a second job.
    """

    name = "land_in_lake"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, with_alerts: bool = False
    ):
        super().__init__(spark, folder)
        self.output = self.log(
            "readings", messages.LAKE_READINGS_SCHEMA, partition_by=["date"]
        )
        self.quarantine = self.log("quarantine", TOPIC_MESSAGES_SCHEMA)
        self.alerts = (
            self.log("alerts", messages.ALERTS_SCHEMA) if with_alerts else None
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        decoded = messages.decode(stream, SENSORS)
        return decoded.withColumn(
            "payload", F.when(~F.col("is_object"), F.col("payload"))
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if self.alerts:
                self.alerts.append(messages.alerts(batch), batch_id)
            self.output.append(messages.to_lake_readings(batch), batch_id)
            self.quarantine.append(messages.get_malformed_messages(batch), batch_id)


class ValidateMessages(StreamJob):
    """Quarantine messages that fail schema validation, with the reason. Write the rest to the `valid` topic."""

    name = "validate_messages"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.log(
            "quarantine",
            "message_id bigint, machine_id bigint, reason string, payload string",
        )
        self.valid = self.log("valid", TOPIC_MESSAGES_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.validate_message_schema(stream)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.output.append(batch.filter(F.col("reason").isNotNull()), batch_id)
            self.valid.append(batch.filter(F.col("reason").isNull()), batch_id)
