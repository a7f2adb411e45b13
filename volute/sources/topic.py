"""Sensor message topic, backed by Kafka or by a folder that emulates it.

Both backends return rows with the `topic_messages` schema, and publish rows with `machine_id` and `payload` columns.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.schema import TOPIC_MESSAGES_SCHEMA
from volute.settings import BATCH_BYTES
from volute.sinks.batches import BatchFolder
from volute.sources.tables import stream_parquet
from volute.storage import exists, make_folder, read_text, write_text

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
_MESSAGE_BYTES = 1024


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, with one subfolder per published batch. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Open the topic, creating its folder if needed so that consumers can start before the first message."""
        make_folder(spark, path)
        return cls(spark, path)

    def stream(self, **options: str) -> DataFrame:
        """Stream committed batches, starting from the earliest. `maxBytesPerTrigger` limits the micro-batch size."""
        return stream_parquet(self.spark, self.path, TOPIC_MESSAGES_SCHEMA, **options)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._batches.read()

    def publish(self, messages: DataFrame, token: str = "") -> None:
        """Append messages synchronously, unless a batch with the same idempotency `token` already exists."""
        token_path = f"{self.path}/_tokens/{hashlib.sha256(token.encode()).hexdigest()}"
        if (
            token
            and exists(self.spark, token_path)
            and (stored_id := read_text(self.spark, token_path))
        ):
            # Another publisher may have reused the batch ID after this one failed.
            if (
                self._batches.has(int(stored_id))
                and read_text(self.spark, f"{self.path}/_tokens/{stored_id}") == token
            ):
                return
        batch_id = self._batches.count()
        write_text(self.spark, f"{self.path}/_tokens/{batch_id}", token)
        write_text(self.spark, token_path, str(batch_id))
        records = messages.select(
            (F.monotonically_increasing_id() + self._first_free_id(batch_id)).alias(
                "message_id"
            ),
            "machine_id",
            F.localtimestamp().alias("arrived_at"),
            "payload",
        )
        self._batches.append(records, batch_id)

    @property
    def _batches(self) -> BatchFolder:
        return BatchFolder(self.spark, self.path, TOPIC_MESSAGES_SCHEMA)

    def _first_free_id(self, batch_id: int) -> int:
        for previous_batch_id in reversed(range(batch_id)):
            last_id = (
                self._batches.read([previous_batch_id])
                .agg(F.max("message_id"))
                .first()[0]
            )
            if last_id is not None:
                return last_id + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by machine ID to preserve per-machine message order. Requires `spark-sql-kafka`."""

    spark: SparkSession
    servers: str
    name: str
    group_prefix: str = "volute"

    def stream(self, **options: str) -> DataFrame:
        """Stream messages from the earliest offset. `maxOffsetsPerTrigger` limits the micro-batch size."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": self.group_prefix,
            "maxOffsetsPerTrigger": str(
                max(1, BATCH_BYTES.get(self.spark) // _MESSAGE_BYTES)
            ),
        }
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **(defaults | options))
        )

    def publish(self, messages: DataFrame, token: str = "") -> None:
        """Send messages and block until all are acknowledged. `token` is ignored, so retries can create duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        to_kafka_records(messages).write.save(format="kafka", **options)


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, and any other address as a folder."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic.create(spark, address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(spark, servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `machine_id` defaults to 0 if the key is missing or not numeric."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.coalesce(F.col("key").cast("string").try_cast("bigint"), F.lit(0)).alias(
            "machine_id"
        ),
        F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the `key` and `value` columns that the Kafka sink expects."""
    return messages.select(
        F.col("machine_id").cast("string").alias("key"), F.col("payload").alias("value")
    )
