"""Base class for streaming jobs: one folder for checkpoint and outputs, and restarts without loss or duplicates."""

import threading
import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from volute.settings import overridden
from volute.sinks.batches import BatchFolder, KeyedTable
from volute.sources.tables import stream_in_order
from volute.storage import qualify_path, scratch_path

# Jobs accept arbitrarily late messages, so their state must be able to grow beyond the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config when it starts, so jobs that share a session must start one at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A named streaming query with its checkpoint and outputs in `folder`. Restarting with the same folder resumes it.

    Without a folder the job runs in scratch space, and cannot be resumed by a later application.
    """

    name: str
    output_mode = "append"
    output: BatchFolder | KeyedTable

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, folder or scratch_path(spark, self.name))

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Spark retries the same batch after a failure."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without an interval, process the available input and stop.

        State is stored in RocksDB, unless the session configures another state store provider.
        """
        return self._start(self.transform(stream), interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the job's full output."""
        self.start(stream).awaitTermination()
        return self.output.read()

    def replay(self, df: DataFrame, order_by: str) -> DataFrame:
        """Like `catch_up`, but replay an unordered table as micro-batches ordered by the `order_by` column.

        `transform` must be stateless. It is applied first, so only its output is sorted.
        """
        self._start(
            stream_in_order(self.transform(df), order_by, f"{self.folder}/backlog")
        ).awaitTermination()
        return self.output.read()

    def log(self, name: str, schema: str, **options) -> BatchFolder:
        """Return an append-only sink in the job's folder."""
        return BatchFolder(self.spark, f"{self.folder}/{name}", schema, **options)

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a keyed table for upserts in the job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, **options)

    def _start(
        self, transformed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writer = (
            transformed.writeStream.queryName(
                f"{self.name}-{zlib.crc32(self.folder.encode()):08x}"
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write)
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
        )
        with _START_LOCK, overridden(transformed.sparkSession, STATE_STORE_SETTINGS):
            return writer.start()


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by `keys` across all micro-batches.

    Spark's streaming deduplication has no map-side step, so a burst of retries would all be shuffled to one task.
    To limit this skew, duplicates within each Arrow batch are dropped first. Only the key columns are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(key_structs: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(key_structs).append_column(
            "place", [np.arange(len(key_structs))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(
            np.isin(np.arange(len(key_structs)), first_indices["place_min"].to_numpy())
        )

    flagged = stream.withColumn(
        "is_first", is_first_in_batch.asNondeterministic()(F.struct(*keys))
    )
    return flagged.filter("is_first").drop("is_first").dropDuplicates(keys)
