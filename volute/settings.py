"""Size thresholds that select execution strategies. Each can be set in the Spark session and none affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark defaults, preserving values explicitly set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


# Each block spans 2**BLOCK_BITS row IDs.
BLOCK_BITS = Setting("spark.volute.blockBits", 11)
# Maximum number of distinct values per series to rank in a single task.
MAX_SERIES_ROWS = Setting("spark.volute.maxSeriesRows", 250_000)
# Maximum number of duplicate reading keys to broadcast for scan-time deduplication.
MAX_REPEATED_READINGS = Setting("spark.volute.maxRepeatedReadings", 2_000_000)
# Below this size, a scan uses so few tasks that shuffling is faster than finding duplicate keys first.
SMALL_TABLE_BYTES = Setting("spark.volute.smallTableBytes", 32 * 2**20)
# Micro-batch size limit. Bounds how much a stream caches, and reprocesses after a failure, when clearing a backlog.
BATCH_BYTES = Setting("spark.volute.batchBytes", 32 * 2**30)
