"""Readers for the telemetry tables stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from volute import storage
from volute.operators.readings import mark_distinct
from volute.schema import TABLE_SCHEMAS
from volute.settings import BATCH_BYTES, SMALL_TABLE_BYTES
from volute.sources.copies import is_compact, skip_copies


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned readings of all machines."""
    return read_table(spark, data_dir, "readings")


def read_for_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings for statistics that need distinct rows, deduplicating at scan time when it is cheaper."""
    readings = read_readings(spark, data_dir)
    path = f"{data_dir}/readings.parquet"
    if is_compact(readings, path):
        return mark_distinct(readings)
    return (
        readings
        if storage.get_size_bytes(spark, path) < SMALL_TABLE_BYTES.get(spark)
        else skip_copies(readings)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, processing existing files and then new files as they arrive."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Read a Parquet file or folder as a stream of size-limited micro-batches, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **with_batch_limit(spark, options))
        .parquet(path)
    )


def stream_in_order(df: DataFrame, order_column: str, path: str) -> DataFrame:
    """Stream `df` so that `order_column` is non-decreasing across micro-batches, regardless of source file order.

    The data is staged once at `path`, range-partitioned by that column. The file source processes files by
    modification time, so those times are set to match the partition order.
    """
    spark = df.sparkSession
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        df.repartitionByRange(order_column).write.mode("overwrite").option(
            "maxRecordsPerFile", 0
        ).parquet(path)
    for file in storage.glob_paths(spark, f"{path}/part-*"):
        partition_id = int(file.rpartition("/part-")[2].partition("-")[0])
        storage.set_modification_time(spark, file, seconds=1 + partition_id)
    return stream_parquet(spark, path, df.schema, maxFileAge="36500d")


def with_batch_limit(spark: SparkSession, options: dict[str, str]) -> dict[str, str]:
    """Return the file stream options with the session's micro-batch size limit, unless they already set a limit."""
    return (
        options
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": str(BATCH_BYTES.get(spark))} | options
    )
