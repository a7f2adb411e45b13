"""Parquet sinks for batch jobs, supporting full and per-date partition overwrites."""

import datetime
import json
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volute import storage

Dates = Collection[datetime.date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARALLEL_SWAPS = 8


def replace_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with `df` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_folder_staged(df: DataFrame, path: str) -> DataFrame:
    """Like `replace_folder`, but for long jobs: existing data stays readable until the new data is fully staged."""
    spark, (parent, _, name) = df.sparkSession, path.rpartition("/")
    staging_path = f"{parent}/_next_{name}"
    replace_folder(df, staging_path).limit(0).write.mode("overwrite").parquet(path)
    _move_files(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)


def collect_distinct_dates(df: DataFrame) -> set[datetime.date | None]:
    """Collect the distinct `date` values to the driver. This is safe because there are only a few hundred per year."""
    return {row.date for row in df.select("date").distinct().collect()}


def date_filter(dates: Dates) -> Column:
    """Build a predicate matching `dates`, which may include null. Enables partition pruning on `date`."""
    in_dates = F.col("date").isin([date for date in dates if date is not None])
    return in_dates | F.col("date").isNull() if None in dates else in_dates


@dataclass(frozen=True)
class DatePartitionedFolder:
    """A plain Parquet folder partitioned by `date`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the folder with columns in schema order."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite all partitions."""
        self._write(df, self.path)

    def replace_dates(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the given date partitions with `df`, which may be derived from this folder.

        Swapping multiple partitions is not atomic, so the new files are staged once and committed by a manifest of
        their dates. They are then moved into place; if the job is interrupted, `finish_pending` completes the swap.
        """
        self.finish_pending()
        self._write(df, self._pending_rows)
        storage.write_text(
            self.spark,
            self._pending_note,
            json.dumps([date and date.isoformat() for date in dates]),
        )
        self.finish_pending()

    def finish_pending(self) -> None:
        """Complete an interrupted `replace_dates`, if there was one."""
        dates = self._pending_dates()
        if not dates:
            return
        with ThreadPoolExecutor(_PARALLEL_SWAPS) as pool:
            list(pool.map(self._swap_in, dates))
        storage.write_text(self.spark, self._pending_note, "[]")

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending/dates.json"

    def _pending_dates(self) -> set[datetime.date | None]:
        if not storage.exists(self.spark, self._pending_note):
            return set()
        try:
            manifest = json.loads(storage.read_text(self.spark, self._pending_note))
        except json.JSONDecodeError:
            # The manifest is only written before and after a swap, so a partial write needs no recovery.
            return set()
        return {
            date_str and datetime.date.fromisoformat(date_str) for date_str in manifest
        }

    def _swap_in(self, date: datetime.date | None) -> None:
        partition = f"date={date or _NULL_PARTITION}"
        truncated_marker = f"{self._pending_rows}/{partition}/_emptied"
        if not storage.exists(self.spark, truncated_marker):
            empty_df = self.spark.createDataFrame([], self.schema).limit(0).drop("date")
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")
            storage.write_text(self.spark, truncated_marker, "")
        _move_files(
            self.spark, f"{self._pending_rows}/{partition}", f"{self.path}/{partition}"
        )

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalance to avoid small files while still spreading very large partitions across tasks.
        writer = (
            df.hint("rebalance", "date").write.partitionBy("date").mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(path)


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    for file in storage.glob_paths(spark, f"{source}/part-*"):
        storage.move(spark, file, f"{target}/{file.rpartition('/')[2]}")
