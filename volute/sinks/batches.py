"""Streaming sinks backed by plain Parquet.

Each micro-batch is written once to its own subfolder. A batch replayed after a restart therefore adds no rows and sees
earlier batches unchanged. Batches are staged in a hidden folder and committed by a rename, so batch and streaming
readers never see partial output. Like Spark checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volute import storage
from volute.functions.arrow import create_local_df


@dataclass(frozen=True)
class BatchFolder:
    """An append-only Parquet sink with one subfolder per micro-batch."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the declared columns of a batch, unless it is already committed."""
        df = df.selectExpr(*self.columns)
        if self.has(batch_id):
            # The batch must still be consumed for the stream to commit its state.
            df.write.format("noop").mode("overwrite").save()
            return
        # Rebalance to avoid small files while still spreading very large partitions across tasks.
        df = df.hint("rebalance", *self.partition_by) if self.partition_by else df
        staging_path = f"{self.path}/_unfinished"
        df.write.option("partitionOverwriteMode", "static").parquet(
            staging_path, "overwrite", self.partition_by
        )
        storage.move(self.spark, staging_path, self._folder(batch_id))
        storage.write_text(self.spark, self._last_note, f"{batch_id}\n")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return storage.exists(self.spark, self._folder(batch_id))

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return StructType.fromDDL(self.schema).names

    def written(self) -> list[int]:
        """List the IDs of committed batches."""
        return [
            int(folder.rpartition("=")[2])
            for folder in storage.glob_paths(self.spark, self._folder("*"))
        ]

    def count(self) -> int:
        """Return the number of committed batches, including archived ones."""
        marker = (
            storage.read_text(self.spark, self._last_note)
            if storage.exists(self.spark, self._last_note)
            else ""
        )
        # The marker file avoids listing all batches, but may be stale or partially written after a failure.
        count = 1 + (
            int(marker) if marker.endswith("\n") else max(self.written(), default=-1)
        )
        while self.has(count):
            count += 1
        return count

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            batch_ids = self.written()
        reader = self.spark.read.schema(self.schema)
        if not batch_ids:
            return create_local_df(self.spark, [], self.schema)
        return (
            reader.option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
            .selectExpr(*self.columns)
        )

    @property
    def _last_note(self) -> str:
        return f"{self.path}/_last_batch"

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only its changes.

    Reads return the latest row per key, unless `totals` maps the non-key columns to aggregates that combine its rows.
    Every `fold_every`-th batch compacts the batches since the last compaction into its own folder. Compacted folders
    are compacted in turn, so a read opens only a few folders even for a long-running stream. Nothing is deleted;
    folders other than the `live_batches` of the last two batches may be archived.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    fold_every: int = 8

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, given as one row per key.

        Must be called for every batch. A row with `removed` set to true is a tombstone that deletes its key.
        """
        changes = (
            df if "removed" in df.columns else df.withColumn("removed", F.lit(False))
        )
        changes = changes.withColumn(
            "version", F.lit(batch_id).cast("bigint")
        ).selectExpr(*self._log.columns)
        batches_to_compact = sorted(
            set(self.live_batches(batch_id)) - set(self.live_batches(batch_id + 1))
        )
        if batches_to_compact:
            changes = self._merge(
                self._log.read(batches_to_compact).unionByName(changes)
            )
        self._log.append(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch ID given in `before`."""
        batch_ids = self.live_batches(self._log.count() if before is None else before)
        changes = self._log.read(batch_ids)
        snapshot = self._merge(changes) if len(batch_ids) > 1 else changes
        return snapshot.filter(~F.col("removed")).drop("removed", "version")

    def live_batches(self, batch_count: int) -> list[int]:
        """Return the IDs of the batch folders that cover the first `batch_count` batches after compaction."""
        batch_ids = []
        while batch_count:
            batch_ids.append(batch_count - 1)
            span = 1
            while batch_count % (span * self.fold_every) == 0:
                span *= self.fold_every
            batch_count -= span
        return batch_ids

    @property
    def _log(self) -> BatchFolder:
        return BatchFolder(
            self.spark, self.path, f"{self.schema}, removed boolean, version bigint"
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        if self.totals:
            agg_funcs = {**self.totals, "removed": F.bool_and, "version": F.max}
            return changes.groupBy(*self.keys).agg(
                *(func(name).alias(name) for name, func in agg_funcs.items())
            )
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            changes.withColumn("age", version_rank)
            .filter(F.col("age") == 1)
            .drop("age")
        )
