"""Apply late-arriving and corrected readings by rewriting the affected date partitions instead of reloading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from volute.functions.clock import date_of
from volute.functions.ranges import build_key_range_filter, build_date_filter
from volute.functions.status import anomaly_flag
from volute.operators import daily
from volute.operators.cleaning import clean
from volute.operators.deliveries import get_latest_deliveries
from volute.operators.label_words import build_label_bitmaps
from volute.operators.readings import compact_readings_table
from volute.schema import LIVE_SENSOR_FIELDS, READING_KEY
from volute.sinks.folders import (
    DatePartitionedFolder,
    collect_distinct_dates,
    date_filter,
)
from volute.storage import materialize

_CLEANED_SCHEMA = (
    f"machine_id bigint, row_id bigint, delivery_id bigint, ts timestamp_ntz, {LIVE_SENSOR_FIELDS}, "
    "machine_status string, date date, hour int, is_anomaly int"
)
_STATS_SCHEMA = (
    "date date, machine_status string, count bigint, anomaly_count bigint, anomaly_rate double, broken_count bigint, "
    "refreshed boolean"
)


class CleanedTable:
    """Cleaned readings, deduplicated to the latest version. `delivery_id` is null for uncorrected readings."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = DatePartitionedFolder(
            spark, path, StructType.fromDDL(_CLEANED_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Read the table."""
        return self.folder.read()

    def load(self, readings: DataFrame) -> None:
        """Overwrite the table with a full load."""
        cleaned = clean(compact_readings_table(readings))
        uncorrected = cleaned.withColumn("delivery_id", F.lit(None).cast("bigint"))
        self.folder.replace(uncorrected.selectExpr(*self.folder.schema.names))

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert new and corrected readings, rewriting only the affected date partitions.

        A delivery replaces a reading only if it is newer than the stored version, so deliveries may be applied
        repeatedly, in separate batches or out of order.
        """
        self.folder.finish_pending()
        existing = self.read()
        matched = existing.filter(build_key_range_filter(deliveries)).join(
            _get_distinct_keys(deliveries), READING_KEY, "left_semi"
        )
        versions = matched.select(
            *READING_KEY, F.struct("delivery_id", "date").alias("stored")
        )
        is_newer = F.col("stored.delivery_id").isNull() | (
            F.col("delivery_id") > F.col("stored.delivery_id")
        )
        changes = materialize(
            clean(get_latest_deliveries(deliveries))
            .join(versions, READING_KEY, "left")
            .filter(is_newer)
        )

        previous_dates = changes.filter(F.col("stored").isNotNull()).select(
            "stored.date"
        )
        dates = collect_distinct_dates(changes.select("date").union(previous_dates))
        if dates:
            unchanged = existing.filter(date_filter(dates)).join(
                changes, READING_KEY, "left_anti"
            )
            self.folder.replace_dates(
                unchanged.unionByName(changes.selectExpr(*existing.columns)), dates
            )


class DailyStatsTable:
    """Daily status statistics of distinct readings. `refreshed` marks dates rewritten since the last full load."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = DatePartitionedFolder(
            spark, path, StructType.fromDDL(_STATS_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Read the table."""
        return self.folder.read()

    def load(self, readings: DataFrame) -> None:
        """Overwrite the table with the statistics of a full load."""
        self.folder.replace(
            _compute_daily_stats(readings.select("*", date_of()), refreshed=False)
        )

    def refresh(
        self,
        readings: DataFrame,
        deliveries: DataFrame,
        after_delivery: int | None = None,
    ) -> None:
        """Recompute the partitions for the current and previous dates of each delivered reading.

        `deliveries` must include every delivery since the full load. If `after_delivery` is set, only readings in later
        deliveries count as changed. Scans of `readings` are pruned to row groups near the changed keys or covering
        the affected dates.
        """
        changed = (
            deliveries
            if after_delivery is None
            else deliveries.filter(F.col("delivery_id") > after_delivery)
        )
        columns = [*READING_KEY, "machine_status", date_of()]
        updates = deliveries.select(*columns, "delivery_id")
        versions = (
            readings.filter(build_key_range_filter(changed))
            .select(*columns)
            .unionByName(updates.drop("delivery_id"))
        )
        dates = collect_distinct_dates(
            versions.join(_get_distinct_keys(changed), READING_KEY, "left_semi")
        )
        if dates:
            uncorrected = (
                readings.filter(build_date_filter(dates))
                .select(*columns)
                .join(_get_distinct_keys(updates), READING_KEY, "left_anti")
            )
            current = uncorrected.unionByName(
                get_latest_deliveries(updates)
                .filter(date_filter(dates))
                .drop("delivery_id")
            )
            self.folder.replace_dates(
                _compute_daily_stats(current, refreshed=True), dates
            )


def _get_distinct_keys(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(*READING_KEY).distinct()


def _compute_daily_stats(readings: DataFrame, refreshed: bool) -> DataFrame:
    counts = build_label_bitmaps(readings, "date", "machine_status").select(
        "*", anomaly_flag()
    )
    return daily.compute_status_stats(counts, weight=F.col("readings")).withColumn(
        "refreshed", F.lit(refreshed)
    )
