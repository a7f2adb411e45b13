"""Streaming jobs that track outages from start to end: downtime incidents, inactivity and recoveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute import storage
from volute.functions.clock import truncate_time, minutes_interval, seconds_between
from volute.functions.status import is_broken, is_down, is_normal
from volute.operators import messages
from volute.schema import BROKEN, RECOVERING
from volute.streaming.job import StreamJob, deduplicate_stream

# At one bit per second, a shift plus the following hour just fits in a Spark bitmap (32,768 bits).
_SHIFT_MINUTES = 8 * 60


class DowntimeIncidents(StreamJob):
    """Sessionize each machine's BROKEN and RECOVERING timestamps into incidents, splitting on gaps over `gap_minutes`.

    Spark's session windows require a watermark and only emit a session once it closes. This job emits incidents
    immediately, and an arbitrarily late message can still extend an incident or merge two.
    """

    name = "downtime_incidents"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_minutes: int = 5
    ):
        super().__init__(spark, folder)
        self.gap = gap_minutes
        self.output = self.table(
            "incidents",
            "machine_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, down_times bigint, broken_times bigint",
            ["machine_id", "first_ts"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        down = messages.decode_timestamped_messages(
            stream.filter(messages.may_contain_status(BROKEN, RECOVERING))
        ).filter(is_down())
        # A BROKEN message yields a "down" and a "broken" event. Either may be a duplicate, so deduplicate separately.
        events = F.array_compact(F.array(F.lit("down"), F.when(is_broken(), "broken")))
        events = down.select("machine_id", "ts", F.explode(events).alias("fact"))
        return deduplicate_stream(events, events.columns)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Events in a `gap`-minute bucket share an incident, so later windows see at most a few hundred rows per day.
        buckets = batch.groupBy(
            "machine_id", truncate_time("ts", self.gap).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("fact") == "down").alias("down_times"),
            F.count_if(F.col("fact") == "broken").alias("broken_times"),
        )
        with storage.cached(buckets):
            cutoffs = buckets.groupBy("machine_id").agg(
                (F.min("first_ts") - minutes_interval(self.gap)).alias("since")
            )
            # Spark pushes the semi-join below the table's version merge, so other machines' rows are never shuffled.
            history = self.output.read(before=batch_id).join(
                cutoffs, "machine_id", "left_semi"
            )
            existing = history.join(cutoffs, "machine_id").filter("last_ts >= since")
            self.output.upsert(
                self._changes(existing.unionByName(buckets, allowMissingColumns=True)),
                batch_id,
            )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Merge new time buckets with existing incidents. Return upserts, plus tombstones for superseded incidents."""
        ordered_window = Window.partitionBy("machine_id").orderBy("first_ts", "slot")
        previous_end = F.max("last_ts").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "is_start", F.col("first_ts") > previous_end + minutes_interval(self.gap)
        )
        sessionized = sessionized.withColumn(
            "incident", F.count_if("is_start").over(ordered_window)
        )

        incident_window = Window.partitionBy("machine_id", "incident")
        aggregations = {"last_ts": F.max, "down_times": F.sum, "broken_times": F.sum}
        merged = sessionized.select(
            "machine_id",
            "first_ts",
            *(
                agg_func(name).over(incident_window).alias(name)
                for name, agg_func in aggregations.items()
            ),
            (F.col("first_ts") > F.min("first_ts").over(incident_window)).alias(
                "removed"
            ),
            (F.count("slot").over(incident_window) > 0).alias("has_news"),
            F.col("slot").isNull().alias("was_stored"),
        )
        return (
            merged.filter("has_news AND (was_stored OR NOT removed)")
            .drop("was_stored")
            .distinct()
        )


class SilenceAlerts(StreamJob):
    """Alert when a machine sends no messages for more than `timeout_minutes`, and close the alert when it resumes.

    The watermark is the latest arrival time across all machines, so a replay produces the same alerts as a live run.
    Each machine's messages must be in arrival order. If they lag behind other machines' messages, the resulting false
    alert is retracted once they are processed.
    """

    name = "silence_alerts"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, timeout_minutes: int = 3
    ):
        super().__init__(spark, folder)
        self.patience = timeout_minutes
        self.senders = self.table(
            "senders",
            "machine_id bigint, last timestamp_ntz, alerted boolean",
            ["machine_id"],
        )
        self.output = self.table(
            "alerts",
            "machine_id bigint, silent_since timestamp_ntz, resumed_at timestamp_ntz",
            ["machine_id", "silent_since"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("machine_id", "arrived_at")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # A gap within a timeout-sized bucket cannot exceed the timeout, so only the first and last arrivals matter.
        buckets = batch.groupBy(
            "machine_id", truncate_time("arrived_at", self.patience).alias("slot")
        ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        previous_state = self.senders.read(before=batch_id).withColumn(
            "first", F.col("last")
        )
        machine_window = Window.partitionBy("machine_id")
        last_seen_at = F.max(F.when(F.col("slot").isNull(), F.col("last"))).over(
            machine_window
        )
        with storage.cached(buckets):
            watermark = advance_watermark(self, buckets, "last", batch_id)
            is_silent = F.coalesce("resumed_at", watermark) > F.col(
                "last"
            ) + minutes_interval(self.patience)
            gaps = (
                previous_state.unionByName(buckets, allowMissingColumns=True)
                .withColumn(
                    "is_stale",
                    F.col("slot").isNotNull() & (F.col("last") <= last_seen_at),
                )
                .filter("is_stale IS NOT true")
                .withColumn(
                    "resumed_at", F.lead("first").over(machine_window.orderBy("last"))
                )
                .withColumn("is_silent", is_silent)
            )
            alert_updates = gaps.filter(
                "IF(alerted, resumed_at IS NOT NULL, is_silent)"
            )
            alert_columns = {
                "silent_since": F.col("last"),
                "removed": ~F.col("is_silent"),
            }
            self.output.upsert(alert_updates.withColumns(alert_columns), batch_id)
            state_updates = gaps.filter(
                "resumed_at IS NULL AND NOT alerted <=> is_silent"
            )
            self.senders.upsert(
                state_updates.withColumn("alerted", F.col("is_silent")), batch_id
            )


class RecoveryMatches(StreamJob):
    """Match each breakdown to the machine's first NORMAL message in the following hour.

    An unmatched breakdown is `open`, and becomes `overdue` once any machine's event time passes that hour. The state
    has one row per machine and eight-hour shift, holding the shift's BROKEN timestamps and a bitmap of the NORMAL
    timestamps that could match them. Timestamps have one-second precision, which bounds the size of both.
    """

    name = "recovery_matches"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.table(
            "breakdowns",
            "machine_id bigint, broken_ts timestamp_ntz, recovered_ts timestamp_ntz, outcome string",
            ["machine_id", "broken_ts"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # A NORMAL message in the first hour of a shift is also assigned to the previous shift.
        decoded = messages.decode_timestamped_messages(stream).withColumn(
            "reach", F.when(is_normal(), F.col("ts") - minutes_interval(60))
        )
        shifts = F.array(
            truncate_time("ts", _SHIFT_MINUTES), truncate_time("reach", _SHIFT_MINUTES)
        )
        normal_offset = F.when(
            is_normal(), seconds_between(F.col("shift"), F.col("ts"))
        )
        return (
            decoded.withColumn(
                "shift", F.explode(F.array_distinct(F.array_compact(shifts)))
            )
            .groupBy("machine_id", "shift")
            .agg(
                F.collect_set(F.when(is_broken(), F.col("ts"))).alias("broken"),
                F.bitmap_construct_agg(normal_offset).alias("normal"),
                F.max("ts").alias("latest"),
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        broken_ts = F.col("broken_ts")
        deadline = broken_ts + minutes_interval(60)
        offset_secs = _first_set_bit(
            F.col("normal"),
            seconds_between(F.col("shift"), broken_ts).cast("int") + 1,
            3600,
        )
        recovered_ts = F.col("shift") + F.make_dt_interval(secs=offset_secs)
        with storage.cached(batch):
            overdue = advance_watermark(self, batch, "latest", batch_id) > deadline
            outcome = (
                F.when(F.col("recovered_ts").isNotNull(), "recovered")
                .when(overdue, "overdue")
                .otherwise("open")
            )
            changed = batch.withColumn("broken_ts", F.explode("broken")).withColumn(
                "recovered_ts", recovered_ts
            )
            # Filtering on the key with the previous watermark lets the scan skip all older breakdowns.
            min_open_ts = get_stored_watermark(self, batch_id - 1) - minutes_interval(
                60
            )
            recent = self.output.read(before=batch_id).filter(broken_ts >= min_open_ts)
            expired = recent.filter((F.col("outcome") == "open") & overdue).join(
                changed, self.output.keys, "left_anti"
            )
            updates = expired.unionByName(changed, allowMissingColumns=True)
            self.output.upsert(updates.withColumn("outcome", outcome), batch_id)


def _first_set_bit(bitmap: Column, start: Column, num_bits: int) -> Column:
    """Return the position of the first set bit in `[start, start + num_bits)`, or null if there is none."""

    def get_set_bit_positions(index: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bitmap, index + 1, 1)), 16, 10).cast("int")
        return F.filter(
            F.sequence(8 * index, 8 * index + 7),
            lambda position: F.bit_get(byte, position % 8) == 1,
        )

    byte_indices = F.sequence(F.shiftright(start, 3), F.shiftright(start + num_bits, 3))
    nonzero_indices = F.filter(
        byte_indices, lambda index: F.substring(bitmap, index + 1, 1) != F.lit(b"\0")
    )
    # Check two nonzero bytes, because all set bits in the first may precede `start`.
    positions = F.flatten(
        F.transform(F.slice(nonzero_indices, 1, 2), get_set_bit_positions)
    )
    return F.array_min(
        F.filter(
            positions, lambda position: position.between(start, start + num_bits - 1)
        )
    )


def advance_watermark(
    job: StreamJob, df: DataFrame, time_column: str, batch_id: int
) -> Column:
    """Save and return the job's watermark after a batch: the maximum `time_column` value seen so far."""
    watermark = df.agg(
        F.greatest(F.max(time_column), get_stored_watermark(job, batch_id - 1)).cast(
            "string"
        )
    ).first()[0]
    storage.write_text(job.spark, f"{job.folder}/clock/{batch_id}", watermark or "")
    return get_stored_watermark(job, batch_id)


def get_stored_watermark(job: StreamJob, batch_id: int) -> Column:
    """Return the job's watermark after a batch as a literal, or null if no timestamp has been seen yet."""
    text = (
        storage.read_text(job.spark, f"{job.folder}/clock/{batch_id}")
        if batch_id >= 0
        else ""
    )
    return F.lit(text or None).cast("timestamp_ntz")
