"""How complete and orderly each machine's log is."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import (
    MINUTES_PER_DAY,
    at_minute,
    date_of,
    minute_of_day,
    seconds_between,
)
from volute.functions.sensors import is_missing, sensor_array
from volute.functions.status import normalised_status, is_known
from volute.operators.label_words import build_label_bitmaps
from volute.operators.readings import select_distinct_readings
from volute.operators.sequences import Nearest, with_running_aggregates
from volute.schema import READING_KEY, SENSORS


def audit_readings(readings: DataFrame) -> DataFrame:
    """Count each machine's repeated rows, lost labels, clock faults, unknown statuses and blank readings."""
    # NaN ranks above every number, so the least sensor is missing only if all are.
    is_blank = is_missing(F.array_min(sensor_array(SENSORS)))
    rows = select_distinct_readings(
        readings, "ts", (~is_known()).alias("is_unknown"), is_blank.alias("is_blank")
    )
    logs = (
        with_running_aggregates(
            rows,
            ["machine_id"],
            ["row_id"],
            before={"previous_ts": Nearest(F.col("ts"))},
        )
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("distinct_rows"),
            (F.max("row_id") - F.min("row_id") - (F.count("*") - 1)).alias(
                "missing_labels"
            ),
            F.count_if(F.col("ts").isNull()).alias("null_times"),
            F.count_if(F.col("ts") == F.col("previous_ts")).alias("stalled_times"),
            F.count_if(F.col("ts") < F.col("previous_ts")).alias("backward_times"),
            F.count_if("is_unknown").alias("unknown_statuses"),
            F.count_if("is_blank").alias("blank_readings"),
        )
    )
    sizes = readings.groupBy("machine_id").agg(F.count("*").alias("total_rows"))
    repeated = (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")
    faults = logs.drop("machine_id", "distinct_rows").columns
    return logs.join(sizes, "machine_id").select(
        "machine_id", "total_rows", repeated, *faults
    )


def garbled_statuses(readings: DataFrame) -> DataFrame:
    """Count the distinct readings with each unknown status, and name the status that was probably meant.

    Statuses match exactly everywhere else, so a garbled NORMAL is a false anomaly and a garbled BROKEN a missed alert.
    """
    words = build_label_bitmaps(readings.filter(~is_known()), "machine_status")
    counts = words.groupBy("machine_status").agg(
        F.sum("readings").alias("reading_count"),
        F.count_distinct("machine_id").alias("machines"),
    )
    return counts.select(
        "machine_status", normalised_status(), "reading_count", "machines"
    )


def clock_resets(readings: DataFrame) -> DataFrame:
    """The readings timed before the previous timed one in their log, after which labels and times disagree on order."""
    rows = select_distinct_readings(readings.filter(F.col("ts").isNotNull()), "ts")
    steps = with_running_aggregates(
        rows, ["machine_id"], ["row_id"], before={"previous_ts": Nearest(F.col("ts"))}
    )
    seconds_back = seconds_between(F.col("ts"), F.col("previous_ts")).alias(
        "seconds_back"
    )
    return steps.filter(F.col("ts") < F.col("previous_ts")).select(
        *READING_KEY, "previous_ts", "ts", seconds_back
    )


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Each machine's readings and covered minutes on every date from its first to its last, empty ones included."""
    timed = readings.filter(F.col("ts").isNotNull()).withColumns(
        {"logged": date_of(), "hour": F.hour("ts")}
    )
    # An hour's covered minutes are the bits of one number.
    days = (
        build_label_bitmaps(
            timed, "logged", "hour", minutes=F.expr("bit_or(shiftleft(1L, minute(ts)))")
        )
        .groupBy("machine_id", "logged", "hour")
        .agg(
            F.sum("readings").alias("readings"),
            F.bit_count(F.bit_or("minutes")).alias("minutes"),
        )
        .groupBy("machine_id", "logged")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("minutes").cast("int").alias("minutes"),
        )
    )
    next_logged = F.lead("logged").over(
        Window.partitionBy("machine_id").orderBy("logged")
    )
    calendar = days.withColumn(
        "until", F.coalesce(F.date_sub(next_logged, 1), "logged")
    ).withColumn("date", F.explode(F.sequence("logged", "until")))
    has_data = F.col("date") == F.col("logged")
    covered = F.when(has_data, F.col("minutes")).otherwise(0)
    return calendar.select(
        "machine_id",
        "date",
        F.when(has_data, F.col("readings")).otherwise(0).alias("reading_count"),
        covered.alias("minutes_covered"),
        (MINUTES_PER_DAY - covered).alias("missing_minutes"),
        (covered == MINUTES_PER_DAY).alias("is_complete"),
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """The runs of clock minutes without a reading that lie between two covered minutes of a machine."""
    days = (
        readings.filter(F.col("ts").isNotNull())
        .groupBy("machine_id", date_of())
        .agg(F.sort_array(F.collect_set(minute_of_day())).alias("minutes"))
    )
    starts = F.filter(
        "minutes",
        lambda minute, place: ~F.get("minutes", place - 1).eqNullSafe(minute - 1),
    )
    ends = F.filter(
        "minutes",
        lambda minute, place: ~F.get("minutes", place + 1).eqNullSafe(minute + 1),
    )
    # The window sees stretches of covered minutes, of which a day has at most 720 however many readings it has.
    stretches = days.select(
        "machine_id",
        "date",
        F.inline(F.arrays_zip(starts, ends)).alias("first", "last"),
    )
    in_time = Window.partitionBy("machine_id").orderBy("date", "first")
    return (
        stretches.select(
            "machine_id",
            at_minute(F.col("date"), F.col("last") + 1).alias("gap_start"),
            F.lead(at_minute(F.col("date"), F.col("first")))
            .over(in_time)
            .alias("gap_end"),
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
        .withColumn(
            "missing_minutes",
            (seconds_between(F.col("gap_start"), F.col("gap_end")) / 60).cast("bigint"),
        )
    )
