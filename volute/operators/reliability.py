"""Machine reliability metrics and survival analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import MICROS_PER_SECOND, epoch_micros, truncate_time
from volute.functions.status import is_broken, is_known, is_normal
from volute.operators.readings import select_distinct_readings
from volute.operators.sequences import (
    Nearest,
    assign_range_blocks,
    with_running_aggregates,
)


def compute_machine_reliability(
    readings: DataFrame, max_duration_seconds: int = 60
) -> DataFrame:
    """Compute each machine's uptime, downtime, failure count, MTBF, MTTR and availability.

    A reading lasts until the next one in time order, capped at `max_duration_seconds` so that data gaps are not
    counted. Consecutive BROKEN readings count as one failure.
    """
    valid_readings = readings.filter(is_known() & F.col("ts").isNotNull())
    flags = is_normal().alias("up"), is_broken().alias("broken")
    distinct_readings = select_distinct_readings(
        valid_readings, epoch_micros().alias("micros"), *flags
    )
    # Including `row_id` lets range partitioning split even a long run of identical timestamps.
    with_previous = with_running_aggregates(
        assign_range_blocks(distinct_readings, "machine_id", "micros", "row_id"),
        ["machine_id"],
        ["micros", "row_id"],
        before={"previous": Nearest(F.struct("micros", "up", "broken"))},
        levels=1,
    )
    duration = F.least(
        F.col("micros") - F.col("previous.micros"),
        F.lit(max_duration_seconds * MICROS_PER_SECOND),
    )
    totals = with_previous.groupBy("machine_id").agg(
        (
            F.sum(F.when(F.col("previous.up"), duration).otherwise(0))
            / MICROS_PER_SECOND
        ).alias("up_seconds"),
        (
            F.sum(F.when(~F.col("previous.up"), duration).otherwise(0))
            / MICROS_PER_SECOND
        ).alias("down_seconds"),
        F.count_if(F.col("broken") & ~F.col("previous.broken").eqNullSafe(True)).alias(
            "failures"
        ),
    )
    uptime = F.col("up_seconds")
    downtime = F.col("down_seconds")
    return totals.withColumns(
        {
            "mtbf_seconds": F.try_divide(uptime, "failures"),
            "mttr_seconds": F.try_divide(downtime, "failures"),
            "availability_pct": F.try_divide(uptime * 100, uptime + downtime),
        }
    )


def compute_survival_curve(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of run lengths for each pump model.

    BROKEN readings split a log into runs, measured in distinct NORMAL minutes. A log's unfinished last run is
    right-censored: it counts as at risk, but not as a failure.
    """
    relevant_readings = readings.filter(
        is_broken() | (is_normal() & F.col("ts").isNotNull())
    )
    distinct_readings = select_distinct_readings(
        relevant_readings, "ts", is_broken().alias("broken")
    )
    with_next_failure = with_running_aggregates(
        distinct_readings,
        ["machine_id"],
        ["row_id"],
        after={"ended_by": Nearest(F.when(F.col("broken"), F.col("row_id")))},
    )
    runs = (
        with_next_failure.filter(~F.col("broken"))
        .groupBy("machine_id", "ended_by")
        .agg(F.count_distinct(truncate_time("ts", 1)).alias("run_minutes"))
    )
    run_length_counts = (
        runs.join(machines, "machine_id", "left")
        .groupBy("pump_model", "run_minutes")
        .agg(F.count("*").alias("runs"), F.count("ended_by").alias("failures"))
    )
    # These windows hold one row per distinct run length, regardless of how many runs a model has.
    model_window = Window.partitionBy("pump_model")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        model_window.orderBy("run_minutes")
    )
    return (
        run_length_counts.withColumn(
            "at_risk", F.sum("runs").over(model_window.orderBy(F.desc("run_minutes")))
        )
        .filter(F.col("failures") > 0)
        .select(
            "pump_model",
            "run_minutes",
            "at_risk",
            "failures",
            survival.alias("survival"),
        )
    )
