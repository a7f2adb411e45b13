"""Status sequence analysis of machine logs: transitions, episodes and recovery durations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import seconds_between
from volute.functions.status import (
    is_broken,
    is_down,
    is_known,
    is_normal,
    is_recovering,
)
from volute.operators.label_words import (
    BITMAP_WORD_KEY,
    build_label_bitmaps,
    find_run_starts,
    increment_labels,
    explode_bitmaps,
)
from volute.operators.readings import BLOCK_KEY, select_distinct_readings
from volute.operators.sequences import (
    Nearest,
    Total,
    in_label_blocks,
    merge_runs,
    with_running_aggregates,
)
from volute.schema import BROKEN
from volute.storage import materialize


def count_transitions(readings: DataFrame) -> DataFrame:
    """Count status transitions between consecutive labels, with each one's percentage of its `from_status` total."""
    bitmaps = build_label_bitmaps(readings, "machine_status")
    shifted = increment_labels(bitmaps).withColumnsRenamed(
        {"machine_status": "from_status", "labels": "next_labels"}
    )
    transitions = (
        shifted.join(bitmaps, BITMAP_WORD_KEY)
        .groupBy("from_status", F.col("machine_status").alias("to_status"))
        .agg(
            F.sum(F.bit_count(F.col("next_labels").bitwiseAND(F.col("labels")))).alias(
                "transitions"
            )
        )
        .filter(F.col("transitions") > 0)
    )
    totals = transitions.groupBy(F.col("from_status").alias("origin")).agg(
        F.sum("transitions").alias("total")
    )
    return transitions.join(
        totals, F.col("from_status").eqNullSafe(F.col("origin"))
    ).select(
        *transitions.columns,
        (F.col("transitions") * 100 / F.col("total")).alias("share_pct"),
    )


def build_episodes(readings: DataFrame) -> DataFrame:
    """Collapse each machine's consecutive readings with the same status into numbered episodes."""
    segments = select_distinct_readings(readings, "ts", "machine_status").selectExpr(
        *BLOCK_KEY,
        "machine_status",
        "row_id AS first_row_id",
        "row_id AS last_row_id",
        "true AS open_start",
        "true AS open_end",
        "1L AS reading_count",
        "ts AS first_ts",
        "ts AS last_ts",
    )
    aggs = {"reading_count": F.sum, "first_ts": F.min, "last_ts": F.max}
    runs = in_label_blocks(
        materialize(merge_runs(segments, ["machine_id"], "machine_status", aggs)),
        "first_row_id",
    )
    numbered = with_running_aggregates(
        runs, ["machine_id"], ["first_row_id"], before={"earlier": Total(F.lit(1))}
    )
    episode_no = (F.col("earlier") + 1).alias("episode_no")
    return numbered.select(
        "machine_id", "first_row_id", "last_row_id", episode_no, "machine_status", *aggs
    )


def count_order_patterns(readings: DataFrame) -> DataFrame:
    """Count failures (runs of BROKEN readings) by their previous and next known status."""
    status = F.col("machine_status")
    # Only run starts are needed: consecutive readings with the same status don't affect the pattern.
    run_starts = explode_bitmaps(
        find_run_starts(
            build_label_bitmaps(readings.filter(is_known()), "machine_status")
        )
    )
    with_adjacent_statuses = with_running_aggregates(
        in_label_blocks(materialize(run_starts)),
        ["machine_id"],
        ["row_id"],
        before={"status_before": Nearest(F.when(~is_broken(), status))},
        after={"status_after": Nearest(status)},
    )
    run_ends = with_adjacent_statuses.filter(
        is_broken() & ~F.col("status_after").eqNullSafe(BROKEN)
    )
    patterns = run_ends.groupBy("status_before", "status_after").agg(
        F.count("*").alias("failures"), F.count_distinct("machine_id").alias("machines")
    )
    # An unpartitioned window is safe here because there are at most nine patterns.
    total = F.sum("failures").over(Window.partitionBy())
    return patterns.withColumn("share_pct", F.col("failures") * 100 / total)


def compute_recovery_durations(readings: DataFrame) -> DataFrame:
    """For each BROKEN reading, return the next NORMAL reading, the downtime and counts of the readings in between."""
    known_readings = select_distinct_readings(
        readings.filter(is_known()), "ts", "machine_status"
    )
    normal = F.when(is_normal(), F.struct("row_id", "ts"))
    down_readings = materialize(
        with_running_aggregates(
            known_readings,
            ["machine_id"],
            ["row_id"],
            after={"normal": Nearest(normal)},
        ).filter(is_down())
    )
    # Down readings with the same next NORMAL reading belong to one outage.
    outages = down_readings.withColumn(
        "outage", F.coalesce(F.col("normal.row_id").cast("string"), F.lit("unfinished"))
    )
    counts = {
        "recovering_count": Total(is_recovering().cast("int")),
        "further_broken": Total(is_broken().cast("int")),
    }
    return (
        with_running_aggregates(
            outages, ["machine_id", "outage"], ["row_id"], after=counts
        )
        .filter(is_broken())
        .select(
            "machine_id",
            F.col("row_id").alias("broken_row_id"),
            F.col("ts").alias("broken_ts"),
            F.col("normal.row_id").alias("normal_row_id"),
            F.col("normal.ts").alias("normal_ts"),
            *counts,
            seconds_between(F.col("ts"), F.col("normal.ts")).alias("downtime_seconds"),
        )
    )
