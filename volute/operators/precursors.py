"""Sensor behaviour around breakdowns and its value as an early warning signal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.sensors import is_finite, sensor_name
from volute.operators.baselines import (
    flag_normal_readings,
    compute_baselines,
    with_baselines,
    z_score,
)
from volute.operators.context import (
    AFTERMATH_ROWS,
    RUN_UP_ROWS,
    get_breakdown_anchors,
    join_nearby_anchors,
    join_upcoming_breakdowns,
    with_rows_left,
)
from volute.operators.readings import (
    BLOCK_KEY,
    SERIES_KEY,
    explode_sensors_finite_or_null,
    collect_sensor_arrays,
    explode_sensors,
)
from volute.operators.sequences import Total, with_running_aggregates, split_if_long

ANCHOR_KEY = ["machine_id", "anchor_row_id"]


def sensor_deviation(readings: DataFrame) -> DataFrame:
    """Compare each sensor's mean before and after each breakdown with its machine's baseline."""
    sensor = F.col("sensor")
    return _means_around_breakdowns(readings, AFTERMATH_ROWS).select(
        *ANCHOR_KEY,
        sensor_name(),
        "before_mean",
        "after_mean",
        F.col("means")[sensor].alias("normal_mean"),
        F.col("stds")[sensor].alias("normal_std"),
        z_score(F.col("before_mean"), sensor).alias("before_z"),
        z_score(F.col("after_mean"), sensor).alias("after_z"),
    )


def build_run_up_profiles(readings: DataFrame, only_normal: bool = False) -> DataFrame:
    """Return each BROKEN reading's key and `point`, an array of mean run-up z-scores per sensor (0 if undefined).

    `only_normal` excludes readings from an earlier outage that overlaps the run-up.
    """
    before_z = F.coalesce(z_score(F.col("before_mean"), F.col("sensor")), F.lit(0.0))
    profiles = collect_sensor_arrays(
        _means_around_breakdowns(readings, 0, only_normal), ANCHOR_KEY, point=before_z
    )
    return profiles.withColumnRenamed("anchor_row_id", "row_id")


def signature(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean z-score at each row offset from a breakdown, across all breakdowns in the fleet."""
    sensor_values = explode_sensors(
        join_nearby_anchors(
            with_baselines(readings),
            get_breakdown_anchors(readings),
            -RUN_UP_ROWS,
            AFTERMATH_ROWS,
        )
    )
    return (
        sensor_values.withColumn("z", z_score(F.col("value"), F.col("sensor")))
        .groupBy("sensor", "row_offset")
        .agg(
            F.count("z").alias("value_count"),
            F.avg("z").alias("mean_z"),
            F.avg(F.abs("z")).alias("mean_abs_z"),
        )
        .filter(F.col("value_count") > 0)
        .withColumn("sensor", sensor_name())
    )


def precursor_ranking(readings: DataFrame) -> DataFrame:
    """Rank sensors by how well they separate run-up readings from the same machine's other NORMAL readings (`auc`).

    `pair_count` is an exact decimal because the pair count of one large machine can overflow 64 bits.
    """
    normal_readings = with_rows_left(
        flag_normal_readings(readings).filter("is_normal"),
        get_breakdown_anchors(readings),
    )
    sensor_values = explode_sensors(
        normal_readings.select(
            "machine_id", F.col("rows_left").isNotNull().alias("is_run_up"), "sensors"
        )
    )
    counts = (
        sensor_values.filter(is_finite(F.col("value")))
        .groupBy(*SERIES_KEY, "value")
        .agg(
            F.count_if("is_run_up").alias("run_up"),
            F.count_if(~F.col("is_run_up")).alias("calm"),
        )
    )
    return rank_by_counts(counts)


def rank_by_counts(counts: DataFrame) -> DataFrame:
    """Rank sensors by their AUC's distance from 0.5, given `run_up` and `calm` counts per series and `value`.

    Cumulative counts avoid a cross join: each run-up value outranks all `calm` values that sort before it.
    """
    counts = split_if_long(counts, SERIES_KEY, ["value"])
    cumulative_counts = with_running_aggregates(
        counts,
        SERIES_KEY,
        ["value"],
        before={"calm_below": Total(F.col("calm"))},
        levels=1,
    )
    run_up = F.col("run_up").cast("decimal(18,0)")
    series_totals = cumulative_counts.groupBy(*SERIES_KEY).agg(
        F.sum(
            F.when(run_up > 0, run_up * (2 * F.col("calm_below") + F.col("calm")))
        ).alias("half_wins"),
        (F.sum("run_up").cast("decimal(18,0)") * F.sum("calm")).alias("pairs"),
    )
    sensor_totals = series_totals.groupBy("sensor").agg(
        F.sum("half_wins").alias("half_wins"), F.sum("pairs").alias("pairs")
    )
    doubled_u_statistic = F.col("half_wins")
    pair_count = F.col("pairs")
    effect_size = F.abs(doubled_u_statistic - pair_count).cast(
        "double"
    ) / pair_count.cast("double")
    # An unpartitioned window is safe here because there is only one row per sensor.
    position = F.row_number().over(Window.orderBy(effect_size.desc(), "sensor"))
    return sensor_totals.filter(pair_count > 0).select(
        sensor_name(),
        pair_count.alias("pair_count"),
        (doubled_u_statistic.cast("double") / pair_count.cast("double") / 2).alias(
            "auc"
        ),
        position.alias("position"),
    )


def backtest_limits(
    readings: DataFrame, sigmas: tuple[int, ...] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Count the NORMAL readings flagged and breakdowns detected at each z-score threshold, with precision and recall.

    Each reading is reduced to `peak`, its maximum absolute z-score, so all thresholds are evaluated in one pass.
    """
    anchors = get_breakdown_anchors(readings)
    flagged = (
        explode_sensors(with_baselines(readings).filter("is_normal"))
        .withColumn("distance", F.abs(z_score(F.col("value"), F.col("sensor"))))
        .filter(F.col("distance") > min(sigmas))
        .groupBy(*BLOCK_KEY, "row_id")
        .agg(F.max("distance").alias("peak"))
    )
    # The join repeats a reading for each upcoming breakdown, so count it as flagged only for the next one.
    per_anchor = (
        join_upcoming_breakdowns(flagged, anchors)
        .unionByName(anchors, allowMissingColumns=True)
        .groupBy(*ANCHOR_KEY)
        .agg(
            F.array(
                *(
                    F.count_if(F.col("is_next") & (F.col("peak") > sigma))
                    for sigma in sigmas
                )
            ).alias("flags"),
            F.max("peak").alias("highest"),
        )
    )
    is_breakdown = F.col("anchor_row_id").isNotNull()
    outcomes = [
        F.struct(
            F.lit(sigma).alias("sigma"),
            F.coalesce(F.sum(F.col("flags")[index]), F.lit(0)).alias("flagged"),
            F.coalesce(
                F.sum(F.when(is_breakdown, F.col("flags")[index])), F.lit(0)
            ).alias("true_flags"),
            F.count_if(is_breakdown).alias("breakdowns"),
            F.count_if(is_breakdown & (F.col("highest") > sigma)).alias("caught"),
        )
        for index, sigma in enumerate(sigmas)
    ]
    totals = per_anchor.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return totals.withColumns(
        {
            "precision": F.try_divide("true_flags", "flagged"),
            "recall": F.try_divide("caught", "breakdowns"),
        }
    )


def _means_around_breakdowns(
    readings: DataFrame, rows_after: int, only_normal: bool = False
) -> DataFrame:
    value = (
        F.when(F.col("is_normal"), F.col("value")) if only_normal else F.col("value")
    )
    # Each anchor joins to its own reading, so it stays in the result even if it has no neighbouring readings.
    sensor_values = explode_sensors_finite_or_null(
        join_nearby_anchors(
            flag_normal_readings(readings),
            get_breakdown_anchors(readings),
            -RUN_UP_ROWS,
            rows_after,
        )
    )
    means = sensor_values.groupBy(*ANCHOR_KEY, "sensor").agg(
        F.avg(F.when(F.col("row_offset") < 0, value)).alias("before_mean"),
        F.avg(F.when(F.col("row_offset") > 0, value)).alias("after_mean"),
    )
    return means.join(compute_baselines(readings), "machine_id", "left")
