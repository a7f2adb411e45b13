"""Data profiling for readings: previews, missing values, statuses and time ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import date_of, seconds_between
from volute.functions.sensors import is_missing, sensor_name
from volute.functions.status import is_broken, is_recovering
from volute.operators.label_words import build_label_bitmaps, explode_bitmaps
from volute.operators.readings import pack_sensors, explode_sensors
from volute.operators.sequences import Total, with_running_aggregates, split_if_long
from volute.schema import BROKEN, NORMAL, READING_KEY, RECOVERING, SENSORS
from volute.storage import materialize

# The colours of the status series in the timeline chart.
STATUS_COLORS = {NORMAL: "steelblue", RECOVERING: "orange", BROKEN: "red"}


def preview(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` readings with the lowest keys in the whole table."""
    keys = _get_first_keys(readings, count).orderBy(*READING_KEY).limit(count)
    return readings.join(F.broadcast(keys), READING_KEY, "left_semi").dropDuplicates(
        READING_KEY
    )


def get_first_rows(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return each machine's first `count` readings by row label. Only keys are ranked, not the wide rows."""
    keys = materialize(_get_first_keys(readings, count))
    return readings.join(keys, READING_KEY, "left_semi").dropDuplicates(READING_KEY)


def column_profile(readings: DataFrame) -> DataFrame:
    """Profile each non-key column's type, value count and missing percentage in one pass. NaN counts as missing."""

    def build_profile_expr(name: str, dtype: str) -> str:
        count_expr = (
            f"count_if(`{name}` != double('NaN'))"
            if dtype == "double"
            else f"count(`{name}`)"
        )
        metadata_fields = (
            f"'{name}' AS column_name, '{dtype.removesuffix('_ntz')}' AS data_type"
        )
        return f"struct({metadata_fields}, count(*) AS row_count, {count_expr} AS non_null_count)"

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype)
        for name, dtype in readings.drop(*READING_KEY).dtypes
    )
    profile = readings.selectExpr(f"array({profile_exprs}) AS columns").select(
        F.inline("columns")
    )
    missing_count = F.col("row_count") - F.col("non_null_count")
    return profile.withColumn(
        "missing_pct", F.try_divide(missing_count * 100, F.col("row_count"))
    )


def find_dead_sensors(readings: DataFrame, missing_share: float = 1.0) -> DataFrame:
    """Find sensors missing in at least `missing_share` of a machine's rows, and flag those dead on every machine."""
    sensor_counts = materialize(
        explode_sensors(pack_sensors(readings, sensors=SENSORS))
        .groupBy("machine_id", "sensor")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missing(F.col("value"))).alias("missing"),
        )
        .withColumn("is_dead", F.col("missing") >= missing_share * F.col("row_count"))
    )
    fleet_flags = sensor_counts.groupBy("sensor").agg(
        F.bool_and("is_dead").alias("fleet_wide")
    )
    dead_sensors = sensor_counts.filter("is_dead").join(
        F.broadcast(fleet_flags), "sensor"
    )
    return dead_sensors.select(
        "machine_id", sensor_name(sensors=SENSORS), "row_count", "fleet_wide"
    )


def status_distribution(readings: DataFrame) -> DataFrame:
    """Return the count, percentage and rank of each non-null status, most frequent first.

    Loggers write fault dumps into the status column, so its cardinality may be too high to rank in one task.
    """
    counts = (
        readings.filter(F.col("machine_status").isNotNull())
        .groupBy("machine_status")
        .count()
    )
    order_cols = ["rarity", "machine_status"]
    ranked = with_running_aggregates(
        split_if_long(
            counts.withColumns({"rarity": -F.col("count"), "fleet": F.lit(0)}),
            ["fleet"],
            order_cols,
        ),
        ["fleet"],
        order_cols,
        before={"ahead": Total(F.lit(1)), "rows_ahead": Total(F.col("count"))},
        after={"rows_behind": Total(F.col("count"))},
        levels=1,
    )
    total = F.col("rows_ahead") + F.col("count") + F.col("rows_behind")
    return ranked.select(
        "machine_status",
        "count",
        (F.col("count") / total * 100).alias("share_pct"),
        (F.col("ahead") + 1).cast("int").alias("position"),
    ).orderBy("position")


def time_bounds(readings: DataFrame) -> DataFrame:
    """Return each machine's row count, time range and duration, plus a grand total row with a null `machine_id`."""
    machine_bounds = readings.groupBy("machine_id").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    fleet_bounds = machine_bounds.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    bounds = machine_bounds.unionByName(fleet_bounds, allowMissingColumns=True)
    return bounds.withColumn(
        "span_seconds", seconds_between(F.col("first_ts"), F.col("last_ts"))
    )


def status_timeline(readings: DataFrame) -> DataFrame:
    """Return a timeline chart point and its colour for each row with a timestamp and a known status."""
    colors = F.create_map(
        *(F.lit(text) for pair in STATUS_COLORS.items() for text in pair)
    )
    points = readings.filter(
        F.col("ts").isNotNull() & F.col("machine_status").isin(*STATUS_COLORS)
    )
    return points.select(
        "machine_id",
        "machine_status",
        "ts",
        colors[F.col("machine_status")].alias("color"),
    )


def recovering_dates(readings: DataFrame) -> DataFrame:
    """Return the dates on which each machine was recovering, numbered by first appearance in its log."""
    dates = (
        readings.filter(is_recovering())
        .groupBy("machine_id", date_of())
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return dates.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("machine_id").orderBy("first_row_id")),
    )


def summarize_failures(readings: DataFrame) -> DataFrame:
    """Return each machine's breakdown count, first and last breakdown times, and days observed and broken."""
    # Null out the label and timestamp of non-BROKEN rows so they aggregate to one row per day before the shuffle.
    masked_readings = readings.select(
        "machine_id",
        date_of(),
        F.when(is_broken(), F.col("row_id")).alias("broken_row_id"),
        F.when(is_broken(), F.col("ts")).alias("broken_ts"),
    )
    daily_failures = masked_readings.groupBy("machine_id", "date").agg(
        F.count_distinct("broken_row_id").alias("breakdowns"),
        F.min("broken_ts").alias("first_broken"),
        F.max("broken_ts").alias("last_broken"),
    )
    return daily_failures.groupBy("machine_id").agg(
        F.sum("breakdowns").alias("broken_count"),
        F.min("first_broken").alias("first_broken"),
        F.max("last_broken").alias("last_broken"),
        F.count("date").alias("days_observed"),
        F.count("first_broken").alias("days_broken"),
    )


def _get_first_keys(readings: DataFrame, count: int) -> DataFrame:
    """Return each machine's first `count` keys. Only its first `count` label bitmaps need to be exploded."""

    def limit_per_machine(df: DataFrame, order_col: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("machine_id").orderBy(order_col)
        )
        return (
            df.withColumn("place", row_number)
            .filter(F.col("place") <= count)
            .drop("place")
        )

    return limit_per_machine(
        explode_bitmaps(limit_per_machine(build_label_bitmaps(readings), "word")),
        "row_id",
    )
