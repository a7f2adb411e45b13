"""Breakdown metrics for the dashboard, by machine, site, pump model and time.

Readings are aggregated by day or month before joining the machine registry or applying window functions, so those
steps process only a few hundred rows per machine per year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import month_of
from volute.functions.status import is_broken, is_down, is_recovering
from volute.operators import daily
from volute.operators.cleaning import with_calendar_and_anomaly
from volute.operators.readings import select_distinct_readings


def build_machine_daily_summary(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return breakdown metrics by machine and date, with the name and site of registered machines."""
    daily_metrics = _aggregate_by_machine_day(readings)
    metric_columns = daily_metrics.drop("machine_id", "date").columns
    return daily_metrics.join(machines, "machine_id", "left").select(
        "machine_id", "date", "machine_name", "site", *metric_columns
    )


def build_hourly_anomaly_profile(readings: DataFrame) -> DataFrame:
    """Return status metrics and the number of distinct broken machines for each hour of the day."""
    machines_broken = F.count_distinct(F.when(is_broken(), F.col("machine_id"))).alias(
        "machines_broken"
    )
    return (
        _prepare_timestamped_readings(readings)
        .groupBy("hour")
        .agg(*daily.status_metrics(), machines_broken)
    )


def fleet_rollup(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return breakdown metrics by site, pump model and month, with all subtotals.

    `level` is the grouping ID bitmask (site = 4, model = 2, month = 1), which distinguishes subtotals from real nulls.
    """
    stats = (
        _prepare_timestamped_readings(readings)
        .groupBy("machine_id", month_of(), "machine_status")
        .agg(*daily.status_metrics())
    )
    cube = (
        stats.join(machines, "machine_id", "left")
        .cube("site", "pump_model", "month")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count_distinct("machine_id").alias("machine_count"),
            *daily.breakdown_metrics(),
        )
    )
    return cube.select("level", *cube.drop("level").columns)


def rolling_breakdown_rate(readings: DataFrame) -> DataFrame:
    """Compute the breakdown rate over seven calendar days and the days since the last breakdown, by machine and date."""
    date_window = Window.partitionBy("machine_id").orderBy(F.unix_date("date"))
    window_7d = date_window.rangeBetween(-6, 0)
    last_broken = F.max(F.when(F.col("total_broken") > 0, F.col("date"))).over(
        date_window
    )
    rolling_totals = _aggregate_by_machine_day(readings).select(
        "machine_id",
        "date",
        F.sum("total_count").over(window_7d).alias("count_7d"),
        F.sum("total_broken").over(window_7d).alias("broken_7d"),
        last_broken.alias("last_broken"),
    )
    metrics = {
        "broken_rate_7d": F.expr(daily.rate_sql("broken_7d", "count_7d")),
        "days_since_broken": F.datediff("date", "last_broken"),
    }
    return rolling_totals.withColumns(metrics).drop("last_broken")


def worst_machines(
    readings: DataFrame, machines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` machines by breakdown count for each site and month; longer recovery breaks ties."""
    monthly_counts = (
        select_distinct_readings(
            readings.filter(is_down() & F.col("ts").isNotNull()),
            month_of(),
            "machine_status",
        )
        .groupBy("machine_id", "month")
        .agg(
            F.count_if(is_broken()).alias("broken_count"),
            F.count_if(is_recovering()).alias("recovering_count"),
        )
        .filter(F.col("broken_count") > 0)
    )
    rank_window = Window.partitionBy("site", "month").orderBy(
        F.desc("broken_count"), F.desc("recovering_count"), "machine_id"
    )
    return (
        monthly_counts.join(machines, "machine_id", "left")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "site",
            "month",
            "position",
            "machine_id",
            "broken_count",
            "recovering_count",
        )
    )


def _prepare_timestamped_readings(readings: DataFrame) -> DataFrame:
    return with_calendar_and_anomaly(readings.filter(F.col("ts").isNotNull()))


def _aggregate_by_machine_day(readings: DataFrame) -> DataFrame:
    return daily.summarize_breakdowns(
        daily.compute_status_stats(
            _prepare_timestamped_readings(readings), "machine_id"
        ),
        "machine_id",
    )
