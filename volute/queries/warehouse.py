"""Queries that build and maintain the stored tables: cleaned readings, daily statistics and their views."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import daily, deliveries
from volute.operators.cleaning import clean, with_calendar_and_anomaly
from volute.plans import marts
from volute.plans.corrections import CleanedTable, DailyStatsTable
from volute.queries.sql_parts import BREAKDOWN_METRICS, STATUS_METRICS
from volute.schema import LIVE_SENSORS
from volute.sinks.folders import replace_folder
from volute.sinks.warehouse import Warehouse
from volute.sources.copies import write_compact
from volute.sources.tables import read_for_statistics, read_readings, read_table
from volute.storage import scratch_path

_CLEANED_COLUMNS = f"""ts,
    {", ".join(f"if(NOT isnan({name}), {name}, 0) AS {name}" for name in LIVE_SENSORS)},
    machine_status, ts::DATE AS date, hour(ts)::INT AS hour,
    (machine_status IS DISTINCT FROM 'NORMAL')::INT AS is_anomaly"""

_NEWEST_VERSIONS = """versions AS (FROM readings UNION ALL BY NAME FROM late_readings),
newest AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY machine_id, row_id ORDER BY delivery_id DESC NULLS LAST) = 1
)"""


def daily_breakdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's daily reading, breakdown and recovery counts directly from the readings."""
    stats = daily.compute_status_stats(
        with_calendar_and_anomaly(read_readings(spark, data_dir))
    )
    return daily.summarize_breakdowns(stats).orderBy("date")


DAILY_BREAKDOWN_SUMMARY_SQL = f"""
SELECT ts::DATE AS date, {BREAKDOWN_METRICS} FROM readings WHERE ts IS NOT NULL GROUP BY date
"""


def warehouse_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily statistics, publish their views and return the dashboard's summary view."""
    return _build_warehouse(spark, data_dir).read(marts.SUMMARY_VIEW)


WAREHOUSE_MARTS_JOB_SQL = DAILY_BREAKDOWN_SUMMARY_SQL


def staging_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily statistics, publish their views and return the staging view, which excludes null dates."""
    return _build_warehouse(spark, data_dir).read(marts.STAGING_VIEW)


STAGING_DAILY_STATS_SQL = f"""
SELECT ts::DATE AS date, machine_status, {STATUS_METRICS}
FROM readings WHERE ts IS NOT NULL GROUP BY date, machine_status
"""


def warehouse_attach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily statistics, attach them to a reader database by location and return totals per layer."""
    source = Warehouse.scratch(spark)
    marts.load_stats(source, read_readings(spark, data_dir))
    reader = Warehouse(spark, f"{source.database}_reader", source.location)
    marts.attach_marts(reader)
    return marts.reconcile_layers(reader)


WAREHOUSE_ATTACH_JOB_SQL = " UNION ALL ".join(
    f"""
SELECT '{layer}' AS layer, count(DISTINCT {key}) AS row_count, count(*) AS reading_count,
    count(*) FILTER (machine_status = 'BROKEN') AS broken_count,
    count(*) FILTER (machine_status = 'RECOVERING') AS recovering_count,
    min(ts::DATE) AS first_date, max(ts::DATE) AS last_date
FROM readings WHERE {predicate}
"""
    for layer, key, predicate in (
        ("table", "(ts::DATE, machine_status)", "true"),
        ("staging", "(ts::DATE, machine_status)", "ts IS NOT NULL"),
        ("summary", "ts::DATE", "ts IS NOT NULL"),
    )
)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings and return the stored table."""
    return replace_folder(
        clean(read_readings(spark, data_dir)), scratch_path(spark, "cleaned")
    )


CLEAN_READINGS_SQL = f"SELECT machine_id, row_id, {_CLEANED_COLUMNS} FROM readings"


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw readings deduplicated and sorted by key, ready for aggregation, and return the stored table."""
    return write_compact(
        read_for_statistics(spark, data_dir), scratch_path(spark, "compact")
    )


COMPACT_READINGS_SQL = "SELECT DISTINCT * FROM readings"


def late_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings, upsert the late deliveries and return the stored table."""
    table = CleanedTable(spark, scratch_path(spark, "cleaned"))
    table.load(read_for_statistics(spark, data_dir))
    table.apply(read_table(spark, data_dir, "late_readings"))
    return table.read()


LATE_READINGS_UPSERT_SQL = f"""
WITH {_NEWEST_VERSIONS}
SELECT machine_id, row_id, delivery_id, {_CLEANED_COLUMNS} FROM newest
"""


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily statistics, refresh the dates affected by late deliveries and return the stored table."""
    readings = read_readings(spark, data_dir)
    table = DailyStatsTable(spark, scratch_path(spark, "daily_stats"))
    table.load(readings)
    table.refresh(readings, read_table(spark, data_dir, "late_readings"))
    return table.read()


INCREMENTAL_DAILY_REFRESH_SQL = f"""
WITH {_NEWEST_VERSIONS},
touched AS (SELECT ts::DATE AS date FROM versions SEMI JOIN late_readings USING (machine_id, row_id)),
stats AS (SELECT ts::DATE AS date, machine_status, {STATUS_METRICS} FROM newest GROUP BY date, machine_status)
SELECT *, EXISTS (FROM touched WHERE touched.date IS NOT DISTINCT FROM stats.date) AS refreshed FROM stats
"""


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late delivery impact per machine: readings added or replaced, and new or withdrawn breakdowns."""
    return deliveries.preview_merge_impact(
        read_readings(spark, data_dir), read_table(spark, data_dir, "late_readings")
    )


LATE_DELIVERY_IMPACT_SQL = f"""
WITH {_NEWEST_VERSIONS}
SELECT machine_id, count(*) - count(was.row_id) AS added, count(was.row_id) AS replaced,
    count(was.row_id) FILTER (was.machine_status IS DISTINCT FROM newest.machine_status) AS status_changes,
    count(was.row_id) FILTER (was.ts::DATE IS DISTINCT FROM newest.ts::DATE) AS date_changes,
    count(*) FILTER (newest.machine_status = 'BROKEN' AND was.machine_status IS DISTINCT FROM 'BROKEN')
        AS new_breakdowns,
    count(*) FILTER (was.machine_status = 'BROKEN' AND newest.machine_status IS DISTINCT FROM 'BROKEN')
        AS withdrawn_breakdowns
FROM newest LEFT JOIN (SELECT DISTINCT * FROM readings) was USING (machine_id, row_id)
WHERE delivery_id IS NOT NULL GROUP BY machine_id
"""


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    marts.load_stats(warehouse, read_readings(spark, data_dir))
    marts.publish_views(warehouse)
    return warehouse
