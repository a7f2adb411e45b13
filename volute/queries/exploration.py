"""Queries for profiling the readings and auditing data quality."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import profiling, quality, sketches
from volute.plans.report import write_report
from volute.queries.sql_parts import (
    ANCHORS_CTE,
    CELLS_CTE,
    DISTINCT_READINGS_CTE,
    KNOWN_STATUS,
)
from volute.schema import READING_KEY
from volute.sinks.folders import replace_folder
from volute.sources.tables import read_readings
from volute.storage import scratch_path


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return its summary row."""
    return write_report(read_readings(spark, data_dir), scratch_path(spark, "report"))


EXPLORATION_REPORT_JOB_SQL = f"""
WITH {DISTINCT_READINGS_CTE}, {ANCHORS_CTE},
pairs AS (
    SELECT row_id - anchor_row_id AS row_offset, machine_status FROM anchors JOIN distinct_readings USING (machine_id)
)
SELECT count(*) AS row_count, 54 AS column_count, min(ts) AS first_ts, max(ts) AS last_ts,
    date_sub('second', min(ts), max(ts)) AS span_seconds,
    count(*) FILTER (machine_status = 'BROKEN') AS broken_count,
    count(DISTINCT ts::DATE) FILTER (machine_status = 'RECOVERING') AS recovering_dates,
    (SELECT count(*) FROM pairs WHERE row_offset BETWEEN -5 AND 0) AS before_rows,
    (SELECT count(*) FROM pairs WHERE row_offset BETWEEN -30 AND 5 AND machine_status IS DISTINCT FROM 'NORMAL')
        AS around_rows
FROM readings
"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct readings per machine, by row ID."""
    return profiling.get_first_rows(read_readings(spark, data_dir))


FIRST_ROWS_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT * FROM distinct_readings QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY row_id) <= 5
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and missing percentage for each column of the raw readings."""
    return profiling.column_profile(read_readings(spark, data_dir))


COLUMN_PROFILE_SQL = """
WITH counts AS (
    SELECT count(*) AS row_count, count(ts) AS ts, count(machine_status) AS machine_status,
        coalesce(sum((NOT isnan(COLUMNS('^sensor_')))::INT), 0)::BIGINT
    FROM readings
)
SELECT column_name,
    CASE column_name WHEN 'ts' THEN 'timestamp' WHEN 'machine_status' THEN 'string' ELSE 'double' END AS data_type,
    row_count, non_null_count, (row_count - non_null_count) * 100 / nullif(row_count, 0) AS missing_pct
FROM counts UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
"""


def dead_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose values are all null or NaN, per machine and fleet-wide."""
    return profiling.find_dead_sensors(read_readings(spark, data_dir))


DEAD_SENSORS_SQL = """
WITH dead AS (
    SELECT machine_id, sensor, count(*) AS row_count
    FROM readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^sensor_')))
    GROUP BY ALL HAVING count(*) FILTER (NOT isnan(value)) = 0
)
SELECT *, count(*) OVER (PARTITION BY sensor) = (SELECT count(DISTINCT machine_id) FROM readings) AS fleet_wide
FROM dead
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each status."""
    return profiling.status_distribution(read_readings(spark, data_dir))


STATUS_DISTRIBUTION_SQL = """
SELECT machine_status, count(*) AS "count", count(*) / sum(count(*)) OVER () * 100 AS share_pct,
    row_number() OVER (ORDER BY count(*) DESC, machine_status)::INT AS position
FROM readings WHERE machine_status IS NOT NULL GROUP BY machine_status
"""


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, first and last timestamps and time span, per machine and overall."""
    return profiling.time_bounds(read_readings(spark, data_dir))


TIME_BOUNDS_SQL = """
SELECT machine_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    date_sub('second', min(ts), max(ts)) AS span_seconds
FROM readings GROUP BY ROLLUP (machine_id)
"""


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the status timeline chart."""
    return profiling.status_timeline(read_readings(spark, data_dir))


STATUS_TIMELINE_SQL = f"""
SELECT machine_id, machine_status, ts,
    CASE machine_status WHEN 'NORMAL' THEN 'steelblue' WHEN 'RECOVERING' THEN 'orange' ELSE 'red' END AS color
FROM readings WHERE ts IS NOT NULL AND {KNOWN_STATUS}
"""


def recovering_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each machine was recovering, ranked by first occurrence."""
    return profiling.recovering_dates(read_readings(spark, data_dir))


RECOVERING_DATES_SQL = """
SELECT machine_id, ts::DATE AS date, min(row_id) AS first_row_id,
    row_number() OVER (PARTITION BY machine_id ORDER BY min(row_id))::INT AS position
FROM readings WHERE machine_status = 'RECOVERING' GROUP BY machine_id, date
"""


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's breakdown count, first and last breakdown times, and days observed and broken."""
    return profiling.summarize_failures(read_readings(spark, data_dir))


FAILURE_SUMMARY_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT machine_id, count(*) FILTER (broken) AS broken_count,
    min(ts) FILTER (broken) AS first_broken, max(ts) FILTER (broken) AS last_broken,
    count(DISTINCT ts::DATE) AS days_observed, count(DISTINCT ts::DATE) FILTER (broken) AS days_broken
FROM (SELECT *, machine_status = 'BROKEN' AS broken FROM distinct_readings) GROUP BY machine_id
"""


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing row IDs, timestamp errors, unknown statuses and blank readings per machine."""
    return quality.audit_readings(read_readings(spark, data_dir))


READING_QUALITY_AUDIT_SQL = f"""
WITH {CELLS_CTE},
sizes AS (SELECT machine_id, count(*) AS total_rows FROM readings GROUP BY ALL),
marked AS (
    SELECT machine_id, row_id, ts, machine_status, count(*) FILTER (NOT isnan(value)) = 0 AS is_blank,
        lag(ts IGNORE NULLS) OVER (PARTITION BY machine_id ORDER BY row_id) AS previous_ts
    FROM cells GROUP BY machine_id, row_id, ts, machine_status
)
SELECT machine_id, total_rows, total_rows - count(*) AS repeated_rows,
    max(row_id) - min(row_id) + 1 - count(*) AS missing_labels, count(*) FILTER (ts IS NULL) AS null_times,
    count(*) FILTER (ts = previous_ts) AS stalled_times, count(*) FILTER (ts < previous_ts) AS backward_times,
    count(*) FILTER (({KNOWN_STATUS}) IS NOT TRUE) AS unknown_statuses, count(*) FILTER (is_blank) AS blank_readings
FROM marked JOIN sizes USING (machine_id) GROUP BY machine_id, total_rows
"""


def garbled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid status with the known status it normalises to, if any."""
    return quality.garbled_statuses(read_readings(spark, data_dir))


GARBLED_STATUSES_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT machine_status, intended_status, count(*) AS reading_count, count(DISTINCT machine_id) AS machines
FROM distinct_readings LEFT JOIN unnest(['NORMAL', 'BROKEN', 'RECOVERING']) AS known (intended_status)
    ON intended_status = translate(
        upper(regexp_replace(machine_status, '^\\s+|\\s+$', '', 'g')), 'ＡＢＣＥＧＩＫＬＭＮＯＲＶ', 'ABCEGIKLMNORV'
    )
WHERE ({KNOWN_STATUS}) IS NOT TRUE GROUP BY machine_status, intended_status
"""


def clock_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where the logger's clock jumped backwards, with the size of each jump in seconds."""
    return quality.clock_resets(read_readings(spark, data_dir))


CLOCK_RESETS_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT machine_id, row_id, lag(ts) OVER (PARTITION BY machine_id ORDER BY row_id) AS previous_ts, ts,
    date_sub('second', ts, previous_ts) AS seconds_back
FROM distinct_readings WHERE ts IS NOT NULL QUALIFY ts < previous_ts
"""


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's coverage of the expected 1,440 minutes per day, including days with no data."""
    return quality.compute_daily_completeness(read_readings(spark, data_dir))


DAILY_COMPLETENESS_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
timed AS (SELECT machine_id, ts, ts::DATE AS date FROM distinct_readings WHERE ts IS NOT NULL),
calendar AS (
    SELECT machine_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM timed GROUP BY machine_id
)
SELECT machine_id, date, count(ts) AS reading_count, count(DISTINCT date_trunc('minute', ts))::INT AS minutes_covered,
    1440 - minutes_covered AS missing_minutes, minutes_covered = 1440 AS is_complete
FROM calendar LEFT JOIN timed USING (machine_id, date) GROUP BY machine_id, date
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's time series, assuming one reading per minute."""
    return quality.find_gaps(read_readings(spark, data_dir))


READING_GAPS_SQL = """
WITH covered AS (SELECT DISTINCT machine_id, date_trunc('minute', ts) AS minute FROM readings WHERE ts IS NOT NULL),
steps AS (
    SELECT machine_id, minute + INTERVAL 1 MINUTE AS gap_start,
        lead(minute) OVER (PARTITION BY machine_id ORDER BY minute) AS gap_end
    FROM covered
)
SELECT *, date_sub('minute', gap_start, gap_end) AS missing_minutes FROM steps WHERE gap_start < gap_end
"""


def status_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic stratified sample that keeps all rare statuses and return keys, statuses and weights."""
    sample = replace_folder(
        sketches.stratified_sample(read_readings(spark, data_dir)),
        scratch_path(spark, "sample"),
    )
    return sample.select(*READING_KEY, "ts", "machine_status", "weight")
