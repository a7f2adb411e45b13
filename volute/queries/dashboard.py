"""Queries for the dashboard and for maintenance planning."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import dashboard, reliability
from volute.queries.sql_parts import (
    BREAKDOWN_METRICS,
    DISTINCT_READINGS_CTE,
    KNOWN_STATUS,
    STATUS_METRICS,
    rate,
)
from volute.sources.tables import read_readings, read_table


def machine_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily breakdown metrics per machine, enriched with machine name and site."""
    return dashboard.build_machine_daily_summary(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


MACHINE_DAILY_SUMMARY_SQL = f"""
SELECT machine_id, ts::DATE AS date, machine_name, site, {BREAKDOWN_METRICS}
FROM readings LEFT JOIN machines USING (machine_id) WHERE ts IS NOT NULL GROUP BY ALL
"""


def hourly_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomaly and breakdown metrics by hour of day."""
    return dashboard.build_hourly_anomaly_profile(read_readings(spark, data_dir))


HOURLY_ANOMALY_PROFILE_SQL = f"""
SELECT hour(ts)::INT AS hour, {STATUS_METRICS},
    count(DISTINCT machine_id) FILTER (machine_status = 'BROKEN') AS machines_broken
FROM readings WHERE ts IS NOT NULL GROUP BY ALL
"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of breakdown metrics by site, pump model and month, with all subtotals and the grand total."""
    return dashboard.fleet_rollup(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


FLEET_ROLLUP_SQL = f"""
WITH timed AS (SELECT *, date_trunc('month', ts)::DATE AS month FROM readings WHERE ts IS NOT NULL)
SELECT grouping(site, pump_model, month)::INT AS level, site, pump_model, month,
    count(DISTINCT machine_id) AS machine_count, {BREAKDOWN_METRICS}
FROM timed LEFT JOIN machines USING (machine_id) GROUP BY CUBE (site, pump_model, month) HAVING count(*) > 0
"""


def rolling_breakdown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's rolling seven-day breakdown rate and days since its last breakdown."""
    return dashboard.rolling_breakdown_rate(read_readings(spark, data_dir))


ROLLING_BREAKDOWN_RATE_SQL = f"""
WITH timed AS (
    SELECT machine_id, ts::DATE AS date, machine_status = 'BROKEN' AS broken FROM readings WHERE ts IS NOT NULL
),
ages AS (
    SELECT machine_id, today.date, today.date - timed.date AS age, broken
    FROM (SELECT DISTINCT machine_id, date FROM timed) today JOIN timed USING (machine_id) WHERE age >= 0
)
SELECT machine_id, date, count(*) FILTER (age < 7) AS count_7d, count(*) FILTER (age < 7 AND broken) AS broken_7d,
    {rate("broken_7d", "count_7d")} AS broken_rate_7d, (min(age) FILTER (broken))::INT AS days_since_broken
FROM ages GROUP BY machine_id, date
"""


def worst_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three machines by breakdown count for each site and month."""
    return dashboard.worst_machines(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


WORST_MACHINES_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
months AS (
    SELECT site, date_trunc('month', ts)::DATE AS month, machine_id,
        count(*) FILTER (machine_status = 'BROKEN') AS broken_count,
        count(*) FILTER (machine_status = 'RECOVERING') AS recovering_count
    FROM distinct_readings LEFT JOIN machines USING (machine_id) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT site, month, row_number() OVER worst_first::INT AS position, machine_id, broken_count, recovering_count
FROM months WHERE broken_count > 0
WINDOW worst_first AS (PARTITION BY site, month ORDER BY broken_count DESC, recovering_count DESC, machine_id)
QUALIFY position <= 3
"""


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's availability, mean time between failures (MTBF) and mean time to repair (MTTR)."""
    return reliability.compute_machine_reliability(read_readings(spark, data_dir))


MACHINE_RELIABILITY_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
steps AS (
    SELECT machine_id, machine_status, lag(machine_status) OVER in_time AS previous_status,
        least(epoch_us(lead(ts, 1, ts) OVER in_time) - epoch_us(ts), 60000000) / 1000000 AS seconds
    FROM distinct_readings WHERE ts IS NOT NULL AND {KNOWN_STATUS}
    WINDOW in_time AS (PARTITION BY machine_id ORDER BY ts, row_id)
)
SELECT machine_id, sum(if(machine_status = 'NORMAL', seconds, 0)) AS up_seconds,
    sum(if(machine_status = 'NORMAL', 0, seconds)) AS down_seconds,
    count(*) FILTER (machine_status = 'BROKEN' AND previous_status IS DISTINCT FROM 'BROKEN') AS failures,
    up_seconds / nullif(failures, 0) AS mtbf_seconds, down_seconds / nullif(failures, 0) AS mttr_seconds,
    up_seconds * 100 / nullif(up_seconds + down_seconds, 0) AS availability_pct
FROM steps GROUP BY machine_id
"""


def run_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of run time to failure for each pump model."""
    return reliability.compute_survival_curve(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


RUN_SURVIVAL_CURVE_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
numbered AS (
    SELECT machine_id, ts, machine_status,
        count(*) FILTER (machine_status = 'BROKEN') OVER (PARTITION BY machine_id ORDER BY row_id DESC) AS cuts_ahead
    FROM distinct_readings
),
runs AS (
    SELECT pump_model, cuts_ahead > 0 AS failed, count(DISTINCT date_trunc('minute', ts)) AS run_minutes
    FROM numbered LEFT JOIN machines USING (machine_id)
    WHERE machine_status = 'NORMAL' AND ts IS NOT NULL GROUP BY pump_model, machine_id, cuts_ahead
),
lengths AS (
    SELECT pump_model, run_minutes,
        sum(count(*)) OVER (PARTITION BY pump_model ORDER BY run_minutes DESC)::BIGINT AS at_risk,
        count(*) FILTER (failed) AS failures
    FROM runs GROUP BY pump_model, run_minutes
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY pump_model ORDER BY run_minutes) AS survival
FROM lengths WHERE failures > 0
"""
