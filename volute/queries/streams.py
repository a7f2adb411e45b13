"""Queries that run a streaming job over all available topic messages and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators.messages import ALERT_PREFIX
from volute.queries.sql_parts import (
    BREAKDOWN_METRICS,
    KNOWN_STATUS,
    LEVELS_CTE,
    OBJECTS_CTE,
)
from volute.schema import SENSORS
from volute.sources.tables import read_for_statistics, read_table, stream_table
from volute.streaming.alerts import (
    BaselineAlerts,
    BreakdownAlerts,
    DeduplicatedAlerts,
    RiskScores,
)
from volute.streaming.incidents import DowntimeIncidents, RecoveryMatches, SilenceAlerts
from volute.streaming.ingest import LandInLake, ValidateMessages
from volute.streaming.live_tables import DailySummary, MachineStates, SensorWindows
from volute.streaming.status_changes import StatusChanges


def breakdown_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every BROKEN message."""
    return BreakdownAlerts(spark).catch_up(_stream_messages(spark, data_dir))


BREAKDOWN_ALERT_STREAM_SQL = f"""
WITH {OBJECTS_CTE}
SELECT message_id, machine_id, coalesce("timestamp", '') AS "timestamp", concat('{ALERT_PREFIX}', "timestamp") AS alert
FROM objects WHERE machine_status = 'BROKEN'
"""


def stream_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into the data lake as typed readings."""
    return LandInLake(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_TO_LAKE_JOB_SQL = f"""
WITH {OBJECTS_CTE}
SELECT message_id, machine_id, ts, ts::DATE AS date, machine_status,
    {", ".join(f"max(value) FILTER (sensor = '{name}') AS {name}" for name in SENSORS)}
FROM objects LEFT JOIN message_values USING (message_id, machine_id) GROUP BY ALL
"""


def stream_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that fail schema validation, with the failure reason."""
    return ValidateMessages(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_INVALID_MESSAGES_SQL = f"""
WITH {OBJECTS_CTE}
SELECT message_id, machine_id,
    CASE WHEN coalesce(topic_messages.payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN ts IS NULL THEN 'timestamp'
        WHEN ({KNOWN_STATUS}) IS NOT TRUE THEN 'status'
        WHEN message_id IN (SELECT message_id FROM sensor_entries WHERE json_type NOT IN ('number', 'null'))
            THEN 'sensor' END AS reason,
    topic_messages.payload
FROM topic_messages LEFT JOIN objects USING (message_id, machine_id) WHERE reason IS NOT NULL
"""


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's daily breakdown summary from the message stream."""
    return DailySummary(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_DAILY_SUMMARY_SQL = f"WITH {OBJECTS_CTE} SELECT ts::DATE AS date, {BREAKDOWN_METRICS} FROM timed GROUP BY date"


def stream_deduplicated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per breakdown message, ignoring duplicates from the publisher."""
    return DeduplicatedAlerts(spark).catch_up(_stream_messages(spark, data_dir))


def stream_latest_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each machine's current status and latest breakdown."""
    return MachineStates(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_LATEST_MACHINE_STATE_SQL = f"""
WITH {OBJECTS_CTE}
SELECT machine_id, message_id, ts AS last_ts, machine_status,
    max(ts) FILTER (machine_status = 'BROKEN') OVER (PARTITION BY machine_id) AS last_broken_ts
FROM timed QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, message_id DESC) = 1
"""


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each machine status change, ignoring stale and replayed messages."""
    return StatusChanges(spark).replay(
        read_table(spark, data_dir, "topic_messages"), "message_id"
    )


STREAM_STATUS_CHANGES_SQL = f"""
WITH {OBJECTS_CTE},
accepted AS (
    FROM timed WHERE {KNOWN_STATUS}
    WINDOW earlier AS (PARTITION BY machine_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (ts <= max(ts) OVER earlier) IS NOT TRUE
)
SELECT message_id, machine_id, ts,
    lag(machine_status) OVER (PARTITION BY machine_id ORDER BY message_id) AS from_status, machine_status AS to_status
FROM accepted QUALIFY from_status IS DISTINCT FROM to_status
"""


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor statistics over ten-minute windows that slide every five minutes."""
    return SensorWindows(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_SENSOR_WINDOWS_SQL = f"""
WITH {OBJECTS_CTE},
periods AS (
    SELECT min(message_id) AS message_id,
        time_bucket(INTERVAL 5 MINUTES, ts) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
    FROM timed GROUP BY machine_id, payload, ts
)
SELECT machine_id, window_start, sensor, count(*) AS value_count, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value
FROM periods JOIN message_values USING (message_id) GROUP BY ALL
"""


def stream_downtime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize BROKEN and RECOVERING messages into incidents, so each outage produces one ticket."""
    return DowntimeIncidents(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_DOWNTIME_SESSIONS_SQL = f"""
WITH {OBJECTS_CTE},
times AS (
    SELECT machine_id, ts, bool_or(machine_status = 'BROKEN') AS broken,
        ts - lag(ts) OVER (PARTITION BY machine_id ORDER BY ts) > INTERVAL 5 MINUTES AS after_pause
    FROM timed WHERE machine_status IN ('BROKEN', 'RECOVERING') GROUP BY machine_id, ts
),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY machine_id ORDER BY ts) AS incident FROM times)
SELECT machine_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS down_times,
    count(*) FILTER (broken) AS broken_times
FROM numbered GROUP BY machine_id, incident
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than three minutes in each machine's messages."""
    return SilenceAlerts(spark).replay(
        read_table(spark, data_dir, "topic_messages"), "arrived_at"
    )


STREAM_SILENCE_ALERTS_SQL = """
SELECT machine_id, arrived_at AS silent_since,
    lead(arrived_at) OVER (PARTITION BY machine_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT machine_id, arrived_at FROM topic_messages)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 3 MINUTES
"""


def stream_recovery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each breakdown to the machine's return to NORMAL, or mark it as open or overdue."""
    return RecoveryMatches(spark).catch_up(_stream_messages(spark, data_dir))


STREAM_RECOVERY_MATCH_SQL = f"""
WITH {OBJECTS_CTE}
SELECT broken.machine_id, broken.ts AS broken_ts, min(normal.ts) AS recovered_ts,
    CASE WHEN count(normal.ts) > 0 THEN 'recovered'
        WHEN (SELECT max(ts) FROM timed) > broken.ts + INTERVAL 60 MINUTES THEN 'overdue' ELSE 'open' END AS outcome
FROM (FROM timed WHERE machine_status = 'BROKEN') broken
LEFT JOIN (FROM timed WHERE machine_status = 'NORMAL') normal
    ON normal.machine_id = broken.machine_id AND normal.ts > broken.ts AND normal.ts <= broken.ts + INTERVAL 60 MINUTES
GROUP BY broken.machine_id, broken.ts
"""


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensor values in NORMAL messages that deviate strongly from their historical baseline."""
    job = BaselineAlerts(spark)
    job.learn(read_for_statistics(spark, data_dir))
    return job.catch_up(_stream_messages(spark, data_dir))


STREAM_BASELINE_ALERTS_SQL = f"""
WITH {LEVELS_CTE}, {OBJECTS_CTE}
SELECT message_id, sensor, machine_id, value AS sensor_value, (value - mean) / std AS z_score
FROM objects JOIN message_values USING (message_id, machine_id) JOIN levels USING (machine_id, sensor)
WHERE machine_status = 'NORMAL' AND abs(z_score) > 4
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the breakdown risk of each NORMAL message using a model trained on the readings."""
    job = RiskScores(spark)
    job.learn(read_for_statistics(spark, data_dir))
    return job.catch_up(_stream_messages(spark, data_dir))


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")
