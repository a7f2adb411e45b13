"""Batch queries that audit the message topic."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import topic_audit
from volute.queries.sql_parts import OBJECTS_CTE
from volute.sources.tables import read_readings, read_table


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed message fields, including their JSON types and first and last seen times."""
    return topic_audit.profile_fields(read_table(spark, data_dir, "topic_messages"))


MESSAGE_FIELD_PROFILE_SQL = f"""
WITH {OBJECTS_CTE}
SELECT field, json_type, count(*) AS messages, count(DISTINCT machine_id) AS machines,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM entries GROUP BY ALL
"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles from event time to topic arrival, reporting breakdown messages separately."""
    return topic_audit.compute_latency_percentiles(
        read_table(spark, data_dir, "topic_messages")
    )


ALERT_LATENCY_SQL = f"""
WITH {OBJECTS_CTE},
delays AS (
    SELECT arrived_at::DATE AS date, machine_status IS NOT DISTINCT FROM 'BROKEN' AS is_alert,
        date_sub('millisecond', ts, arrived_at) AS delay
    FROM timed QUALIFY message_id = min(message_id) OVER (PARTITION BY machine_id, payload)
)
SELECT date, is_alert, count(*) AS messages, count(*) FILTER (delay > 60000) AS late_messages,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_ms, max(delay) AS max_ms
FROM delays GROUP BY date, is_alert
"""


def topic_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic messages with the batch readings and count breakdowns that raised no alert."""
    return topic_audit.reconcile(
        read_table(spark, data_dir, "topic_messages"), read_readings(spark, data_dir)
    )


TOPIC_BATCH_RECONCILIATION_SQL = f"""
WITH {OBJECTS_CTE},
sent AS (SELECT machine_id, ts, count(*) FILTER (machine_status = 'BROKEN') AS alerts FROM timed GROUP BY ALL),
logged AS (
    SELECT machine_id, ts, count(*) FILTER (machine_status = 'BROKEN') AS breakdowns
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT machine_id, ts::DATE AS date, count(alerts + breakdowns) AS in_both,
    count(*) - count(breakdowns) AS topic_only, count(*) - count(alerts) AS batch_only,
    count(*) FILTER (breakdowns > 0 AND coalesce(alerts, 0) = 0) AS missed_alerts,
    count(*) FILTER (alerts > 0 AND coalesce(breakdowns, 0) = 0) AS unconfirmed_alerts
FROM sent FULL JOIN logged USING (machine_id, ts) GROUP BY ALL HAVING count(alerts) > 0
"""
