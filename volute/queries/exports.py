"""Queries and jobs that process raw CSV export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.evaluation import evaluate_once
from volute.functions.sensors import expand_sensor_array
from volute.operators import csv_layout, csv_lines, messages
from volute.plans import marts
from volute.plans.audited_load import AuditedLoad
from volute.plans.daily_batch import publish_exports, run_daily_batch
from volute.plans.end_to_end import run_end_to_end
from volute.queries.sql_parts import (
    BREAKDOWN_METRICS,
    STATUS_METRICS,
    is_decimal,
    try_parse_timestamp,
)
from volute.schema import SENSOR_PREFIX, SENSORS
from volute.sinks.folders import replace_folder
from volute.sinks.warehouse import Warehouse
from volute.sources.tables import read_table, stream_table
from volute.sources.topic import FolderTopic
from volute.storage import scratch_path
from volute.streaming.ingest import PublishReadings

_CHECKED_LINES = f"""split_lines AS (
    SELECT *, string_split(line_text, ',') AS fields FROM export_lines WHERE line_no <> 0
),
checked_lines AS (
    SELECT *, {try_parse_timestamp("fields[2]")} AS ts,
        list_position([field = '' OR {is_decimal("field")} FOR field IN fields[3:54]], false) AS bad_place,
        CASE WHEN len(fields) <> 55 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'label'
            WHEN fields[2] <> '' AND ts IS NULL THEN 'timestamp'
            WHEN bad_place IS NOT NULL THEN 'sensor' END AS reason
    FROM split_lines
),
sendable_lines AS (FROM checked_lines WHERE len(fields) = 55 AND bad_place IS NULL)"""

_LINE_SENSORS = ", ".join(
    f"try_cast(fields[{index}] AS DOUBLE) AS {name}"
    for index, name in enumerate(SENSORS, 3)
)


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch on the exports and return the warehouse's daily status statistics."""
    warehouse = Warehouse.scratch(spark)
    run_daily_batch(
        read_table(spark, data_dir, "export_lines"),
        scratch_path(spark, "daily_batch"),
        warehouse,
    )
    return warehouse.read(marts.STATS_TABLE)


DAILY_BATCH_JOB_SQL = f"""
WITH {_CHECKED_LINES}
SELECT date, machine_status, {STATUS_METRICS}
FROM (SELECT ts::DATE AS date, nullif(fields[55], '') AS machine_status FROM checked_lines WHERE reason IS NULL)
GROUP BY date, machine_status
"""


def audited_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each machine's daily batch if it passes the audit and return the audit log for all dates."""
    return AuditedLoad(spark, scratch_path(spark, "audited_load")).load(
        read_table(spark, data_dir, "export_lines")
    )


AUDITED_LOAD_JOB_SQL = f"""
WITH {_CHECKED_LINES},
deliveries AS (
    SELECT export_lines.machine_id, export_lines.uploaded_at::DATE AS upload_date, count(DISTINCT file_id) AS files,
        count(*) FILTER (line_no <> 0 AND reason IS NULL) AS good, count(reason) AS bad
    FROM export_lines LEFT JOIN checked_lines USING (file_id, line_no) GROUP BY ALL
),
calendar AS (
    SELECT machine_id, unnest(generate_series(min(upload_date), max(upload_date), INTERVAL 1 DAY))::DATE AS upload_date
    FROM deliveries GROUP BY machine_id
)
SELECT machine_id, upload_date, coalesce(files, 0) AS files, coalesce(good, 0) AS good_lines,
    coalesce(bad, 0) AS bad_lines,
    CASE WHEN good IS NULL THEN 'missing' WHEN good = 0 OR 19 * bad > good THEN 'held' ELSE 'loaded' END AS outcome,
    sum(if(outcome = 'loaded', good, 0)) OVER (PARTITION BY machine_id ORDER BY upload_date)::BIGINT AS stored_readings
FROM calendar LEFT JOIN deliveries USING (machine_id, upload_date)
"""


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports using each file's header and return each message with metrics parsed from its payload."""
    base_path = scratch_path(spark, "publish")
    topic = FolderTopic(spark, f"{base_path}/topic")
    publish_exports(
        read_table(spark, data_dir, "export_lines"), topic, f"{base_path}/quarantine"
    )

    fields = F.col("fields")
    sensors = F.map_values(
        F.map_filter(fields, lambda name, _: name.startswith(SENSOR_PREFIX))
    )
    parsed_df = topic.read().withColumn(
        "fields", evaluate_once(F.from_json("payload", "map<string, string>"))
    )
    typed_df = parsed_df.withColumn(
        "sensors", sensors.cast("array<double>")
    ).withColumn("numbers", F.array_compact("sensors"))
    return typed_df.select(
        "machine_id",
        "payload",
        fields["timestamp"].alias("timestamp"),
        fields["machine_status"].alias("machine_status"),
        F.size("sensors").alias("sensor_fields"),
        (F.size("sensors") - F.size("numbers")).alias("null_fields"),
        F.aggregate("numbers", F.lit(0.0), lambda total, value: total + value).alias(
            "sensor_sum"
        ),
    )


def publish_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish standard-layout exports as a stream and return the decoded messages."""
    publisher = PublishReadings(spark)
    publisher.catch_up(stream_table(spark, data_dir, "export_lines"))
    decoded_df = messages.decode(publisher.topic.read(), SENSORS)
    return decoded_df.selectExpr(
        "machine_id", "timestamp", "machine_status", *expand_sensor_array()
    )


PUBLISH_READINGS_STREAM_SQL = f"""
WITH {_CHECKED_LINES}
SELECT machine_id, fields[2] AS "timestamp", fields[55] AS machine_status, {_LINE_SENSORS} FROM sendable_lines
"""


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from exports to dashboard and return the daily summary with alert counts."""
    lines_df = stream_table(spark, data_dir, "export_lines")
    return run_end_to_end(
        lines_df, scratch_path(spark, "end_to_end"), Warehouse.scratch(spark)
    )


END_TO_END_JOB_SQL = f"""
WITH {_CHECKED_LINES}
SELECT date, {BREAKDOWN_METRICS}, count(*) FILTER (machine_status = 'BROKEN') AS alert_count
FROM (SELECT ts::DATE AS date, fields[55] AS machine_status FROM sendable_lines WHERE ts IS NOT NULL)
GROUP BY date
"""


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed readings. The observed metric `export_lines` counts valid and rejected lines."""
    validated_df = csv_lines.validate_as_readings(
        read_table(spark, data_dir, "export_lines")
    )
    return csv_lines.parse_readings(
        validated_df.observe("export_lines", *csv_lines.line_counts())
    )


CSV_TYPED_SCAN_SQL = f"""
WITH {_CHECKED_LINES}
SELECT file_id, machine_id, try_cast(fields[1] AS BIGINT) AS row_id, ts, {_LINE_SENSORS},
    nullif(fields[55], '') AS machine_status
FROM checked_lines WHERE reason IS NULL
"""


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export lines that fail validation and return them with their rejection reasons."""
    validated_df = csv_lines.validate_as_readings(
        read_table(spark, data_dir, "export_lines")
    )
    return replace_folder(
        csv_lines.rejected_lines(validated_df), scratch_path(spark, "quarantine")
    )


CSV_REJECTED_LINES_SQL = f"""
WITH {_CHECKED_LINES}
SELECT file_id, line_no, machine_id, reason,
    CASE WHEN reason = 'sensor' THEN printf('sensor_%02d', bad_place - 1) END AS bad_sensor, line_text
FROM checked_lines WHERE reason IS NOT NULL
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each uploaded file's header with the standard layout."""
    return csv_layout.check_headers(read_table(spark, data_dir, "export_lines"))


CSV_HEADER_CHECK_SQL = f"""
WITH files AS (
    SELECT file_id, count(*) FILTER (line_no <> 0) AS data_lines,
        coalesce(string_split(max(line_text) FILTER (line_no = 0), ','), []) AS names,
        string_split('{csv_lines.STANDARD_HEADER}', ',') AS standard
    FROM export_lines GROUP BY file_id
)
SELECT file_id, data_lines, len(names)::INT AS header_fields,
    len([name FOR name IN names IF starts_with(name, 'sensor_')])::INT AS sensor_fields,
    len([name FOR name IN standard IF NOT list_contains(names, name)])::INT AS missing_columns,
    len(list_distinct([name FOR name IN names IF NOT list_contains(standard, name)]))::INT AS extra_columns,
    names = standard AS is_standard
FROM files
"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each CSV column by type and infer the column's data type."""
    return csv_layout.infer_column_types(read_table(spark, data_dir, "export_lines"))


CSV_COLUMN_TYPES_SQL = f"""
WITH split_lines AS (SELECT file_id, line_no, string_split(line_text, ',') AS fields FROM export_lines),
named AS (
    SELECT unnest(head.fields) AS column_name, unnest(line.fields) AS field
    FROM split_lines head JOIN split_lines line USING (file_id)
    WHERE head.line_no = 0 AND line.line_no <> 0 AND len(line.fields) = len(head.fields)
),
kinds AS (
    SELECT column_name,
        CASE WHEN field = '' THEN NULL
            WHEN regexp_full_match(field, '[+-]?[0-9]{{1,18}}') THEN 'integer'
            WHEN {is_decimal("field")} THEN 'decimal'
            WHEN {try_parse_timestamp("field")} IS NOT NULL THEN 'timestamp' ELSE 'text' END AS kind
    FROM named
)
SELECT column_name, count(*) FILTER (kind IS NULL) AS empty_count,
    count(*) FILTER (kind = 'integer') AS integer_count, count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'timestamp') AS timestamp_count, count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN bool_and(kind = 'integer') THEN 'bigint' WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind = 'timestamp') THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM kinds GROUP BY column_name
"""


def csv_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files re-uploaded under a new ID, which inflate the daily counts."""
    return csv_layout.find_duplicate_uploads(
        read_table(spark, data_dir, "export_lines")
    )


CSV_REPEATED_UPLOADS_SQL = """
WITH files AS (
    SELECT file_id, machine_id, min(uploaded_at) AS uploaded_at, count(*) FILTER (line_no <> 0) AS data_lines,
        list((line_no, line_text) ORDER BY line_no) AS content
    FROM export_lines GROUP BY file_id, machine_id
)
SELECT file_id, machine_id, uploaded_at,
    first(file_id) OVER (PARTITION BY machine_id, content ORDER BY uploaded_at, file_id) AS original_file_id, data_lines
FROM files QUALIFY file_id <> original_file_id
"""
