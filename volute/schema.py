"""Column names, statuses and declared schemas of the telemetry data."""

SENSOR_PREFIX = "sensor_"
SENSORS = tuple(f"{SENSOR_PREFIX}{number:02d}" for number in range(52))
DEAD_SENSOR = "sensor_15"
LIVE_SENSORS = tuple(name for name in SENSORS if name != DEAD_SENSOR)

NORMAL = "NORMAL"
BROKEN = "BROKEN"
RECOVERING = "RECOVERING"
STATUSES = (NORMAL, BROKEN, RECOVERING)

# Rows with the same key are duplicates. `row_id` is the reading's index label in its machine's log.
READING_KEY = ["machine_id", "row_id"]

# The header of a standard CSV export; the unnamed first column holds `row_id`.
EXPORT_COLUMNS = ("", "timestamp", *SENSORS, "machine_status")

SENSOR_FIELDS = ", ".join(f"{name} double" for name in SENSORS)
LIVE_SENSOR_FIELDS = ", ".join(f"{name} double" for name in LIVE_SENSORS)

EXPORT_FIELDS = (
    f"row_id bigint, timestamp string, {SENSOR_FIELDS}, machine_status string"
)

READINGS_SCHEMA = f"machine_id bigint, row_id bigint, ts timestamp_ntz, {SENSOR_FIELDS}, machine_status string"
LATE_READINGS_SCHEMA = (
    f"delivery_id bigint, received_at timestamp_ntz, {READINGS_SCHEMA}"
)
EXPORT_LINES_SCHEMA = "file_id bigint, line_no bigint, machine_id bigint, uploaded_at timestamp_ntz, line_text string"
TOPIC_MESSAGES_SCHEMA = (
    "message_id bigint, machine_id bigint, arrived_at timestamp_ntz, payload string"
)
MACHINES_SCHEMA = (
    "machine_id bigint, machine_name string, site string, pump_model string"
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "late_readings": LATE_READINGS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "machines": MACHINES_SCHEMA,
}
