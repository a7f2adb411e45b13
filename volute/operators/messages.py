"""Stateless per-message transformations for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions import payloads
from volute.functions.clock import date_of, parse_time
from volute.functions.evaluation import evaluate_once
from volute.functions.sensors import expand_sensor_array
from volute.functions.status import is_broken, is_known
from volute.schema import SENSOR_FIELDS, SENSORS

ALERTS_SCHEMA = "message_id bigint, machine_id bigint, timestamp string, alert string"
LAKE_READINGS_SCHEMA = f"message_id bigint, machine_id bigint, ts timestamp_ntz, date date, machine_status string, {SENSOR_FIELDS}"

# Alert consumers expect this exact text. In English: "[Alarm] BROKEN detected!".
ALERT_PREFIX = "[경보] BROKEN 감지! timestamp: "


def decode(messages: DataFrame, sensors: Sequence[str] = ()) -> DataFrame:
    """Parse each payload and add its fields as columns. Only the requested sensors are converted.

    `is_object` marks payloads that are a single valid JSON object. `timestamp` and `machine_status` are string fields,
    `ts` is the parsed timestamp if valid, and `sensors` holds the numeric values. `well_typed` marks a clean decode.
    """
    return (
        messages.withColumn(
            "content", evaluate_once(payloads.decode(F.col("payload"), sensors))
        )
        .select(
            *messages.columns,
            F.col("content").isNotNull().alias("is_object"),
            "content.*",
        )
        .withColumn("ts", parse_time(F.col("timestamp")))
    )


def decode_timestamped_messages(
    messages: DataFrame, sensors: Sequence[str] = ()
) -> DataFrame:
    """Decode messages and keep those with a valid timestamp."""
    return decode(messages, sensors).filter(F.col("ts").isNotNull())


def may_contain_status(*statuses: str) -> Column:
    """Return a cheap prefilter that avoids parsing: a status can only appear literally or via a Unicode escape."""
    condition = F.col("payload").contains("\\u")
    for status in statuses:
        condition |= F.col("payload").contains(status)
    return condition


def payload_digest() -> Column:
    """Return the payload's SHA-256 `digest` for duplicate detection, about a thirtieth of the payload's size."""
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def alerts(decoded: DataFrame) -> DataFrame:
    """Build an alert for each BROKEN message, including its raw timestamp."""
    timestamp = F.coalesce("timestamp", F.lit(""))
    alert = F.concat(F.lit(ALERT_PREFIX), timestamp)
    broken = decoded.filter(is_broken())
    return broken.select(
        "message_id", "machine_id", timestamp.alias("timestamp"), alert.alias("alert")
    )


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages whose payload is not a JSON object."""
    return decoded.filter(~F.col("is_object")).select(
        "message_id", "machine_id", "arrived_at", "payload"
    )


def require_json_objects(decoded: DataFrame) -> DataFrame:
    """Pass messages through unchanged, failing the job on the first payload that is not a JSON object."""
    error = F.raise_error(
        F.format_string("The payload of message %d is no JSON object", "message_id")
    )
    return decoded.filter(F.when(F.col("is_object"), True).otherwise(error))


def to_lake_readings(decoded: DataFrame) -> DataFrame:
    """Convert messages with JSON object payloads to typed readings. The input must be decoded with all sensors."""
    dated_messages = decoded.filter("is_object").select("*", date_of())
    return dated_messages.selectExpr(
        "message_id",
        "machine_id",
        "ts",
        "date",
        "machine_status",
        *expand_sensor_array(),
    )


def validate_message_schema(messages: DataFrame) -> DataFrame:
    """Add a `reason` column with each message's first schema violation, or null if it is valid."""

    def is_invalid_sensor(entry: Column) -> Column:
        return payloads.entry_key(entry).isin(*SENSORS) & ~payloads.entry_type(
            entry
        ).isin("number", "null")

    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("ts").isNull(), "timestamp")
        .when(~is_known(), "status")
        .when(
            ~F.col("well_typed")
            & F.exists(payloads.parse_entries(F.col("payload")), is_invalid_sensor),
            "sensor",
        )
    )
    return decode(messages, SENSORS).select(*messages.columns, reason.alias("reason"))
