"""Parse lines of CSV exports into typed readings or messages, and quarantine invalid lines.

Each `validate_*` function adds a rejection `reason` (null if valid) and the file's `layout` (null if standard) to every
data line. Downstream functions take these validated lines and select either the valid or the rejected ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions import payloads
from volute.functions.clock import parse_time
from volute.functions.csv_fields import (
    is_decimal,
    is_label,
    is_plain_line,
    get_leading_field,
    plain_spelling,
    split_fields,
)
from volute.functions.evaluation import without_whole_stage_codegen, evaluate_once
from volute.functions.sensors import string_array_literal
from volute.schema import EXPORT_COLUMNS, EXPORT_FIELDS, SENSOR_PREFIX, SENSORS
from volute.storage import materialize

REJECTED_LINES = "file_id bigint, line_no bigint, machine_id bigint, reason string, bad_sensor string, line_text string"
STANDARD_HEADER = ",".join(EXPORT_COLUMNS)

# Positions of a file's timestamp, status and sensor columns, plus the sensors' names and JSON keys.
_LAYOUT = "struct<time_at: int, status_at: int, is_sensor: array<boolean>, sensors: array<string>, keys: array<string>>"
_BROADCAST_HEADER_BYTES = 8 * 1024 * 1024
_BROADCAST_FILES = 2_000_000
# Size of the Bloom filter used above the broadcast thresholds. It is broadcast as at most one row per 64 bits.
_FILTER_BITS = 2**27


def validate_as_readings(lines: DataFrame) -> DataFrame:
    """Validate the field count, row ID, timestamp and sensor values of each data line, by position."""
    row_id = get_leading_field(0)
    ts = get_leading_field(1)
    key_fault = F.when(~is_label(row_id), "label").when(
        (ts != "") & parse_time(ts).isNull(), "timestamp"
    )
    return _validate_lines(
        lines.withColumn("layout", F.lit(None).cast(_LAYOUT)), key_fault
    )


def validate_as_messages(lines: DataFrame) -> DataFrame:
    """Validate the field count and sensor values of each data line, by position. Timestamps pass through as text."""
    return _validate_lines(
        lines.withColumn("layout", F.lit(None).cast(_LAYOUT)), key_fault=F.lit(None)
    )


def validate_by_header(lines: DataFrame) -> DataFrame:
    """Validate like `validate_as_messages`, but resolve columns from each file's own header.

    Only files with non-standard headers need a lookup, and they share few layouts. If both lookup tables are within
    the size thresholds, they are broadcast and no lines are shuffled. Otherwise, a Bloom filter of the non-standard
    files lets lines from the other files bypass the join.
    """
    nonstandard_files = materialize(
        get_file_headers(lines).filter(~F.col("header").eqNullSafe(STANDARD_HEADER))
    )
    layout_id = F.coalesce(F.unhex(F.md5("header")), F.lit(b"")).alias("layout_id")
    files = nonstandard_files.select("file_id", layout_id)
    headers = nonstandard_files.groupBy("header").count()
    layouts = headers.select(layout_id, split_fields("header").alias("names")).select(
        "layout_id", _layout_from_header()
    )
    file_count, header_bytes = headers.agg(
        F.sum("count"), F.sum(F.coalesce(F.octet_length("header"), F.lit(0)) + 16)
    ).first()

    if (file_count or 0) <= _BROADCAST_FILES and (
        header_bytes or 0
    ) <= _BROADCAST_HEADER_BYTES:
        enriched_df = lines.join(F.broadcast(files), "file_id", "left").join(
            F.broadcast(layouts), "layout_id", "left"
        )
    else:
        standard_df, candidate_df = _split_by_bloom_filter(lines, files)
        joined_df = candidate_df.join(
            materialize(files.join(layouts, "layout_id")), "file_id", "left"
        )
        enriched_df = standard_df.unionByName(joined_df, allowMissingColumns=True)
    return _validate_lines(enriched_df.drop("layout_id"), key_fault=F.lit(None))


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `data_lines` count and its `header`, which is null if missing."""
    counts = lines.groupBy("file_id").agg(
        F.count_if(F.col("line_no") != 0).alias("data_lines")
    )
    headers = lines.filter(F.col("line_no") == 0).select(
        "file_id", F.col("line_text").alias("header")
    )
    return counts.join(headers, "file_id", "left")


def require_valid_lines(validated_df: DataFrame) -> None:
    """Raise a ValueError if any line is invalid."""
    if (
        invalid_row := validated_df.filter(F.col("reason").isNotNull())
        .select("line_no", "file_id", "reason")
        .first()
    ):
        raise ValueError("Line {} of file {} is not a reading: {}".format(*invalid_row))


def parse_readings(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse valid lines into readings, treating empty fields as null and passing through any `extra_cols`."""
    valid_df = validated_df.filter(F.col("reason").isNull())
    # The status is free text and may contain CSV special characters, so strip it before parsing.
    status = F.substring_index("line_text", ",", -1)
    without_status = F.substring(
        "line_text", 1, F.octet_length("line_text") - F.octet_length(status)
    )
    parsed_df = valid_df.withColumns(
        {
            "fields": F.from_csv(without_status, EXPORT_FIELDS),
            "ts": parse_time(get_leading_field(1)),
            "machine_status": F.nullif(status, F.lit("")),
        }
    )
    sensor_cols = [f"fields.{name}" for name in SENSORS]
    row_id = without_whole_stage_codegen(F.col("fields.row_id")).alias("row_id")
    return parsed_df.select(
        "file_id",
        "machine_id",
        row_id,
        "ts",
        *sensor_cols,
        "machine_status",
        *extra_cols,
    )


def lines_to_messages(validated_df: DataFrame) -> DataFrame:
    """Convert valid lines to messages with a `machine_id` and a JSON `payload`."""
    layout, fields = _layout(), F.col("fields")
    raw_values = F.slice(fields, EXPORT_COLUMNS.index(SENSORS[0]) + 1, len(SENSORS))
    sensor_values = F.when(F.col("is_plain"), raw_values).otherwise(
        F.transform(_sensor_fields(fields), plain_spelling)
    )
    payload = payloads.encode(
        fields[layout["time_at"]],
        fields[layout["status_at"]],
        layout["keys"],
        sensor_values,
    )
    valid_df = validated_df.filter(F.col("reason").isNull()).withColumn(
        "fields", split_fields()
    )
    return valid_df.select("machine_id", payload.alias("payload"))


def rejected_lines(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return invalid lines unchanged, with the rejection reason and, for sensor errors, the first invalid sensor."""
    bad_sensor = F.when(F.col("reason") == "sensor", _first_bad_sensor()).alias(
        "bad_sensor"
    )
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "file_id",
        "line_no",
        "machine_id",
        "reason",
        bad_sensor,
        "line_text",
        *extra_cols,
    )


def line_counts() -> list[Column]:
    """Return aggregate expressions that count the `good_lines` and `rejected_lines` among validated lines."""
    return [
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count("reason").alias("rejected_lines"),
    ]


def _split_by_bloom_filter(
    lines: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those definitely not in `files` and possible matches, using a single-hash Bloom filter."""
    bit_idx = F.pmod(F.xxhash64("file_id"), F.lit(_FILTER_BITS))
    word = F.shiftright(bit_idx, 6).alias("word")
    bit = (bit_idx % 64).cast("int").alias("bit")
    bloom_filter = (
        files.select(word, bit)
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    probed_df = lines.select("*", word, bit).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    might_match = F.bit_get("bits", "bit").eqNullSafe(1)
    return probed_df.filter(~might_match).select(lines.columns), probed_df.filter(
        might_match
    ).select(lines.columns)


def _validate_lines(lines: DataFrame, key_fault: Column) -> DataFrame:
    """Add `reason` to data lines. A single match validates a plain line's sensors; others are checked per field."""
    layout = _layout()
    reason = (
        F.when(F.col("is_plain"), key_fault)
        .when(layout["time_at"].isNull() | layout["status_at"].isNull(), "header")
        .when(F.size(split_fields()) != F.size(layout["is_sensor"]), "field_count")
        .otherwise(
            F.coalesce(key_fault, F.when(_first_bad_sensor().isNotNull(), "sensor"))
        )
    )
    is_plain = evaluate_once(F.col("layout").isNull() & is_plain_line())
    return (
        lines.filter(F.col("line_no") != 0)
        .withColumn("is_plain", is_plain)
        .withColumn("reason", reason)
    )


def _sensor_fields(fields: Column) -> Column:
    is_sensor = _layout()["is_sensor"]
    return F.filter(fields, lambda _, idx: F.get(is_sensor, idx))


def _first_bad_sensor() -> Column:
    valid_mask = F.transform(
        _sensor_fields(split_fields()), lambda field: (field == "") | is_decimal(field)
    )
    return F.get(
        _layout()["sensors"], F.array_position(valid_mask, False).cast("int") - 1
    )


def _layout() -> Column:
    standard_layout = F.struct(
        F.lit(EXPORT_COLUMNS.index("timestamp")).alias("time_at"),
        F.lit(EXPORT_COLUMNS.index("machine_status")).alias("status_at"),
        F.expr(
            f"array({', '.join(str(name in SENSORS) for name in EXPORT_COLUMNS)})"
        ).alias("is_sensor"),
        string_array_literal(SENSORS).alias("sensors"),
        string_array_literal(f',"{name}":' for name in SENSORS).alias("keys"),
    )
    return F.coalesce("layout", standard_layout)


def _layout_from_header() -> Column:
    """Build the `layout` struct from the `names` array. For duplicate column names, use the last occurrence."""
    names = F.col("names")

    def last_index_of(name: Column | str) -> Column:
        reverse_position = F.array_position(F.reverse(names), name)
        return F.when(reverse_position > 0, F.size(names) - reverse_position).cast(
            "int"
        )

    def is_sensor(name: Column, idx: Column) -> Column:
        return name.startswith(SENSOR_PREFIX) & (last_index_of(name) == idx)

    return F.struct(
        last_index_of("timestamp").alias("time_at"),
        last_index_of("machine_status").alias("status_at"),
        F.transform(names, is_sensor).alias("is_sensor"),
        F.filter(names, is_sensor).alias("sensors"),
        F.transform(F.filter(names, is_sensor), payloads.key_of).alias("keys"),
    ).alias("layout")
