"""Profile uploaded CSV files before ingestion: header validation, type inference and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.csv_fields import FIELD_TYPES, infer_field_type, split_fields
from volute.functions.sensors import string_array_literal
from volute.operators.csv_lines import STANDARD_HEADER, get_file_headers
from volute.schema import EXPORT_COLUMNS, SENSOR_PREFIX
from volute.storage import materialize


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the standard header. A file without a header is treated as having no columns."""
    actual_names = F.col("names")
    expected_names = string_array_literal(EXPORT_COLUMNS)
    files = get_file_headers(lines).withColumn(
        "names", F.coalesce(split_fields("header"), F.array())
    )
    return files.select(
        "file_id",
        "data_lines",
        F.size(actual_names).alias("header_fields"),
        F.size(
            F.filter(actual_names, lambda name: name.startswith(SENSOR_PREFIX))
        ).alias("sensor_fields"),
        F.size(F.array_except(expected_names, actual_names)).alias("missing_columns"),
        F.size(F.array_except(actual_names, expected_names)).alias("extra_columns"),
        F.col("header").eqNullSafe(STANDARD_HEADER).alias("is_standard"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count the values of each type per column name, and infer a column type compatible with all of them.

    Only lines with the same field count as their file's header are included. Fields are aggregated by position before
    the column names are joined, so no lines are shuffled.
    """
    join_keys = ["file_id", "width", "place"]
    fields = lines.select("file_id", "line_no", split_fields().alias("fields")).select(
        "file_id",
        "line_no",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("place", "field"),
    )
    names = fields.filter(F.col("line_no") == 0).select(
        *join_keys, F.col("field").alias("column_name")
    )
    type_counts = (
        fields.filter(F.col("line_no") != 0)
        .groupBy(*join_keys, infer_field_type(F.col("field")).alias("kind"))
        .count()
    )
    count_cols = [
        F.sum(F.when(F.col("kind") == idx, F.col("count")).otherwise(0)).alias(
            f"{field_type}_count"
        )
        for idx, field_type in enumerate(FIELD_TYPES)
    ]
    numeric_count = F.col("integer_count") + F.col("decimal_count")
    non_empty_count = numeric_count + F.col("timestamp_count") + F.col("text_count")
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(non_empty_count == F.col("integer_count"), "bigint")
        .when(non_empty_count == numeric_count, "double")
        .when(non_empty_count == F.col("timestamp_count"), "timestamp")
        .otherwise("string")
    )
    return (
        type_counts.join(names, join_keys)
        .groupBy("column_name")
        .agg(*count_cols)
        .withColumn("inferred_type", inferred_type)
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Find files that exactly duplicate an earlier upload from the same machine. The daily batch double-counts these.

    Files are compared by a 128-bit digest aggregated from per-line hashes, so no line text is shuffled.
    """
    digests = [
        F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line_text")).alias(
            f"digest_{salt}"
        )
        for salt in (0, 1)
    ]
    files = materialize(
        lines.groupBy("file_id", "machine_id").agg(
            F.min("uploaded_at").alias("uploaded_at"),
            F.count_if(F.col("line_no") != 0).alias("data_lines"),
            *digests,
        )
    )
    dedup_keys = files.drop("file_id", "uploaded_at").columns
    original_id = F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias(
        "original_file_id"
    )
    duplicates = files.join(
        files.groupBy(*dedup_keys).agg(original_id), dedup_keys
    ).filter("file_id != original_file_id")
    return duplicates.select(
        "file_id", "machine_id", "uploaded_at", "original_file_id", "data_lines"
    )
