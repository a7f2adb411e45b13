"""Scan-time deduplication of readings.

Deduplication normally shuffles every reading with all its sensor columns, several times the size of the stored table.
Duplicates are usually rare, so their keys can be found from two columns and broadcast, each with the position of the
row to keep. Statistics then run directly on the scan. A table with many duplicates is best compacted once, after
which reads need neither duplicate detection nor a shuffle.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute import storage
from volute.operators.label_words import (
    BITMAP_WORD_KEY,
    build_label_bitmaps,
    bitmap_word_index,
)
from volute.operators.readings import compact_readings_table, is_distinct, mark_distinct
from volute.schema import READING_KEY
from volute.settings import MAX_REPEATED_READINGS
from volute.sinks.folders import replace_folder
from volute.storage import materialize

# Stores a digest of a compacted table's file names, so adding a file invalidates the marker.
_COMPACT_MARKER = "_COMPACT"


def write_compact(readings: DataFrame, path: str) -> DataFrame:
    """Write deduplicated readings sorted by key, with non-overlapping key ranges per file, and return the table."""
    sorted_df = (
        compact_readings_table(readings)
        .repartitionByRange(*READING_KEY)
        .sortWithinPartitions(*READING_KEY)
    )
    compacted_df = replace_folder(sorted_df, path)
    storage.write_text(
        compacted_df.sparkSession,
        f"{path}/{_COMPACT_MARKER}",
        _file_digest(compacted_df),
    )
    return compacted_df


def is_compact(df: DataFrame, path: str) -> bool:
    """Return whether the table read from `path` still has exactly the files written by `write_compact`."""
    spark = df.sparkSession
    marker_path = f"{path}/{_COMPACT_MARKER}"
    return storage.exists(spark, marker_path) and storage.read_text(
        spark, marker_path
    ) == _file_digest(df)


def materialize_deduplicated(readings: DataFrame) -> DataFrame:
    """Return distinct readings for a multi-pass job, materializing them if needed to avoid repeating the shuffle."""
    return (
        readings
        if is_distinct(readings)
        else mark_distinct(materialize(compact_readings_table(readings)))
    )


def skip_copies(df: DataFrame) -> DataFrame:
    """Deduplicate readings with a broadcast anti join and mark them as distinct. `df` must be a direct Parquet scan.

    If there are too many duplicate keys to broadcast, the input is returned unchanged and downstream operators
    deduplicate it with a shuffle. The limit applies to the number of keys, not the number of duplicates per key.
    """
    bitmaps = build_label_bitmaps(df, stored_rows=F.count("*")).withColumn(
        "surplus", F.expr("stored_rows - readings")
    )
    affected_words = materialize(
        bitmaps.filter("surplus > 0").select(
            *BITMAP_WORD_KEY, F.least("surplus", "readings").alias("keys")
        )
    )
    duplicate_keys_upper_bound = affected_words.agg(F.sum("keys")).first()[0]
    if not duplicate_keys_upper_bound:
        return mark_distinct(df)
    if duplicate_keys_upper_bound > MAX_REPEATED_READINGS.get(df.sparkSession):
        return df

    rows = df.select("*", "_metadata.file_path", "_metadata.row_index")
    candidates = rows.select("*", bitmap_word_index()).join(
        F.broadcast(affected_words), BITMAP_WORD_KEY, "left_semi"
    )
    position_hash = F.xxhash64("file_path", "row_index")
    key_columns = [F.col(name).alias(f"repeated_{name}") for name in READING_KEY]
    counts = candidates.groupBy(*key_columns).agg(
        F.count("*").alias("copies"), F.min(position_hash).alias("kept_place")
    )
    duplicate_keys = materialize(counts.filter(F.col("copies") > 1).drop("copies"))
    is_duplicate = [
        *(F.col(name) == F.col(f"repeated_{name}") for name in READING_KEY),
        position_hash != F.col("kept_place"),
    ]
    return mark_distinct(
        rows.join(F.broadcast(duplicate_keys), is_duplicate, "left_anti").drop(
            "file_path", "row_index"
        )
    )


def _file_digest(df: DataFrame) -> str:
    file_names = sorted(file.rpartition("/")[2] for file in df.inputFiles())
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()
