"""Readers that load CSV exports from the landing folder as `export_lines` rows.

Files are read as text rather than with Spark's CSV reader, because malformed lines must be quarantined verbatim and
headers differ between files. The machine ID comes from the parent folder name, as in `<landing>/17/day.csv` or
`<landing>/machine_id=17/day.csv`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.sources.tables import with_batch_limit

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz,csv.bz2}",
}
_MACHINE_FOLDER_PATTERN = r"/(?:machine_id=)?([0-9]{1,18})/[^/]*$"


def read_exports(
    spark: SparkSession, path: str, default_machine_id: int = 0
) -> DataFrame:
    """Read the lines of a CSV file, or of all CSV files under a folder.

    `line_no` starts at 0 for the header. In a file large enough for Spark to split, it has a gap at each split
    boundary but remains unique and ordered. Files outside a machine folder are assigned `default_machine_id`.
    A path with no CSV files raises an error, since a failed upload is more likely than a day without readings.
    """
    text_df = spark.read.options(**_READ_OPTIONS).text(path)
    if text_df.isEmpty():
        raise FileNotFoundError(f"There is no CSV export in {path}.")
    return _to_export_lines(text_df, default_machine_id)


def stream_exports(
    spark: SparkSession, path: str, default_machine_id: int = 0, **options: str
) -> DataFrame:
    """Like `read_exports`, but stream files as they arrive. A file must be complete before it gets its final name."""
    return _to_export_lines(
        spark.readStream.options(
            **_READ_OPTIONS, **with_batch_limit(spark, options)
        ).text(path),
        default_machine_id,
    )


def _to_export_lines(text_df: DataFrame, default_machine_id: int) -> DataFrame:
    path = F.col("_metadata.file_path")
    machine_id = F.regexp_extract(path, _MACHINE_FOLDER_PATTERN, 1)
    # Only the file hash and split offset of each line are sent to Python; the text stays in the JVM.
    line_number_udf = F.arrow_udf(_number_lines, "bigint").asNondeterministic()
    return text_df.select(
        F.xxhash64(path).alias("file_id"),
        line_number_udf(F.xxhash64(path), F.col("_metadata.file_block_start")).alias(
            "line_no"
        ),
        F.when(machine_id != "", machine_id.cast("bigint"))
        .otherwise(default_machine_id)
        .alias("machine_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("uploaded_at"),
        F.col("value").alias("line_text"),
    )


def _number_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number the lines of each file split during the scan, avoiding the shuffle a window function would need."""
    current_split, next_line_no = None, 0
    for batch in batches:
        file_ids, offsets = (column.to_numpy() for column in batch)
        boundaries = [
            0,
            *(
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1])
                )
                + 1
            ),
            len(file_ids),
        ]
        line_numbers = np.empty(len(file_ids), np.int64)
        for start, end in zip(boundaries, boundaries[1:]):
            if current_split != (file_ids[start], offsets[start]):
                current_split = (file_ids[start], offsets[start])
                next_line_no = offsets[start] + 1 if offsets[start] else 0
            line_numbers[start:end] = np.arange(
                next_line_no, next_line_no + end - start
            )
            next_line_no += end - start
        yield pa.array(line_numbers)
