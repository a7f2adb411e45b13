"""Daily batch job that loads CSV exports into a cleaned table, daily statistics and a warehouse table.

The input is validated before anything is written. Every step then overwrites its output, so the job is idempotent and
can be retried after a failure at any point.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from volute import storage
from volute.operators import csv_lines, daily
from volute.operators.cleaning import clean
from volute.plans.marts import STATS_TABLE
from volute.sinks.folders import replace_folder, overwrite_folder_staged
from volute.sinks.warehouse import Warehouse
from volute.sources.topic import Topic

logger = logging.getLogger(__name__)


def run_daily_batch(
    lines: DataFrame, folder: str, warehouse: Warehouse, strict: bool = False
) -> dict[str, int]:
    """Overwrite `cleaned`, `daily_stats` and `quarantine` in the folder, and reload the warehouse table.

    Returns the counts of valid and rejected lines. Fails without modifying any output if a line is invalid in `strict`
    mode, or if input with no valid readings would overwrite the output of an earlier run.
    """
    validated = csv_lines.validate_as_readings(lines)
    if strict:
        csv_lines.require_valid_lines(validated)
    if storage.exists(lines.sparkSession, f"{folder}/cleaned") or warehouse.holds(
        STATS_TABLE
    ):
        if validated.filter(F.col("reason").isNull()).isEmpty():
            raise ValueError(
                "The exports hold no reading, so the stored tables are kept."
            )

    # Collect line counts during the load, so the source is rescanned only if some lines were rejected.
    observation = Observation()
    observed = validated.observe(observation, *csv_lines.line_counts())
    refresh_from_readings(csv_lines.parse_readings(observed), folder, warehouse)
    counts = observation.get
    rejected = csv_lines.rejected_lines(validated)
    replace_folder(
        rejected if counts["rejected_lines"] else rejected.limit(0),
        f"{folder}/quarantine",
    )
    logger.info(
        "Loaded %(good_lines)d lines and quarantined %(rejected_lines)d.", counts
    )
    return counts


def refresh_from_readings(
    readings: DataFrame, folder: str, warehouse: Warehouse
) -> None:
    """Overwrite `cleaned` and `daily_stats` in the folder, and load the statistics into the warehouse.

    Cleaned rows are written from their input partitions, without a shuffle. The statistics read three columns of that
    Parquet output instead of rescanning the source.
    """
    cleaned = overwrite_folder_staged(clean(readings), f"{folder}/cleaned")
    stats = replace_folder(
        daily.compute_status_stats(cleaned).orderBy("date", "machine_status"),
        f"{folder}/daily_stats",
    )
    warehouse.replace_table(STATS_TABLE, stats)


def publish_exports(
    lines: DataFrame, topic: Topic, quarantine_path: str
) -> dict[str, int]:
    """Publish every CSV reading to the topic, with the sensors listed in its file's header.

    Blocks until all messages are written, then returns the counts of valid and rejected lines. Publishing is the last
    step, and its idempotency token is a digest of the lines and their upload times, so a retry adds no duplicates to
    a folder-backed topic.
    """
    validated = csv_lines.validate_by_header(lines)
    observation = Observation()
    digest = F.bit_xor(
        F.xxhash64("file_id", "line_no", "uploaded_at", "line_text")
    ).alias("digest")
    replace_folder(
        csv_lines.rejected_lines(
            validated.observe(observation, digest, *csv_lines.line_counts())
        ),
        quarantine_path,
    )
    counts = observation.get
    topic.publish(
        csv_lines.lines_to_messages(validated), token=f"exports {counts.pop('digest')}"
    )
    logger.info(
        "Published %(good_lines)d lines and quarantined %(rejected_lines)d.", counts
    )
    return counts
