"""Audited incremental loading of CSV deliveries, with a ledger of loaded, held and missing deliveries.

A delivery is the set of files one machine uploaded on one date. Outputs are append-only, and each append is atomic and
skips files already in that output, so a failed run loses no data and a retry creates no duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volute.operators import csv_lines
from volute.schema import READINGS_SCHEMA
from volute.sinks.batches import BatchFolder
from volute.sinks.folders import replace_folder
from volute.storage import materialize

_DELIVERY_KEY = ["machine_id", "upload_date"]
_FILE_KEY = [*_DELIVERY_KEY, "file_id"]
_COUNT_COLUMNS = ("files", "good_lines", "bad_lines")
_AUDITS_SCHEMA = "machine_id bigint, upload_date date, file_id bigint, good_lines bigint, bad_lines bigint"


class AuditedLoad:
    """Manages a folder's `readings`, `quarantine`, per-file `audits` and `ledger`. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, folder: str, max_bad_percent: float = 5):
        self.ledger_path = f"{folder}/ledger"
        self.most_bad_percent = max_bad_percent
        self.audits = BatchFolder(spark, f"{folder}/audits", _AUDITS_SCHEMA)
        self.readings = BatchFolder(
            spark,
            f"{folder}/readings",
            f"upload_date date, file_id bigint, {READINGS_SCHEMA}",
        )
        self.quarantine = BatchFolder(
            spark,
            f"{folder}/quarantine",
            f"upload_date date, {csv_lines.REJECTED_LINES}",
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Load valid lines from deliveries that pass the audit, quarantine the rest, and return the updated ledger.

        A delivery is held if it has no valid lines or too many invalid ones. If it has gained files since the last
        run, the whole delivery is re-evaluated, but readings already loaded are not rolled back.
        """
        lines = lines.withColumn("upload_date", F.col("uploaded_at").cast("date"))
        validated = csv_lines.validate_as_readings(lines)
        # Headers are neither valid nor invalid; include them so that header-only files are still counted.
        headers = lines.filter(F.col("line_no") == 0).select(*_FILE_KEY, F.lit(None))
        line_flags = validated.select(
            *_FILE_KEY, F.col("reason").isNull().alias("is_good")
        ).union(headers)
        audits = line_flags.groupBy(*_FILE_KEY).agg(
            F.count_if("is_good").alias("good_lines"),
            F.count_if(~F.col("is_good")).alias("bad_lines"),
        )
        _append(self.audits, audits.join(self.audits.read(), _FILE_KEY, "left_anti"))
        deliveries = materialize(self._judge(self.audits.read()))

        files = self.audits.read().join(
            deliveries.select(*_DELIVERY_KEY, "outcome"), _DELIVERY_KEY
        )
        files = materialize(
            files.join(
                _get_written_files(self.readings, "is_stored"), _FILE_KEY, "left"
            )
            .join(
                _get_written_files(self.quarantine, "is_quarantined"), _FILE_KEY, "left"
            )
            .withColumn("is_held", F.expr("outcome = 'held' AND is_stored IS NULL"))
        )
        flagged_files = files.filter(
            "is_quarantined IS NULL AND (is_held OR bad_lines > 0)"
        ).select(*_FILE_KEY, "is_held")
        reason = F.coalesce("reason", F.when(F.col("is_held"), "held"))
        quarantine_candidates = validated.join(
            materialize(flagged_files), _FILE_KEY
        ).withColumn("reason", reason)
        _append(
            self.quarantine,
            csv_lines.rejected_lines(quarantine_candidates, "upload_date"),
        )
        files_to_load = materialize(
            files.filter("is_stored IS NULL AND outcome = 'loaded'").select(_FILE_KEY)
        )
        _append(
            self.readings,
            csv_lines.parse_readings(
                validated.join(files_to_load, _FILE_KEY, "left_semi"), "upload_date"
            ),
        )
        return replace_folder(self._ledger(deliveries), self.ledger_path)

    def _judge(self, audits: DataFrame) -> DataFrame:
        good_lines = F.sum("good_lines")
        bad_lines = F.sum("bad_lines")
        outcome = F.when(
            (good_lines > 0)
            & (100 * bad_lines <= self.most_bad_percent * (good_lines + bad_lines)),
            "loaded",
        ).otherwise("held")
        return (
            audits.groupBy(*_DELIVERY_KEY)
            .agg(F.count("*"), good_lines, bad_lines, outcome)
            .toDF(*_DELIVERY_KEY, *_COUNT_COLUMNS, "outcome")
        )

    def _ledger(self, deliveries: DataFrame) -> DataFrame:
        """Build a row per machine and date from first to last delivery, with a running total of stored readings."""
        window = Window.partitionBy("machine_id").orderBy("upload_date")
        end_date = F.coalesce(
            F.date_sub(F.lead("upload_date").over(window), 1), "upload_date"
        )
        has_delivery = F.col("date") == F.col("upload_date")
        return (
            deliveries.join(
                self.readings.read().groupBy(*_DELIVERY_KEY).count(),
                _DELIVERY_KEY,
                "left",
            )
            .withColumns(
                {
                    "until": end_date,
                    "stored_readings": F.coalesce(
                        F.sum("count").over(window), F.lit(0)
                    ),
                }
            )
            .withColumn("date", F.explode(F.sequence("upload_date", "until")))
            .select(
                "machine_id",
                F.col("date").alias("upload_date"),
                *(
                    F.when(has_delivery, F.col(name)).otherwise(0).alias(name)
                    for name in _COUNT_COLUMNS
                ),
                F.when(has_delivery, F.col("outcome"))
                .otherwise("missing")
                .alias("outcome"),
                "stored_readings",
            )
        )


def _get_written_files(output: BatchFolder, flag_column: str) -> DataFrame:
    return output.read().select(*_FILE_KEY, F.lit(True).alias(flag_column)).distinct()


def _append(output: BatchFolder, df: DataFrame) -> None:
    output.append(df, output.count())
