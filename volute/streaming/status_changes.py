"""Streaming job that detects machine status changes."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.functions.status import is_known
from volute.operators import messages
from volute.operators.sequences import (
    Greatest,
    assign_range_blocks,
    with_running_aggregates,
)
from volute.storage import cached
from volute.streaming.job import StreamJob

_STATUS_REPORT_SCHEMA = (
    "machine_id bigint, message_id bigint, ts timestamp_ntz, machine_status string"
)


class StatusChanges(StreamJob):
    """Emit each change in a machine's known status, ignoring messages with out-of-order or duplicate timestamps.

    A keyed state function would process a machine's entire backlog in one task. Instead, each machine's last accepted
    message is stored in a table and prepended to the batch for a distributed prefix scan in `message_id` order.
    """

    name = "status_changes"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.accepted = self.table("accepted", _STATUS_REPORT_SCHEMA, ["machine_id"])
        self.output = self.log(
            "changes",
            "message_id bigint, machine_id bigint, ts timestamp_ntz, from_status string, to_status string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            messages.decode_timestamped_messages(stream)
            .filter(is_known())
            .select("machine_id", "message_id", "ts", "machine_status")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.accepted.read(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        with ExitStack() as stack:

            def cache(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            reports = previous_state.unionByName(
                batch.withColumn("is_new", F.lit(True))
            )
            self._record(
                assign_range_blocks(reports, "machine_id", "message_id", keep=cache),
                batch_id,
            )

    def _record(self, reports: DataFrame, batch_id: int) -> None:
        # The last accepted message has the latest timestamp, with ties broken by earliest arrival.
        report = F.struct(
            "ts", F.bitwise_not("message_id"), "message_id", "machine_status", "is_new"
        )
        with_previous = with_running_aggregates(
            reports,
            ["machine_id"],
            ["message_id"],
            before={"last": Greatest(report)},
            levels=1,
        )
        is_change = (F.col("ts") > F.col("last.ts")) & (
            F.col("machine_status") != F.col("last.machine_status")
        )
        changes = with_previous.filter(
            F.col("is_new") & (F.col("last").isNull() | is_change)
        )
        status_columns = {
            "from_status": F.col("last.machine_status"),
            "to_status": F.col("machine_status"),
        }
        self.output.append(changes.withColumns(status_columns), batch_id)

        latest_reports = reports.groupBy("machine_id").agg(F.max(report).alias("last"))
        self.accepted.upsert(
            latest_reports.filter("last.is_new").select("machine_id", "last.*"),
            batch_id,
        )
