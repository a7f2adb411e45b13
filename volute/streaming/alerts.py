"""Streaming jobs that emit per-message alerts and warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute import storage
from volute.functions.sensors import sensor_name
from volute.functions.status import is_broken, is_normal
from volute.models.linear import LinearModel
from volute.models.supervised import fit_risk_model
from volute.operators import baselines, messages
from volute.operators.readings import explode_sensors
from volute.schema import BROKEN, LIVE_SENSORS, TOPIC_MESSAGES_SCHEMA
from volute.sinks.folders import replace_folder
from volute.streaming.job import StreamJob, deduplicate_stream


class BreakdownAlerts(StreamJob):
    """Emit an alert for every BROKEN message.

    Payloads that are not JSON objects are quarantined, or fail the job if `strict` is set. `echo` also prints alerts.
    """

    name = "breakdown_alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        strict: bool = False,
        echo: bool = False,
    ):
        super().__init__(spark, folder)
        self.strict, self.echo = strict, echo
        self.output = self.log("alerts", messages.ALERTS_SCHEMA)
        self.quarantine = self.log("quarantine", TOPIC_MESSAGES_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        broken_or_malformed = messages.decode(stream).filter(
            is_broken() | ~F.col("is_object")
        )
        return (
            messages.require_json_objects(broken_or_malformed)
            if self.strict
            else broken_or_malformed
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with storage.cached(batch):
            self.output.append(messages.alerts(batch), batch_id)
            self.quarantine.append(messages.get_malformed_messages(batch), batch_id)
        if self.echo:
            for row in self.output.read([batch_id]).toLocalIterator():
                print(row.alert, flush=True)


class DeduplicatedAlerts(StreamJob):
    """Emit one alert per machine and distinct BROKEN payload, no matter how late a duplicate arrives."""

    name = "deduplicated_alerts"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.log(
            "alerts", "machine_id bigint, timestamp string, message_id bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        broken = messages.decode(
            stream.filter(messages.may_contain_status(BROKEN))
        ).filter(is_broken())
        timestamp = F.coalesce("timestamp", F.lit("")).alias("timestamp")
        alerts = broken.select(
            "machine_id", timestamp, "message_id", messages.payload_digest()
        )
        return deduplicate_stream(alerts, ["machine_id", "digest"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch, batch_id)


class BaselineAlerts(StreamJob):
    """Warn when a sensor in a NORMAL message is more than `limit` standard deviations from its machine's baseline."""

    name = "baseline_alerts"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, limit: float = 4.0
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.levels_path = f"{self.folder}/levels"
        self.output = self.log(
            "warnings",
            "message_id bigint, sensor string, machine_id bigint, sensor_value double, z_score double",
        )

    def learn(self, readings: DataFrame) -> None:
        """Compute and save the baselines, unless a previous run already saved them."""
        if not storage.exists(self.spark, f"{self.levels_path}/_SUCCESS"):
            replace_folder(baselines.compute_baselines(readings), self.levels_path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            messages.decode(stream, LIVE_SENSORS)
            .filter(is_normal())
            .select("message_id", "machine_id", "sensors")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        machine_baselines = self.spark.read.schema(baselines.BASELINE_SCHEMA).parquet(
            self.levels_path
        )
        warnings = (
            explode_sensors(batch.join(machine_baselines, "machine_id"))
            .withColumn("z_score", baselines.z_score(F.col("value"), F.col("sensor")))
            .filter(F.abs("z_score") > self.limit)
            .withColumns({"sensor": sensor_name(), "sensor_value": F.col("value")})
        )
        self.output.append(warnings, batch_id)


class RiskScores(StreamJob):
    """Score each NORMAL message with the saved breakdown-risk model."""

    name = "risk_scores"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.model_path = f"{self.folder}/model.json"
        self.output = self.log(
            "scores", "message_id bigint, machine_id bigint, risk double"
        )

    def learn(self, readings: DataFrame) -> None:
        """Train and save the model, unless a previous run already saved one."""
        marker_path = f"{self.folder}/_MODEL_SAVED"
        if not storage.exists(self.spark, marker_path):
            fit_risk_model(readings).save(self.spark, self.model_path)
            storage.write_text(self.spark, marker_path, "")

    def transform(self, stream: DataFrame) -> DataFrame:
        normal = (
            messages.decode(stream, LIVE_SENSORS)
            .filter(is_normal())
            .select("message_id", "machine_id", "sensors")
        )
        return LinearModel.load(self.spark, self.model_path).risks(normal)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch, batch_id)
