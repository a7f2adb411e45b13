"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.brute_force import load_distinct_readings
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.made_up import (
    HEADER,
    create_arrow_table,
    timestamp_at,
    create_df,
    line,
    messages,
    odd_tables,
    make_payload,
)
from volute import storage
from volute.functions.status import is_normal
from volute.models.linear import LinearModel
from volute.operators.messages import decode
from volute.queries import sql_of, streams
from volute.queries.sql_parts import OBJECTS_CTE
from volute.schema import BROKEN, LIVE_SENSORS, RECOVERING
from volute.settings import BATCH_BYTES
from volute.sources.exports import stream_exports
from volute.sources.tables import read_readings, read_table
from volute.sources.topic import FolderTopic
from volute.streaming.alerts import (
    BaselineAlerts,
    BreakdownAlerts,
    DeduplicatedAlerts,
    RiskScores,
)
from volute.streaming.incidents import DowntimeIncidents, RecoveryMatches, SilenceAlerts
from volute.streaming.ingest import LandInLake, PublishReadings, ValidateMessages
from volute.streaming.job import StreamJob
from volute.streaming.live_tables import DailySummary, MachineStates, SensorWindows
from volute.streaming.status_changes import StatusChanges

QUERIES = {
    BreakdownAlerts: "breakdown_alert_stream",
    LandInLake: "stream_to_lake_job",
    ValidateMessages: "stream_invalid_messages",
    DailySummary: "stream_daily_summary",
    MachineStates: "stream_latest_machine_state",
    StatusChanges: "stream_status_changes",
    SensorWindows: "stream_sensor_windows",
    DowntimeIncidents: "stream_downtime_sessions",
    SilenceAlerts: "stream_silence_alerts",
    RecoveryMatches: "stream_recovery_match",
    BaselineAlerts: "stream_baseline_alerts",
}


def publish_messages(job: StreamJob, rows: list[dict]) -> DataFrame:
    """Append messages to a topic in the job's directory and return its streaming DataFrame."""
    topic_dir = Path(job.folder.removeprefix("file:"), "input")
    topic_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table("topic_messages", rows),
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
    )
    return FolderTopic(job.spark, str(topic_dir)).stream()


def crash_before_commit(job: StreamJob, stream: DataFrame) -> None:
    """Fail a job after it writes a micro-batch but before Spark commits the batch to the checkpoint."""

    def write_then_fail(batch: DataFrame, batch_id: int) -> None:
        type(job).write(job, batch, batch_id)
        raise OSError("power cut")

    job.write = write_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)


@pytest.fixture(scope="module")
def restarted(
    request, strained, odd_dir, tmp_path_factory
) -> Iterator[dict[type, Future]]:
    """Yield a future per selected job that processes the edge-case messages in three runs, crashing once in run two."""

    def run_with_restarts(job_type: type[StreamJob], job_dir: Path) -> StreamJob:
        rows = odd_tables()["topic_messages"]
        for run_index, batch_rows in enumerate([rows[:170], rows[170:420], rows[420:]]):
            job = job_type(strained, str(job_dir))
            if hasattr(job, "learn"):
                job.learn(read_readings(strained, odd_dir).where(F.lit(run_index == 0)))
            stream = publish_messages(job, batch_rows)
            if run_index == 1:
                crash_before_commit(job_type(strained, str(job_dir)), stream)
            job.catch_up(stream)
        return job

    items = [item for item in request.session.items if "restarted" in item.fixturenames]
    job_types = dict.fromkeys(item.callspec.params["job_type"] for item in items)
    pool = ThreadPoolExecutor(5)
    yield {
        job_type: pool.submit(
            run_with_restarts, job_type, tmp_path_factory.mktemp(job_type.name)
        )
        for job_type in job_types
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job_type", QUERIES)
def test_batching_and_restarts_do_not_change_results(restarted, odd_dir, job_type):
    assert_same_rows(
        restarted[job_type].result().output.read(),
        run_sql(sql_of(QUERIES[job_type]), odd_dir),
    )


@pytest.mark.parametrize("job_type", [BreakdownAlerts, LandInLake])
def test_non_object_payloads_are_quarantined_unchanged_exactly_once(
    restarted, odd_dir, job_type
):
    expected = run_sql(
        f"WITH {OBJECTS_CTE} FROM topic_messages ANTI JOIN objects USING (message_id)",
        odd_dir,
    )
    assert_same_rows(restarted[job_type].result().quarantine.read(), expected)


@pytest.mark.parametrize("job_type", [ValidateMessages])
def test_every_message_is_routed_to_valid_or_invalid_output(
    restarted, odd_dir, job_type
):
    job = restarted[job_type].result()
    all_messages = (
        job.valid.read().drop("arrived_at").union(job.output.read().drop("reason"))
    )
    assert_same_rows(
        all_messages,
        run_sql("SELECT message_id, machine_id, payload FROM topic_messages", odd_dir),
    )


@pytest.mark.parametrize("job_type", [DeduplicatedAlerts])
def test_duplicate_messages_raise_one_alert(restarted, odd_dir, job_type):
    broken_sql = f"""WITH {OBJECTS_CTE} SELECT message_id, machine_id, coalesce("timestamp", ''), payload
        FROM objects WHERE machine_status = 'BROKEN'"""
    dedup_keys = {
        message_id: tuple(content)
        for message_id, *content in to_tuples(run_sql(broken_sql, odd_dir))
    }
    alerts = to_tuples(restarted[job_type].result().output.read())
    assert sorted(
        (machine_id, ts, dedup_keys[message_id][2])
        for machine_id, ts, message_id in alerts
    ) == sorted(set(dedup_keys.values()))


@pytest.mark.parametrize("job_type", [RiskScores])
def test_streaming_risk_scores_use_model_saved_on_first_run(
    restarted, odd_dir, job_type
):
    job = restarted[job_type].result()
    model = LinearModel.load(job.spark, job.model_path)
    normal_readings = decode(
        read_table(job.spark, odd_dir, "topic_messages"), LIVE_SENSORS
    ).where(is_normal())
    assert any(model.weights)
    assert_same_rows(
        job.output.read(),
        model.risks(normal_readings.select("message_id", "machine_id", "sensors")),
    )


def test_streaming_risk_is_higher_in_half_hour_before_breakdown(spark, sample_dir):
    timestamps = decode(read_table(spark, sample_dir, "topic_messages")).select(
        "message_id", "ts"
    )
    scores = (
        streams.stream_model_scoring(spark, sample_dir)
        .join(timestamps, "message_id")
        .toPandas()
    )
    breakdowns = (
        load_distinct_readings(sample_dir)
        .query("machine_status == @BROKEN")
        .ts.rename("broke_at")
        .reset_index()
    )
    pairs = scores.merge(breakdowns, on="machine_id")
    pre_breakdown_ids = pairs[
        (pairs.broke_at - pairs.ts).between(pd.Timedelta("1s"), pd.Timedelta("30min"))
    ].message_id
    baseline_risk, pre_breakdown_risk = scores.risk.groupby(
        scores.message_id.isin(pre_breakdown_ids)
    ).mean()
    assert 0 <= baseline_risk < pre_breakdown_risk <= 1


def test_strict_mode_fails_on_non_object_payload(spark, tmp_path, capsys):
    job = BreakdownAlerts(spark, str(tmp_path), strict=True, echo=True)
    assert (
        job.catch_up(
            publish_messages(job, messages([make_payload(0, BROKEN, sensor_00="ERR")]))
        ).count()
        == 1
    )
    assert f"timestamp: {timestamp_at(0)}" in capsys.readouterr().out
    with pytest.raises(StreamingQueryException, match="message 1 is no JSON object"):
        job.catch_up(publish_messages(job, messages(["{"], first=1)))


def test_replay_after_restart_does_not_duplicate_alert(spark, tmp_path):
    job = DeduplicatedAlerts(spark, str(tmp_path))
    broken_payload = make_payload(0, BROKEN)
    job.catch_up(publish_messages(job, messages([broken_payload])))
    next_batch = messages(
        [broken_payload, make_payload(0, BROKEN, sensor_00=1)], 10**5
    ) + messages([broken_payload], 10**6, machine_id=2)
    assert_same_rows(
        job.catch_up(publish_messages(job, next_batch)).drop("timestamp"),
        [(1, 0), (1, 10**5 + 1), (2, 10**6)],
    )


def test_late_message_merges_two_incidents(spark, tmp_path):
    job = DowntimeIncidents(spark, str(tmp_path))
    first_batch = messages(
        [
            make_payload(0, RECOVERING),
            make_payload(10, BROKEN),
            make_payload(15.5, RECOVERING),
        ]
    )
    assert job.catch_up(publish_messages(job, first_batch)).count() == 3
    late_batch = messages(
        [
            make_payload(5, RECOVERING),
            make_payload(0, BROKEN),
            make_payload(-1, RECOVERING),
        ],
        first=3,
    )
    assert_same_rows(
        job.catch_up(publish_messages(job, late_batch)),
        [
            (1, timestamp_at(-1), timestamp_at(10), 4, 2),
            (1, timestamp_at(15.5), timestamp_at(15.5), 1, 0),
        ],
    )


def test_silence_alert_stays_open_until_messages_resume(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path))
    assert (
        job.catch_up(
            publish_messages(job, messages([None]) + messages([None], 3, machine_id=2))
        ).count()
        == 0
    )
    assert to_tuples(
        job.catch_up(publish_messages(job, messages([None], 4, machine_id=2)))
    ) == [(1, timestamp_at(0), None)]
    assert to_tuples(job.catch_up(publish_messages(job, messages([None], 6)))) == [
        (1, timestamp_at(0), timestamp_at(6))
    ]


def test_silence_alert_is_retracted_when_late_messages_fill_gap(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path))
    assert (
        job.catch_up(
            publish_messages(
                job, messages([None]) + messages([None] * 10, machine_id=2)
            )
        ).count()
        == 1
    )
    assert (
        job.catch_up(publish_messages(job, messages([None] * 9, first=1))).count() == 0
    )


@pytest.mark.parametrize(
    ("kind", "order"), [(StatusChanges, "message_id"), (SilenceAlerts, "arrived_at")]
)
def test_unordered_files_are_replayed_in_order_in_bounded_batches(
    spark, odd_dir, tmp_path, kind, order
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES.key, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = kind(session, str(tmp_path)).replay(
        read_table(session, odd_dir, "topic_messages"), order
    )
    assert_same_rows(result, run_sql(sql_of(QUERIES[kind]), odd_dir))
    assert (tmp_path / "checkpoint" / "commits" / "3").exists()


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    for provider in ("RocksDB", "HDFSBacked"):
        job = DailySummary(session, str(tmp_path / provider))
        job.catch_up(publish_messages(job, messages([make_payload(0)])))
        assert (
            f"{provider}StateStoreProvider"
            in (tmp_path / provider / "checkpoint" / "offsets" / "0").read_text()
        )
        assert "RocksDB" not in session.conf.get(key)
        session.conf.set(key, session.conf.get(key))


def test_uncommitted_batch_is_never_consumed(spark, tmp_path, monkeypatch):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    job = BreakdownAlerts(spark, str(tmp_path / "job"))
    broken_messages = create_df(
        spark, "topic_messages", messages([make_payload(0, BROKEN)])
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(storage, "move")
        topic.publish(broken_messages, token="first")
    assert (
        list((tmp_path / "topic").rglob("*.parquet"))
        and job.catch_up(topic.stream()).count() == 0
    )
    for token in ("second", "first", "third", "first"):
        topic.publish(broken_messages, token)
    assert job.catch_up(topic.stream()).count() == 3


def test_multi_task_batch_writes_one_file_per_date_partition(spark, tmp_path):
    job = LandInLake(spark, str(tmp_path))
    for first_id in range(0, 12, 2):
        stream = publish_messages(
            job, messages([make_payload(0), make_payload(60)], first_id)
        )
    assert job.catch_up(stream).count() == 12
    assert len(list((tmp_path / "readings").rglob("*.parquet"))) == 2


def test_breakdown_goes_from_open_to_overdue_and_recovers_on_late_message(
    spark, tmp_path
):
    job = RecoveryMatches(spark, str(tmp_path))
    steps = [
        (
            messages(
                [make_payload(0, BROKEN), make_payload(0), make_payload(60, RECOVERING)]
            ),
            None,
            "open",
        ),
        (messages([make_payload(61, "odd")], 3, machine_id=2), None, "overdue"),
        (
            messages([make_payload(61), make_payload(60)], 4),
            timestamp_at(60),
            "recovered",
        ),
        (messages([make_payload(7)], 6), timestamp_at(7), "recovered"),
    ]
    for rows, recovered_ts, outcome in steps:
        assert to_tuples(job.catch_up(publish_messages(job, rows))) == [
            (1, timestamp_at(0), recovered_ts, outcome)
        ]


def test_publisher_sends_each_file_once_across_equivalent_job_paths(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "17"
    landing_dir.mkdir(parents=True)
    lines = stream_exports(spark, str(landing_dir.parent))
    job_dir = str(tmp_path / "job")
    for name in ("monday", "monday_again"):
        (landing_dir / f"{name}.csv").write_text(
            "\n".join([HEADER, line("no label"), line(sensor_00="ERR")])
        )
        crash_before_commit(PublishReadings(spark, job_dir), lines)
        job = PublishReadings(spark, f"{job_dir}/../job/")
        rejected = job.catch_up(lines)
    assert to_tuples(rejected.select("line_no", "reason")) == [(2, "sensor")] * 2
    published = decode(job.topic.read()).select("message_id", "machine_id", "ts")
    assert_same_rows(published, [(0, 17, timestamp_at(0)), (1, 17, timestamp_at(0))])


def test_new_publisher_appends_to_non_empty_topic(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"))
    topic.publish(create_df(spark, "topic_messages", messages([make_payload(5)])))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day.csv").write_text("\n".join([HEADER, line()]))
    PublishReadings(spark, str(tmp_path / "job"), topic).catch_up(
        stream_exports(spark, str(tmp_path / "landing"))
    )
    assert_same_rows(
        decode(topic.read()).select("message_id", "ts"),
        [(0, timestamp_at(5)), (1, timestamp_at(0))],
    )
