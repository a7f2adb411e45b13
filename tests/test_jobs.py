"""Tests for batch jobs as a scheduler runs them: on real files, with reruns and failure recovery."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.made_up import (
    HEADER,
    timestamp_at,
    make_delivery,
    make_export_lines,
    create_df,
    line,
    make_reading,
)
from volute import storage
from volute.cli import main
from volute.plans import daily_batch, marts
from volute.plans.audited_load import AuditedLoad
from volute.plans.corrections import CleanedTable, DailyStatsTable
from volute.plans.report import SECTIONS
from volute.queries import sql_of
from volute.schema import BROKEN, NORMAL, RECOVERING
from volute.sinks.folders import DatePartitionedFolder
from volute.sinks.warehouse import Warehouse
from volute.sources.tables import read_readings, read_table
from volute.sources.topic import FolderTopic
from volute.streaming.alerts import BaselineAlerts, BreakdownAlerts
from volute.streaming.live_tables import DailySummary

SATURDAY, SUNDAY, MONDAY = (date(2024, 3, day) for day in (9, 10, 11))


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create a landing directory with a synthetic export of three readings and one deliberately corrupt line."""
    folder = tmp_path / "landing" / "17"
    folder.mkdir(parents=True)
    lines = [
        HEADER,
        line(0),
        line(1, timestamp_at(1), BROKEN),
        line(2, "", RECOVERING),
        line(3, sensor_00="ERR"),
    ]
    (folder / "saturday.csv").write_text("\n".join(lines))
    return folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path.name, str(tmp_path / "the team's warehouse"))


def run(*args: str, warehouse: Warehouse | None = None, **options: object) -> int:
    if warehouse:
        options |= {"warehouse": warehouse.location, "database": warehouse.database}
    return main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_daily_batch_overwrites_outputs_and_updates_views(
    spark, landing, warehouse, tmp_path, caplog
):
    job_options = {"exports": landing, "out": tmp_path / "out", "warehouse": warehouse}
    assert run("daily-batch", "--strict", **job_options) == 1
    with caplog.at_level(logging.INFO):
        assert run("daily-batch", **job_options) == 0
    assert "Loaded 3 lines and quarantined 1." in caplog.messages

    # A new Spark application may start with an empty catalog.
    spark.sql(f"DROP TABLE {warehouse.name_of(marts.STATS_TABLE)}")
    assert run("views", warehouse=warehouse) == 0
    assert warehouse.read(marts.STATS_TABLE).count() == 3
    assert to_tuples(warehouse.read(marts.SUMMARY_VIEW)) == [(SATURDAY, 2, 1, 0, 50.0)]

    (landing / "saturday.csv").write_text(
        "\n".join([HEADER, line(0, timestamp_at(60))])
    )
    assert run("daily-batch", **job_options) == 0
    assert to_tuples(warehouse.read(marts.SUMMARY_VIEW)) == [(SUNDAY, 1, 0, 0, 0.0)]
    assert [
        len(pq.read_table(job_options["out"] / name))
        for name in ("cleaned", "daily_stats", "quarantine")
    ] == [1, 1, 0]


def test_missing_or_invalid_input_preserves_previous_outputs(
    spark, landing, warehouse, tmp_path
):
    def list_output_files() -> set[Path]:
        return {*(tmp_path / "out").rglob("*"), *Path(warehouse.location).rglob("*")}

    job_options = {"out": tmp_path / "out", "warehouse": warehouse}
    assert run("daily-batch", exports=landing, **job_options) == 0
    files_before = list_output_files()
    (tmp_path / "empty").mkdir()
    (tmp_path / "header.csv").write_text(HEADER)
    for exports in ("absent", "empty", "header.csv"):
        assert run("daily-batch", exports=tmp_path / exports, **job_options) == 1
    assert run("daily-batch", "--strict", exports=landing, **job_options) == 1
    assert run("audited-load", exports=tmp_path / "empty", out=job_options["out"]) == 1
    assert (
        list_output_files() == files_before
        and warehouse.read(marts.STATS_TABLE).count() == 3
    )


def test_failure_during_cleaning_preserves_existing_table(
    spark, landing, warehouse, tmp_path, monkeypatch
):
    job_options = {"exports": landing, "out": tmp_path / "out", "warehouse": warehouse}
    assert run("daily-batch", **job_options) == 0
    monkeypatch.setattr(
        daily_batch, "clean", lambda df: df.filter("assert_true(row_id < 2) IS NULL")
    )
    assert run("daily-batch", **job_options) == 1
    assert len(pq.read_table(job_options["out"] / "cleaned")) == 3


def test_attach_marts_exposes_summary_in_new_session(
    spark, landing, warehouse, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        marts.attach_marts(warehouse)
    assert (
        run("daily-batch", exports=landing, out=tmp_path / "out", warehouse=warehouse)
        == 0
    )
    marts.publish_views(warehouse)
    assert "the views end with this application" in caplog.text

    # Simulate a new Spark application starting with an empty catalog.
    spark.sql(f"DROP TABLE {warehouse.name_of(marts.STATS_TABLE)}")
    reader = Warehouse(spark.newSession(), "dashboard", warehouse.location)
    for _ in range(2):
        assert to_tuples(marts.attach_marts(reader)) == [(SATURDAY, 2, 1, 0, 50.0)]
    reader.replace_view(
        marts.STAGING_VIEW, f"SELECT * FROM {reader.name_of(marts.STATS_TABLE)}"
    )
    with pytest.raises(ValueError, match="disagree"):
        marts.reconcile_layers(reader)


def test_publish_is_exactly_once_after_failure_at_any_step(
    spark, landing, tmp_path, monkeypatch
):
    job_options = {
        "exports": landing,
        "topic": tmp_path / "topic",
        "out": tmp_path / "out",
    }
    for module, attr_name in (
        (daily_batch, "replace_folder"),
        (storage, "move"),
        (daily_batch, "logger"),
    ):
        with monkeypatch.context() as patch:
            patch.delattr(module, attr_name)
            assert run("publish", **job_options) == 1
    assert run("publish", **job_options) == 0
    assert FolderTopic(spark, str(job_options["topic"])).read().count() == 3


def test_audited_load_retry_loads_each_delivery_once(spark, tmp_path, monkeypatch):
    # Each file ID is its upload time in minutes after the start. One bad line in 20 is the maximum allowed error rate.
    files = {
        0: [line()] * 19,
        2: ["bad"],
        2880: ["bad", *[line()] * 18],
        4320: [line()],
    }
    rows = [
        row
        for file_id, lines in files.items()
        for row in make_export_lines(file_id, [HEADER, *lines])
    ]
    lines_df = create_df(spark, "export_lines", rows)
    job = AuditedLoad(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(AuditedLoad, "_ledger")
        job.load(lines_df.filter("file_id < 4000"))
    expected_audit_rows = [
        (2, 19, 1, "loaded", 19),
        (0, 0, 0, "missing", 19),
        (1, 18, 1, "held", 19),
        (1, 1, 0, "loaded", 20),
    ]
    assert_same_rows(
        job.load(lines_df),
        [
            (1, date(2024, 3, day), *row)
            for day, row in enumerate(expected_audit_rows, 9)
        ],
    )
    assert_same_rows(
        job.quarantine.read().groupBy("reason").count(),
        [("field_count", 2), ("held", 18)],
    )


def test_pipeline_resumes_after_failed_stage_without_double_counting(
    landing, warehouse, tmp_path, monkeypatch
):
    job_options = {"exports": landing, "out": tmp_path / "out", "warehouse": warehouse}
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "replace_table")
        assert run("end-to-end", **job_options) == 1
    (landing / "sunday.csv").write_text(
        "\n".join([HEADER, line(4, timestamp_at(60), RECOVERING)])
    )
    for _ in range(2):
        assert run("end-to-end", **job_options) == 0
        assert to_tuples(warehouse.read(marts.SUMMARY_VIEW)) == [
            (SATURDAY, 2, 1, 0, 50.0),
            (SUNDAY, 1, 0, 1, 0.0),
        ]


def test_streaming_jobs_consume_published_exports(spark, landing, tmp_path):
    topic_path, alerts_path, summary_path = (
        str(tmp_path / name) for name in ("topic", "alerts", "summary")
    )
    assert run("publish", exports=landing, topic=topic_path, out=tmp_path) == 0
    assert run("alerts", topic=topic_path, out=alerts_path) == 0
    assert (
        run(
            "stream",
            "daily_summary",
            "--option",
            "maxFilesPerTrigger",
            "1",
            topic=topic_path,
            out=summary_path,
        )
        == 0
    )
    assert to_tuples(
        BreakdownAlerts(spark, alerts_path)
        .output.read()
        .select("machine_id", "timestamp")
    ) == [(17, str(timestamp_at(1)))]
    assert to_tuples(DailySummary(spark, summary_path).output.read()) == [
        (SATURDAY, 2, 1, 0, 50.0)
    ]


def test_report_overwrites_previous_output(spark, odd_dir, landing, tmp_path):
    assert (
        run("report", readings=f"{odd_dir}/readings.parquet", out=tmp_path / "report")
        == 0
    )
    assert run("report", "--csv", readings=landing, out=tmp_path / "report") == 0
    assert [len(pq.read_table(tmp_path / "report" / name)) for name in SECTIONS] == [
        3,
        54,
        3,
        2,
        2,
        2,
        2,
        1,
    ]
    assert to_tuples(pq.read_table(tmp_path / "report" / "summary")) == [
        (3, 54, timestamp_at(0), timestamp_at(1), 60, 1, 0, 2, 2)
    ]


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    assert run("query", "time_bounds", tables=odd_dir, out=tmp_path / "bounds") == 0
    assert_same_rows(
        pq.read_table(tmp_path / "bounds"), run_sql(sql_of("time_bounds"), odd_dir)
    )


def test_corrections_command_loads_and_updates_both_tables(spark, odd_dir, tmp_path):
    input_paths = {
        "readings": f"{odd_dir}/readings.parquet",
        "deliveries": f"{odd_dir}/late_readings.parquet",
    }
    assert run("corrections", "--load", **input_paths, out=tmp_path) == 0
    cleaned_table = CleanedTable(spark, f"{tmp_path}/cleaned")
    stats_table = DailyStatsTable(spark, f"{tmp_path}/daily_stats")
    assert_same_rows(
        cleaned_table.read(), run_sql(sql_of("late_readings_upsert"), odd_dir)
    )
    assert_same_rows(
        stats_table.read(), run_sql(sql_of("incremental_daily_refresh"), odd_dir)
    )


def test_cli_trains_and_applies_models(spark, odd_dir, tmp_path):
    readings_path = f"{odd_dir}/readings.parquet"
    topic_path = f"{odd_dir}/topic_messages.parquet"
    assert (
        run("train", "missing_status", readings=readings_path, out=tmp_path / "model")
        == 0
    )
    assert {"model.json", "quality.json", "predictions"} <= {
        path.name for path in (tmp_path / "model").iterdir()
    }
    assert (
        run(
            "warn",
            "baseline_alerts",
            readings=readings_path,
            topic=topic_path,
            out=tmp_path / "job",
        )
        == 0
    )
    alerts_df = BaselineAlerts(spark, f"{tmp_path}/job").output.read()
    assert_same_rows(alerts_df, run_sql(sql_of("stream_baseline_alerts"), odd_dir))


def test_upsert_handles_out_of_order_and_replayed_batches(spark, odd_dir, tmp_path):
    table = CleanedTable(spark, str(tmp_path))
    deliveries_df = read_table(spark, odd_dir, "late_readings")
    table.load(read_readings(spark, odd_dir))
    for batch_filter in ("delivery_id >= 25", "delivery_id < 25", "true"):
        table.apply(deliveries_df.filter(batch_filter))
    assert_same_rows(table.read(), run_sql(sql_of("late_readings_upsert"), odd_dir))


def test_interrupted_merge_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    table = CleanedTable(spark, str(tmp_path))
    table.load(
        create_df(
            spark, "readings", [make_reading(0), make_reading(1), make_reading(60)]
        )
    )
    deliveries_df = create_df(
        spark,
        "late_readings",
        [make_delivery(5, make_reading(1, BROKEN, ts=timestamp_at(61)))],
    )

    def delete_partition_and_fail(folder: DatePartitionedFolder, *_) -> None:
        for file in Path(folder.path, f"date={SATURDAY}").glob("*.parquet"):
            file.unlink(missing_ok=True)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DatePartitionedFolder, "_swap_in", delete_partition_and_fail)
        table.apply(deliveries_df)
    table.apply(deliveries_df)
    expected = [(0, None, SATURDAY), (1, 5, SUNDAY), (60, None, SUNDAY)]
    assert_same_rows(table.read().select("row_id", "delivery_id", "date"), expected)


def test_interrupted_partition_move_recovers_without_duplicates(
    spark, tmp_path, monkeypatch
):
    table = CleanedTable(spark, str(tmp_path))
    original_move = storage.move
    table.load(create_df(spark, "readings", [make_reading(0), make_reading(1)]))

    def move_and_fail(*args) -> None:
        original_move(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(storage, "move", move_and_fail)
        table.apply(
            create_df(
                spark, "late_readings", [make_delivery(5, make_reading(1, BROKEN))]
            )
        )
    table.folder.finish_pending()
    assert_same_rows(table.read().select("row_id", "delivery_id"), [(0, None), (1, 5)])
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 2
    )


def test_refresh_clears_stale_partitions_and_preserves_unaffected_files(
    spark, tmp_path
):
    readings_df = create_df(
        spark, "readings", [make_reading(0), make_reading(60), make_reading(2, ts=None)]
    )
    corrections = [
        make_delivery(1, make_reading(60, BROKEN, ts=timestamp_at(1500))),
        make_delivery(2, make_reading(2, BROKEN, ts=timestamp_at(1501))),
    ]
    table = DailyStatsTable(spark, str(tmp_path))
    table.load(readings_df)
    unaffected_files = set((tmp_path / f"date={SATURDAY}").iterdir())
    table.refresh(readings_df, create_df(spark, "late_readings", corrections[:1]))
    table.refresh(
        readings_df, create_df(spark, "late_readings", corrections), after_delivery=1
    )
    assert_same_rows(
        table.read(),
        [
            (SATURDAY, NORMAL, 1, 0, 0.0, 0, False),
            (MONDAY, BROKEN, 2, 2, 100.0, 2, True),
        ],
    )
    assert set((tmp_path / f"date={SATURDAY}").iterdir()) == unaffected_files
