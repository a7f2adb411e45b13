"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_delivery, create_df, make_reading
from volute.functions.ranges import build_key_range_filter
from volute.operators import (
    baselines,
    context,
    csv_lines,
    messages,
    precursors,
    sensor_faults,
    status_history,
)
from volute.operators.readings import is_distinct
from volute.plans.corrections import DailyStatsTable
from volute.queries import exports, topic, warehouse
from volute.sinks.folders import DatePartitionedFolder
from volute.sources import tables
from volute.sources.copies import skip_copies, write_compact
from volute.sources.tables import read_readings, read_table


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df: DataFrame) -> str:
        """Execute the query and return its final physical plan with untruncated node descriptions."""
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def count_sensor_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^]]*sensor_00", plan))


def test_daily_summary_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(warehouse.daily_breakdown_summary(spark, sample_dir))
    assert "ReadSchema: struct<ts:timestamp_ntz,machine_status:string>" in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "join"), [("sample", "BroadcastHashJoin"), ("odd", "SortMergeJoin")]
)
def test_breakdown_context_uses_equi_joins_with_size_based_broadcast(
    request, plan_of, name, join
):
    plan = plan_of(
        context.around_breakdown(request.getfixturevalue(f"{name}_readings"))
    )
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {join}
    assert count_sensor_scans(plan) == 0


def test_csv_and_json_are_parsed_once_in_the_jvm(spark, sample_dir, plan_of):
    csv_plan = plan_of(exports.csv_typed_scan(spark, sample_dir))
    json_plan = plan_of(
        messages.decode_timestamped_messages(
            read_table(spark, sample_dir, "topic_messages")
        )
    )
    assert csv_plan.count("from_csv") == 1
    assert sum("from_json" in node for node in json_plan.splitlines()) == 1
    assert not re.search("Python|Arrow", csv_plan + json_plan)


def test_deduplicates_at_scan_when_duplicate_keys_fit_in_broadcast(
    spark, odd_dir, plan_of
):
    readings_df = skip_copies(read_readings(spark, odd_dir))
    assert_same_rows(
        readings_df, run_sql("SELECT DISTINCT *, true FROM readings", odd_dir)
    )
    assert "collect_set" not in plan_of(baselines.compute_baselines(readings_df))


def test_deduplication_skips_join_when_table_has_no_duplicates(
    spark, odd_dir, tmp_path, plan_of
):
    read_readings(spark, odd_dir).select(
        "machine_id", "row_id"
    ).distinct().write.parquet(str(tmp_path / "keys"))
    readings_df = skip_copies(spark.read.parquet(str(tmp_path / "keys")))
    assert is_distinct(readings_df) and "Join" not in plan_of(readings_df)


@pytest.mark.parametrize(
    "analysis",
    [precursors.signature, precursors.sensor_deviation, precursors.backtest_limits],
)
def test_sensors_are_scanned_and_shuffled_once_when_duplicates_exceed_broadcast_limit(
    odd_readings, plan_of, analysis
):
    readings_df = skip_copies(odd_readings)
    plan = plan_of(analysis(readings_df))
    assert not is_distinct(readings_df) and "Broadcast" not in plan
    assert count_sensor_scans(plan) == plan.count("partial_collect_set") == 1


def test_transitions_scan_once_and_shuffle_bitmaps(odd_readings, plan_of):
    plan = plan_of(status_history.count_transitions(odd_readings))
    assert plan.count("FileScan") == plan.count("partial_bit_or") == 1


def test_first_window_over_readings_is_partitioned_by_block(odd_readings, plan_of):
    windows = re.findall(
        r"Window .*", plan_of(sensor_faults.find_fault_runs(odd_readings))
    )
    assert re.search(r"\[machine_id#\d+L, block#\d+L\], \[row_id", windows[-1])


def test_standard_lines_avoid_shuffle_regardless_of_irregular_file_count(
    strained, odd_dir, plan_of, monkeypatch
):
    lines_df = read_table(strained, odd_dir, "export_lines")
    assert "SortMergeJoin" not in plan_of(csv_lines.validate_by_header(lines_df))

    monkeypatch.setattr(csv_lines, "_BROADCAST_FILES", 0)
    passthrough_plan, _, join_plan = plan_of(
        csv_lines.validate_by_header(lines_df)
    ).partition("SortMergeJoin")
    assert (
        "Exchange" not in passthrough_plan.partition("FileScan")[0]
        and "line_text" in passthrough_plan.partition("FileScan")[2]
    )
    assert re.search(
        r"Exchange hashpartitioning\(file_id.*\n.*\n.*Filter \(bit_get", join_plan
    )
    _, candidates_df = csv_lines._split_by_bloom_filter(
        lines_df, lines_df.filter("file_id IN (4, 5, 9)")
    )
    assert {row.file_id for row in candidates_df.collect()} == {4, 5, 9}


def test_refresh_pushes_down_key_and_date_filters(
    spark, odd_dir, tmp_path, plan_of, monkeypatch
):
    readings_df = read_readings(spark, odd_dir)
    plans = []
    deliveries_df = create_df(
        spark, "late_readings", [make_delivery(1, make_reading(0, machine_id=4))]
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_id,0\)",
        plan_of(readings_df.filter(build_key_range_filter(deliveries_df))),
    )
    monkeypatch.setattr(
        DatePartitionedFolder,
        "replace_dates",
        lambda _, df, dates: plans.append(plan_of(df)),
    )
    DailyStatsTable(spark, str(tmp_path)).refresh(readings_df, deliveries_df)
    assert (
        "GreaterThanOrEqual(ts,2024-03-09T00:00), LessThan(ts,2024-03-10T00:00)"
        in plans[0]
    )


def test_reconciliation_filters_out_dates_without_messages_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(topic.topic_batch_reconciliation(spark, sample_dir))
    assert (
        "Exchange" not in plan.partition("LeftSemi")[2].partition("FileScan")[0]
        and "LeftSemi" in plan
    )


def test_compacted_table_skips_duplicate_check_until_file_is_appended(
    strained, odd_readings, tmp_path, plan_of, monkeypatch
):
    write_compact(odd_readings, f"{tmp_path}/readings.parquet")
    with monkeypatch.context() as patch:
        patch.delattr(tables, "skip_copies")
        compacted_df = tables.read_for_statistics(strained, str(tmp_path))
    assert "collect_set" not in plan_of(baselines.compute_baselines(compacted_df))
    odd_readings.write.mode("append").parquet(f"{tmp_path}/readings.parquet")
    assert not is_distinct(tables.read_for_statistics(strained, str(tmp_path)))
    assert not is_distinct(odd_readings.withColumn("is_distinct", F.lit(True)))
