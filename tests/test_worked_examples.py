"""Test queries on small synthetic inputs, including edge cases, against results hand-computed from each query's spec."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.made_up import (
    HEADER,
    timestamp_at,
    make_delivery,
    make_export_lines,
    line,
    messages,
    make_payload,
    make_reading,
    write_tables,
)
from volute.functions.arrow import create_local_df
from volute.operators import precursors
from volute.queries import all_queries
from volute.schema import BROKEN, NORMAL, RECOVERING

SATURDAY = date(2024, 3, 9)
SUNDAY = date(2024, 3, 10)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
MINUTES_PER_DAY = 1440


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_duplicate_upload_requires_identical_lines_and_same_machine(run):
    csv_lines = [HEADER, line(0), line(1)]
    # Even file IDs belong to machine 1, odd file IDs to machine 2.
    files = {
        0: csv_lines,
        1: csv_lines,
        2: csv_lines,
        4: csv_lines[:2],
        6: [HEADER, line(1), line(0)],
        8: csv_lines,
    }
    lines = [
        row
        for file_id, content in files.items()
        for row in make_export_lines(file_id, content)
    ]
    assert_same_rows(
        run("csv_repeated_uploads", export_lines=lines),
        [(2, 1, timestamp_at(2), 0, 2), (8, 1, timestamp_at(8), 0, 2)],
    )


def test_invalid_statuses_are_counted_once_and_mapped_to_intended_status(run):
    corrections = {" NORMAL": NORMAL, "ＮＯＲＭＡＬ": NORMAL, "IDLE": None, None: None}
    rows = [
        make_reading(row_id, status)
        for row_id, status in enumerate(["broken", *corrections, NORMAL])
    ]
    rows += [rows[0], make_reading(0, "broken", machine_id=2)]
    assert_same_rows(
        run("garbled_statuses", readings=rows),
        [("broken", BROKEN, 2, 2), *((*pair, 1, 1) for pair in corrections.items())],
    )


def test_clock_resets_ignore_equal_timestamps_and_detect_decreases_across_gaps(run):
    timestamps = {
        0: timestamp_at(5),
        1: timestamp_at(5),
        2: None,
        9000: timestamp_at(4),
        9001: timestamp_at(4.5),
    }
    rows = [make_reading(row_id, ts=ts) for row_id, ts in timestamps.items()] * 2 + [
        make_reading(9002, machine_id=2, ts=timestamp_at(0))
    ]
    assert to_tuples(run("clock_resets", readings=rows)) == [
        (1, 9000, timestamp_at(5), timestamp_at(4), 60)
    ]


def test_late_delivery_impact_uses_only_latest_delivery_per_reading(run):
    existing_rows = [
        make_reading(0),
        make_reading(1, BROKEN),
        make_reading(1, BROKEN),
        make_reading(2),
        make_reading(3),
    ]
    late_rows = [
        make_reading(0, BROKEN),
        make_reading(0),
        make_reading(1, None),
        make_reading(7, BROKEN),
    ]
    late_rows += [
        make_reading(2, ts=timestamp_at(60)),
        make_reading(3, ts=timestamp_at(59)),
    ]
    impact = run(
        "late_delivery_impact",
        readings=existing_rows,
        late_readings=[make_delivery(*pair) for pair in enumerate(late_rows)],
    )
    assert to_tuples(impact) == [(1, 1, 4, 1, 1, 1, 1)]


def test_compaction_deduplicates_readings_into_non_overlapping_files(
    strained, tmp_path
):
    rows = [
        make_reading(row_id, machine_id=machine_id)
        for row_id in range(100, 0, -1)
        for machine_id in (3, 1, 2)
    ]
    table = all_queries()["compact_readings"](
        strained, write_tables(tmp_path, readings=rows + rows[::3])
    )
    keys_per_file = [
        to_tuples(pq.read_table(file, columns=["machine_id", "row_id"]))
        for file in sorted(table.inputFiles())
    ]
    assert len(keys_per_file) > 1
    assert sum(keys_per_file, []) == [
        (machine_id, row_id) for machine_id in (1, 2, 3) for row_id in range(1, 101)
    ]


def test_alert_latency_treats_one_minute_as_on_time_and_excludes_replays(run):
    events = [
        (0, NORMAL, -5),
        (1, NORMAL, 10),
        (2, NORMAL, 60_000),
        (3, "broken", 60_001),
        (0, NORMAL, 999_999),
    ]
    events += [(59, BROKEN, 70_000)]
    rows = [
        {
            "message_id": message_id,
            "machine_id": 1,
            "payload": make_payload(minute, status),
        }
        | {"arrived_at": timestamp_at(minute) + timedelta(milliseconds=delay_ms)}
        for message_id, (minute, status, delay_ms) in enumerate(events)
    ]
    expected = [
        (SATURDAY, False, 4, 1, 10, 60_001, 60_001),
        (SUNDAY, True, 1, 1, 70_000, 70_000, 70_000),
    ]
    assert_same_rows(run("alert_latency", topic_messages=rows), expected)


def test_reconciliation_compares_distinct_timestamps_on_days_with_messages(run):
    topic_rows = messages(
        [
            make_payload(0),
            make_payload(0),
            make_payload(1),
            make_payload(2, BROKEN),
            make_payload(3, BROKEN),
        ]
    )
    batch_rows = [
        make_reading(0),
        *(make_reading(row_id, BROKEN) for row_id in (1, 2, 59)),
        make_reading(60),
        make_reading(0, machine_id=2),
    ]
    actual = run(
        "topic_batch_reconciliation", topic_messages=topic_rows, readings=batch_rows
    )
    assert to_tuples(actual) == [(1, SATURDAY, 3, 1, 1, 2, 1)]


def test_standard_header_requires_exact_column_names_and_order(run):
    swapped_header = HEADER.replace("sensor_00,sensor_01", "sensor_01,sensor_00")
    lines = (
        make_export_lines(0, [HEADER, "x", ""])
        + make_export_lines(1, [swapped_header])
        + make_export_lines(3, ["x"], first=1)
    )
    lines += make_export_lines(2, ["Timestamp,sensor_00,sensor_99,sensor_99"])
    assert_same_rows(
        run("csv_header_check", export_lines=lines),
        [
            (0, 2, 55, 52, 0, 0, True),
            (1, 0, 55, 52, 0, 0, False),
            (2, 0, 4, 3, 54, 2, False),
            (3, 1, 0, 0, 55, 0, False),
        ],
    )


def test_type_inference_falls_back_to_string_on_one_invalid_token(run):
    csv_lines = [
        "whole,real,time,spoilt,blank",
        f"+{'9' * 18},1,{timestamp_at(0)},1.5,",
        f",{'9' * 19},,ERR,",
        "too,few",
    ]
    assert_same_rows(
        run("csv_column_types", export_lines=make_export_lines(0, csv_lines)),
        [
            ("whole", 1, 1, 0, 0, 0, "bigint"),
            ("real", 0, 1, 1, 0, 0, "double"),
            ("time", 1, 0, 0, 1, 0, "timestamp"),
            ("spoilt", 0, 0, 1, 0, 1, "string"),
            ("blank", 2, 0, 0, 0, 0, "string"),
        ],
    )


def test_rollup_counts_distinct_machines_and_distinguishes_totals_from_null_sites(run):
    rows = [
        make_reading(0, BROKEN),
        make_reading(1, RECOVERING, ts=datetime(2024, 4, 1)),
        make_reading(2, ts=None),
    ]
    rows += [make_reading(0, machine_id=2)] * 126
    rollup = to_tuples(
        run(
            "fleet_rollup",
            readings=rows,
            machines=[{"machine_id": 1, "site": "A", "pump_model": "P"}],
        )
    )
    assert len(rollup) == 3 + 2 + 3 + 2 + 3 + 2 + 2 + 1
    assert_same_rows(
        [row for row in rollup if row[0] in (3, 6, 7)],
        [
            (3, "A", None, None, 1, 2, 1, 1, 50.0),
            (3, None, None, None, 1, 126, 0, 0, 0.0),
            (6, None, None, MARCH, 2, 127, 1, 0, 0.7874),
            (6, None, None, APRIL, 1, 1, 0, 1, 0.0),
            (7, None, None, None, 2, 128, 1, 1, 0.7813),
        ],
    )


def test_worst_machines_breaks_ties_by_recovering_count_then_lowest_id(run):
    statuses_by_machine = {
        1: [BROKEN],
        2: [BROKEN],
        3: [BROKEN, RECOVERING],
        4: [BROKEN, BROKEN],
        5: [RECOVERING] * 3,
    }
    rows = [
        make_reading(*entry, machine_id=machine_id)
        for machine_id, statuses in statuses_by_machine.items()
        for entry in enumerate(statuses)
    ]
    ranking = run(
        "worst_machines",
        readings=rows + [rows[1]] * 5,
        machines=[{"machine_id": 5, "site": "A"}],
    )
    assert_same_rows(
        ranking,
        [
            (None, MARCH, 1, 4, 2, 0),
            (None, MARCH, 2, 3, 1, 1),
            (None, MARCH, 3, 1, 1, 0),
        ],
    )


def test_rolling_breakdown_rate_uses_seven_calendar_day_window(run):
    rows = [
        make_reading(0),
        make_reading(MINUTES_PER_DAY, BROKEN),
        make_reading(7 * MINUTES_PER_DAY),
        make_reading(7 * MINUTES_PER_DAY),
        make_reading(8 * MINUTES_PER_DAY),
    ]
    expected = {
        0: (1, 0, 0.0, None),
        1: (2, 1, 50.0, 0),
        7: (3, 1, 33.3333, 6),
        8: (3, 0, 0.0, 7),
    }
    actual = run("rolling_breakdown_rate", readings=rows)
    assert_same_rows(
        actual,
        [
            (1, SATURDAY + timedelta(days), *metrics)
            for days, metrics in expected.items()
        ],
    )


def test_precursor_auc_uses_thirty_row_id_lookback_and_counts_ties_as_half(run):
    values = {0: (1.0, 5.0), 9: (2.0, 5.0), 10: (2.0, 4.0), 39: (3.0, math.nan)}
    rows = [
        make_reading(row_id, sensor_00=first, sensor_01=second)
        for row_id, (first, second) in values.items()
    ]
    ranking = run(
        "precursor_ranking", readings=[*rows, rows[0], make_reading(40, BROKEN)]
    )
    assert_same_rows(ranking, [("sensor_01", 2, 0.0, 1), ("sensor_00", 4, 0.875, 2)])


def test_pair_count_is_exact_beyond_int64_range(spark):
    large_count = 10**10 + 1
    schema = "machine_id bigint, sensor int, value double, run_up bigint, calm bigint"
    counts = create_local_df(
        spark,
        [(1, 0, 1.0, 0, large_count), (1, 0, 2.0, large_count, large_count)],
        schema,
    )
    [row] = precursors.rank_by_counts(counts).collect()
    assert row.pair_count == 2 * large_count**2 > 2**63 and row.auc == pytest.approx(
        0.75
    )


def test_warning_matches_breakdown_up_to_thirty_row_ids_ahead(run):
    # One spike among 20 values lies 19 / sqrt(20), or 4.25, standard deviations from their mean.
    rows = [
        make_reading(row_id, machine_id=machine_id, sensor_00=float(row_id == 19))
        for machine_id in (1, 2)
        for row_id in range(20)
    ]
    rows += [make_reading(49, BROKEN), make_reading(50, BROKEN, machine_id=2)]
    expected = [(sigma, 2, 1, 2, 1, 0.5, 0.5) for sigma in (2, 3, 4)]
    expected += [(sigma, 0, 0, 2, 0, None, 0.0) for sigma in (5, 6)]
    assert_same_rows(run("warning_rule_backtest", readings=rows), expected)


def test_gap_fill_interpolates_by_row_id_from_finite_neighbours_only(run):
    values = {0: None, 10: 1.0, 11: math.inf, 12: math.nan, 10_010: 21.0, 10_011: None}
    filled = run(
        "sensor_gap_fill",
        readings=[
            make_reading(row_id, sensor_00=value) for row_id, value in values.items()
        ],
    )
    assert_same_rows(
        filled.filter("sensor = 'sensor_00'").drop("machine_id", "sensor"),
        [(0, None, None, None), (12, 1.0, 10, 1.004), (10_011, 21.0, 10_010, None)],
    )


def test_histogram_puts_max_value_in_last_bin_and_constant_in_first(run):
    values = [
        (0.0, NORMAL),
        (9.9, NORMAL),
        (10.0, None),
        (39.0, NORMAL),
        (40.0, BROKEN),
        (math.inf, NORMAL),
    ]
    rows = [
        make_reading(row_id, status, sensor_00=value, sensor_01=7.0)
        for row_id, (value, status) in enumerate(values)
    ]
    counts = {0: (1, 0), 4: (1, 0), 5: (0, 1), 19: (1, 1)}
    expected = [
        ("sensor_00", bin_index, 0.0, 40.0, *pair) for bin_index, pair in counts.items()
    ]
    assert_same_rows(
        run("sensor_histograms", readings=rows * 2),
        [*expected, ("sensor_01", 0, 7.0, 7.0, 4, 2)],
    )


def test_drift_weights_dates_equally_and_preserves_date_gaps(run):
    values = {0: 0.0, 59: 2.0, 60: 4.0, 3 * MINUTES_PER_DAY: 4.0}
    rows = [make_reading(row_id, sensor_00=value) for row_id, value in values.items()]
    rows += [
        make_reading(1, sensor_01=5.0),
        make_reading(5 * MINUTES_PER_DAY, BROKEN, sensor_00=99.0),
    ]
    # The daily means are 1, 4 and 4 on days 0, 1 and 3.
    assert_same_rows(
        run("sensor_drift", readings=rows), [(1, "sensor_00", 3, 1.0, 4.0, 6 / 7)]
    )


def test_correlated_sensors_are_grouped_transitively_with_at_least_thirty_readings(run):
    # Sine waves correlate as the cosine of their phase difference: |r| = 0.92 for adjacent sensors, 0.70 end to end.
    offsets = {
        "sensor_01": 0.0,
        "sensor_07": 0.4 + math.pi,
        "sensor_03": 0.8,
        "sensor_04": 1.3,
    }
    rows = [
        make_reading(row_id, machine_id=count)
        | {
            name: math.sin(math.tau * row_id / count + offset)
            for name, offset in offsets.items()
        }
        for count in (29, 30)
        for row_id in range(count)
    ]
    groups = to_tuples(run("redundant_sensor_groups", readings=rows))
    assert len(groups) == 2 * 51
    expected = [
        (30, sensor, "sensor_01", 3)
        for sensor in ("sensor_01", "sensor_03", "sensor_07")
    ]
    assert_same_rows([row for row in groups if row[3] > 1], expected)
