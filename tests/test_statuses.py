"""Test cleaning, daily aggregates and breakdown context windows against hand-computed results."""

import math
from datetime import date

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.made_up import timestamp_at, create_df, make_reading
from volute.operators import context, daily, profiling, status_history
from volute.operators.cleaning import clean
from volute.schema import BROKEN, NORMAL, RECOVERING

DAY = date(2024, 3, 9)


def test_clean_fills_missing_sensor_values_and_flags_non_normal_statuses(strained):
    rows = [
        make_reading(0, sensor_00=math.nan, sensor_15=1.0),
        make_reading(210, None, sensor_00=-math.inf),
        make_reading(2, "normal", ts=None),
    ]
    cleaned = clean(create_df(strained, "readings", rows))
    assert "sensor_15" not in cleaned.columns
    assert_same_rows(
        cleaned.select("row_id", "sensor_00", "date", "hour", "is_anomaly"),
        [
            (0, 0.0, DAY, 23, 0),
            (210, -math.inf, date(2024, 3, 10), 2, 1),
            (2, 0.0, None, None, 1),
        ],
    )
    assert_same_rows(clean(cleaned), cleaned)


def test_sensor_columns_are_identified_by_prefix(spark):
    readings = create_df(spark, "readings", [make_reading(0)]).select(
        "ts", "machine_status"
    )
    null_double = F.lit(None).cast("double")
    cleaned = clean(
        readings.withColumns({"sensor_flow": null_double, "pressure": null_double})
    )
    assert to_tuples(cleaned.select("sensor_flow", "pressure")) == [(0.0, None)]


def test_null_timestamps_are_included_in_stats_but_excluded_from_summary(spark):
    rows = [
        make_reading(0),
        make_reading(1, BROKEN),
        make_reading(2, None),
        make_reading(3, RECOVERING, ts=None),
    ]
    stats = daily.compute_status_stats(clean(create_df(spark, "readings", rows)))
    assert_same_rows(
        stats,
        [
            (DAY, NORMAL, 1, 0, 0.0, 0),
            (DAY, BROKEN, 1, 1, 100.0, 1),
            (DAY, None, 1, 1, 100.0, 0),
            (None, RECOVERING, 1, 1, 100.0, 0),
        ],
    )
    assert to_tuples(daily.summarize_breakdowns(stats)) == [(DAY, 3, 1, 0, 33.3333)]


def test_breakdown_rate_rounds_half_up_and_is_null_without_readings(spark):
    rates = spark.range(1).selectExpr(
        *map(daily.rate_sql, ("1", "3", "0"), ("128", "80000", "0"))
    )
    assert to_tuples(rates) == [(0.7813, 0.0038, None)]


def test_status_distribution_excludes_nulls_and_breaks_ties_by_code_point(strained):
    statuses = ["b", "b", "\U0001f527", "Ａ", "", None]
    distribution = profiling.status_distribution(
        create_df(
            strained, "readings", [make_reading(0, status) for status in statuses]
        )
    )
    assert_same_rows(
        distribution,
        [
            ("b", 2, 40.0, 1),
            ("", 1, 20.0, 2),
            ("Ａ", 1, 20.0, 3),
            ("\U0001f527", 1, 20.0, 4),
        ],
    )


def test_sensor_is_dead_when_all_values_are_missing_or_threshold_is_reached(spark):
    rows = [
        make_reading(0, sensor_00=0.0),
        make_reading(1, sensor_00=math.nan),
        make_reading(0, machine_id=2),
    ]
    readings = create_df(spark, "readings", rows)
    is_first_sensor = F.col("sensor") == "sensor_00"
    assert to_tuples(profiling.find_dead_sensors(readings).filter(is_first_sensor)) == [
        (2, "sensor_00", 1, False)
    ]
    assert (
        profiling.find_dead_sensors(readings, missing_share=0.5)
        .filter(is_first_sensor)
        .filter("fleet_wide")
        .count()
        == 2
    )


def test_context_windows_are_inclusive_clipped_to_log_and_partitioned_by_machine(spark):
    statuses = {2: BROKEN, 5: None, 7: RECOVERING, 8: RECOVERING, 38: BROKEN}
    rows = [
        make_reading(row_id, statuses.get(row_id, NORMAL))
        for row_id in range(40)
        if row_id != 35
    ]
    readings = create_df(
        spark, "readings", rows * 2 + [make_reading(1, RECOVERING, machine_id=2)]
    )
    assert_same_rows(
        context.before_breakdown(readings).select("anchor_row_id", "row_id"),
        [(2, 0), (2, 1), (2, 2), (38, 33), (38, 34), (38, 36), (38, 37), (38, 38)],
    )
    assert_same_rows(
        context.around_breakdown(readings).select("anchor_row_id", "row_id"),
        [(2, 2), (2, 5), (2, 7), (38, 8), (38, 38)],
    )


def test_handles_row_ids_at_int64_limits(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    row_ids = [min_id, min_id + 1, max_id - 1, max_id]
    readings = create_df(
        spark,
        "readings",
        [make_reading(0, BROKEN) | {"row_id": row_id} for row_id in row_ids],
    )
    assert context.around_breakdown(readings).count() == 8
    assert sorted(to_tuples(profiling.get_first_rows(readings).select("row_id"))) == [
        (row_id,) for row_id in row_ids
    ]
    assert to_tuples(status_history.count_transitions(readings)) == [
        (BROKEN, BROKEN, 2, 100.0)
    ]


def test_recovery_ends_at_next_normal_reading_regardless_of_gap(strained):
    rows = [
        make_reading(0, BROKEN),
        make_reading(1, RECOVERING),
        make_reading(900, BROKEN),
        make_reading(901, "odd"),
    ]
    rows += [
        make_reading(10**6, ts=timestamp_at(899.99)),
        make_reading(10**6 + 1, BROKEN, ts=None),
        make_reading(10**7, RECOVERING),
    ]
    recoveries = status_history.compute_recovery_durations(
        create_df(strained, "readings", rows)
    ).drop("broken_ts", "normal_ts")
    expected = [
        (1, 0, 10**6, 1, 1, 53999),
        (1, 900, 10**6, 0, 0, 0),
        (1, 10**6 + 1, None, 1, 0, None),
    ]
    assert_same_rows(recoveries, expected)
