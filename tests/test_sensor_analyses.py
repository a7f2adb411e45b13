"""Test analyses that SQL cannot express against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    LIVE,
    load_distinct_readings,
    load_normal_readings,
    z_scores,
)
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.made_up import create_df, make_reading
from volute.operators import neighbours, outliers, sketches
from volute.operators.change_points import find_optimal_boundaries
from volute.operators.correlation import compute_correlations
from volute.operators.cusum import detect_cusum_alarms
from volute.operators.neighbours import find_nearest_neighbours
from volute.queries import breakdowns, exploration, sensors
from volute.schema import BROKEN, NORMAL, READING_KEY, RECOVERING, SENSORS


@pytest.fixture(params=["odd", "sample"])
def setting(request, spark, strained, odd_dir, sample_dir):
    return (strained, odd_dir) if request.param == "odd" else (spark, sample_dir)


def test_cusum_alarms_match_sequential_reference(setting):
    expected = []
    for machine_id, scores in z_scores(
        load_normal_readings(setting[1]), setting[1]
    ).groupby("machine_id"):
        for sensor in LIVE:
            upper = lower = 0.0
            for (_, row_id), z in scores[sensor].dropna().items():
                upper = max(0.0, upper + z - 1)
                lower = max(0.0, lower - z - 1)
                if max(upper, lower) > 10:
                    expected.append(
                        (
                            machine_id,
                            sensor,
                            row_id,
                            "up" if upper > 10 else "down",
                            max(upper, lower),
                        )
                    )
                    upper = lower = 0.0
    assert expected
    assert_same_rows(sensors.sensor_cusum_alarms(*setting), expected)


def test_change_points_minimize_penalized_cost(setting):
    def compute_squared_error(points: np.ndarray) -> float:
        return ((points - points.mean()) ** 2).sum()

    normal_readings = load_normal_readings(setting[1])
    hourly = (
        normal_readings.groupby(["machine_id", normal_readings.ts.dt.floor("h")])[LIVE]
        .mean()
        .round(12)
        .stack()
        .dropna()
    )
    result = sensors.sensor_change_points(*setting).toPandas()
    segments_by_series = result.sort_values("first_hour").groupby(
        ["machine_id", "sensor"]
    )
    assert len(segments_by_series) == len(hourly.groupby(level=[0, 2])) < len(result)
    for key, series in hourly.groupby(level=[0, 2]):
        points, segments = series.to_numpy(), segments_by_series.get_group(key)
        bounds = np.cumsum([0, *segments.hour_count])
        hours = series.index.get_level_values("ts")
        assert bounds[-1] == len(points)
        assert list(zip(segments.first_hour, segments.last_hour)) == list(
            zip(hours[bounds[:-1]], hours[bounds[1:] - 1])
        )
        segment_values = np.split(points, bounds[1:-1])
        assert np.allclose(
            segments.mean_value, [values.mean() for values in segment_values]
        )
        if points.min() == points.max():
            assert len(segment_values) == 1
            continue
        penalty, min_costs = 2 * math.log(len(points)) * points.var(ddof=1), [0.0]
        for end in range(1, len(points) + 1):
            min_costs.append(
                penalty
                + min(
                    min_costs[start] + compute_squared_error(points[start:end])
                    for start in range(end)
                )
            )
        assert sum(map(compute_squared_error, segment_values)) + penalty * len(
            segment_values
        ) == pytest.approx(min_costs[-1], rel=1e-7)


def test_pruning_preserves_optimal_boundaries_for_long_series():
    rng = np.random.default_rng(3)
    series = [
        rng.normal(
            rng.normal(scale=scale, size=length)[np.arange(length) // segment_length]
        ).round(digits)
        for length, segment_length in ((700, 90), (611, 7), (400, 400))
        for scale in (0.5, 3)
        for digits in (0, 6)
    ]
    for points, bounds in zip(series, find_optimal_boundaries(series)):
        penalty = 2 * math.log(len(points)) * points.var(ddof=1)
        sums = np.cumsum([0, *points])
        min_costs = np.zeros(len(sums))
        for end in range(1, len(sums)):
            min_costs[end] = (
                penalty
                + (
                    min_costs[:end]
                    - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
                ).min()
            )
        assert (
            penalty - np.diff(sums[bounds]) ** 2 / np.diff(bounds)
        ).sum() == pytest.approx(min_costs[-1])


def test_small_sustained_shift_alarms_at_regular_intervals_across_blocks(spark):
    values = pd.Series(np.arange(9000) < 4450, dtype=float)
    excess = (1 - values.mean()) / values.std() - 1
    step = math.ceil(10 / excess)
    rows = [make_reading(row_id, sensor_00=value) for row_id, value in values.items()]
    alarms = detect_cusum_alarms(create_df(spark, "readings", rows))
    assert_same_rows(
        alarms,
        [
            (1, "sensor_00", row_id, "up", step * excess)
            for row_id in range(step - 1, 4450, step)
        ],
    )


def test_splitting_dense_periods_does_not_change_outliers(odd_readings, odd_dir):
    expected = run_sql(sensors.ROLLING_SENSOR_OUTLIERS_SQL, odd_dir)
    assert_same_rows(
        outliers.detect_rolling_outliers(odd_readings, task_rows=40), expected
    )


def test_correlation_is_numerically_stable_with_large_offset_and_unpaired_spike(
    strained,
):
    rows = [make_reading(0, sensor_00=1e15, sensor_02=-1e9)]
    rows += [
        make_reading(
            row_id, sensor_00=1e9 + row_id, sensor_01=-row_id / 4, sensor_02=0.1
        )
        for row_id in range(1, 100)
    ]
    actual = compute_correlations(create_df(strained, "readings", rows)).where(
        "'sensor_01' IN (sensor_a, sensor_b)"
    )
    assert_same_rows(
        actual,
        [
            (1, "sensor_00", "sensor_01", 99, -1.0),
            (1, "sensor_01", "sensor_02", 99, None),
        ],
    )


def test_quantile_rank_error_is_within_half_a_percent(setting):
    normal_readings = load_normal_readings(setting[1])[list(SENSORS)]
    actual = to_tuples(sensors.approx_sensor_quantiles(*setting))
    assert (
        len(actual)
        == (normal_readings.groupby("machine_id").count() > 0).to_numpy().sum()
    )
    for machine_id, sensor, count, *estimates in actual:
        values = normal_readings.loc[machine_id, sensor].dropna()
        assert count == len(values)
        assert [values.min(), *estimates, values.max()] == sorted(
            [values.min(), *estimates, values.max()]
        )
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_approx_distinct_counts_are_within_five_percent(setting):
    melted = (
        load_distinct_readings(setting[1]).melt("ts", list(SENSORS), "sensor").dropna()
    )
    periods = {
        "day": melted.ts.dt.date,
        "month": melted.ts.dt.to_period("M").dt.start_time.dt.date,
    }
    expected = {
        (sensor, "all", None): count
        for sensor, count in melted.groupby("sensor").value.nunique().items()
    }
    for grain, starts in periods.items():
        counts = melted.groupby(["sensor", starts]).value.nunique()
        expected |= {
            (sensor, grain, start): count for (sensor, start), count in counts.items()
        }
    actual = {
        tuple(key): count
        for *key, count in to_tuples(sensors.approx_distinct_sensor_values(*setting))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_zero_and_negative_zero_count_as_one_distinct_value(spark):
    readings = create_df(
        spark,
        "readings",
        [make_reading(0, sensor_00=0.0), make_reading(1, sensor_00=-0.0)],
    )
    assert (
        to_tuples(sketches.distinct_values(readings).select("distinct_values"))
        == [(1,)] * 3
    )


def test_stratified_sample_keeps_rare_statuses_and_downsamples_common_ones(setting):
    rates = {NORMAL: 0.01, RECOVERING: 0.1}
    statuses = load_distinct_readings(setting[1]).machine_status.to_dict()
    sample = to_tuples(exploration.status_stratified_sample(*setting).drop("ts"))
    assert len(set(sample)) == len(sample)
    for *key, status, weight in sample:
        assert (status, weight) == (statuses[tuple(key)], 1 / rates.get(status, 1))
    sample_counts = Counter((machine_id, status) for machine_id, _, status, _ in sample)
    for (machine_id, status), count in Counter(
        (key[0], status) for key, status in statuses.items()
    ).items():
        mean = count * rates.get(status, 1)
        assert abs(sample_counts[machine_id, status] - mean) <= (
            3 + 5 * math.sqrt(mean) if status in rates else 0
        )


def test_stratified_sample_depends_on_seed_but_not_row_order(sample_readings):
    def get_sampled_keys(readings, seed):
        return set(
            to_tuples(
                sketches.stratified_sample(readings, seed=seed).select(*READING_KEY)
            )
        )

    assert (
        get_sampled_keys(sample_readings.orderBy(F.desc("ts")), 0)
        == get_sampled_keys(sample_readings, 0)
        != get_sampled_keys(sample_readings, 1)
    )


def compute_recall(actual: pd.DataFrame, points: pd.DataFrame) -> float:
    """Validate ranks, uniqueness and distances, then return the fraction of neighbours in the true top five."""
    matrix = points.to_numpy()
    distances = np.array([np.linalg.norm(matrix - point, axis=1) for point in matrix])
    np.fill_diagonal(distances, np.inf)
    actual = actual.sort_values([*READING_KEY, "position"])
    query_idx = points.index.get_indexer(pd.MultiIndex.from_frame(actual[READING_KEY]))
    neighbour_idx = points.index.get_indexer(
        pd.MultiIndex.from_frame(actual[["other_machine_id", "other_row_id"]])
    )
    k = min(5, len(points) - 1)
    assert list(actual.position) == list(range(1, k + 1)) * len(points)
    assert len(set(zip(query_idx, neighbour_idx))) == len(actual)
    assert np.allclose(
        actual.distance, distances[query_idx, neighbour_idx], rtol=1e-9, atol=1e-9
    )
    assert (np.diff(actual.distance.to_numpy().reshape(-1, k)) >= 0).all()
    return (actual.distance <= np.sort(distances)[query_idx, k - 1] + 1e-9).mean()


def test_similar_breakdowns_finds_nearest_pre_breakdown_profiles(setting):
    rows = load_distinct_readings(setting[1])
    anchors = rows.index[rows.machine_status == BROKEN]
    means = [
        rows.loc[(machine_id, row_id - 30) : (machine_id, row_id - 1), LIVE].mean()
        for machine_id, row_id in anchors
    ]
    profiles = z_scores(pd.DataFrame(means, anchors), setting[1]).fillna(0.0)
    assert (
        compute_recall(breakdowns.similar_breakdowns(*setting).toPandas(), profiles)
        >= 0.9
    )


@pytest.mark.parametrize(
    ("size", "options", "least"),
    [(1500, {}, 0.9), (600, {"reach": 1.0}, 1.0), (3, {}, 1.0)],
)
def test_finds_neighbours_across_cells_when_a_third_of_points_are_identical(
    spark, monkeypatch, size, options, least
):
    monkeypatch.setattr(neighbours, "_MOST_PARTS", 12)
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(8, 20))[rng.integers(8, size=size)] * 2 + rng.normal(
        size=(size, 20)
    )
    matrix[::3] = 0.0
    points = pd.DataFrame(
        matrix, pd.MultiIndex.from_product([[1], range(size)], names=READING_KEY)
    )
    points_df = spark.createDataFrame(
        points.index.to_frame().assign(point=matrix.tolist())
    )
    assert (
        compute_recall(
            find_nearest_neighbours(points_df, cell_size=16, **options).toPandas(),
            points,
        )
        >= least
    )
