"""Queries for sensor statistics, faults and correlations."""

from pyspark.sql import DataFrame, SparkSession

from volute.operators import (
    baselines,
    change_points,
    correlation,
    cusum,
    outliers,
    sensor_faults,
    sensor_stats,
    sketches,
)
from volute.queries.sql_parts import CELLS_CTE, KNOWN_STATUS
from volute.sinks.folders import replace_folder
from volute.sources.tables import read_for_statistics, read_readings
from volute.storage import scratch_path

_CORRELATIONS = f"""{CELLS_CTE},
correlations AS (
    SELECT machine_id, a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS pair_count,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
            AS correlation
    FROM normal_values a JOIN normal_values b USING (machine_id, row_id)
    WHERE a.sensor < b.sensor GROUP BY ALL HAVING count(*) >= 2
)"""


def sensor_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per sensor for the NORMAL, BROKEN and RECOVERING statuses."""
    return sensor_stats.compute_stats_by_status(read_for_statistics(spark, data_dir))


SENSOR_STATS_BY_STATUS_SQL = f"""
WITH {CELLS_CTE}
SELECT machine_status, sensor, count(*) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM finite_values WHERE {KNOWN_STATUS} GROUP BY ALL
"""


def hourly_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an hourly rollup of the readings per machine and sensor."""
    hourly_df = sensor_stats.build_hourly_rollup(read_for_statistics(spark, data_dir))
    return replace_folder(hourly_df, scratch_path(spark, "hourly"))


HOURLY_SENSOR_ROLLUP_SQL = f"""
WITH {CELLS_CTE}
SELECT machine_id, date_trunc('hour', ts) AS hour_start, sensor, count(*) AS value_count, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value,
    first(value ORDER BY ts, row_id) AS first_value, last(value ORDER BY ts, row_id) AS last_value
FROM finite_values WHERE ts IS NOT NULL GROUP BY ALL
"""


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias in each sensor's mean caused by the batch job filling missing values with 0."""
    return sensor_stats.compute_zero_fill_bias(read_readings(spark, data_dir))


ZERO_FILL_BIAS_SQL = """
WITH cells AS (
    SELECT machine_id, sensor, if(isnan(raw), NULL, raw) AS value
    FROM readings UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^sensor_')))
    WHERE sensor <> 'sensor_15' AND isinf(raw) IS NOT TRUE
)
SELECT machine_id, sensor, count(*) - count(value) AS filled_count, count(value) AS measured_count,
    count(*) FILTER (value = 0) AS true_zero_count, avg(value) AS measured_mean,
    avg(coalesce(value, 0)) AS filled_mean, filled_mean - measured_mean AS bias
FROM cells GROUP BY machine_id, sensor HAVING filled_count > 0
"""


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's drift as the linear trend of its daily mean under normal operation."""
    return sensor_stats.compute_drift(read_for_statistics(spark, data_dir))


SENSOR_DRIFT_SQL = f"""
WITH {CELLS_CTE},
days AS (
    SELECT machine_id, sensor, ts::DATE AS date, avg(value) AS mean FROM normal_values WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT machine_id, sensor, count(*) AS day_count, arg_min(mean, date) AS first_mean, arg_max(mean, date) AS last_mean,
    regr_slope(mean, date - DATE '1970-01-01') AS slope_per_day
FROM days GROUP BY ALL HAVING count(*) >= 2
"""


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram per sensor, with separate counts for normal and anomalous readings."""
    return sensor_stats.compute_histograms(read_for_statistics(spark, data_dir))


SENSOR_HISTOGRAMS_SQL = f"""
WITH {CELLS_CTE},
ranges AS (SELECT sensor, min(value) AS min_value, max(value) AS max_value FROM finite_values GROUP BY sensor)
SELECT sensor,
    if(min_value = max_value, 0, least(floor((value - min_value) / (max_value - min_value) * 20), 19))::INT AS bin,
    min_value, max_value, count(*) FILTER (machine_status = 'NORMAL') AS normal_count,
    count(*) FILTER (machine_status IS DISTINCT FROM 'NORMAL') AS anomaly_count
FROM finite_values JOIN ranges USING (sensor) GROUP BY ALL
"""


def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values by forward fill and linear interpolation, as alternatives to zero fill."""
    return sensor_faults.fill_gaps(read_readings(spark, data_dir))


SENSOR_GAP_FILL_SQL = f"""
WITH {CELLS_CTE}
SELECT gap.machine_id, gap.row_id, gap.sensor, low.value AS carried_value, low.row_id AS carried_from,
    low.value + (high.value - low.value) * (gap.row_id - low.row_id) / (high.row_id - low.row_id) AS interpolated_value
FROM (FROM cells WHERE sensor <> 'sensor_15' AND isnan(value) IS NOT FALSE) gap
ASOF LEFT JOIN live_values low
    ON low.machine_id = gap.machine_id AND low.sensor = gap.sensor AND low.row_id < gap.row_id
ASOF LEFT JOIN live_values high
    ON high.machine_id = gap.machine_id AND high.sensor = gap.sensor AND high.row_id > gap.row_id
"""


def sensor_fault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive readings in which a sensor's value was missing or stuck."""
    return sensor_faults.find_fault_runs(read_readings(spark, data_dir))


SENSOR_FAULT_RUNS_SQL = f"""
WITH {CELLS_CTE},
islands AS (
    SELECT machine_id, sensor, row_id, if(isnan(value), NULL, value) AS stuck_value,
        row_number() OVER (PARTITION BY machine_id, sensor ORDER BY row_id DESC)
            - row_number() OVER (PARTITION BY machine_id, sensor, stuck_value ORDER BY row_id DESC) AS others_after
    FROM cells WHERE sensor <> 'sensor_15'
)
SELECT machine_id, sensor, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    if(stuck_value IS NULL, 'missing', 'stuck') AS fault, count(*) AS reading_count, stuck_value,
    others_after = 0 AS is_ongoing
FROM islands GROUP BY machine_id, sensor, stuck_value, others_after HAVING count(*) >= 10
"""


def rolling_sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values more than four standard deviations from the sensor's mean over the preceding hour."""
    return outliers.detect_rolling_outliers(read_readings(spark, data_dir))


ROLLING_SENSOR_OUTLIERS_SQL = f"""
WITH {CELLS_CTE}
SELECT machine_id, row_id, sensor, value AS sensor_value, count(*) OVER history AS history_count,
    (value - avg(value) OVER history) / stddev_samp(value) OVER history AS z_score
FROM live_values WHERE ts IS NOT NULL
WINDOW history AS (
    PARTITION BY machine_id, sensor ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 30 AND min(value) OVER history < max(value) OVER history AND abs(z_score) > 4 + 1e-9
"""


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per machine under normal operation."""
    return correlation.compute_correlations(read_for_statistics(spark, data_dir))


SENSOR_CORRELATION_SQL = f"WITH {_CORRELATIONS} FROM correlations"


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each machine's redundant sensors into connected components of highly correlated pairs."""
    return correlation.find_redundant_groups(read_for_statistics(spark, data_dir))


REDUNDANT_SENSOR_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS MATERIALIZED (
    SELECT machine_id, unnest([sensor_a, sensor_b]) AS member, unnest([sensor_b, sensor_a]) AS partner
    FROM correlations WHERE pair_count >= 30 AND abs(correlation) >= 0.9
),
reached AS (
    SELECT DISTINCT machine_id, sensor, sensor AS member
    FROM cells WHERE machine_status = 'NORMAL' AND sensor <> 'sensor_15'
    UNION
    SELECT machine_id, sensor, partner FROM reached JOIN links USING (machine_id, member)
)
SELECT machine_id, sensor, min(member) AS group_sensor, count(*)::INT AS group_size FROM reached GROUP BY ALL
"""


def clipped_normal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's NORMAL mean and standard deviation after up to five three-sigma clipping iterations."""
    return baselines.compute_clipped_baseline(read_for_statistics(spark, data_dir))


_CLIPPING_PASSES = ",\n".join(f"""left_{i + 1} AS (
    FROM left_{i} WINDOW series AS (PARTITION BY machine_id, sensor)
    QUALIFY min(value) OVER series = max(value) OVER series
        OR abs(value - avg(value) OVER series) <= 3 * stddev_samp(value) OVER series
)""" for i in range(5))

CLIPPED_NORMAL_BASELINE_SQL = f"""
WITH {CELLS_CTE},
left_0 AS (SELECT machine_id, sensor, value FROM normal_values),
{_CLIPPING_PASSES},
passes AS (
    SELECT machine_id, sensor, done, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS std
    FROM ({" UNION ALL ".join(f"SELECT *, {i} AS done FROM left_{i}" for i in range(6))}) GROUP BY ALL
)
SELECT machine_id, sensor, max(size) AS value_count, min(size) AS kept_count, (count(DISTINCT size) - 1)::INT AS rounds,
    last(mean ORDER BY done) AS mean_value, last(std ORDER BY done) AS std_value
FROM passes GROUP BY ALL
"""


def sensor_cusum_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM control chart alarms for each sensor, which flag small sustained shifts."""
    return cusum.detect_cusum_alarms(read_readings(spark, data_dir))


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's hourly time series at its change points into constant-level segments."""
    return change_points.detect_level_segments(read_for_statistics(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal operating range per machine and sensor using a quantile sketch."""
    return sketches.estimate_sensor_quantiles(read_for_statistics(spark, data_dir))


def approx_distinct_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's distinct value count per day, per month and overall."""
    return sketches.distinct_values(read_readings(spark, data_dir))
