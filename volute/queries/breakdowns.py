"""Queries on status changes and sensor behaviour around breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators import context, precursors, status_history
from volute.operators.neighbours import find_nearest_neighbours
from volute.queries.sql_parts import (
    ANCHORS_CTE,
    CELLS_CTE,
    DISTINCT_READINGS_CTE,
    KNOWN_STATUS,
    LEVELS_CTE,
)
from volute.sources.tables import read_for_statistics, read_readings


def context_before_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BROKEN reading and the readings at the five preceding labels."""
    return context.before_breakdown(read_readings(spark, data_dir))


CONTEXT_BEFORE_BREAKDOWN_SQL = f"""
WITH {DISTINCT_READINGS_CTE}, {ANCHORS_CTE}
SELECT machine_id, anchor_row_id, row_id, ts, machine_status FROM anchors JOIN distinct_readings USING (machine_id)
WHERE row_id - anchor_row_id BETWEEN -5 AND 0
"""


def context_around_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-NORMAL readings from 30 labels before to 5 after each breakdown."""
    return context.around_breakdown(read_readings(spark, data_dir))


CONTEXT_AROUND_BREAKDOWN_SQL = f"""
WITH {DISTINCT_READINGS_CTE}, {ANCHORS_CTE}
SELECT machine_id, anchor_row_id, row_id, ts, machine_status FROM anchors JOIN distinct_readings USING (machine_id)
WHERE row_id - anchor_row_id BETWEEN -30 AND 5 AND machine_status IS DISTINCT FROM 'NORMAL'
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive labels."""
    return status_history.count_transitions(read_readings(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH {DISTINCT_READINGS_CTE}
SELECT a.machine_status AS from_status, b.machine_status AS to_status, count(*) AS transitions,
    count(*) * 100 / sum(count(*)) OVER (PARTITION BY a.machine_status) AS share_pct
FROM distinct_readings a JOIN distinct_readings b ON a.machine_id = b.machine_id AND a.row_id = b.row_id - 1
GROUP BY from_status, to_status
"""


def breakdown_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by their previous and next status."""
    return status_history.count_order_patterns(read_readings(spark, data_dir))


BREAKDOWN_ORDER_PATTERNS_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
run_starts AS (
    SELECT machine_id, row_id, machine_status FROM distinct_readings WHERE {KNOWN_STATUS}
    QUALIFY machine_status IS DISTINCT FROM lag(machine_status) OVER (PARTITION BY machine_id ORDER BY row_id)
),
flanked AS (
    SELECT *, lag(machine_status) OVER log AS status_before, lead(machine_status) OVER log AS status_after
    FROM run_starts WINDOW log AS (PARTITION BY machine_id ORDER BY row_id)
)
SELECT status_before, status_after, count(*) AS failures, count(DISTINCT machine_id) AS machines,
    count(*) * 100 / sum(count(*)) OVER () AS share_pct
FROM flanked WHERE machine_status = 'BROKEN' GROUP BY status_before, status_after
"""


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each machine's consecutive readings with the same status into episodes."""
    return status_history.build_episodes(read_readings(spark, data_dir))


STATUS_EPISODES_SQL = f"""
WITH {DISTINCT_READINGS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY row_id)
        - row_number() OVER (PARTITION BY machine_id, machine_status ORDER BY row_id) AS island
    FROM distinct_readings
)
SELECT machine_id, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    row_number() OVER (PARTITION BY machine_id ORDER BY min(row_id)) AS episode_no,
    machine_status, count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM islands GROUP BY machine_id, machine_status, island
"""


def recovery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downtime from each breakdown to the machine's next NORMAL reading."""
    return status_history.compute_recovery_durations(read_readings(spark, data_dir))


RECOVERY_DURATIONS_SQL = """
WITH log AS (SELECT DISTINCT machine_id, row_id, ts, machine_status FROM readings),
recoveries AS (
    SELECT broken.machine_id, broken.row_id AS broken_row_id, broken.ts AS broken_ts,
        normal.row_id AS normal_row_id, normal.ts AS normal_ts
    FROM (FROM log WHERE machine_status = 'BROKEN') broken
    ASOF LEFT JOIN (FROM log WHERE machine_status = 'NORMAL') normal
        ON broken.machine_id = normal.machine_id AND broken.row_id < normal.row_id
)
SELECT recoveries.*, count(*) FILTER (machine_status = 'RECOVERING') AS recovering_count,
    count(*) FILTER (machine_status = 'BROKEN') AS further_broken,
    date_sub('second', broken_ts, normal_ts) AS downtime_seconds
FROM recoveries LEFT JOIN log ON log.machine_id = recoveries.machine_id AND row_id > broken_row_id
    AND row_id <= coalesce(normal_row_id, 9223372036854775807)
GROUP BY ALL
"""


def breakdown_sensor_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's mean before and after each breakdown with its machine's NORMAL baseline."""
    return precursors.sensor_deviation(read_for_statistics(spark, data_dir))


BREAKDOWN_SENSOR_DEVIATION_SQL = f"""
WITH {LEVELS_CTE}, {ANCHORS_CTE},
means AS (
    SELECT machine_id, anchor_row_id, sensor,
        avg(value) FILTER (isfinite(value) AND row_id < anchor_row_id) AS before_mean,
        avg(value) FILTER (isfinite(value) AND row_id > anchor_row_id) AS after_mean
    FROM anchors JOIN cells USING (machine_id)
    WHERE row_id - anchor_row_id BETWEEN -30 AND 5 AND sensor <> 'sensor_15' GROUP BY ALL
)
SELECT means.*, mean AS normal_mean, std AS normal_std,
    (before_mean - mean) / std AS before_z, (after_mean - mean) / std AS after_z
FROM means LEFT JOIN levels USING (machine_id, sensor)
"""


def breakdown_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean z-score per offset, from 30 labels before to 5 after a breakdown."""
    return precursors.signature(read_for_statistics(spark, data_dir))


BREAKDOWN_SIGNATURE_SQL = f"""
WITH {LEVELS_CTE}, {ANCHORS_CTE}
SELECT sensor, (row_id - anchor_row_id)::INT AS row_offset, count(*) AS value_count,
    avg((value - mean) / std) AS mean_z, avg(abs(value - mean) / std) AS mean_abs_z
FROM live_values JOIN anchors USING (machine_id) JOIN levels USING (machine_id, sensor)
WHERE row_id - anchor_row_id BETWEEN -30 AND 5 AND std IS NOT NULL GROUP BY ALL
"""


def precursor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by how well they separate pre-breakdown readings from other NORMAL readings, using AUC."""
    ranking = precursors.precursor_ranking(read_for_statistics(spark, data_dir))
    overflow_error = F.raise_error(
        "pair_count exceeds 64 bits; the operator precursors.precursor_ranking has it exactly."
    )
    return ranking.withColumn(
        "pair_count", F.coalesce(F.col("pair_count").try_cast("bigint"), overflow_error)
    )


PRECURSOR_RANKING_SQL = f"""
WITH {CELLS_CTE}, {ANCHORS_CTE},
run_ups AS (SELECT DISTINCT machine_id, anchor_row_id - unnest(range(1, 31)) AS row_id, true AS is_run_up FROM anchors),
ranks AS (
    SELECT machine_id, sensor, is_run_up, rank() OVER series + count(*) OVER series AS twice_rank
    FROM normal_values LEFT JOIN run_ups USING (machine_id, row_id)
    WINDOW series AS (PARTITION BY machine_id, sensor ORDER BY value)
),
series AS (
    SELECT machine_id, sensor, count(is_run_up) * (count(*) - count(is_run_up)) AS pairs,
        sum(twice_rank) FILTER (is_run_up) - count(is_run_up) * (count(is_run_up) + 1) AS twice_wins
    FROM ranks GROUP BY machine_id, sensor
)
SELECT sensor, sum(pairs)::BIGINT AS pair_count, sum(twice_wins) / 2 / sum(pairs) AS auc,
    row_number() OVER (ORDER BY abs(sum(twice_wins) - sum(pairs)) / sum(pairs) DESC, sensor)::INT AS position
FROM series WHERE pairs > 0 GROUP BY sensor
"""


def warning_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest early-warning thresholds of 2 to 6 standard deviations, reporting precision and recall."""
    return precursors.backtest_limits(read_for_statistics(spark, data_dir))


WARNING_RULE_BACKTEST_SQL = f"""
WITH {LEVELS_CTE}, {ANCHORS_CTE},
peaks AS (
    SELECT machine_id, row_id, max(abs(value - mean) / std) AS peak
    FROM normal_values JOIN levels USING (machine_id, sensor) GROUP BY ALL
),
warnings AS (FROM peaks JOIN anchors USING (machine_id) WHERE anchor_row_id - row_id BETWEEN 1 AND 30),
counts AS (
    SELECT sigma, (SELECT count(*) FROM peaks WHERE peak > sigma) AS flagged,
        (SELECT count(DISTINCT (machine_id, row_id)) FROM warnings WHERE peak > sigma) AS true_flags,
        (SELECT count(*) FROM anchors) AS breakdowns,
        (SELECT count(DISTINCT (machine_id, anchor_row_id)) FROM warnings WHERE peak > sigma) AS caught
    FROM unnest([2, 3, 4, 5, 6]) AS limits (sigma)
)
SELECT *, true_flags / nullif(flagged, 0) AS "precision", caught / nullif(breakdowns, 0) AS recall FROM counts
"""


def similar_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each breakdown's five nearest neighbours across the fleet by pre-breakdown sensor profile."""
    return find_nearest_neighbours(
        precursors.build_run_up_profiles(read_for_statistics(spark, data_dir))
    )
