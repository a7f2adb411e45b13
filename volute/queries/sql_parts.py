"""DuckDB SQL fragments shared across queries."""

DISTINCT_READINGS_CTE = "distinct_readings AS (SELECT DISTINCT * FROM readings)"

CELLS_CTE = f"""{DISTINCT_READINGS_CTE},
cells AS (FROM distinct_readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^sensor_')))),
finite_values AS (FROM cells WHERE isfinite(value)),
live_values AS (FROM finite_values WHERE sensor <> 'sensor_15'),
normal_values AS (FROM live_values WHERE machine_status = 'NORMAL')"""

LEVELS_CTE = f"""{CELLS_CTE},
levels AS (
    SELECT machine_id, sensor, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS std
    FROM normal_values GROUP BY ALL
)"""

ANCHORS_CTE = """anchors AS (
    SELECT DISTINCT machine_id, row_id AS anchor_row_id FROM readings WHERE machine_status = 'BROKEN'
)"""

KNOWN_STATUS = "machine_status IN ('NORMAL', 'BROKEN', 'RECOVERING')"

STATUS_METRICS = """count(*) AS "count",
    count(*) FILTER (machine_status IS DISTINCT FROM 'NORMAL') AS anomaly_count,
    count(*) FILTER (machine_status IS DISTINCT FROM 'NORMAL') / count(*) * 100 AS anomaly_rate,
    count(*) FILTER (machine_status = 'BROKEN') AS broken_count"""


def rate(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a percentage, rounded half up to four decimal places using integer arithmetic."""
    return f"(({numerator}) * 2000000 + {denominator}) // (2 * {denominator}) / 10000"


BREAKDOWN_METRICS = f"""count(*) AS total_count,
    count(*) FILTER (machine_status = 'BROKEN') AS total_broken,
    count(*) FILTER (machine_status = 'RECOVERING') AS recovering_count,
    {rate("count(*) FILTER (machine_status = 'BROKEN')", "count(*)")} AS broken_rate"""


def try_parse_timestamp(expr: str) -> str:
    """Build a SQL expression that parses `expr` as a `yyyy-MM-dd HH:mm:ss` timestamp, yielding null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    matches_format = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
    )
    return f"(CASE WHEN {matches_format} THEN try_cast({expr} AS TIMESTAMP) END)"


def is_decimal(expr: str) -> str:
    """Build a SQL predicate that checks whether the string expression `expr` is a finite decimal number."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


OBJECTS_CTE = f"""objects AS (
    SELECT *, {try_parse_timestamp('"timestamp"')} AS ts
    FROM (
        SELECT *,
            CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN body ->> '$.timestamp' END AS "timestamp",
            CASE WHEN json_type(body, '$.machine_status') = 'VARCHAR' THEN body ->> '$.machine_status' END
                AS machine_status
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM topic_messages)
        WHERE json_type(body) = 'OBJECT'
    )
),
timed AS (FROM objects WHERE ts IS NOT NULL),
entries AS (
    SELECT message_id, machine_id, arrived_at, entry.key AS field, entry.value AS content,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(body) AS entry
),
sensor_entries AS (FROM entries WHERE regexp_full_match(field, 'sensor_([0-4][0-9]|5[01])')),
message_values AS (
    SELECT message_id, machine_id, field AS sensor, try_cast(content AS DOUBLE) AS value
    FROM sensor_entries WHERE json_type = 'number'
)"""
