"""Test data builders. All readings, lines and messages are synthetic, and any corruption is deliberate."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from volute.schema import (
    BROKEN,
    EXPORT_COLUMNS,
    LIVE_SENSORS,
    NORMAL,
    RECOVERING,
    SENSORS,
    TABLE_SCHEMAS,
)

# Logs starting at this time cross midnight and then New York's daylight saving time gap.
START = datetime(2024, 3, 9, 23, 0)
HEADER = ",".join(EXPORT_COLUMNS)
INVALID_STATUSES = (
    None,
    "",
    "broken",
    " NORMAL",
    "BROKEN ",
    "ＮＯＲＭＡＬ",
    "MAINTENANCE",
    "E42 " * 50,
)

_ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_reading(row_id: int, status: str | None = NORMAL, **columns) -> dict:
    """Build a reading for machine 1 at `row_id` minutes after `START`, with `columns` overriding the defaults."""
    return {
        "machine_id": 1,
        "row_id": row_id,
        "ts": timestamp_at(row_id),
        "machine_status": status,
    } | columns


def make_delivery(delivery_id: int, row: dict) -> dict:
    return row | {"delivery_id": delivery_id, "received_at": timestamp_at(10_000)}


def line(
    label: object = 0, time: object = START, status: str = NORMAL, **sensors: str
) -> str:
    """Build a CSV export line, leaving unspecified sensors empty."""
    return ",".join(
        [str(label), str(time), *(sensors.get(name, "") for name in SENSORS), status]
    )


def make_export_lines(file_id: int, texts: Iterable[str], first: int = 0) -> list[dict]:
    file_metadata = {
        "file_id": file_id,
        "machine_id": 1 + file_id % 2,
        "uploaded_at": timestamp_at(file_id),
    }
    return [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, first)
    ]


def make_payload(minutes: float, status: object = NORMAL, **fields) -> str:
    return json.dumps(
        {"timestamp": str(timestamp_at(minutes)), "machine_status": status} | fields
    )


def messages(
    payloads: Iterable[str | None], first: int = 0, machine_id: int = 1
) -> list[dict]:
    """Build message rows with arrival times one minute apart."""
    return [
        {
            "message_id": message_id,
            "machine_id": machine_id,
            "arrived_at": timestamp_at(message_id),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads, first)
    ]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in columns}),
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables as two Parquet files each. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                create_arrow_table(name, rows[part::2]),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Generate tables for a small fleet, covering edge cases and data quality issues."""
    rng = random.Random(7)
    logs = [
        *_log(rng, 1, -20, 260, 60),
        *_log(rng, 2, 0, 240, 0.5),
        *_log(rng, 3, 2**53, 120, 1500),
    ]
    logs += [make_reading(0, machine_id=4)]
    logs += [
        make_reading(row_id, BROKEN, machine_id=5, sensor_00=1.0)
        for row_id in range(20)
    ]
    logs += [
        make_reading(row_id, machine_id=6, ts=None, sensor_00=0.1, sensor_01=row_id % 3)
        for row_id in range(12)
    ]
    readings = logs + rng.sample(logs, 40) + [logs[70]] * (len(logs) // 2)
    rng.shuffle(readings)
    return {
        "readings": readings,
        "late_readings": _generate_deliveries(rng, logs),
        "export_lines": _generate_export_lines(logs),
        "topic_messages": _generate_messages(rng, logs),
        "machines": [
            {"machine_id": 1, "machine_name": "P-1", "site": "Köln", "pump_model": "A"},
            {"machine_id": 2, "machine_name": "P-1", "site": "köln", "pump_model": "A"},
            {"machine_id": 3},
            {"machine_id": 9, "machine_name": "P-9", "site": "Köln", "pump_model": "B"},
        ],
    }


def _log(
    rng: random.Random,
    machine_id: int,
    label: int,
    num_rows: int,
    interval_seconds: float,
) -> Iterator[dict]:
    """Yield readings with row ID gaps, clock faults, repeat failures, invalid statuses and sensor faults.

    Sensor faults include dropouts, stuck values, spikes and level shifts.
    """
    transition_weights = {
        NORMAL: (94, 5, 1),
        BROKEN: (15, 25, 60),
        RECOVERING: (25, 10, 65),
    }
    time, status, sensor_faults = START, NORMAL, {}
    for row_index in range(num_rows):
        label += rng.choices((1, 2, 40, 700), (93, 4, 2, 1))[0]
        time += timedelta(
            seconds=rng.choices((interval_seconds, 0, 400, -3600), (94, 3, 2.5, 0.5))[0]
        )
        time += timedelta(days=22 * (row_index == num_rows - 50))
        status = rng.choices((NORMAL, BROKEN, RECOVERING), transition_weights[status])[
            0
        ]
        load, values = rng.gauss(0, 1), {}
        for sensor_index, name in enumerate(LIVE_SENSORS):
            shift = 6 * (sensor_index % 7 == 0 and 100 < row_index < 125) + 30 * (
                rng.random() < 0.003
            )
            value = (
                sensor_index
                + load * (sensor_index % 3 - 1)
                + rng.gauss(0, 0.1 + sensor_index % 5 / 8)
                + shift
            )
            if rng.random() < 0.02:
                fault_value = rng.choice((None, None, math.nan, value, 0.0, math.inf))
                sensor_faults[name] = fault_value, row_index + (
                    0 if fault_value == math.inf else rng.choice((0, 0, 0, 8, 9, 25))
                )
            fault_value, fault_end = sensor_faults.get(name, (None, -1))
            values[name] = fault_value if row_index <= fault_end else round(value, 2)
        values |= {"sensor_50": 0.1, f"sensor_0{machine_id}": None}
        reported_status = (
            rng.choice(INVALID_STATUSES) if rng.random() < 0.06 else status
        )
        ts = None if rng.random() < 0.03 else time
        yield {
            "machine_id": machine_id,
            "row_id": label,
            "ts": ts,
            "machine_status": reported_status,
        } | values


def _generate_deliveries(rng: random.Random, logs: list[dict]) -> list[dict]:
    changes = (
        {},
        {"machine_status": BROKEN},
        {"ts": timestamp_at(-9e3)},
        {"ts": None},
        {"sensor_04": math.nan},
        {"row_id": -99},
    )
    sampled_rows = rng.choices(logs[:25], k=40)
    return [
        make_delivery(delivery_id, row | rng.choice(changes))
        for delivery_id, row in enumerate(sampled_rows)
    ]


def _generate_export_lines(logs: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        sensors = {
            name: str(row[name]) for name in SENSORS if row.get(name) is not None
        }
        return line(
            row["row_id"], row["ts"] or "", row["machine_status"] or "", **sensors
        )

    regular_lines = [HEADER, *map(to_csv_line, logs[:150])]
    dirty_lines = [
        HEADER,
        "",
        HEADER,
        line()[:30],
        line() + line(),
        line("x"),
        line(0, "2024-02-30 00:00:00", BROKEN),
    ]
    dirty_lines += [
        line(sensor_07=token)
        for token in ("ERR", "1,5", "1.", ".5", " 1", "1e999", "+01.25E+2", "9" * 30)
    ]
    files = [
        regular_lines,
        dirty_lines,
        regular_lines,
        [HEADER],
        [HEADER + ",firmware", line() + ",v2"],
        [",timestamp,a,a", "1,,2,x"],
    ]
    return [
        row
        for file_id, texts in enumerate(files)
        for row in make_export_lines(file_id, texts)
    ] + make_export_lines(9, [line()], 1)


def _generate_messages(rng: random.Random, logs: list[dict]) -> list[dict]:
    arrivals = []
    for row in logs:
        content = {
            "timestamp": str(row["ts"] or "")[:19],
            "machine_status": row["machine_status"],
        }
        content |= {
            name: row.get(name) if math.isfinite(row.get(name) or 0) else None
            for name in SENSORS
        }
        for delay in rng.choices(
            ([0.25], [0.75], [], [0.25, 90.5], [7200], [-0.5]), (50, 35, 4, 5, 4, 2)
        )[0]:
            arrivals.append(
                (
                    (row["ts"] or START) + timedelta(seconds=delay),
                    row["machine_id"],
                    json.dumps(content),
                )
            )
    edge_cases = [
        None,
        "",
        "BROKEN",
        "[1]",
        "7",
        make_payload(1, BROKEN)[:-3],
        make_payload(1, BROKEN).replace('"', "'"),
        "{}",
    ]
    edge_cases += [
        make_payload(2, BROKEN, timestamp=None),
        make_payload(3, sensor_04="ERR", sensor_05=900),
        make_payload(3, 7),
    ]
    edge_cases += [
        make_payload(4, note={"machine_status": BROKEN}),
        make_payload(5, BROKEN).replace("B", "\\u0042"),
    ] * 2
    arrivals += [(timestamp_at(i), 1, payload) for i, payload in enumerate(edge_cases)]
    return [
        {
            "message_id": 3 * i,
            "machine_id": machine_id,
            "arrived_at": arrived_at,
            "payload": payload,
        }
        for i, (arrived_at, machine_id, payload) in enumerate(
            sorted(arrivals, key=lambda message: message[0])
        )
    ]
