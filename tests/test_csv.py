"""Tests for validating, parsing and reading CSV exports. Corrupt lines are synthetic."""

import gzip
import json
import re

import pytest

from tests.compare import assert_same_rows, to_tuples
from tests.made_up import HEADER, START, make_export_lines, create_df, line
from volute.operators import csv_lines
from volute.queries.exports import publish_readings_job
from volute.schema import SENSORS
from volute.sources.exports import read_exports
from volute.sources.tables import read_table

INVALID_NUMBERS = ("NaN", "1.", ".5", " 1", "1d", "0x1p3", "1e999")
EXPECTED_REJECT_REASONS = {
    line(
        sensor_00="-0.58", sensor_01="9.9e-05", sensor_02="1.25E+2", sensor_03="+007"
    ): None,
    line("9" * 18, "", ""): None,
    line(time="2024-02-29 23:59:59"): None,
    "": "field_count",
    line(sensor_00="1,5"): "field_count",
    line("x").rpartition(",")[0]: "field_count",
    HEADER: "label",
    line("-1"): "label",
    line("1" * 19, "never", sensor_00="ERR"): "label",
    line("１"): "label",
    line(time="2023-02-29 00:00:00", sensor_00="ERR"): "timestamp",
    line(time="2024-03-01 24:00:00"): "timestamp",
    line(time="2024-03-01T08:00:00"): "timestamp",
    line(time="2024-03-01 08:00:00 "): "timestamp",
    **{line(sensor_09=token, sensor_51="#N/A"): "sensor" for token in INVALID_NUMBERS},
}


def validate_lines(spark, *texts):
    return csv_lines.validate_as_readings(
        create_df(spark, "export_lines", make_export_lines(0, [HEADER, *texts]))
    )


def test_rejected_line_reports_first_failed_check(spark):
    rejected_df = csv_lines.rejected_lines(
        validate_lines(spark, *EXPECTED_REJECT_REASONS)
    ).select("line_text", "reason", "bad_sensor")
    expected = [
        (text, reason, "sensor_09" if reason == "sensor" else None)
        for text, reason in EXPECTED_REJECT_REASONS.items()
        if reason
    ]
    assert_same_rows(rejected_df, expected)


def test_fields_are_cast_without_trimming_or_unquoting(spark):
    statuses = [" NORMAL ", '"BROKEN', "\\", "\0a", "#", "a\uffffb"]
    texts = [
        line("007", status=status, sensor_00="+01.25E+2", sensor_51="-3")
        for status in statuses
    ]
    readings_df = csv_lines.parse_readings(
        validate_lines(spark, *texts, line(8, "", ""))
    )
    expected = [(7, START, 125.0, None, -3.0, status) for status in statuses] + [
        (8, None, None, None, None, None)
    ]
    assert_same_rows(
        readings_df.select(
            "row_id", "ts", "sensor_00", "sensor_15", "sensor_51", "machine_status"
        ),
        expected,
    )
    assert dict(readings_df.dtypes)["sensor_15"] == "double"


def test_strict_mode_raises_only_on_invalid_lines(spark):
    csv_lines.require_valid_lines(validate_lines(spark, line()))
    with pytest.raises(ValueError, match="Line 2 of file 0 is not a reading: sensor"):
        csv_lines.require_valid_lines(
            validate_lines(spark, line(), line(sensor_03="ERR"))
        )


@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_bits"), [(10**6, 1), (0, 1), (0, 2**20)]
)
def test_messages_are_built_using_source_file_header(
    spark, monkeypatch, broadcast_bytes, filter_bits
):
    monkeypatch.setattr(csv_lines, "_BROADCAST_HEADER_BYTES", broadcast_bytes)
    monkeypatch.setattr(csv_lines, "_FILTER_BITS", filter_bits)
    rows = make_export_lines(0, [HEADER, line("x", "soon", "", sensor_01="2")])
    rows += make_export_lines(
        1,
        [
            'sensor_",machine_status,sensor_",firmware,timestamp',
            'ERR,"}é,+01,v2,',
            "1,,ERR,v2,",
            "1",
        ],
    )
    rows += make_export_lines(2, ["timestamp,machine_status", "a,b"])
    rows += make_export_lines(3, [",timestamp,sensor_00", "0,a,1"]) + make_export_lines(
        4, [line()], first=1
    )
    lines_df = csv_lines.validate_by_header(create_df(spark, "export_lines", rows))

    payloads = sorted(
        (
            json.loads(text)
            for _, text in to_tuples(csv_lines.lines_to_messages(lines_df))
        ),
        key=len,
    )
    assert payloads == [
        {"timestamp": "a", "machine_status": "b"},
        {"timestamp": "", "machine_status": '"}é', 'sensor_"': 1},
        {"timestamp": "soon", "machine_status": ""}
        | dict.fromkeys(SENSORS)
        | {"sensor_01": 2},
    ]
    assert_same_rows(
        csv_lines.rejected_lines(lines_df).select("file_id", "reason", "bad_sensor"),
        [
            (1, "sensor", 'sensor_"'),
            (1, "field_count", None),
            (3, "header", None),
            (4, "header", None),
        ],
    )


def test_published_messages_match_source_lines(spark, sample_dir):
    lines = to_tuples(read_table(spark, sample_dir, "export_lines").drop("uploaded_at"))
    headers = {
        file_id: text.split(",") for file_id, line_no, _, text in lines if line_no == 0
    }
    expected = []
    for file_id, line_no, machine_id, text in lines:
        fields = dict(zip(headers[file_id], text.split(",")))
        raw_values = [
            value for name, value in fields.items() if name.startswith("sensor_")
        ]
        parsed_values = [
            float(value)
            for value in raw_values
            if re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", value)
        ]
        matches_header = (
            line_no
            and text.count(",") == len(headers[file_id]) - 1
            and "machine_status" in fields
        )
        if matches_header and len(parsed_values) + raw_values.count("") == len(
            raw_values
        ):
            sensor_stats = (
                len(raw_values),
                raw_values.count(""),
                float(sum(parsed_values)),
            )
            expected.append(
                (
                    machine_id,
                    fields["timestamp"],
                    fields["machine_status"],
                    *sensor_stats,
                )
            )
    assert_same_rows(publish_readings_job(spark, sample_dir).drop("payload"), expected)


def test_read_exports_assigns_machine_ids_and_line_numbers(strained, tmp_path):
    for machine_dir in ("17", "machine_id=18"):
        (tmp_path / machine_dir).mkdir()
    (tmp_path / "17" / "day.csv").write_bytes(b"head\r\n\r\nb\r\n")
    (tmp_path / "machine_id=18" / "day.csv.gz").write_bytes(gzip.compress(b"head\nc"))
    (tmp_path / "loose.csv").write_text("head\n")
    (tmp_path / "notes.txt").write_text("not an export\n")
    lines_df = read_exports(strained, str(tmp_path)).select(
        "machine_id", "line_no", "line_text"
    )
    assert_same_rows(
        lines_df,
        [
            (17, 0, "head"),
            (17, 1, ""),
            (17, 2, "b"),
            (18, 0, "head"),
            (18, 1, "c"),
            (0, 0, "head"),
        ],
    )


def test_file_split_across_partitions_preserves_single_header_and_line_order(
    spark, tmp_path
):
    texts = [HEADER, *map(line, range(300))]
    (tmp_path / "large.csv").write_text("\n".join(texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines = sorted(
        to_tuples(
            read_exports(session, str(tmp_path / "large.csv")).select(
                "line_no", "line_text"
            )
        )
    )
    assert lines[0] == (0, HEADER)
    assert list(dict(lines).values()) == texts
