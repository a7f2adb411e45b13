"""Tests that payload decoding matches a strict JSON parser. The corrupt payloads are synthetic."""

import json
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.compare import assert_same_rows, to_tuples
from tests.made_up import START, create_df, messages, make_payload
from volute.operators.messages import alerts, decode, validate_message_schema
from volute.operators.topic_audit import profile_fields
from volute.schema import BROKEN
from volute.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

EDGE_CASE_PAYLOADS = [
    "{}",
    "null",
    "[]",
    " ",
    '[{"machine_status": "BROKEN"}]',
    ' \n{"machine_status"\t:"BROKEN"} ',
    '{"machine_status": "BROKEN"} and more',
    '{"machine_status": "BROKEN"}{"machine_status": "BROKEN"}',
    '{"machine_status": "BROKEN"}, {"end": true}',
    '{"machine_status": "BROKEN",}',
    "{'machine_status': 'BROKEN'}",
    '{"machine_status": "NORMAL", "machine_status": "BROKEN"}',
    '{"machine_status": "BROKEN", "machine_status": null, "note": {}}',
    '{"machine\\u005fstatus": "\\u0042ROKEN", "timestamp": "a \\"quoted\\" } \\\\"}',
    '{"Machine_Status": "BROKEN", "note": {"machine_status": "BROKEN", "sensor_00": 1}}',
    '{"machine_status": ["BROKEN"], "timestamp": 20240301, "fault": "none"}',
    '{"sensor_00": "1.5", "sensor_01": 2}',
    '{"sensor_00": "NaN", "sensor_01": -2e-3}',
    '{"sensor_00": {"sensor_01": 5}, "machine_status": "BROKEN"}',
    '{"sensor_00": true, "sensor_01": 123456789012345678901234567890}',
    '{"sensor_00": NaN}',
    '{"sensor_00": 01}',
    '{"note": "a\nb"}',
]


def parse_json_object(payload: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_mutated_payloads(count: int) -> list[str]:
    rng, payloads = random.Random(3), []
    for payload in rng.choices(
        [*EDGE_CASE_PAYLOADS, make_payload(0, BROKEN, sensor_00=1.5, sensor_01=None)],
        k=count,
    ):
        index = rng.randrange(len(payload))
        payloads.append(
            payload[:index]
            + rng.choice(["", *'{}[]",:\\ 1a'])
            + payload[index + rng.randrange(2) :]
        )
    return payloads


@pytest.mark.parametrize("sensors", [(), ("sensor_00", "sensor_01")])
def test_decode_matches_strict_json_parser(spark, sensors):
    def build_expected_row(payload: str) -> tuple:
        fields = parse_json_object(payload)
        if fields is None:
            return payload, False, None, None, None

        def get_typed_field(name: str, expected_type: type) -> object:
            return fields[name] if isinstance(fields.get(name), expected_type) else None

        sensor_values = [get_typed_field(name, float) for name in sensors]
        return (
            payload,
            True,
            get_typed_field("timestamp", str),
            get_typed_field("machine_status", str),
            sensor_values,
        )

    payloads = EDGE_CASE_PAYLOADS + generate_mutated_payloads(2000)
    decoded_df = decode(create_df(spark, "topic_messages", messages(payloads)), sensors)
    actual_df = decoded_df.select(
        "payload", "is_object", "timestamp", "machine_status", "sensors"
    )
    assert_same_rows(actual_df, map(build_expected_row, payloads))


def test_field_profile_counts_last_occurrence_of_duplicate_top_level_keys(spark):
    json_types = {
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    field_types = [
        (key, json_types[type(value)])
        for payload in EDGE_CASE_PAYLOADS
        for key, value in (parse_json_object(payload) or {}).items()
    ]
    profile_df = profile_fields(
        create_df(spark, "topic_messages", messages(EDGE_CASE_PAYLOADS))
    )
    assert_same_rows(
        profile_df.select("field", "json_type", "messages"),
        {(*pair, field_types.count(pair)) for pair in field_types},
    )


def test_alert_preserves_raw_timestamp(spark):
    payloads = [
        make_payload(0, BROKEN, timestamp="soon"),
        '{"machine_status": "BROKEN"}',
    ]
    payloads += [make_payload(0, "broken"), make_payload(0, None)]
    alerts_df = alerts(decode(create_df(spark, "topic_messages", messages(payloads))))
    prefix = "[경보] BROKEN 감지! timestamp: "
    assert_same_rows(alerts_df, [(0, 1, "soon", f"{prefix}soon"), (1, 1, "", prefix)])


def test_schema_validation_reports_first_failure_reason(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "not_object",
        make_payload(0, "odd", timestamp="2024-02-30 00:00:00"): "timestamp",
        make_payload(0, None, sensor_00="ERR"): "status",
        make_payload(0, sensor_51="1"): "sensor",
        make_payload(0, sensor_00=[1]): "sensor",
        make_payload(
            0, sensor_00=None, sensor_52="ERR", note={"sensor_00": "ERR"}
        ): None,
    }
    validated_df = validate_message_schema(
        create_df(spark, "topic_messages", messages(expected_reasons))
    )
    assert dict(to_tuples(validated_df.select("payload", "reason"))) == expected_reasons


def test_kafka_round_trip_preserves_machine_and_payload_and_assigns_unique_ids(spark):
    produced_df = to_kafka_records(
        create_df(spark, "topic_messages", messages(["é", None], machine_id=17))
    )
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "int(value IS NULL) AS partition",
        "2L AS offset",
        f"TIMESTAMP '{START}' AS timestamp",
    )
    assert_same_rows(
        from_kafka_records(consumed_df),
        [(2 << 16, 17, START, "é"), ((2 << 16) + 1, 17, START, None)],
    )


def test_open_topic_resolves_kafka_uri_or_folder_path(spark, tmp_path):
    assert open_topic(spark, "kafka://a:9092,b:9092/readings") == KafkaTopic(
        spark, "a:9092,b:9092", "readings"
    )
    assert open_topic(spark, str(tmp_path)) == FolderTopic(spark, str(tmp_path))
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:9092")


def test_kafka_reads_bounded_batches_from_earliest_offset_and_writes_with_acks_all(
    spark, monkeypatch
):
    monkeypatch.setattr(DataStreamReader, "load", mock_load := Mock())
    monkeypatch.setattr(DataFrameWriter, "save", mock_save := Mock())
    topic = KafkaTopic(spark, "a:9092", "readings")
    connection_options = {"format": "kafka", "kafka.bootstrap.servers": "a:9092"}

    topic.stream(**{"kafka.group.id": "alerts"})
    assert mock_load.call_args.kwargs == connection_options | {
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "groupIdPrefix": "volute",
        "kafka.group.id": "alerts",
        "maxOffsetsPerTrigger": str(2**25),
    }
    topic.publish(create_df(spark, "topic_messages", messages(["{}"])))
    assert mock_save.call_args.kwargs == connection_options | {
        "topic": "readings",
        "kafka.acks": "all",
    }
