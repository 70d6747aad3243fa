"""Test data quality rules and the quarantining of invalid records."""

import json
from collections import Counter
from math import inf, nan

from pyspark.sql.functions import lit

from cellmeter import tables
from cellmeter.functions.rules import ValidationRules, event_rules, is_non_empty
from cellmeter.operators import quality
from cellmeter.operators.messages import decode
from cellmeter.plans import events, quarantine, streams
from tests.builders import at, event, messages, payload
from tests.compare import assert_rows, assert_same, query_duckdb, to_records, rows

VALIDATION_CASES = [
    ({}, ""),
    ({"msisdn": " ", "event_id": None, "region": None, "cell_tower_id": -1}, ""),
    ({"duration_seconds": 0, "data_mb": -0.0, "amount": 9.9e17}, ""),
    ({"msisdn": None}, "missing_msisdn"),
    ({"msisdn": ""}, "missing_msisdn"),
    ({"event_type": None}, "unknown_event_type"),
    ({"event_type": "CALL"}, "unknown_event_type"),
    ({"event_type": "call "}, "unknown_event_type"),
    ({"duration_seconds": -1}, "negative_duration_seconds"),
    ({"data_mb": -0.01}, "negative_data_mb"),
    ({"amount": -inf}, "negative_amount"),
    ({"event_time": None}, "bad_timestamp"),
    ({"data_mb": nan}, "measure_out_of_range"),
    ({"amount": 1e18}, "measure_out_of_range"),
    ({"amount": inf, "msisdn": None}, "missing_msisdn,measure_out_of_range"),
]


def test_validation_reports_failed_rules_and_splits_valid_from_invalid_rows(frame):
    events_df = frame(
        tables.EVENTS, [event(**overrides) for overrides, _ in VALIDATION_CASES]
    )
    expected_failures = [rule_names for _, rule_names in VALIDATION_CASES]
    validated_df = quality.validate(events_df).select("failed_rules", "is_valid")
    assert rows(validated_df) == [
        (rule_names, not rule_names) for rule_names in expected_failures
    ]
    assert quality.filter_valid(events_df).count() == expected_failures.count("")
    assert rows(quality.filter_invalid(events_df).select("failed_rules")) == [
        (f,) for f in expected_failures if f
    ]


def test_validation_supports_custom_event_types_and_rules(frame):
    rules = event_rules(("call", "roaming")) | ValidationRules(
        missing_region=is_non_empty("region")
    )
    events_df = frame(tables.EVENTS, [event(event_type="roaming"), event(region=None)])
    validated_df = quality.validate(events_df, rules).select("failed_rules")
    assert rows(validated_df) == [("",), ("missing_region",)]


def test_type_mismatch_is_detected_in_unselected_column(frame):
    decoded_df = decode(
        frame(tables.MESSAGES, messages(payload(event(), cell_tower_id="T-17")))
    )
    assert quality.filter_valid(decoded_df).select("region").isEmpty()
    assert rows(quality.filter_invalid(decoded_df).select("failed_rules")) == [
        ("malformed_payload",)
    ]


def test_quarantine_records_are_strict_json_and_preserve_raw_payload(frame):
    # The first payload is intentionally corrupted.
    payloads = [
        b"\xff{cut",
        b'{"amount": NaN, "timestamp": "2025-11-08 11:00:00.000001+01:00"}',
    ]
    anomalies_df = quality.build_anomaly_records(
        decode(frame(tables.MESSAGES, messages(*payloads, event())))
    )
    assert_rows(
        anomalies_df.select("message_offset", "event_data", "raw_payload"),
        [
            (0, "{}", payloads[0]),
            (
                1,
                '{"amount":"NaN","timestamp":"2025-11-08T10:00:00.000001Z"}',
                payloads[1],
            ),
        ],
    )


def test_failure_breakdown_uses_raw_payload_when_available(frame):
    decoded_df = decode(frame(tables.MESSAGES, messages(payload(event(), amount="12"))))
    anomalies_df = quality.build_anomaly_records(decoded_df).withColumn(
        "created_at", lit(at("12:00"))
    )
    breakdown_df = quality.count_failures_by_rule(anomalies_df).drop("quarantine_date")
    assert_rows(breakdown_df, [("malformed_payload", 1, 1.0)])


def test_stream_quarantines_each_invalid_message_with_decoded_fields(spark, data_dir):
    quarantined = streams.stream_quarantine_job(spark, data_dir).toArrow()
    assert_same(
        quarantined.drop_columns("event_data"),
        query_duckdb(data_dir, streams.QUARANTINED_MESSAGES_SQL),
    )
    source_fields_sql = f"""SELECT event_data, decoded.* EXCLUDE (partition_id, message_offset, malformed)
        FROM stored JOIN ({events.DECODE_MESSAGES_SQL}) decoded
        USING (partition_id, message_offset)"""
    for row in to_records(
        query_duckdb(data_dir, source_fields_sql, stored=quarantined)
    ):
        assert _parsed_event_repr(row.pop("event_data")) == _expected_event_repr(row)


def test_each_invalid_archived_event_produces_one_anomaly_record(spark, data_dir):
    invalid_sql = f"SELECT * EXCLUDE (is_valid) FROM ({events.VALIDATE_EVENTS_SQL}) WHERE NOT is_valid"
    expected = [
        (r.pop("failed_rules"), _expected_event_repr(r))
        for r in to_records(query_duckdb(data_dir, invalid_sql))
    ]
    actual = rows(events.anomaly_records(spark, data_dir))
    assert Counter(
        (failed_rules, _parsed_event_repr(data)) for data, _, failed_rules in actual
    ) == Counter(expected)
    assert {reason for _, reason, _ in actual} == {"invalid_data"}


def test_sample_anomalies_returns_ten_stored_rows(spark, data_dir):
    sample = Counter(rows(quarantine.sample_anomalies(spark, data_dir)))
    assert sample.total() == 10
    assert sample <= Counter(
        rows(query_duckdb(data_dir, "SELECT #1, #2, #3 FROM anomalies"))
    )


def _parsed_event_repr(event_data: str) -> str:
    fields = json.loads(event_data)
    float_fields = {
        key: float(fields[key]) for key in ("data_mb", "amount") if key in fields
    }
    return repr(fields | float_fields)


def _expected_event_repr(fields: dict) -> str:
    event_time = fields.pop("event_time")
    fields["timestamp"] = (
        event_time and f"{event_time.isoformat(timespec='microseconds')}Z"
    )
    return repr({key: value for key, value in fields.items() if value is not None})
