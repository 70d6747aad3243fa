"""Test payload decoding and encoding. The malformed payloads are intentionally corrupted."""

import json
from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter import tables
from cellmeter.operators import feed, quality
from cellmeter.operators.messages import decode, encode
from cellmeter.plans.events import publish_events_job
from cellmeter.schemas import EVENT
from tests.builders import at, event, messages, payload
from tests.compare import assert_rows, assert_same, query_duckdb, to_records

VALID_PAYLOAD = payload(event())
NULL_EVENT = dict.fromkeys(EVENT.names)

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"}",
    b"null",
    b"null }",
    b"12",
    b'"text"',
    b"[]",
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:40],
    VALID_PAYLOAD + b"}",
    VALID_PAYLOAD + b" junk",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + b"," + VALID_PAYLOAD,
    VALID_PAYLOAD + b',"more":{}',
    VALID_PAYLOAD + b'],"x":[1',
    VALID_PAYLOAD + b'],"complete":true}',
    VALID_PAYLOAD + b'],"values":[' + VALID_PAYLOAD,
    VALID_PAYLOAD + b",{}]}",
    *[
        payload(event(), **{key: "?"}).replace(b'"?"', b"+INF")
        for key in ("amount", "unknown")
    ],
    VALID_PAYLOAD[:-1] + b",}",
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b"North", b"N\xffrth"),
    payload(event(), ignored="?").replace(b"?", b"\xc3"),
]

WELL_FORMED_CASES = [
    (VALID_PAYLOAD, event()),
    (b"{}", NULL_EVENT),
    (b"\n " + VALID_PAYLOAD.replace(b", ", b",\r\n\t") + b"\n", event()),
    (payload(event(), unknown={"msisdn": [1, {}]}, MSISDN="x", corrupt="x"), event()),
    (payload(event(), corrupt="x"), event()),
    (VALID_PAYLOAD[:-1] + b', "region": "South"}', event(region="South")),
    (b'{"amount": "text", "amount": 2}', NULL_EVENT | {"amount": 2.0}),
    (payload(event(), region=" {Ærø} 😀"), event(region=" {Ærø} 😀")),
    (VALID_PAYLOAD.replace(b"North", "Ærø".encode()), event(region="Ærø")),
    (payload(event(), region="x" * 60_000), event(region="x" * 60_000)),
    (payload(event(), msisdn=42, region=True), event(msisdn="42", region="true")),
    (payload(event(), region="+INF"), event(region="+INF")),
    *[
        (b'{"msisdn" : %s}' % text, NULL_EVENT | {"msisdn": text.decode()})
        for text in (b"1.50", b"1e2", b"-0", b"1e400", b"NaN", b"-Infinity")
    ],
    (
        b'{"region":{"region":1},"msisdn":0}',
        NULL_EVENT | {"msisdn": "0", "region": '{"region":1}'},
    ),
    (b'{"region": {"a":[1]}}', NULL_EVENT | {"region": '{"a":[1]}'}),
    (payload(event(), duration_seconds=-(2**31)), event(duration_seconds=-(2**31))),
    (payload(event(), data_mb=3, amount=10**30), event(data_mb=3.0, amount=1e30)),
    (payload(event(), data_mb=nan, amount=0.1), event(data_mb=nan, amount=0.1)),
    (payload(event(), data_mb=inf, amount=-inf), event(data_mb=inf, amount=-inf)),
    (b'{"amount": +Infinity}', NULL_EVENT | {"amount": inf}),
    (
        payload(event(), amount=nan, region='"\\' * 30_000),
        event(amount=nan, region='"\\' * 30_000),
    ),
]

WRONG_TYPE_CASES = [
    *[
        ("duration_seconds", value)
        for value in ("abc", "10", "", 1.5, 10.0, 2**31, True, [1])
    ],
    *[
        ("amount", value)
        for value in ("abc", "2.5", "", "NaN", "Infinity", False, {"value": 1})
    ],
    ("data_mb", "1"),
    ("cell_tower_id", 10**25),
]

TIMESTAMP_CASES = {
    "2025-11-08T10:00:00Z": at("10:00"),
    "2025-11-08T10:00:00": at("10:00"),
    "2025-11-08T10:00Z": at("10:00"),
    "2025-11-08 10:00:00.000001": at("10:00:00.000001"),
    "2025-11-08T10:00:00.123456789Z": at("10:00:00.123456"),
    "2025-11-09T03:00:00.5+05:30": at("21:30:00.5"),
    "2025-11-08T10:00:00-0100": at("11:00"),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
} | dict.fromkeys(
    [
        "",
        "now",
        "2025",
        "2025-11-08",
        "10:00:00",
        "2025-02-30T10:00:00Z",
        "08.11.2025 10:00",
        17,
    ]
)

CASES = [
    *[(raw_payload, NULL_EVENT, True) for raw_payload in MALFORMED_PAYLOADS],
    *[(raw_payload, fields, False) for raw_payload, fields in WELL_FORMED_CASES],
    *[
        (payload(event(), **{key: value}), event(**{key: None}), True)
        for key, value in WRONG_TYPE_CASES
    ],
    *[
        (payload(event(), timestamp=text), event(event_time=t), False)
        for text, t in TIMESTAMP_CASES.items()
    ],
]


@pytest.fixture(scope="module")
def decoded(frame) -> list[dict]:
    messages_df = frame(
        tables.MESSAGES, messages(*[raw_payload for raw_payload, _, _ in CASES])
    )
    return to_records(
        decode(messages_df).orderBy("message_offset").select(*EVENT.names, "malformed")
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_decoding(decoded, case):
    raw_payload, fields, malformed = CASES[case]
    assert repr(decoded[case]) == repr(fields | {"malformed": malformed}), raw_payload


_TEXT = st.text() | st.sampled_from(['","amount":"NaN"', '{"data_mb":"x"}', "NaN"])
_VALUES = {
    "string": _TEXT,
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats() | st.sampled_from([nan, inf, -inf]),
    "timestamp": st.datetimes(),
}
_EVENTS = st.fixed_dictionaries(
    {field.name: st.none() | _VALUES[field.dataType.simpleString()] for field in EVENT}
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(events=st.lists(_EVENTS, min_size=20, max_size=40))
def test_encode_decode_round_trip_preserves_events(frame, events):
    original_df = frame(tables.EVENTS, events)
    assert_same(decode(encode(original_df)).select(*EVENT.names), original_df)


def test_published_messages_match_archived_events(spark, data_dir):
    published = publish_events_job(spark, data_dir).toArrow()
    assert_same(
        published.drop_columns("payload"), query_duckdb(data_dir, "FROM usage_events")
    )
    for row in to_records(published):
        parsed_payload = json.loads(row.pop("payload"))
        event_time = row.pop("event_time")
        row["timestamp"] = (
            event_time and f"{event_time.isoformat(timespec='microseconds')}Z"
        )
        assert repr(parsed_payload) == repr(
            {key: value for key, value in row.items() if value is not None}
        )


def test_schema_drift_uses_last_value_of_duplicate_key(frame):
    incoming = messages(
        b'{"a": 1, "b": {"c": 1}, "a": "1"}', b'{"a": NaN, "A": null}', b'{"a": 1'
    )
    drift_df = feed.schema_drift(frame(tables.MESSAGES, incoming))
    assert_rows(
        drift_df.select("field_name", "json_type", "message_count"),
        [("a", "string", 1), ("a", "number", 1), ("b", "object", 1), ("A", "null", 1)],
    )


def test_malformed_payloads_are_quarantined_and_excluded_from_schema_drift(frame):
    messages_df = frame(tables.MESSAGES, messages(*MALFORMED_PAYLOADS))
    assert quality.build_anomaly_records(decode(messages_df)).count() == len(
        MALFORMED_PAYLOADS
    )
    assert feed.schema_drift(messages_df).isEmpty()
