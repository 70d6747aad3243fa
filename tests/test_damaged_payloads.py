"""Fuzz tests that check parsing of randomly corrupted synthetic payloads against Python's JSON parser."""

import json
from collections import Counter
from random import Random

import pytest

from cellmeter import tables
from cellmeter.operators import feed
from cellmeter.operators.messages import decode
from tests.builders import data_session, event, messages, payload
from tests.compare import to_records, rows

NUMERIC_FIELDS = {
    "duration_seconds": int,
    "cell_tower_id": int,
    "data_mb": float,
    "amount": float,
}
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

NOISE_BYTES = [bytes([byte]) for byte in b"{}[]\",:\\ \n\t\0-+.0e9/#'\xff"] + [
    b"",
    b"null",
    b"NaN",
]
EDGE_CASE_VALUES = [
    *[
        b"1e400",
        b"-0",
        b"1E2",
        b"0.1e-400",
        b"9" * 60,
        b"0." + b"3" * 60,
        b"2147483648",
        b"01",
    ],
    *[
        b"-Infinity",
        b"nan",
        b"true",
        b"[]",
        b"[NaN]",
        b'{"a":{"b":[1]}}',
        b'"\\u0041"',
        b'"}"',
    ],
    *[b'{"a":1,"a":2}', b'"\\"\\\\"', b'"\\"1\\""', b'"$1"'],
]


def generate_damaged_payload(rng: Random) -> bytes:
    fields = rng.choice([event(), data_session(data_mb=12.5, region="Ærø")])
    content = payload(fields, **{rng.choice([*NUMERIC_FIELDS, "region", "extra"]): "?"})
    content = content.replace(b'"?"', rng.choice(EDGE_CASE_VALUES))
    for _ in range(rng.randrange(3)):
        offset = rng.randrange(len(content) + 1)
        content = (
            content[:offset]
            + rng.choice(NOISE_BYTES)
            + content[offset + rng.randrange(3) :]
        )
    return content


def parse_json_object(content: bytes) -> dict | None:
    try:
        document = json.loads(content.decode())
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def as_number(value: object, dtype: type) -> float | None:
    if dtype is int:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return float(value) if type(value) in (int, float) else None


@pytest.fixture(scope="module")
def contents() -> list[bytes]:
    rng = Random(11)
    # Normalize "+Infinity", which Spark accepts but Python's JSON parser rejects.
    return [
        generate_damaged_payload(rng).replace(b"+Infinity", b"Infinity")
        for _ in range(20_000)
    ]


def test_decode_matches_reference_parser(frame, contents):
    mismatches = []
    for row in to_records(decode(frame(tables.MESSAGES, messages(*contents)))):
        document = parse_json_object(row["payload"])
        get_field = (document or {}).get
        expected = {
            name: as_number(get_field(name), dtype)
            for name, dtype in NUMERIC_FIELDS.items()
        }
        has_type_error = any(
            expected[name] is None and get_field(name) is not None
            for name in NUMERIC_FIELDS
        )
        expected["malformed"] = document is None or has_type_error
        for name in ("event_id", "msisdn", "event_type", "event_subtype", "region"):
            if isinstance(get_field(name), str | None):
                expected[name] = get_field(name)
        if {name: row[name] for name in expected} != expected:
            mismatches.append(row["payload"])
    assert not mismatches


def test_schema_drift_matches_reference_parser(frame, contents):
    expected = Counter(
        (key, JSON_TYPES.get(type(value), "number"))
        for content in contents
        for key, value in (parse_json_object(content) or {}).items()
    )
    actual = rows(feed.schema_drift(frame(tables.MESSAGES, messages(*contents))))
    assert {(key, json_type): count for key, json_type, count, *_ in actual} == expected
