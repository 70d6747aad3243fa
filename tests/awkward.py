"""Synthetic tables with a high density of edge cases.

One MSISDN accounts for a third of the events, and one event has hundreds of duplicates. Timestamps
are aligned to fixed intervals, so ties and gaps of exactly 5 or 30 minutes are common. Some
payloads are deliberately malformed.
"""

import json
from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan
from random import Random

from tests.builders import event, metric, payload, stat

_MSISDNS = (
    ["9990000000000"] * 14 + [f"99900000001{n:02}" for n in range(24)] + [" ", "", None]
)
_EVENT_TYPES = ["data_session", "call", "sms", "balance_recharge"] * 6 + [
    "CALL",
    " sms ",
    "roam",
    None,
]
_REGIONS = ["North", "South", "Ærø"] * 4 + [
    "NORTH",
    "North ",
    "ÆRØ",
    "all_regions",
    "",
    None,
]
_MEASURES = [0.0, 0.5, 12.25, 300.0, None] * 16 + [-1.0, nan, inf, -inf, 1e18]
_DURATIONS = [0, 1, 300, 1800, 4000, None] * 8 + [-1, 2**31 - 1]
_INVALID_PAYLOADS = [None, b"", b"{cut", b"\xff\xfe", b"[]", b"7", b"null", b"{}"]

# Activity clusters around these midnights, so it crosses date boundaries.
_ARCHIVE_MIDNIGHTS = [datetime(1970, 1, 1)] + [
    datetime(2025, 11, d) for d in (4, 9, 10, 17, 24, 28)
]
_TOPIC_MIDNIGHTS = [datetime(1970, 1, 1), datetime(2025, 11, 28)] + [
    datetime(2025, 12, 1)
] * 12


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every core table, keyed by table name."""
    rng = Random(seed)
    return {
        "usage_events": _generate_events(rng, 2400, _ARCHIVE_MIDNIGHTS)
        + _generate_outage_events(),
        "topic_messages": _generate_messages(
            rng, _generate_events(rng, 1200, _TOPIC_MIDNIGHTS)
        ),
        "real_time_metrics": _generate_metrics(rng),
        "anomalies": _generate_anomalies(rng),
        "daily_stats": _generate_daily_stats(rng),
    }


def _generate_events(
    rng: Random, num_events: int, midnights: list[datetime]
) -> list[dict]:
    def generate_event_time() -> datetime | None:
        offset = timedelta(minutes=5 * rng.randrange(-24, 24))
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 61_000_000]))
        return rng.choice(midnights) + offset + jitter if rng.random() > 0.02 else None

    events = [
        {
            "event_id": rng.choice([f"e{rng.randrange(3000)}"] * 18 + ["", None]),
            "msisdn": rng.choice(_MSISDNS),
            "event_type": rng.choice(_EVENT_TYPES),
            "event_subtype": rng.choice(["incoming", "outgoing", None, None, ""]),
            "duration_seconds": rng.choice(_DURATIONS),
            "data_mb": rng.choice(_MEASURES),
            "amount": rng.choice(_MEASURES),
            "region": rng.choice(_REGIONS),
            "cell_tower_id": rng.choice(
                [*range(1000, 1025), *[1000] * 10, 0, -1, None]
            ),
            "event_time": generate_event_time(),
        }
        for _ in range(num_events)
    ]
    corrections = [
        row | {"amount": rng.choice([nan, 1.0, None])} for row in events[:60]
    ]
    duplicate = events[0] | {
        "msisdn": _MSISDNS[0],
        "event_type": "balance_recharge",
        "data_mb": None,
    }
    events += (
        corrections
        + events[:100]
        + [duplicate] * (num_events // 8)
        + [dict.fromkeys(duplicate)] * 2
    )
    rng.shuffle(events)
    return events


def _generate_outage_events() -> list[dict]:
    """Generate events with non-canonical MSISDNs at a tower with a multi-week activity gap."""
    msisdns = [
        "+9990000000100",
        "009990000000100",
        " 9990000000101",
        "+999",
        "+",
        "+00999",
    ]
    times = [datetime(2025, 11, 4, 0, 59, 59), datetime(2025, 11, 24)]
    return [
        event(msisdn=m, cell_tower_id=9999, event_time=t)
        for m in msisdns
        for t in times
    ] * 3


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    def generate_payload(fields: dict) -> bytes | None:
        schema_mismatches = [
            {"amount": "12"},
            {"cell_tower_id": 1.5},
            {"msisdn": 42},
            {"extra": {"a": [1]}},
        ]
        edge_case_payloads = [
            payload(fields, **rng.choice(schema_mismatches)),
            rng.choice(_INVALID_PAYLOADS),
        ]
        return rng.choice([payload(fields)] * 18 + edge_case_payloads)

    def generate_broker_time(fields: dict) -> datetime:
        topic_start = datetime(2025, 11, 30, 22)
        delay = timedelta(minutes=rng.choice([0, 0, 0, 1, 1, 6, 11, 70, -5]))
        return max(fields["event_time"] or topic_start, topic_start) + delay

    offsets = [count(2**31 - 200) for _ in range(3)]
    rows = []
    for fields in sorted(events, key=generate_broker_time):
        partition = rng.choice([0, 0, 1, 2])
        *_, offset = (
            next(offsets[partition]) for _ in range(rng.choice([1] * 20 + [2, 9]))
        )
        message_id = {"partition_id": partition, "message_offset": offset}
        rows.append(
            message_id
            | {
                "broker_time": generate_broker_time(fields),
                "payload": generate_payload(fields),
            }
        )
    return rows


def _generate_metrics(rng: Random) -> list[dict]:
    keys = [
        "call",
        "call_",
        "call_incoming",
        "sms_outgoing",
        "callback",
        "data_session",
        None,
    ]
    midnights = [datetime(1970, 1, 1)] + [
        datetime(2025, 11, day) for day in range(3, 29) if day != 12
    ]
    rows = []
    for _ in range(3000):
        start = rng.choice(midnights) + timedelta(minutes=10 * rng.randrange(-12, 12))
        value = rng.choice([0.0, 1.0, 2.0, 3.0, None] * 80 + [50.0] * 20 + [nan, inf])
        created_at = start + timedelta(hours=rng.choice([1] * 200 + [300]))
        row = metric(rng.choice(_REGIONS), value, start, created_at=created_at)
        if rng.random() < 0.3:
            row |= {"metric_type": "event_type_agg", "metric_key": rng.choice(keys)}
            row["window_end"] = start + timedelta(minutes=5)
        rows.append(row)
    batch = [row for row in rows if row["created_at"] == rows[0]["created_at"]]
    replayed_batch = [
        row | {"created_at": row["created_at"] + timedelta(seconds=1)} for row in batch
    ]
    return rows + rows[-100:] + batch + replayed_batch


def _generate_anomalies(rng: Random) -> list[dict]:
    def serialize_event(fields: dict) -> str:
        document = json.loads(payload(fields))
        return json.dumps(
            {key: value for key, value in document.items() if value is not None}
        )

    texts = [
        serialize_event(fields)
        for fields in _generate_events(rng, 200, _ARCHIVE_MIDNIGHTS)
    ] + ["{cut", ""]
    timestamps = [
        datetime(2025, 11, 8),
        datetime(2025, 11, 8, 23, 59, 59),
        datetime(2025, 11, 9),
    ]
    return [
        {
            "event_data": text,
            "reason": "invalid_data",
            "created_at": rng.choice(timestamps),
        }
        for text in texts
    ]


def _generate_daily_stats(rng: Random) -> list[dict]:
    rows = []
    for day in [date(2025, 10, 31)] + [
        date(2025, 11, day) for day in (1, 7, 8, 9, 12, 20)
    ]:
        region_counts = {
            key: rng.choice([0.0, 4.0, 4.0, 9.0, None]) for key in _REGIONS
        }
        total = sum(filter(None, region_counts.values())) + rng.choice([0, 0, 1])
        rows += [stat(day, key, value) for key, value in region_counts.items()]
        rows.append(stat(day, "all_regions", total, "total_events_count"))
    return rows + rows[20:35] + [row | {"metric_value": 11.0} for row in rows[30:36]]
