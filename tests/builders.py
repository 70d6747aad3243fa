"""Test row builders. All phone numbers, places and events are synthetic. Naive datetimes are UTC."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellmeter import tables

DAY = date(2025, 11, 8)
NEXT_DAY = date(2025, 11, 9)


def at(time_of_day: str, day: date = DAY) -> datetime:
    """A time of day, such as ``10:00`` or ``10:04:59.999999``."""
    return datetime.fromisoformat(f"{day.isoformat()}T{time_of_day}")


def event(**overrides: object) -> dict:
    """Build a valid incoming call event, with optional field overrides."""
    return {
        "event_id": "1",
        "msisdn": "9990000000001",
        "event_type": "call",
        "event_subtype": "incoming",
        "duration_seconds": 10,
        "data_mb": None,
        "amount": None,
        "region": "North",
        "cell_tower_id": 1000,
        "event_time": at("10:00"),
    } | overrides


def data_session(**overrides: object) -> dict:
    """Build a valid data session event."""
    return (
        event(event_type="data_session", event_subtype=None, duration_seconds=None)
        | overrides
    )


def recharge(**overrides: object) -> dict:
    """Build a valid recharge event."""
    return data_session(event_type="balance_recharge", amount=100.0) | overrides


def payload(fields: dict, **overrides: object) -> bytes:
    """Serialize an event in the producer's JSON format, with optional JSON field overrides."""
    document = dict(fields)
    event_time = document.pop("event_time")
    document["timestamp"] = event_time and f"{event_time.isoformat()}Z"
    return json.dumps(document | overrides).encode()


def messages(
    *contents: dict | bytes | None, first_offset: int = 0, **overrides: object
) -> list[dict]:
    """Build messages with consecutive offsets in one partition from events or raw bytes."""
    return [
        {
            "partition_id": 0,
            "message_offset": offset,
            "broker_time": at("12:00") + timedelta(seconds=offset),
            "payload": payload(content) if isinstance(content, dict) else content,
        }
        | overrides
        for offset, content in enumerate(contents, start=first_offset)
    ]


def metric(
    key: str | None, value: float | None, start: datetime, **overrides: object
) -> dict:
    """Build a region count row for the metrics table."""
    end = start + timedelta(minutes=10)
    return {
        "window_start": start,
        "window_end": end,
        "metric_type": "region_agg",
        "metric_key": key,
        "metric_value": value,
        "created_at": end,
    } | overrides


def stat(
    day: date,
    key: str | None,
    value: float | None,
    metric_type: str = "region_total_events",
) -> dict:
    """Build a row for the daily statistics table."""
    return {
        "stat_date": day,
        "metric_type": metric_type,
        "metric_key": key,
        "metric_value": value,
    }


def write_dataset(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write the core tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in tables.CORE_TABLES:
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(
            arrow_table, data_dir / f"{table.name}.parquet", row_group_size=2000
        )
    return str(data_dir)
