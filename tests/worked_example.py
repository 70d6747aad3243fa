"""Seven synthetic events at window and day boundaries, with hand-computed expected results."""

from datetime import datetime, timedelta

from tests.builders import DAY, NEXT_DAY, at, data_session, event, recharge

MIDNIGHT = at("00:00", NEXT_DAY)

# In order of arrival. The last call is fourteen hours late.
BATCHES = [
    [data_session(data_mb=512.0), event(event_time=at("10:04:59.999999"))],
    [
        data_session(data_mb=1024.0, region="South", event_time=at("10:04:30")),
        event(event_time=at("10:05")),
        recharge(amount=250.5, region="East", event_time=at("23:59:59")),
    ],
    [data_session(region=None, event_time=MIDNIGHT)],
    [event(event_time=at("10:01"))],
]
EVENTS = [row for batch in BATCHES for row in batch]


def usage_row(window_start: datetime, key: str, value: float | None) -> tuple:
    """Build a usage metric row for a 5-minute window."""
    return (
        window_start,
        window_start + timedelta(minutes=5),
        "event_type_agg",
        key,
        value,
    )


def region_row(window_start: datetime, key: str | None, value: float) -> tuple:
    """Build a region count row for a 10-minute window."""
    return window_start, window_start + timedelta(minutes=10), "region_agg", key, value


METRICS_UNAFFECTED_BY_LATE_CALL = [
    usage_row(at("10:00"), "data_session", 1.5),
    usage_row(at("10:05"), "call_incoming", 1.0),
    usage_row(at("23:55"), "balance_recharge", 250.5),
    usage_row(MIDNIGHT, "data_session", None),
    region_row(at("10:00"), "South", 1.0),
    region_row(at("23:50"), "East", 1.0),
    region_row(MIDNIGHT, None, 1.0),
]
EXPECTED_METRICS = [
    *METRICS_UNAFFECTED_BY_LATE_CALL,
    usage_row(at("10:00"), "call_incoming", 2.0),
    region_row(at("10:00"), "North", 4.0),
]
EXPECTED_STATISTICS = [
    (DAY, "total_events_count", "all_regions", 6.0),
    (DAY, "region_total_events", "North", 4.0),
    (DAY, "region_total_events", "South", 1.0),
    (DAY, "region_total_events", "East", 1.0),
    (NEXT_DAY, "total_events_count", "all_regions", 1.0),
    (NEXT_DAY, "region_total_events", None, 1.0),
]
