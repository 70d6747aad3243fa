"""Tests for the audits, using synthetic inputs and hand-computed expected results."""

from cellmeter.functions.clock import HOUR, MINUTE
from cellmeter.operators import feed, metrics, profiling, quality, towers
from cellmeter.operators.messages import decode
from cellmeter.operators.widths import DEFAULT_COLUMN_WIDTHS, build_width_report
from cellmeter.tables import EVENTS, MESSAGES, METRICS
from tests.builders import at, event, messages, metric
from tests.compare import assert_rows


def test_outages_include_tower_that_never_recovers(frame):
    active_hours = {1: range(6), 2: [0, 1, 4, 5], 3: [0, 1]}
    events = [
        event(cell_tower_id=tower, event_time=at("00:30") + hour * HOUR)
        for tower, hours in active_hours.items()
        for hour in hours
    ]
    assert_rows(
        towers.detect_outages(frame(EVENTS, events * 30)),
        [
            (2, at("02:00"), at("04:00"), False, 20.0),
            (3, at("02:00"), at("06:00"), True, 30.0),
        ],
    )


def test_distinguishes_duplicate_batches_from_suspected_retries_and_ignores_coincidences(
    frame,
):
    def make_batch(value: float, write_time: str) -> list[dict]:
        return [
            metric(key, value, at("09:00"), created_at=at(write_time))
            for key in ("North", None)
        ]

    duplicated = make_batch(5.0, "10:00") * 2
    retried = make_batch(7.0, "11:00") + make_batch(7.0, "11:00:47")
    coincidental = make_batch(1.0, "12:00") + make_batch(1.0, "13:49")
    assert_rows(
        metrics.repeated_batches(frame(METRICS, duplicated + retried + coincidental)),
        [
            (at("10:00"), 2, 2, 10.0, None, None, 0.0),
            (at("11:00:47"), 2, 1, 0.0, at("11:00"), 47.0, 14.0),
        ],
    )


def test_partition_load_reports_skew_when_one_partition_receives_all_messages(frame):
    balanced = [
        messages(b"{}", partition_id=n, broker_time=at("10:00"))[0] for n in range(4)
    ]
    skewed = messages(b"{}", None, first_offset=1, broker_time=at("11:59"))
    assert_rows(
        feed.partition_load(frame(MESSAGES, balanced + skewed)),
        [(at("10:00"), n, 1, 2, 1.0) for n in range(4)] + [(at("11:00"), 0, 2, 2, 4.0)],
    )


def test_resends_are_grouped_by_first_arrival_hour_and_exclude_corrections(frame):
    arrivals = [(event(), 0), (event(), 2), (event(), 90), (event(region="South"), 30)]
    input_messages = [
        messages(
            fields, first_offset=minutes, broker_time=at("10:59") + minutes * MINUTE
        )[0]
        for fields, minutes in arrivals
    ]
    assert_rows(
        feed.resends(quality.filter_valid(decode(frame(MESSAGES, input_messages)))),
        [(at("10:00"), 1, 1, 2, 5400.0), (at("11:00"), 1, 0, 0, 0.0)],
    )


def test_region_spellings_map_to_most_frequent_variant_and_are_accent_sensitive(frame):
    decomposed = "Re\N{COMBINING ACUTE ACCENT}"
    names = ["Ré", "Ré", "RÉ", "Ré ", decomposed, "Re", " ", None]
    assert_rows(
        profiling.profile_region_spellings(
            frame(EVENTS, [event(region=name) for name in names])
        ),
        [
            ("Ré", 2, "Ré"),
            ("Re", 1, "Re"),
            *[(variant, 1, "Ré") for variant in names[2:5]],
        ],
    )


def test_msisdn_formats_report_usage_of_normalized_number(frame):
    msisdns = ["991", "991", "991", "+991", "+991", "00991", "992 ", "+", None]
    assert_rows(
        profiling.profile_msisdn_formats(
            frame(EVENTS, [event(msisdn=msisdn) for msisdn in msisdns])
        ),
        [("+991", 2, "991", 3), ("00991", 1, "991", 3), ("992 ", 1, "992", 0)],
    )


def test_message_with_two_oversized_values_is_counted_as_blocked_once(frame):
    oversized = event(event_subtype="y" * 96, region="😀" * 102)
    input_messages = messages(
        event(region="x" * 100),
        oversized,
        oversized,
        event(msisdn="", region="x" * 450),
    )
    widths = DEFAULT_COLUMN_WIDTHS | {("daily_stats", "metric_type"): 18}
    assert_rows(
        build_width_report(decode(frame(MESSAGES, input_messages)), widths),
        [
            ("real_time_metrics", "metric_type", 50, 14, 0, 0, None, True),
            ("real_time_metrics", "metric_key", 100, 102, 2, 2, at("12:00:01"), False),
            ("daily_stats", "metric_type", 18, 19, 1, 3, at("12:00"), False),
            ("daily_stats", "metric_key", 100, 102, 1, 2, at("12:00:01"), False),
            ("anomalies", "reason", 255, 12, 0, 0, None, True),
        ],
    )
