"""Test that batch jobs write the expected output, preserve unaffected data and are idempotent."""

import logging
from datetime import date

import pytest

from cellmeter import tables
from cellmeter.jobs import events, metrics
from cellmeter.operators import sketches
from cellmeter.operators.archive import region_source
from cellmeter.operators.metrics import totals
from cellmeter.tables import ANOMALIES, DAILY_STATS, EVENTS, METRICS
from tests.builders import DAY, NEXT_DAY, at, data_session, event, messages, metric
from tests.compare import assert_rows, assert_same, rows

LATER = at("10:00", NEXT_DAY)


def region_totals(store) -> list[tuple]:
    regions_df = store.read(DAILY_STATS).filter("metric_type = 'region_total_events'")
    return sorted(rows(regions_df.select("stat_date", "metric_value")))


def test_downsampling_does_not_rewrite_recent_partitions(store, frame):
    window_starts = [at("10:00"), at("10:50"), LATER, LATER]
    store.append(
        METRICS,
        frame(METRICS, [metric("North", 1.0, start) for start in window_starts]),
    )
    recent_files = store.read(METRICS, [NEXT_DAY]).inputFiles()
    for _ in range(2):
        metrics.downsample_before(store, NEXT_DAY)
    hourly_row = (at("10:00"), at("11:00"), "region_agg", "North", 2.0, at("11:00"), 2)
    assert_rows(store.read(tables.COMPACTED_METRICS, [DAY]), [hourly_row])
    assert store.read(METRICS, [NEXT_DAY]).inputFiles() == recent_files


def test_validation_splits_events_into_valid_and_rejected_tables(store, frame):
    events.split(
        frame(EVENTS, [event(), event(), event(event_type=None, event_time=None)]),
        store,
    )
    assert store.read(tables.VALID_EVENTS).count() == 2
    rejected_df = store.read(tables.REJECTED_EVENTS).select("reason", "failed_rules")
    assert rows(rejected_df) == [("invalid_data", "unknown_event_type,bad_timestamp")]


def test_merge_quarantines_invalid_messages_and_is_idempotent(store, frame):
    archive = [
        event(event_id="a"),
        event(event_id="a"),
        event(event_id="b"),
        event(event_id=None),
    ]
    incoming = messages(
        event(event_id="a", region="South"),
        event(event_id="a", region=None),
        event(event_id="b", msisdn=""),
        event(event_id=""),
        event(event_id="c", region="East"),
    )
    expected = [("a", None), ("b", "North"), ("c", "East"), (None, "North")]
    store.append(EVENTS, frame(EVENTS, archive))
    for _ in range(2):
        events.merge_messages(frame(tables.MESSAGES, incoming), store)
        assert_rows(store.read(EVENTS).select("event_id", "region"), expected)
        assert len(store.read(EVENTS).inputFiles()) == 1
        unmerged_df = store.read(tables.UNMERGED_MESSAGES).select(
            "message_offset", "failed_rules"
        )
        assert_rows(unmerged_df, [(2, "missing_msisdn"), (3, "missing_event_id")])


def test_metric_corrections_match_full_rebuild_and_are_idempotent(store, frame):
    existing = data_session(event_id="a", data_mb=0.1)
    store.append(
        EVENTS,
        frame(
            EVENTS,
            [existing, existing, existing | {"msisdn": ""}, event(event_id="same")],
        ),
    )
    metrics.rebuild(store.read(EVENTS), store)
    new_events = [data_session(event_id=f"new-{n}", data_mb=0.1 * n) for n in range(9)]
    incoming = messages(
        existing | {"region": "South", "event_time": LATER},
        event(event_id="same"),
        *new_events,
    )
    events.correct_metrics(frame(tables.MESSAGES, incoming), store)
    corrected = store.read(METRICS).toArrow()
    events.correct_metrics(frame(tables.MESSAGES, incoming), store)
    assert_same(store.read(METRICS), corrected)
    corrected_totals = totals(store.read(METRICS)).toArrow()
    metrics.rebuild(store.read(EVENTS), store)
    assert_same(corrected_totals, totals(store.read(METRICS)))


def test_region_imputation_requires_strict_majority(store, frame):
    known_regions = [
        (1, "North"),
        (1, "North"),
        (1, "NORTH"),
        (2, "North"),
        (2, "South"),
        (None, "East"),
    ]
    unfillable = [(2, None), (3, ""), (None, None)]
    archive = [
        event(cell_tower_id=t, region=r, event_time=LATER)
        for t, r in known_regions + unfillable
    ]
    archive.append(event(cell_tower_id=1, region=""))
    archive.append(event(cell_tower_id=1, region=None, event_time=None))
    store.append(EVENTS, frame(EVENTS, archive))
    unaffected_files = store.read(EVENTS, [NEXT_DAY]).inputFiles()
    expected = [(*row, "sender") for row in known_regions] + [
        (*row, "missing") for row in unfillable
    ]
    for _ in range(2):
        events.fill_regions(store)
        amended_df = store.read(tables.AMENDED_ARCHIVE)
        result_df = amended_df.select("cell_tower_id", "region", region_source())
        assert_rows(result_df, expected + [(1, "North", "tower")] * 2)
    assert store.read(EVENTS, [NEXT_DAY]).inputFiles() == unaffected_files


def test_daily_sketches_merge_into_weekly_estimate(store, frame):
    activity = [("a", at("10:00")), ("b", at("10:00")), ("b", LATER), ("c", LATER)]
    store.append(
        EVENTS,
        frame(
            EVENTS, [event(msisdn=msisdn, event_time=time) for msisdn, time in activity]
        ),
    )
    for day in (DAY, NEXT_DAY, DAY):
        events.write_subscriber_sketches(store, store, [day])
    estimates_df = sketches.estimate_active_subscribers(
        store.read(tables.SUBSCRIBER_SKETCHES)
    )
    overall_df = estimates_df.filter("grain LIKE 'all%'").select(
        "period_start", "subscriber_estimate"
    )
    assert_rows(overall_df, [(DAY, 2), (NEXT_DAY, 2), (date(2025, 11, 3), 3)])
