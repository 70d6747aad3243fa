"""Streaming job tests on a file-based topic: late events, restarts, failures and timers."""

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellmeter import tables
from cellmeter.functions.clock import HOUR
from cellmeter.operators import feed
from cellmeter.plans import streams
from cellmeter.plans.shared_sql import WITH_MESSAGES
from cellmeter.sources import deliveries
from cellmeter.sources.topics import EARLIEST, FolderTopic
from cellmeter.streaming import subscribers, totals, windows
from cellmeter.streaming.replay import Playback
from cellmeter.streaming.runner import Batch, StreamRun, await_all
from cellmeter.streaming.sinks import (
    read_current_rows,
    compact_revisions,
    make_upsert_sink,
)
from tests import worked_example
from tests.builders import NEXT_DAY, at, data_session, event, messages, metric, recharge
from tests.compare import assert_rows, query_duckdb, rows
from tests.worked_example import BATCHES, region_row, usage_row


class StreamHarness:
    """Run jobs against a topic and a store, restarting from the checkpoint for each batch."""

    def __init__(self, spark, frame, store, base_dir: Path):
        self.topic = FolderTopic(spark, str(base_dir / "topic"))
        self.store = store
        self.run = StreamRun(str(base_dir / "checkpoint"), drain=True)
        self._frame = frame
        self._sent = 0

    def send(self, *payloads, **overrides) -> None:
        records = messages(*payloads, first_offset=self._sent, **overrides)
        self.topic.append(self._frame(tables.MESSAGES, records))
        self._sent += len(records)

    def start(self, job, starting_offsets: str = EARLIEST, **overrides):
        stream_df = self.topic.stream(self.run.checkpoint, starting_offsets)
        return job(stream_df, self.store, replace(self.run, **overrides))

    def deliver(self, job, *batches) -> None:
        for batch in batches:
            self.send(*batch)
            await_all(self.start(job))


@pytest.fixture
def rig(spark, frame, store, tmp_path) -> StreamHarness:
    return StreamHarness(spark, frame, store, tmp_path)


def inject_crash(batch: Batch) -> None:
    raise RuntimeError("power cut")


def test_publish_continues_from_partition_end_offset(rig, frame):
    for _ in range(2):
        rig.topic.publish(frame(tables.MESSAGES, messages(event(), event())))
    offsets_df = rig.topic.read().select("partition_id", "message_offset")
    assert_rows(offsets_df, [(0, offset) for offset in range(4)])


def test_running_totals_drop_events_behind_the_watermark(rig):
    rig.deliver(windows.start_running_metrics, *BATCHES)
    on_time_rows = [
        usage_row(at("10:00"), "call_incoming", 1.0),
        region_row(at("10:00"), "North", 3.0),
    ]
    assert_rows(
        read_current_rows(rig.store, tables.RUNNING_METRICS),
        worked_example.METRICS_UNAFFECTED_BY_LATE_CALL + on_time_rows,
    )
    assert rig.store.read(tables.METRICS).isEmpty()


def test_late_event_does_not_reset_total_after_state_eviction(rig):
    """Spark evicts a window's state one batch before it starts dropping that window's events."""
    batches = [[event(), event(), event(event_time=at("10:07"))], [event()], [event()]]
    rig.deliver(windows.start_running_metrics, *batches)
    totals_by_key = dict(
        rows(
            read_current_rows(rig.store, tables.RUNNING_METRICS)
            .filter("unix_seconds(window_start) % 600 = 0")
            .select("metric_key", "metric_value")
        )
    )
    assert totals_by_key["North"] == 5.0
    assert totals_by_key["call_incoming"] in (2.0, 3.0)


def test_window_is_appended_once_as_soon_as_it_closes(rig):
    def read_closed_windows() -> list[tuple]:
        return rows(rig.store.read(tables.CLOSED_WINDOWS))

    invalid_event = event(msisdn="", event_time=at("23:00"))
    event_before_close = event(event_time=at("10:10:59.999999"))
    rig.deliver(
        windows.start_closed_windows, [event(), event_before_close, invalid_event]
    )
    assert read_closed_windows() == []
    rig.deliver(
        windows.start_closed_windows,
        [event(), event(event_time=at("10:11"))],
        [event()],
    )
    assert read_closed_windows() == [(at("10:00"), at("10:10"), "North", 2)]


@pytest.mark.parametrize("forget_after", [None, HOUR])
def test_deduplication_drops_resent_events_but_keeps_corrections(rig, forget_after):
    def start_job(*args):
        return windows.start_unique_counts(*args, forget_after)

    rig.deliver(start_job, [event(), event()], [event(), event(duration_seconds=None)])
    assert_rows(
        windows.unique_counts(rig.store), [(at("10:00"), at("10:10"), "North", 2)]
    )


def test_late_event_merges_two_sessions_across_midnight(rig):
    first_time = at("23:40")
    last_time = at("00:40", NEXT_DAY)
    rig.deliver(
        subscribers.start_sessions,
        [event(event_time=first_time), event(event_time=last_time)],
    )
    assert subscribers.current_sessions(rig.store).count() == 2
    rig.deliver(subscribers.start_sessions, [event(event_time=at("00:10", NEXT_DAY))])
    assert_rows(
        subscribers.current_sessions(rig.store).drop("msisdn"),
        [(first_time, last_time, 3)],
    )


def test_recharge_followup_is_updated_when_earlier_session_arrives(rig):
    def deliver_and_get_match(*payloads):
        rig.deliver(subscribers.start_recharge_followups, payloads)
        [(first_data_time,)] = rows(
            subscribers.current_followups(rig.store).select("first_data_time")
        )
        return first_data_time

    upper_bound = at("00:20", NEXT_DAY)
    earlier_time = at("00:05", NEXT_DAY)
    out_of_range = [
        data_session(event_time=t)
        for t in (at("23:49:59"), upper_bound + timedelta.resolution)
    ]
    assert (
        deliver_and_get_match(recharge(event_time=at("23:50")), *out_of_range) is None
    )
    assert deliver_and_get_match(data_session(event_time=upper_bound)) == upper_bound
    assert deliver_and_get_match(data_session(event_time=earlier_time)) == earlier_time


def test_late_recharge_matches_stored_session_from_next_day(rig):
    session_time = at("00:10", NEXT_DAY)
    batches = [data_session(event_time=session_time)], [
        recharge(event_time=at("23:50"))
    ]
    rig.deliver(subscribers.start_recharge_followups, *batches)
    assert rows(subscribers.current_followups(rig.store).select("first_data_time")) == [
        (session_time,)
    ]


@pytest.mark.parametrize(
    "job", [subscribers.start_recharge_followups, subscribers.start_subscriber_state]
)
def test_subscriber_jobs_do_not_read_output_of_earlier_batches(rig, job):
    rig.deliver(job, [recharge(), data_session()])
    for parquet_file in Path(rig.store.root).rglob("*.parquet"):
        parquet_file.write_text("Corrupted on purpose, so that reading it would fail.")
    rig.deliver(job, [recharge(), data_session()])


def test_daily_stats_update_incrementally_from_metrics_table(rig, frame):
    for value in (1.0, 2.0):
        rig.store.append(
            tables.METRICS, frame(tables.METRICS, [metric(None, value, at("10:00"))])
        )
        await_all(
            totals.start_daily_stats(
                rig.store.stream(tables.METRICS), rig.store, rig.run
            )
        )
    stats_df = rig.store.read(tables.DAILY_STATS).select("metric_key", "metric_value")
    assert_rows(stats_df, [("all_regions", 3.0), (None, 3.0)])


def test_compaction_drops_only_superseded_revisions(spark, store):
    table = tables.RUNNING_METRICS
    sink = make_upsert_sink(store, table)
    batches = [[("North", 1.0), ("South", 1.0)], [("North", None)]]
    for batch_id, updates in enumerate(batches):
        updated_rows = [region_row(at("10:00"), key, value) for key, value in updates]
        sink(
            Batch(
                spark.createDataFrame(updated_rows, table.schema[:-1]),
                batch_id,
                f"batch-{batch_id}",
            )
        )
    compact_revisions(store, table)
    compacted_df = store.read(table).select("metric_key", "metric_value")
    assert_rows(compacted_df, [("North", None), ("South", 1.0)])


# Bounds per metric: on-time events must count (lower bound) and all events may (upper bound).
METRIC_BOUNDS_SQL = f"""{WITH_MESSAGES},
arrivals AS (SELECT *, max(event_time) OVER (ORDER BY broker_time) AS front FROM valid),
parts (size, metric_type, metric_key, value, event_time, front) AS (
    SELECT INTERVAL 5 MINUTE, 'event_type_agg', concat_ws('_', event_type, event_subtype),
        CASE event_type WHEN 'data_session' THEN data_mb / 1024
            WHEN 'balance_recharge' THEN amount ELSE 1 END, event_time, front
    FROM arrivals
    UNION ALL SELECT INTERVAL 10 MINUTE, 'region_agg', region, 1, event_time, front FROM arrivals),
bounds AS (
    SELECT window_end, metric_type, metric_key, sum(coalesce(value, 0)) AS most,
        sum(coalesce(value, 0)) FILTER (window_end + INTERVAL 1 MINUTE > front) AS fewest
    FROM (SELECT *, time_bucket(size, event_time) + size AS window_end FROM parts) GROUP BY ALL)"""


def find_out_of_bounds(
    data_dir: str, actual_df, bounds_filter: str = "true"
) -> list[tuple]:
    sql = f"""{METRIC_BOUNDS_SQL}
    SELECT * FROM (FROM bounds WHERE {bounds_filter}) b FULL JOIN found f
        ON f.window_end = b.window_end AND f.metric_type = b.metric_type
        AND f.metric_key IS NOT DISTINCT FROM b.metric_key
    WHERE most IS NULL OR (f.window_end IS NULL AND fewest IS NOT NULL)
        OR coalesce(metric_value, 0) NOT BETWEEN coalesce(fewest, 0) - 1e-9 AND most + 1e-9"""
    return rows(query_duckdb(data_dir, sql, found=actual_df))


def test_running_totals_include_all_on_time_events(spark, data_dir):
    actual_df = streams.stream_watermarked_metrics(
        spark, data_dir, Playback(4, crash_after=3)
    )
    assert find_out_of_bounds(data_dir, actual_df) == []


def count_dropped_events(data_dir: str, actual_df) -> float:
    sql = f"""{WITH_MESSAGES} SELECT (SELECT count(*) FROM valid) - sum(metric_value)
    FROM found WHERE metric_type = 'region_agg'"""
    return rows(query_duckdb(data_dir, sql, found=actual_df))[0][0]


def test_watermark_drops_late_events_by_default(spark, sample_dir):
    actual_df = streams.stream_watermarked_metrics(spark, sample_dir)
    assert count_dropped_events(sample_dir, actual_df) > 0
    assert find_out_of_bounds(sample_dir, actual_df) == []


def test_non_overlapping_files_are_replayed_in_order_without_copying(
    spark, sample_dir, tmp_path, monkeypatch
):
    sorted_messages = pq.read_table(f"{sample_dir}/topic_messages.parquet").sort_by(
        "broker_time"
    )
    (tmp_path / "topic_messages.parquet").mkdir()
    rows_per_file = len(sorted_messages) // 4 + 1
    for index, name in enumerate(["z", "y, late", "b", "a"]):
        path = tmp_path / "topic_messages.parquet" / f"{name}.parquet"
        pq.write_table(
            sorted_messages.slice(index * rows_per_file, rows_per_file), path
        )
        os.utime(path, (0, 10**9 - index * 10**8))
    monkeypatch.delattr(deliveries, "scratch_folder")
    actual_df = streams.stream_watermarked_metrics(spark, str(tmp_path))
    assert count_dropped_events(tmp_path, actual_df) > 0
    assert find_out_of_bounds(tmp_path, actual_df) == []


def test_closed_windows_include_all_on_time_events(spark, data_dir):
    actual_df = streams.stream_closed_windows(
        spark, data_dir, Playback(4, crash_after=3)
    ).selectExpr(
        "window_end",
        "'region_agg' metric_type",
        "region metric_key",
        "event_count metric_value",
    )
    closed_window_filter = """metric_type = 'region_agg'
        AND window_end + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM valid)"""
    assert find_out_of_bounds(data_dir, actual_df, closed_window_filter) == []
    assert (
        actual_df.count()
        == actual_df.select("window_end", "metric_key").distinct().count()
    )
