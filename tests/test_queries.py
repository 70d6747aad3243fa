"""Test the predefined queries against their reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cellmeter.plans import (
    events,
    feed,
    metrics,
    quarantine,
    regions,
    streams,
    subscribers,
    towers,
)
from cellmeter.streaming.replay import Playback
from tests.compare import assert_same, query_duckdb

REFERENCE_SQL = {
    events.decode_messages: events.DECODE_MESSAGES_SQL,
    events.valid_events: events.VALID_EVENTS_SQL,
    events.validate_events: events.VALIDATE_EVENTS_SQL,
    events.dedupe_events: events.DEDUPE_EVENTS_SQL,
    events.merge_messages_into_archive: events.MERGE_MESSAGES_INTO_ARCHIVE_SQL,
    events.fill_missing_regions: events.FILL_MISSING_REGIONS_SQL,
    events.event_field_profile: events.EVENT_FIELD_PROFILE_SQL,
    events.tower_fault_rates: events.TOWER_FAULT_RATES_SQL,
    events.region_spellings: events.REGION_SPELLINGS_SQL,
    events.number_spellings: events.NUMBER_SPELLINGS_SQL,
    quarantine.anomaly_rule_breakdown: quarantine.ANOMALY_RULE_BREAKDOWN_SQL,
    quarantine.anomaly_replay: quarantine.ANOMALY_REPLAY_SQL,
    feed.offset_gap_audit: feed.OFFSET_GAP_AUDIT_SQL,
    feed.topic_partition_load: feed.TOPIC_PARTITION_LOAD_SQL,
    feed.payload_schema_drift: feed.PAYLOAD_SCHEMA_DRIFT_SQL,
    feed.database_width_check: feed.DATABASE_WIDTH_CHECK_SQL,
    feed.resend_audit: feed.RESEND_AUDIT_SQL,
    feed.watermark_loss_audit: feed.WATERMARK_LOSS_AUDIT_SQL,
    metrics.usage_by_type: metrics.USAGE_BY_TYPE_SQL,
    metrics.events_by_region: metrics.EVENTS_BY_REGION_SQL,
    metrics.window_metrics: metrics.WINDOW_METRICS_SQL,
    metrics.window_metrics_rebuild: metrics.WINDOW_METRICS_SQL,
    metrics.metric_corrections_job: metrics.METRIC_CORRECTIONS_SQL,
    metrics.count_metrics: metrics.COUNT_METRICS_SQL,
    metrics.metric_rows_per_day: metrics.METRIC_ROWS_PER_DAY_SQL,
    metrics.latest_metrics: metrics.LATEST_METRICS_SQL,
    metrics.hourly_usage_dashboard: metrics.HOURLY_USAGE_DASHBOARD_SQL,
    metrics.compact_metric_deltas: metrics.COMPACT_METRIC_DELTAS_SQL,
    metrics.metrics_retention_rollup: metrics.METRICS_RETENTION_ROLLUP_SQL,
    metrics.metrics_event_reconciliation: metrics.METRICS_EVENT_RECONCILIATION_SQL,
    metrics.repeated_metric_batches: metrics.REPEATED_METRIC_BATCHES_SQL,
    regions.daily_region_usage: regions.DAILY_REGION_USAGE_SQL,
    regions.usage_cube: regions.USAGE_CUBE_SQL,
    regions.region_daily_trend: regions.REGION_DAILY_TREND_SQL,
    regions.region_busy_hour: regions.REGION_BUSY_HOUR_SQL,
    regions.region_traffic_spikes: regions.REGION_TRAFFIC_SPIKES_SQL,
    regions.metric_window_gaps: regions.METRIC_WINDOW_GAPS_SQL,
    subscribers.subscriber_usage_profile: subscribers.SUBSCRIBER_USAGE_PROFILE_SQL,
    subscribers.subscriber_sessions: subscribers.SUBSCRIBER_SESSIONS_SQL,
    subscribers.rolling_active_subscribers: subscribers.ROLLING_ACTIVE_SUBSCRIBERS_SQL,
    subscribers.weekly_retention: subscribers.WEEKLY_RETENTION_SQL,
    subscribers.recharge_cycles: subscribers.RECHARGE_CYCLES_SQL,
    subscribers.region_hop_alerts: subscribers.REGION_HOP_ALERTS_SQL,
    subscribers.approx_heavy_subscribers: subscribers.HEAVY_SUBSCRIBERS_SQL,
    towers.top_towers_per_region: towers.TOP_TOWERS_PER_REGION_SQL,
    towers.tower_call_load: towers.TOWER_CALL_LOAD_SQL,
    towers.tower_outages: towers.TOWER_OUTAGES_SQL,
    towers.tower_transitions: towers.TOWER_TRANSITIONS_SQL,
    towers.tower_clusters: towers.TOWER_CLUSTERS_SQL,
    streams.stream_metrics_job: streams.STREAM_METRICS_SQL,
    streams.stream_metrics_database: streams.STREAM_METRICS_SQL,
    streams.stream_restart_recovery: streams.CONTROL_TOTALS_SQL,
    streams.stream_from_latest_offsets: streams.PROGRESS_AFTER_BACKLOG_SQL,
    streams.messages_to_daily_stats: streams.MESSAGES_TO_DAILY_STATS_SQL,
    streams.stream_archive_events: streams.ARCHIVED_MESSAGES_SQL,
    streams.stream_sliding_region_load: streams.SLIDING_REGION_LOAD_SQL,
    streams.stream_quality_monitor: streams.FEED_HEALTH_SQL,
    streams.stream_dedup_region_counts: streams.UNIQUE_REGION_COUNTS_SQL,
    streams.stream_metrics_upsert: streams.METRIC_TOTALS_SQL,
    streams.stream_subscriber_state: streams.SUBSCRIBER_STATE_SQL,
    streams.stream_subscriber_sessions: streams.MESSAGE_SESSIONS_SQL,
    streams.stream_recharge_followup: streams.RECHARGE_FOLLOWUP_SQL,
}

BATCH_INVARIANT_QUERIES = [
    streams.stream_metrics_job,
    streams.stream_metrics_database,
    streams.messages_to_daily_stats,
    streams.stream_archive_events,
    streams.stream_sliding_region_load,
    streams.stream_quality_monitor,
    streams.stream_dedup_region_counts,
    streams.stream_metrics_upsert,
    streams.stream_daily_stats,
    streams.stream_subscriber_state,
    streams.stream_subscriber_sessions,
    streams.stream_recharge_followup,
]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected tests' queries concurrently, since each mostly waits on query planning.

    On the edge-case dataset (``awkward_dir``), batch-invariant streaming jobs are restarted
    twice, once after a crash that causes a micro-batch to be replayed.
    """

    def run_query(query, data_dir: str, with_restarts: bool):
        playback_args = [Playback(deliveries=3, crash_after=2)] if with_restarts else []
        return query(spark, data_dir, *playback_args).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            query, folder = (
                item.callspec.params["query"],
                item.callspec.params["folder"],
            )
            with_restarts = folder == "awkward_dir" and query in BATCH_INVARIANT_QUERIES
            data_dir = request.getfixturevalue(folder)
            futures[query, folder] = pool.submit(
                run_query, query, data_dir, with_restarts
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, folder, query):
    expected = query_duckdb(request.getfixturevalue(folder), REFERENCE_SQL[query])
    if folder == "awkward_dir":
        assert len(expected) > 0
    assert_same(results[query, folder].result(), expected)
