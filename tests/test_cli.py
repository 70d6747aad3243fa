"""End-to-end CLI tests, from publishing events to reading the daily report."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from cellmeter import cli, tables
from tests import worked_example
from tests.builders import DAY, NEXT_DAY, event, write_dataset
from tests.compare import assert_rows, assert_same


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch):
    """Return a CLI runner for the test session. STORE, DATA, TOPIC and DRAIN expand to their options."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    archive = [*worked_example.EVENTS, event(event_id="2", event_type="CALL")]
    options = {
        "STORE": ["--store", store.root],
        "DATA": ["--data", write_dataset(tmp_path / "data", usage_events=archive)],
        "TOPIC": ["--topic-folder", str(tmp_path / "topic")],
        "DRAIN": ["--checkpoint", str(tmp_path / "checkpoint"), "--drain"],
    }

    def run_command(line: str) -> None:
        cli.main([arg for token in line.split() for arg in options.get(token, [token])])

    return run_command


def test_end_to_end_from_publish_to_daily_report(run, store, capsys):
    run("publish DATA TOPIC")
    for _ in range(2):
        run("stream TOPIC STORE DRAIN --starting earliest")
        run(f"daily {DAY} STORE")
        run(f"backfill {NEXT_DAY} 2025-11-30 STORE")
        assert_rows(
            store.read(tables.METRICS).drop("created_at"),
            worked_example.EXPECTED_METRICS,
        )
        assert_rows(store.read(tables.DAILY_STATS), worked_example.EXPECTED_STATISTICS)
        assert store.read(tables.ANOMALIES).count() == 1
    run("show daily-report STORE")
    assert "total_events_count" in capsys.readouterr().out


def test_stream_starts_from_latest_offsets_by_default(run, store):
    for _ in range(2):
        run("publish DATA TOPIC")
        run("stream TOPIC STORE DRAIN")
    assert_rows(
        store.read(tables.METRICS).drop("created_at"), worked_example.EXPECTED_METRICS
    )


def test_maintenance_commands_preserve_daily_stats(run, store):
    run("load usage_events DATA STORE")
    for command in (
        "rebuild",
        "compact",
        f"coarsen {NEXT_DAY}",
        "refresh",
        "nightly",
        "repair",
    ):
        run(f"{command} STORE")
    expected = [(*row, 1, True) for row in worked_example.EXPECTED_STATISTICS]
    assert_rows(store.read(tables.REPAIRED_DAILY_STATS), expected)


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        ("validate", tables.VALID_EVENTS, 7),
        ("dedupe", tables.UNIQUE_EVENTS, 2),
        (f"sketch --days {DAY}", tables.SUBSCRIBER_SKETCHES, 3),
    ],
)
def test_archive_jobs_write_expected_row_counts(run, store, command, table, row_count):
    run(f"{command} DATA STORE")
    assert store.read(table).count() == row_count


def test_archive_update_jobs(run, store):
    run("load usage_events DATA STORE")
    for command in ("merge TOPIC", "fill-regions"):
        run(f"{command} STORE")
        assert store.read(tables.EVENTS).count() == 8
    run("publish DATA TOPIC")
    run("correct-metrics TOPIC STORE")
    assert store.read(tables.EVENTS).count() == 2
    assert not store.read(tables.METRICS).isEmpty()


def test_monthly_table_layout_persists_across_runs(run, store):
    run("rebuild DATA STORE")
    run(f"daily {DAY} STORE --monthly")
    run(f"daily {NEXT_DAY} STORE")
    run("tidy subscriber_state STORE")
    november_table = replace(tables.DAILY_STATS, name="daily_stats_2025_11")
    assert_rows(store.read(november_table), worked_example.EXPECTED_STATISTICS)


def test_daily_job_fails_without_writing_when_metrics_table_is_missing(run, store):
    run("load usage_events DATA STORE")
    with pytest.raises(SystemExit, match="no table real_time_metrics"):
        run("nightly STORE")
    assert store.table_names() == ["usage_events"]


def test_rebuilds_and_queries_read_events_archived_by_stream(
    spark, run, store, tmp_path
):
    run("publish DATA TOPIC")
    run("stream TOPIC STORE DRAIN --starting earliest --job archive")
    run("rebuild STORE")
    for _ in range(2):
        run("seed-totals STORE")
    assert_rows(store.read(tables.METRIC_TOTALS), worked_example.EXPECTED_METRICS)
    run(f"query latest_metrics count=3 --data {store.root} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


@pytest.mark.parametrize("report", cli.REPORT_QUERIES)
def test_every_report_renders_on_empty_store(run, report, capsys):
    run(f"show {report} STORE")
    assert capsys.readouterr().out.startswith("+---")


def test_query_writes_to_output_directory(spark, run, tmp_path):
    run(f"query window_metrics DATA --output {tmp_path}/result")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"), worked_example.EXPECTED_METRICS
    )


def test_repack_compacts_to_one_file_per_day_and_preserves_data(run, store):
    for _ in range(2):
        run("publish DATA TOPIC")
        run("stream TOPIC STORE DRAIN --starting earliest --job archive")
    before = store.read(tables.ARCHIVE).toArrow()
    run("repack usage_events STORE")
    assert_same(store.read(tables.ARCHIVE), before)
    assert len(store.read(tables.ARCHIVE).inputFiles()) == 2


def test_nonexistent_store_is_not_treated_as_empty(run, store):
    with pytest.raises(SystemExit, match="no store"):
        run("nightly STORE")
    assert not Path(store.root).exists()


def test_rebuild_without_archive_fails_and_preserves_metrics(
    spark, run, store, tmp_path
):
    run("rebuild DATA STORE")
    with pytest.raises(SystemExit, match="no archived events"):
        run("rebuild STORE")
    run(f"query stream_daily_stats --data {store.root} --output {tmp_path}/result")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"), worked_example.EXPECTED_STATISTICS
    )


@pytest.mark.parametrize("parameter", ["day=tomorrow", "colour=blue"])
def test_rejects_invalid_query_parameter(run, parameter):
    with pytest.raises(SystemExit, match="2"):
        run(f"query daily_rollup_job {parameter} DATA")


@pytest.mark.parametrize(
    "arguments",
    [
        "daily",
        "daily 2025-02-30",
        "daily 20251108",
        "daily 2025-11-8",
        "backfill 2025-11-01 soon",
        "backfill 2025-11-09 2025-11-08",
    ],
)
def test_invalid_date_exits_before_writing(tmp_path, arguments):
    command = [
        sys.executable,
        "-m",
        "cellmeter",
        *arguments.split(),
        "--store",
        str(tmp_path),
    ]
    project_root = Path(cli.__file__).parents[1]
    result = subprocess.run(command, cwd=project_root, capture_output=True, timeout=60)
    assert result.returncode == 2
    assert b"error:" in result.stderr
    assert not list(tmp_path.iterdir())
