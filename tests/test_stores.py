"""Test Parquet and database stores: partition overwrites, idempotent commits and crash recovery."""

import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cellmeter.functions.days import Month
from cellmeter.sources import scratch
from cellmeter.sources.files import Files
from cellmeter.sources.monthly import MonthlyStore
from cellmeter.sources.store import StoreError
from cellmeter.tables import (
    ANOMALIES,
    DAILY_STATS,
    EVENTS,
    MESSAGES,
    METRICS,
    VALID_EVENTS,
)
from tests.builders import DAY, NEXT_DAY, at, stat
from tests.compare import rows

THIRD_DAY = date(2025, 11, 10)
NEW_YEAR = date(2026, 1, 1)
EXISTING_STATS = [
    stat(DAY, "old", 1.0),
    stat(NEXT_DAY, "old", 2.0),
    stat(THIRD_DAY, "old", 3.0),
]


def values(store, table=DAILY_STATS) -> list[float]:
    return sorted(value for (value,) in rows(store.read(table).select("metric_value")))


def tenfold(stored):
    return stored.withColumn("metric_value", col("metric_value") * 10)


@contextmanager
def power_cut(method: str, after_calls: int = 0):
    """Patch a filesystem method to fail after ``after_calls`` successes, and expect the error."""
    original, calls = getattr(Files, method), []

    def inject_failure(*args):
        if len(calls) == after_calls:
            raise OSError("power cut")
        calls.append(original(*args))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Files, method, inject_failure)
        yield


def append_during_rewrite(store, frame):
    def transform(stored):
        store.append(DAILY_STATS, frame(DAILY_STATS, [stat(DAY, "late", 7.0)]))
        return tenfold(stored)

    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS))
    store.rewrite(DAILY_STATS, transform)


def test_parquet_rewrite_preserves_concurrent_appends(store, frame):
    append_during_rewrite(store, frame)
    assert values(store) == [7.0, 10.0, 20.0, 30.0]


def test_parquet_rewrite_from_stale_snapshot_fails(store, frame):
    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS))
    stale_snapshot = store.snapshot(DAILY_STATS)
    store.rewrite(DAILY_STATS, tenfold)
    with pytest.raises(StoreError, match="another job"):
        store.commit(stale_snapshot.replaced_by(frame(DAILY_STATS, EXISTING_STATS)))
    assert values(store) == [10.0, 20.0, 30.0]


def test_parquet_tables_use_hive_style_date_partitions(spark, store, frame):
    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS))
    assert spark.read.parquet(f"{store.root}/daily_stats").count() == len(
        EXISTING_STATS
    )
    scanned_files = store.read(DAILY_STATS, [DAY]).inputFiles()
    assert [Path(path).parents[1].name for path in scanned_files] == [
        "stat_date=2025-11-08"
    ]
    assert not list(Path(store.root, "_staging").iterdir())


@pytest.mark.parametrize("failure", [("write_json", 0), ("move", 2), ("touch", 0)])
def test_interrupted_append_completes_on_retry(store, frame, failure):
    with power_cut(*failure):
        store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS), "batch")
    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS), "batch")
    assert values(store) == [1.0, 2.0, 3.0]


@pytest.mark.parametrize(
    "failure", [("write_json", 0), ("move", 2), ("move", 5), ("touch", 0)]
)
def test_interrupted_rewrite_is_applied_exactly_once_on_retry(store, frame, failure):
    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS))
    with power_cut(*failure):
        store.rewrite(DAILY_STATS, tenfold, key="batch")
    store.rewrite(DAILY_STATS, tenfold, key="batch")
    assert values(store) == [10.0, 20.0, 30.0]


def test_recovery_preserves_rows_appended_after_interrupted_rewrite(store, frame):
    store.append(DAILY_STATS, frame(DAILY_STATS, EXISTING_STATS))
    with power_cut("touch"):
        store.rewrite(DAILY_STATS, tenfold, [DAY])
    store.append(DAILY_STATS, frame(DAILY_STATS, [stat(DAY, "late", 7.0)]))
    store.rewrite(DAILY_STATS, lambda stored: stored)
    assert values(store) == [2.0, 3.0, 7.0, 10.0]


NARROW_METRICS_DDL = """CREATE TABLE @real_time_metrics ("window_start" TIMESTAMP,
    "window_end" TIMESTAMP, "metric_type" VARCHAR(50), "metric_key" VARCHAR(100),
    "metric_value" DOUBLE, "created_at" TIMESTAMP)"""


def test_monthly_partitions_are_created_on_demand_and_never_dropped(store, frame):
    monthly_store = MonthlyStore(store, DAILY_STATS)
    monthly_store.append(
        DAILY_STATS, frame(DAILY_STATS, [*EXISTING_STATS, stat(NEW_YEAR, "old", 4.0)])
    )
    monthly_store.rewrite(DAILY_STATS, tenfold, [DAY, NEW_YEAR])
    assert values(store, monthly_store.partition(Month(2026, 1))) == [40.0]
    monthly_store.replace(
        DAILY_STATS, frame(DAILY_STATS, []), [NEW_YEAR, date(2026, 2, 1)]
    )
    assert monthly_store.months() == [Month(2025, 11), Month(2026, 1)]
    with power_cut("make_folder", after_calls=1):
        monthly_store.replace(
            DAILY_STATS, frame(DAILY_STATS, [stat(date.max, "new", 9.0)]), [DAY]
        )
    assert values(monthly_store) == [2.0, 3.0, 10.0]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder in path for path in files)


def test_shared_folder_is_required_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.cellmeter.unset")
    checkpoint_dirs = []
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: next(iter(checkpoint_dirs), None),
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="executors share"
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        scratch.get_shared_folder(spark)
    assert Path(scratch.get_shared_folder(spark)).is_dir()
    assert checkpoint_dirs == [scratch.get_shared_folder(spark)]
