"""Test model accuracy on held-out data and check for temporal data leakage."""

from datetime import timedelta
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cellmeter import tables
from cellmeter.functions.clock import utc_midnight
from cellmeter.models.churn import churn_scores
from cellmeter.models.forecast import forecast_week
from cellmeter.models.outliers import unusual_days
from cellmeter.models.segments import assign_segments
from cellmeter.plans import inputs, regions, subscribers
from cellmeter.plans.shared_sql import WITH_EVENTS, WITH_METRICS
from tests.builders import DAY, at, data_session, event
from tests.compare import to_arrow, assert_rows, assert_same, query_duckdb, rows

USAGE_COLUMNS = ["call_count", "sms_count", "data_mb", "recharge_amount"]


@pytest.mark.parametrize("folder", ["small_dir", "large_dir", "awkward_dir"])
def test_segments_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = to_arrow(subscribers.subscriber_segments(spark, data_dir))
    profiles = query_duckdb(data_dir, subscribers.SUBSCRIBER_USAGE_PROFILE_SQL)
    assert_same(
        result.drop_columns("segment"), profiles.select(["msisdn", *USAGE_COLUMNS])
    )

    labels = result["segment"].to_numpy()
    log_usage = np.log1p(result.select(USAGE_COLUMNS).to_pandas().values)
    features = (log_usage - log_usage.mean(axis=0)) / log_usage.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_segment_count_matches_distinct_usage_profiles(frame, kinds):
    majority_events = [event(msisdn=f"alike-{number}") for number in range(300)]
    minority_events = [
        event(msisdn=f"other-{n}") for n in range(2, kinds + 1) for _ in range(n)
    ]
    segments_df = assign_segments(
        frame(tables.EVENTS, majority_events + minority_events)
    )
    assert segments_df.select("segment").distinct().count() == kinds
    assert segments_df.select("call_count", "segment").distinct().count() == kinds


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_churn_scores_meet_minimum_roc_auc(spark, request, folder):
    result = subscribers.subscriber_churn_scores(
        spark, request.getfixturevalue(folder)
    ).toArrow()
    scores = result["churn_score"].to_numpy()
    churned = result["went_silent"].to_numpy()
    pairwise_diffs = scores[churned][:, None] - scores[~churned]
    assert (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2 >= 0.75


def test_churn_scores_cover_all_subscribers_without_data_leakage(spark, data_dir):
    cutoff = subscribers.CHURN_CUTOFF
    events_df = inputs.read_valid_events(spark, data_dir)
    result = to_arrow(churn_scores(events_df, cutoff))
    labels_sql = f"""{WITH_EVENTS}
    SELECT msisdn, bool_and(event_time::DATE - DATE '{cutoff.date()}' NOT BETWEEN 0 AND 6)
        AS went_silent
    FROM valid GROUP BY 1 HAVING min(event_time) < '{cutoff.date()}'"""
    assert_same(result.drop_columns("churn_score"), query_duckdb(data_dir, labels_sql))
    assert all(0 <= score <= 1 for score in result["churn_score"].to_pylist())
    history_only_df = churn_scores(
        events_df.where(col("event_time") < lit(cutoff)), cutoff
    )
    assert_same(history_only_df.drop("went_silent"), result.drop_columns("went_silent"))


@pytest.mark.parametrize(
    ("folder", "allowed"),
    [("large_dir", 0.8), ("sample_dir", 1.0), ("small_dir", 1.25)],
)
def test_forecast_holdout_error_is_within_allowed_ratio_of_baseline(
    spark, request, folder, allowed
):
    forecast_df = regions.region_traffic_forecast(
        spark, request.getfixturevalue(folder)
    )
    actual, baseline, forecast = np.array(
        rows(forecast_df.select("actual", "baseline", "forecast"))
    ).T
    assert ((forecast - actual) ** 2).sum() <= allowed * (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_covers_every_hour_without_data_leakage(spark, data_dir):
    day = regions.FORECAST_START
    metrics_df = inputs.read(spark, data_dir, tables.METRICS)
    result = to_arrow(forecast_week(metrics_df, day))
    expected_sql = f"""{WITH_METRICS},
    hours AS (
        SELECT region, DATE '{day}' + to_hours(unnest(range(168))) AS hour_start,
            sum(metric_value) / 504 AS baseline
        FROM traffic WHERE DATE '{day}' - window_start::DATE BETWEEN 1 AND 21 GROUP BY 1)
    SELECT h.region, hour_start, coalesce(sum(metric_value), 0) AS actual, baseline
    FROM hours h LEFT JOIN traffic t
        ON t.region IS NOT DISTINCT FROM h.region AND date_trunc('hour', window_start) = hour_start
    GROUP BY ALL"""
    assert_same(result.drop_columns("forecast"), query_duckdb(data_dir, expected_sql))
    assert all(0 <= value < np.inf for value in result["forecast"].to_pylist())
    history_only_df = forecast_week(
        metrics_df.where(col("window_start") < lit(utc_midnight(day))), day
    )
    assert_same(history_only_df.drop("actual"), result.drop_columns("actual"))


def test_outlier_detection_flags_only_injected_anomalies(frame):
    rng = Random(3)
    normal_events = [
        data_session(
            msisdn=f"number-{number}",
            data_mb=rng.uniform(20, 200),
            event_time=at("10:00") - timedelta(days=days_ago),
        )
        for number in range(60)
        for days_ago in range(10)
        for _ in range(rng.randint(2, 5))
    ]
    high_usage_events = [data_session(msisdn="number-1", data_mb=90_000.0)]
    cloned_sim_events = [
        data_session(msisdn="number-2", cell_tower_id=tower) for tower in range(9)
    ]
    scored_df = unusual_days(
        frame(tables.EVENTS, normal_events + high_usage_events + cloned_sim_events)
    )
    assert_rows(
        scored_df.where("is_unusual").select("msisdn", "stat_date", "reason"),
        [("number-1", DAY, "data_mb"), ("number-2", DAY, "tower_count")],
    )


def test_every_subscriber_day_has_finite_score_and_anomaly_rate_is_low(spark, data_dir):
    scored = to_arrow(subscribers.unusual_subscriber_scores(spark, data_dir))
    expected_sql = f"{WITH_EVENTS} SELECT DISTINCT msisdn, event_time::DATE AS stat_date FROM valid"
    assert_same(
        scored.select(["msisdn", "stat_date"]), query_duckdb(data_dir, expected_sql)
    )
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()
    assert scored["is_unusual"].to_numpy().mean() < 0.05


def test_outlier_detection_meets_minimum_precision_and_recall_on_fraud_cases(
    spark, large_dir
):
    cases = pq.read_table(f"{large_dir}/subscriber_cases.parquet")
    sql = """SELECT avg(is_unusual::INT) FILTER (verdict <> 'cleared'),
        avg((verdict <> 'cleared')::INT) FILTER (is_unusual)
    FROM cases JOIN scored ON scored.msisdn = ltrim(cases.msisdn, '+') AND stat_date = activity_date
    WHERE verdict <> 'open'"""
    scored_df = subscribers.unusual_subscriber_scores(spark, large_dir)
    [(recall, precision)] = rows(
        query_duckdb(large_dir, sql, cases=cases, scored=scored_df)
    )
    assert recall >= 0.5 and precision >= 0.7
