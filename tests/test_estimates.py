"""Tests for the approximate queries against exact results."""

import numpy as np
import pytest

from cellmeter.plans import feed, regions, subscribers
from cellmeter.plans.shared_sql import WITH_EVENTS, WITH_MESSAGES
from tests.compare import query_duckdb, rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide a dataset with groups too large for a sketch to store exactly, then one with edge cases."""
    return request.getfixturevalue(request.param)


def assert_quantiles(
    quantiles: list[float],
    values: list[float],
    probabilities: list[float],
    error: float,
):
    sorted_values, size = np.sort(values), len(values)
    assert quantiles == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert quantile in sorted_values
        assert (
            sorted_values.searchsorted(quantile, "left")
            <= (probability + error) * size + 1
        )
        assert (
            sorted_values.searchsorted(quantile, "right")
            >= (probability - error) * size - 1
        )


def test_subscriber_estimates_are_within_five_percent(spark, data_dir):
    subqueries = [
        f"""SELECT '{scope}_{period}', date_trunc('{period}', event_time)::DATE, {region},
            count(DISTINCT msisdn) FROM valid GROUP BY ALL"""
        for scope, region in (("region", "region"), ("all", "NULL"))
        for period in ("day", "week")
    ]
    count_rows = rows(
        query_duckdb(data_dir, f"{WITH_EVENTS} {' UNION ALL '.join(subqueries)}")
    )
    exact = {tuple(group): count for *group, count in count_rows}
    for *group, estimate in rows(
        subscribers.approx_active_subscribers(spark, data_dir)
    ):
        assert estimate == pytest.approx(exact.pop(tuple(group)), rel=0.05, abs=2)
    assert not exact


def test_usage_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""{WITH_EVENTS}
    SELECT region, name, list(value::DOUBLE)
    FROM (UNPIVOT valid ON duration_seconds, data_mb, amount)
    WHERE (event_type, name) IN (
        ('call', 'duration_seconds'), ('data_session', 'data_mb'), ('balance_recharge', 'amount'))
    GROUP BY ALL"""
    exact = {
        (region, name): values
        for region, name, values in rows(query_duckdb(data_dir, sql))
    }
    for region, name, count, *quantiles, max_value in rows(
        regions.approx_usage_quantiles(spark, data_dir)
    ):
        values = exact.pop((region, name))
        assert (count, max_value) == (len(values), max(values))
        assert_quantiles(quantiles, values, [0.5, 0.9, 0.99], error=0.002)
    assert not exact


def test_arrival_delay_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""{WITH_MESSAGES}
    SELECT date_trunc('hour', broker_time),
        list((epoch_us(broker_time) - epoch_us(event_time)) / 1e6)
    FROM valid GROUP BY 1"""
    exact = dict(rows(query_duckdb(data_dir, sql)))
    for hour, count, *quantiles in rows(feed.approx_arrival_delays(spark, data_dir)):
        delays = exact.pop(hour)
        assert count == len(delays)
        assert_quantiles(quantiles, delays, [0.5, 0.95, 0.99], error=0.005)
    assert not exact
