"""Tests that a salted join matches a regular join and distributes hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from cellmeter.llm.lookup import salted_join
from tests.compare import rows


@pytest.fixture(scope="module")
def shuffling(spark) -> SparkSession:
    """A session with auto-broadcast joins and AQE disabled, so Spark does not handle skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_hot_keys", [1, 100])
def test_distributes_skewed_key_across_partitions(shuffling, how, most_hot_keys):
    host_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id % 200 END AS host"
    pages = shuffling.range(6000).selectExpr(host_expr, "id")
    hosts = shuffling.range(190).selectExpr("id AS host", "-id AS rate")
    joined_df = salted_join(
        pages, hosts, "host", "id", how, part_rows=10, most_hot_keys=most_hot_keys
    )
    joined_rows = rows(joined_df.select("*", spark_partition_id()))
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        rows(pages.join(hosts, "host", how))
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 1500


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.range(0).selectExpr("id AS host", "id")
    assert salted_join(empty_df, empty_df.select("host"), "host", "id").isEmpty()
