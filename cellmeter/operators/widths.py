"""Check that database VARCHAR columns are wide enough for the values a topic's messages produce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from cellmeter import tables, vocabulary
from cellmeter.functions.measures import sum_where
from cellmeter.operators.metrics import usage_key
from cellmeter.operators.quality import validate

# Default VARCHAR lengths of the reporting tables, keyed by (table, column).
DEFAULT_COLUMN_WIDTHS = {
    (tables.METRICS.name, "metric_type"): 50,
    (tables.METRICS.name, "metric_key"): 100,
    (tables.DAILY_STATS.name, "metric_type"): 50,
    (tables.DAILY_STATS.name, "metric_key"): 100,
    (tables.ANOMALIES.name, "reason"): 255,
}


def build_width_report(
    messages: DataFrame, widths: Mapping[tuple[str, str], int]
) -> DataFrame:
    """Report the required width and overflow counts for each column in ``DEFAULT_COLUMN_WIDTHS``.

    Lengths are in code points. A decoded message is counted once per column, even if several of
    its values overflow. Messages are pre-aggregated by key, and every column gets a row.
    """
    is_valid = col("is_valid")
    counts_by_key = (
        validate(messages)
        .groupBy(
            "is_valid",
            when(is_valid, usage_key()).alias("usage"),
            when(is_valid, col("region")).alias("region"),
        )
        .agg(count("*").alias("messages"), F.min("broker_time").alias("first_seen"))
        # An all-null row adds no values but ensures every column is reported for an empty topic.
        .unionByName(messages.sparkSession.range(1).select(), allowMissingColumns=True)
    )
    column_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(widths[table, column]).alias("column_width"),
            values.alias("values"),
        )
        for (table, column), values in _output_column_exprs().items()
    ]
    max_length = array_max(transform("values", lambda value: length(value)))
    overflow_values = F.filter(
        "values", lambda value: length(value) > col("column_width")
    )
    is_first_overflow = col("position") == 0
    return (
        counts_by_key.select("messages", "first_seen", inline(array(*column_structs)))
        .select("*", posexplode_outer(overflow_values).alias("position", "overlong"))
        .groupBy("table_name", "column_name", "column_width")
        .agg(
            coalesce(F.max(max_length), lit(0)).alias("needed_width"),
            count_distinct("overlong").alias("overlong_values"),
            sum_where(is_first_overflow, "messages").alias("blocked_messages"),
            F.min(when(is_first_overflow, col("first_seen"))).alias("first_blocked"),
        )
        .withColumn("fits", col("blocked_messages") == 0)
    )


def _output_column_exprs() -> dict[tuple[str, str], Column]:
    """Map each (table, column) to the values the metering and daily jobs write for one message."""

    def array_if_valid(*values: Column | str) -> Column:
        return when(col("is_valid"), array(*map(lit, values)))

    metrics = tables.METRICS.name
    stats = tables.DAILY_STATS.name
    region = col("region")
    reason = when(~col("is_valid"), lit([vocabulary.INVALID_DATA]))
    return {
        (metrics, "metric_type"): array_if_valid(
            vocabulary.USAGE_METRIC, vocabulary.REGION_METRIC
        ),
        (metrics, "metric_key"): array_if_valid(col("usage"), region),
        (stats, "metric_type"): array_if_valid(
            vocabulary.DAILY_TOTAL, vocabulary.DAILY_REGION
        ),
        (stats, "metric_key"): array_if_valid(vocabulary.ALL_REGIONS, region),
        (tables.ANOMALIES.name, "reason"): reason,
    }
