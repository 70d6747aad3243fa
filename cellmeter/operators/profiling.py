"""Data quality profiling of archived events, both valid and invalid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    isnull,
    lit,
    regexp_replace,
    stack,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from cellmeter.functions.measures import sum_where
from cellmeter.functions.rules import ValidationRules, is_one_of
from cellmeter.operators.quality import validate
from cellmeter.schemas import EVENT
from cellmeter.vocabulary import EVENT_TYPES

# Unpivot into one value column per type family to avoid casting every value to a string.
_VALUE_COLUMN_TYPES = {
    "string": StringType,
    "double": NumericType,
    "timestamp": TimestampType,
}


def field_profile(events: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts for every field, per event type.

    Unknown and null event types are grouped as ``other``. Values are pre-aggregated before the
    shuffle, so frequent values do not cause skew.
    """
    is_known_type = is_one_of("event_type", EVENT_TYPES)
    unpivoted = events.select(
        when(is_known_type, col("event_type")).otherwise("other").alias("type_group"),
        stack(
            lit(len(EVENT)),
            *[column for field in EVENT for column in _field_profile_columns(field)]
        ).alias("field_name", *_VALUE_COLUMN_TYPES),
    )
    is_null = isnull("string") & isnull("double") & isnull("timestamp")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("type_group", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(is_null, "count").alias("null_count"),
            sum_where(col("string") == "", "count").alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def _field_profile_columns(field: StructField) -> list[Column]:
    values = [
        (col(field.name) if isinstance(field.dataType, type_class) else lit(None)).cast(
            type_name
        )
        for type_name, type_class in _VALUE_COLUMN_TYPES.items()
    ]
    return [lit(field.name), *values]


def compute_tower_fault_rates(
    events: DataFrame, rules: ValidationRules | None = None
) -> DataFrame:
    """Compute each tower's invalid event rate and its lift over the network-wide rate."""
    tower_counts = (
        validate(events, rules)
        .groupBy("cell_tower_id")
        .agg(
            count("*").alias("event_count"),
            count_if(~col("is_valid")).alias("invalid_count"),
        )
    )
    network_rate = tower_counts.select(
        F.sum("invalid_count") / F.sum("event_count")
    ).scalar()
    rate = col("invalid_count") / col("event_count")
    return tower_counts.select(
        "*",
        rate.alias("invalid_share"),
        try_divide(rate, network_rate).alias("fault_lift"),
    )


def profile_region_spellings(events: DataFrame) -> DataFrame:
    """Count events per region spelling and map each spelling to its most frequent variant.

    Spellings are variants if they differ only in case, leading or trailing spaces, or Unicode
    normalization. Metrics group by the raw value, so variants cause a region to be undercounted.
    """
    region_window = Window.partitionBy(collate(trim("region"), "UNICODE_CI"))
    most_frequent = first("region").over(
        region_window.orderBy(desc("event_count"), "region")
    )
    return (
        events.filter(trim("region") != "")
        .groupBy("region")
        .agg(count("*").alias("event_count"))
        .withColumn("usual_spelling", most_frequent)
    )


def profile_msisdn_formats(events: DataFrame) -> DataFrame:
    """Find MSISDNs with leading or trailing spaces or an international prefix (``+`` or ``00``).

    Reports treat each format as a separate subscriber. ``plain_events`` counts the events recorded
    under the normalized MSISDN; a nonzero value means the subscriber is double-counted.
    """
    msisdn = col("msisdn")
    normalized = col("plain_number")
    normalized_count = F.max(
        when(msisdn == normalized, col("event_count")).otherwise(0)
    )
    return (
        events.groupBy("msisdn")
        .agg(count("*").alias("event_count"))
        .withColumn("plain_number", regexp_replace(trim(msisdn), r"^(\+|00)", ""))
        .filter(normalized != "")
        .withColumn(
            "plain_events", normalized_count.over(Window.partitionBy(normalized))
        )
        .filter(msisdn != normalized)
    )
