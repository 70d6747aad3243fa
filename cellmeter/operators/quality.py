"""Event validation and quarantine of invalid records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
)

from cellmeter.functions.clock import utc_date
from cellmeter.functions.payloads import to_event_json
from cellmeter.functions.rules import ValidationRules, event_rules, message_rules
from cellmeter.operators.messages import decode
from cellmeter.vocabulary import INVALID_DATA


def get_default_rules(df: DataFrame) -> ValidationRules:
    """Return the message rules for decoded messages, otherwise the event rules."""
    return message_rules() if "malformed" in df.columns else event_rules()


def validate(events: DataFrame, rules: ValidationRules | None = None) -> DataFrame:
    """Add ``is_valid`` and the comma-separated ``failed_rules`` to every row."""
    rules = rules or get_default_rules(events)
    return events.withColumns(
        {"is_valid": ~rules.broken, "failed_rules": rules.fault_names}
    )


def filter_valid(events: DataFrame, rules: ValidationRules | None = None) -> DataFrame:
    """Return the rows that pass every validation rule."""
    return events.filter((rules or get_default_rules(events)).met)


def filter_invalid(
    events: DataFrame, rules: ValidationRules | None = None
) -> DataFrame:
    """Return exactly the rows that ``filter_valid`` rejects, with their ``failed_rules``."""
    rules = rules or get_default_rules(events)
    return events.filter(rules.broken).withColumn("failed_rules", rules.fault_names)


def with_anomaly(events: DataFrame, rules: ValidationRules | None = None) -> DataFrame:
    """Add an ``anomaly`` column with the quarantine record for invalid rows, otherwise null.

    Messages retain their partition, offset and raw bytes, which are the only record of an
    unparseable payload. For typed events those fields are null.
    """
    rules = rules or get_default_rules(events)

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in events.columns else lit(None)).cast(data_type)

    anomaly = struct(
        column_or_null("partition_id", "long").alias("partition_id"),
        column_or_null("message_offset", "long").alias("message_offset"),
        to_event_json().alias("event_data"),
        lit(INVALID_DATA).alias("reason"),
        rules.fault_names.alias("failed_rules"),
        column_or_null("payload", "binary").alias("raw_payload"),
    )
    return events.withColumn("anomaly", when(rules.broken, anomaly))


def split_valid_and_anomalies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_anomaly`` into valid rows and quarantine records."""
    is_valid = isnull("anomaly")
    return df.filter(is_valid).drop("anomaly"), df.filter(~is_valid).select("anomaly.*")


def build_anomaly_records(
    events: DataFrame, rules: ValidationRules | None = None
) -> DataFrame:
    """Build a quarantine record for each invalid event or decoded message."""
    return with_anomaly(filter_invalid(events, rules), rules).select("anomaly.*")


def sample(anomalies: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary quarantine rows. The scan stops once it has enough."""
    return anomalies.select("event_data", "reason", "created_at").limit(count)


def decode_quarantined_events(anomalies: DataFrame) -> DataFrame:
    """Add the decoded event to each quarantine row.

    The raw payload is preferred when available, because ``event_data`` omits values of the wrong
    type and would make a malformed message look well-formed.
    """
    payload = col("event_data").cast("binary")
    if "raw_payload" in anomalies.columns:
        payload = coalesce("raw_payload", payload)
    return decode(anomalies.withColumn("_evidence", payload), "_evidence").drop(
        "_evidence"
    )


def repair_event_type(events: DataFrame) -> DataFrame:
    """Trim the event type and lowercase its ASCII letters. Unicode homoglyphs are not repaired."""
    normalized = translate(trim("event_type"), ascii_uppercase, ascii_lowercase)
    return events.withColumn("event_type", normalized)


def count_failures_by_rule(
    anomalies: DataFrame, rules: ValidationRules | None = None
) -> DataFrame:
    """Count failing rows per quarantine date and rule, with their share of that day's rows.

    A row is counted under every rule it fails, or under ``none`` if it passes them all.
    """
    rules = rules or message_rules()
    conditions = rules.faults | {"none": rules.met}
    return (
        decode_quarantined_events(anomalies)
        .groupBy(utc_date("created_at").alias("quarantine_date"))
        .agg(
            F.count("*").alias("day_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .unpivot(
            ["quarantine_date", "day_rows"],
            list(conditions),
            "rule_name",
            "anomaly_count",
        )
        .filter(col("anomaly_count") > 0)
        .withColumn("day_share", col("anomaly_count") / col("day_rows"))
        .drop("day_rows")
    )
