"""Convert between message payloads and typed events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from cellmeter.functions.payloads import decoding_steps, to_event_payload


def decode(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the ten event columns and ``malformed`` to each message. Bad input never raises.

    Keys are case-sensitive, unknown keys are ignored and a duplicate key takes its last value.
    A payload that is not a single UTF-8 JSON object is malformed and yields all nulls. A value of
    the wrong type in a numeric field is also malformed, but nulls only that field. A timestamp that
    is not ISO-8601 yields a null ``event_time`` and is left for the quality rules to report.
    """
    for step in decoding_steps(payload_col, "_event"):
        messages = messages.withColumn("_event", step)
    # Use a generator to block predicate pushdown. A filter on a projected field would otherwise be
    # pushed below the projection and parse the payload again for every field it references.
    return messages.select("*", inline(array("_event"))).drop("_event")


def encode(events: DataFrame) -> DataFrame:
    """Serialise each event to a UTF-8 JSON ``payload`` that round-trips through ``decode``."""
    return events.select(to_event_payload().alias("payload"))
