"""Aggregate expressions over events. Each measure includes only rows of its own event type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cellmeter.vocabulary import CALL, DATA_SESSION, RECHARGE, SMS

MB_PER_GB = 1024


def is_event_type(event_type: str) -> Column:
    """Check whether an event has the given type."""
    return col("event_type") == event_type


def is_finite(column: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(column) < float("inf")


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, defaulting to zero."""
    return coalesce(F.sum(when(condition, col(column_name))), lit(0))


def call_count() -> Column:
    """Count call events."""
    return count_if(is_event_type(CALL))


def call_seconds() -> Column:
    """Sum call durations in seconds."""
    return sum_where(is_event_type(CALL), "duration_seconds")


def sms_count() -> Column:
    """Count SMS events."""
    return count_if(is_event_type(SMS))


def data_mb() -> Column:
    """Sum data session volume in megabytes."""
    return sum_where(is_event_type(DATA_SESSION), "data_mb")


def data_gb() -> Column:
    """Sum data session volume in gigabytes."""
    return data_mb() / MB_PER_GB


def recharge_amount() -> Column:
    """Sum recharge amounts."""
    return sum_where(is_event_type(RECHARGE), "amount")
