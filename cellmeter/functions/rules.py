"""Data quality rules for events."""

from collections.abc import Iterable
from functools import cache, cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, lit, when

from cellmeter.vocabulary import EVENT_TYPES

# A single value this large, or a single NaN, would corrupt any sum that includes it.
MEASURE_LIMIT = 1e18


class ValidationRules:
    """Conditions that a valid row must satisfy, keyed by failure reason.

    A condition that evaluates to null counts as failed, so every row is either valid or invalid.
    ``a | b`` combines two rule sets; failures are reported in declaration order.
    """

    def __init__(self, **conditions: Column):
        self._conditions = conditions

    def __or__(self, other: Self) -> Self:
        return type(self)(**(self._conditions | other._conditions))

    @cached_property
    def met(self) -> Column:
        """A filter for valid rows, kept as a plain conjunction to allow predicate pushdown."""
        return reduce(and_, self._conditions.values(), lit(True))

    @cached_property
    def broken(self) -> Column:
        """A filter for invalid rows, where ``met`` is false or null. Never null itself."""
        return is_false_or_null(self.met)

    @cached_property
    def faults(self) -> dict[str, Column]:
        """A mapping from rule name to a column that is true when the rule fails."""
        return {
            name: is_false_or_null(condition)
            for name, condition in self._conditions.items()
        }

    @cached_property
    def fault_names(self) -> Column:
        """Comma-separated names of the failed rules, or an empty string for a valid row."""
        return concat_ws(
            ",", *[when(failed, name) for name, failed in self.faults.items()]
        )


def is_false_or_null(condition: Column) -> Column:
    """Check whether ``condition`` is false or null. The result is never null."""
    return ~coalesce(condition, lit(False))


def is_non_empty(column_name: str) -> Column:
    """Check that a string column is neither null nor empty. Whitespace is not trimmed."""
    return col(column_name) != ""


def is_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Check that a column exactly matches one of ``values``."""
    return col(column_name).isin(*values)


def is_null_or_non_negative(column_name: str) -> Column:
    """Check that a measure is null or non-negative."""
    return isnull(column_name) | (col(column_name) >= 0)


def is_null_or_below(column_name: str, limit: float) -> Column:
    """Check that a measure is null or below ``limit``. NaN always fails."""
    return isnull(column_name) | (col(column_name) < limit)


@cache
def event_rules(event_types: tuple[str, ...] = EVENT_TYPES) -> ValidationRules:
    """Return the default validation rules for typed events."""
    return ValidationRules(
        missing_msisdn=is_non_empty("msisdn"),
        unknown_event_type=is_one_of("event_type", event_types),
        negative_duration_seconds=is_null_or_non_negative("duration_seconds"),
        negative_data_mb=is_null_or_non_negative("data_mb"),
        negative_amount=is_null_or_non_negative("amount"),
        bad_timestamp=isnotnull("event_time"),
        measure_out_of_range=(
            is_null_or_below("data_mb", MEASURE_LIMIT)
            & is_null_or_below("amount", MEASURE_LIMIT)
        ),
    )


@cache
def message_rules(event_types: tuple[str, ...] = EVENT_TYPES) -> ValidationRules:
    """Return the default rules for decoded messages: a well-formed payload, then event rules."""
    return ValidationRules(malformed_payload=~col("malformed")) | event_rules(
        event_types
    )
