"""Definitions of the tables that the jobs read and write. All are partitioned by UTC date."""

from dataclasses import dataclass, replace
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cellmeter.functions.clock import utc_date
from cellmeter.functions.days import Days, is_in_days
from cellmeter.schemas import EVENT, MESSAGE, MESSAGE_ID, build_schema


class WriteDistribution(StrEnum):
    """How a table's rows are distributed across write tasks."""

    # Rebalance by date, coalescing small partitions and splitting large ones across tasks.
    BALANCED = auto()
    # One task per date, for aggregates whose size does not grow with traffic.
    BY_DAY = auto()
    # No shuffle, for large outputs that preserve the time order of their input.
    AS_READ = auto()


@dataclass(frozen=True)
class Table:
    """A table's schema and partitioning, independent of the storage backend.

    Attributes:
        dated_by: The date or timestamp column from which the partition date is derived.
        partition: The partition column name used in directory paths.
        key: The primary key columns, for upserted tables.
        stamped_by: The write timestamp column, for tables that are read incrementally.
    """

    name: str
    schema: StructType
    dated_by: str
    partition: str
    key: tuple[str, ...] = ()
    spread: WriteDistribution = WriteDistribution.BALANCED
    stamped_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def has_date_column(self) -> bool:
        return self.schema[self.dated_by].dataType == DateType()

    def day(self) -> Column:
        """Return the partition date expression."""
        return col(self.dated_by) if self.has_date_column else utc_date(self.dated_by)

    def is_on(self, days: Days) -> Column:
        """Return a filter on the given days that can be pushed down to the scan."""
        return is_in_days(col(self.dated_by), days, self.has_date_column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order and cast them to its types."""
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return df.selectExpr(*casts)


_WINDOW = build_schema(window_start=TimestampType(), window_end=TimestampType())
_METRIC = build_schema(
    metric_type=StringType(), metric_key=StringType(), metric_value=DoubleType()
)
_REGION_COUNT = build_schema(_WINDOW, region=StringType(), event_count=LongType())
_RECHARGE = build_schema(msisdn=StringType(), recharge_time=TimestampType())
_REVISION = build_schema(revision=LongType())


def _event_table(
    name: str,
    schema: StructType,
    distribution: WriteDistribution = WriteDistribution.BALANCED,
) -> Table:
    return Table(name, schema, "event_time", "event_date", spread=distribution)


def _window_summary(name: str, schema: StructType, key: tuple[str, ...] = ()) -> Table:
    return Table(
        name,
        schema,
        "window_start",
        "window_date",
        key,
        spread=WriteDistribution.BY_DAY,
    )


def _daily_summary(name: str, schema: StructType) -> Table:
    schema_with_date = build_schema(build_schema(stat_date=DateType()), schema)
    return Table(
        name,
        schema_with_date,
        "stat_date",
        "stat_date",
        spread=WriteDistribution.BY_DAY,
    )


# Core tables: the inputs, the tables the streaming job appends to and the one the daily job overwrites.
MESSAGES = Table("topic_messages", MESSAGE, "broker_time", "arrival_date")
EVENTS = _event_table("usage_events", EVENT)
METRICS = Table(
    "real_time_metrics",
    build_schema(_WINDOW, _METRIC, created_at=TimestampType()),
    "window_start",
    "window_date",
    stamped_by="created_at",
)
ANOMALIES = Table(
    "anomalies",
    build_schema(
        build_schema(
            event_data=StringType(), reason=StringType(), created_at=TimestampType()
        ),
        MESSAGE_ID,
        failed_rules=StringType(),
        raw_payload=BinaryType(),
    ),
    "created_at",
    "quarantine_date",
)
DAILY_STATS = _daily_summary("daily_stats", _METRIC)
CORE_TABLES = (MESSAGES, EVENTS, METRICS, ANOMALIES, DAILY_STATS)

# The metrics table plus the column added by compaction, which reads as null for appended rows.
COMPACTED_METRICS = replace(
    METRICS, schema=build_schema(METRICS.schema, delta_rows=LongType())
)

# The events table as written by the archiving stream, with each event's topic partition and offset.
ARCHIVE = _event_table(
    EVENTS.name,
    build_schema(MESSAGE_ID, EVENT, event_date=DateType()),
    WriteDistribution.AS_READ,
)

# The events table with every column that any job adds, for the jobs that rewrite its partitions.
AMENDED_ARCHIVE = _event_table(
    EVENTS.name,
    build_schema(ARCHIVE.schema, merge_action=StringType(), region_source=StringType()),
)

# Outputs of the batch jobs.
VALID_EVENTS = _event_table("valid_events", EVENT, WriteDistribution.AS_READ)
UNIQUE_EVENTS = _event_table("unique_events", build_schema(EVENT, copies=LongType()))
REJECTED_EVENTS = replace(
    ANOMALIES, name="rejected_events", schema=build_schema(ANOMALIES.schema, EVENT)
)
UNMERGED_MESSAGES = replace(ANOMALIES, name="unmerged_messages")
REPAIRED_DAILY_STATS = _daily_summary(
    "repaired_daily_stats",
    build_schema(_METRIC, stored_rows=LongType(), day_consistent=BooleanType()),
)
SUBSCRIBER_SKETCHES = _daily_summary(
    "subscriber_sketches", build_schema(region=StringType(), sketch=BinaryType())
)
REFRESH_WATERMARKS = Table(
    "refresh_marks",
    build_schema(since=TimestampType()),
    "since",
    "since_date",
    spread=WriteDistribution.BY_DAY,
)

# Outputs of the streaming jobs.
PARTITION_PROGRESS = Table(
    "partition_progress",
    build_schema(
        partition_id=LongType(),
        first_offset=LongType(),
        last_offset=LongType(),
        valid_count=LongType(),
        invalid_count=LongType(),
        created_at=TimestampType(),
    ),
    "created_at",
    "created_date",
    spread=WriteDistribution.BY_DAY,
)
METRIC_TOTALS = _window_summary("metric_totals", build_schema(_WINDOW, _METRIC))
CLOSED_WINDOWS = _window_summary("closed_region_windows", _REGION_COUNT)
UNIQUE_REGION_COUNTS = _window_summary("unique_region_counts", _REGION_COUNT)
RUNNING_METRICS = _window_summary(
    "running_metrics",
    build_schema(_WINDOW, _METRIC, _REVISION),
    key=("window_start", "window_end", "metric_type", "metric_key"),
)
REGION_LOAD = _window_summary(
    "region_load",
    build_schema(_REGION_COUNT, build_schema(data_gb=DoubleType()), _REVISION),
    key=("window_start", "window_end", "region"),
)
FEED_HEALTH = _window_summary(
    "feed_health",
    build_schema(
        window_start=TimestampType(),
        message_count=LongType(),
        valid_count=LongType(),
        invalid_count=LongType(),
        malformed_count=LongType(),
        delayed_count=LongType(),
        invalid_share=DoubleType(),
        revision=LongType(),
    ),
    key=("window_start",),
)
SUBSCRIBER_STATE = Table(
    "subscriber_state",
    build_schema(
        msisdn=StringType(),
        last_seen=TimestampType(),
        last_region=StringType(),
        last_tower=IntegerType(),
        event_count=LongType(),
        data_mb=DoubleType(),
        recharge_amount=DoubleType(),
        revision=LongType(),
    ),
    "last_seen",
    "last_seen_date",
    key=("msisdn",),
)
DAY_SESSIONS = Table(
    "day_sessions",
    build_schema(
        msisdn=StringType(),
        session_start=TimestampType(),
        session_end=TimestampType(),
        event_count=LongType(),
    ),
    "session_start",
    "session_date",
)
RECHARGES = Table(
    "recharges",
    build_schema(MESSAGE_ID, _RECHARGE, amount=DoubleType()),
    "recharge_time",
    "recharge_date",
)
RECHARGE_MATCHES = Table(
    "recharge_matches",
    build_schema(_RECHARGE, first_data_time=TimestampType()),
    "recharge_time",
    "recharge_date",
)

# Tables that gain new files with every batch and are never compacted by their own jobs.
APPEND_TABLES = (
    AMENDED_ARCHIVE,
    ANOMALIES,
    PARTITION_PROGRESS,
    CLOSED_WINDOWS,
    UNIQUE_REGION_COUNTS,
    RECHARGES,
    RECHARGE_MATCHES,
)

# Tables that accumulate superseded row revisions with every batch.
UPSERT_TABLES = (RUNNING_METRICS, REGION_LOAD, FEED_HEALTH, SUBSCRIBER_STATE)
