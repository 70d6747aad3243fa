"""Input schemas for messages, their payloads and typed events."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


MESSAGE_ID = build_schema(partition_id=LongType(), message_offset=LongType())
MESSAGE = build_schema(MESSAGE_ID, broker_time=TimestampType(), payload=BinaryType())

EVENT_ATTRIBUTES = build_schema(
    event_id=StringType(),
    msisdn=StringType(),
    event_type=StringType(),
    event_subtype=StringType(),
    duration_seconds=IntegerType(),
    data_mb=DoubleType(),
    amount=DoubleType(),
    region=StringType(),
    cell_tower_id=IntegerType(),
)
EVENT = build_schema(EVENT_ATTRIBUTES, event_time=TimestampType())

# The payload serializes the event time as an ISO-8601 string under the "timestamp" key.
PAYLOAD = build_schema(EVENT_ATTRIBUTES, timestamp=StringType())
