"""Archive maintenance: deduplicate events, upsert corrections and backfill regions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from cellmeter.functions.clock import utc_date
from cellmeter.functions.rules import (
    ValidationRules,
    is_false_or_null,
    message_rules,
    is_non_empty,
)
from cellmeter.schemas import EVENT, MESSAGE_ID

# The region_source of an event whose region was inferred from its tower.
REGION_SOURCE_TOWER = "tower"

_TIEBREAK_COLUMNS = [
    name for name in EVENT.names if name not in ("event_id", "event_time")
]


def dedupe(events: DataFrame) -> DataFrame:
    """Return the latest row for each event id, with the number of input rows in ``copies``.

    Ties on event time are broken by the other columns in schema order. Rows without an id are
    deduplicated only against identical rows. Using an aggregate lets Spark reduce heavily
    duplicated events before the shuffle.
    """
    version = struct("event_time", *_TIEBREAK_COLUMNS)
    return (
        events.groupBy(
            "event_id", when(is_false_or_null(is_non_empty("event_id")), version)
        )
        .agg(F.max(version).alias("latest"), count("*").alias("copies"))
        .select("event_id", "latest.*", "copies")
        .select(*EVENT.names, "copies")
    )


def merge_rules() -> ValidationRules:
    """Return the validation rules for merging: a message must be valid and have an event id."""
    return message_rules() | ValidationRules(missing_event_id=is_non_empty("event_id"))


def get_latest_arrivals(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Return, for each event id, the event from the decoded message that reached the broker last.

    ``extra_keys`` are additional columns to group by.
    """
    arrival_order = struct("broker_time", *MESSAGE_ID.names)
    event = struct(*MESSAGE_ID.names, *_TIEBREAK_COLUMNS, "event_time")
    return (
        messages.groupBy("event_id", *extra_keys)
        .agg(max_by(event, arrival_order).alias("event"))
        .select("event_id", "event.*", *extra_keys)
    )


def find_matching_event_dates(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the archive's distinct ``(event_id, event_date)`` pairs for the ids in ``updates``.

    Only ids and dates are read, and duplicates are reduced before the shuffle.
    """
    event_dates = archive.select("event_id", utc_date("event_time").alias("event_date"))
    return filter_by_event_ids(event_dates.distinct(), updates)


def filter_by_event_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the events whose id is in ``ids``."""
    return events.filter(is_non_empty("event_id")).join(ids, "event_id", "left_semi")


def upsert(archive: DataFrame, updates: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the archive, tagging each with its ``merge_action``.

    An update replaces all archived rows with its id. ``matched_ids`` holds the ids present on both
    sides. Corrections are rare, so Spark can usually broadcast it and avoid shuffling the archive.
    Otherwise a shuffle join is used. The many rows without an id bypass the join, since they would
    all land in one skewed task.
    """
    without_id = archive.filter(is_false_or_null(is_non_empty("event_id")))
    unchanged = archive.filter(is_non_empty("event_id")).join(
        matched_ids, "event_id", "left_anti"
    )
    updated_ids = matched_ids.select(
        "event_id", lit("updated").alias("merge_action")
    ).distinct()
    upserts = updates.join(updated_ids, "event_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    return without_id.unionByName(unchanged).unionByName(
        upserts, allowMissingColumns=True
    )


def is_region_missing() -> Column:
    """Return true for events whose region is null or empty."""
    return is_false_or_null(is_non_empty("region"))


def get_majority_regions(events: DataFrame) -> DataFrame:
    """Return the ``usual_region`` of each tower where one reported region has a strict majority.

    Regions backfilled by an earlier run are not counted.
    """
    from_sender = ~is_region_missing() & isnull("region_source")
    tower_total = F.sum("count").over(Window.partitionBy("cell_tower_id"))
    return (
        events.filter(from_sender & col("cell_tower_id").isNotNull())
        .groupBy("cell_tower_id", col("region").alias("usual_region"))
        .count()
        .withColumn("named", tower_total)
        .filter(2 * col("count") > col("named"))
        .select("cell_tower_id", "usual_region")
    )


def fill_regions(events: DataFrame, majority_regions: DataFrame) -> DataFrame:
    """Backfill missing regions from ``get_majority_regions``, joining only the affected events."""
    fill_exprs = {
        "region": coalesce("usual_region", "region"),
        "region_source": when(col("usual_region").isNotNull(), REGION_SOURCE_TOWER),
    }
    backfilled = (
        events.filter(is_region_missing())
        .join(majority_regions, "cell_tower_id", "left")
        .withColumns(fill_exprs)
    )
    return events.filter(~is_region_missing()).unionByName(
        backfilled.drop("usual_region")
    )


def region_source() -> Column:
    """Return the source of an archived event's region: ``sender``, ``tower``, or ``missing``."""
    return coalesce(
        "region_source", when(is_region_missing(), "missing").otherwise("sender")
    )
