"""Queries that decode, validate, publish and merge events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cellmeter import tables
from cellmeter.jobs import events as jobs
from cellmeter.operators import archive, profiling, quality
from cellmeter.operators.messages import decode
from cellmeter.plans.inputs import (
    create_empty_store,
    read,
    read_for_json,
    read_messages,
    read_valid_events,
    create_working_copy,
)
from cellmeter.plans.shared_sql import (
    EVENT_COLUMNS,
    DEDUPLICATED_MESSAGES,
    WITH_EVENTS,
    WITH_MESSAGES,
)
from cellmeter.schemas import EVENT, MESSAGE_ID
from cellmeter.sources.scratch import scratch_folder
from cellmeter.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every recorded message into typed event columns and flag malformed payloads."""
    decoded_df = decode(read_messages(spark, data_dir))
    return decoded_df.select(*MESSAGE_ID.names, *EVENT.names, "malformed")


DECODE_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT partition_id, message_offset, {EVENT_COLUMNS}, malformed FROM decoded"""


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events that pass all data quality rules."""
    return read_valid_events(spark, data_dir)


VALID_EVENTS_SQL = f"{WITH_EVENTS} SELECT * FROM valid"


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events that fail validation as JSON quarantine records."""
    anomalies_df = quality.build_anomaly_records(read(spark, data_dir, tables.EVENTS))
    return anomalies_df.select("event_data", "reason", "failed_rules")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and quarantined events and return each row with its status."""
    store = create_empty_store(spark)
    jobs.split(read(spark, data_dir, tables.EVENTS), store)
    valid_status_cols = {"is_valid": lit(True), "failed_rules": lit("")}
    rejected_df = store.read(tables.REJECTED_EVENTS).select(
        *EVENT.names, lit(False), "failed_rules"
    )
    return (
        store.read(tables.VALID_EVENTS)
        .withColumns(valid_status_cols)
        .union(rejected_df)
    )


VALIDATE_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT {EVENT_COLUMNS}, failed_rules = '' AS is_valid, failed_rules FROM checked"""


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived events as JSON messages, then read them back and decode them."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    jobs.publish(read_for_json(spark, data_dir, tables.EVENTS), topic)
    return decode(topic.read()).select(*EVENT.names, col("payload").cast("string"))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected events in the archive, keeping the latest row per ID."""
    store = create_empty_store(spark)
    jobs.dedupe(read(spark, data_dir, tables.EVENTS), store)
    return store.read(tables.UNIQUE_EVENTS)


DEDUPE_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM archived WHERE event_id <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY
    event_time DESC NULLS LAST, msisdn DESC NULLS LAST, event_type DESC NULLS LAST,
    event_subtype DESC NULLS LAST, duration_seconds DESC NULLS LAST, data_mb DESC NULLS LAST,
    amount DESC NULLS LAST, region DESC NULLS LAST, cell_tower_id DESC NULLS LAST)
UNION ALL
SELECT *, count(*) FROM archived WHERE coalesce(event_id, '') = '' GROUP BY ALL"""


def merge_messages_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after upserting the topic's new and corrected events by event ID."""
    store = create_working_copy(spark, data_dir, tables.EVENTS)
    jobs.merge_messages(read_messages(spark, data_dir), store)
    merge_action = coalesce("merge_action", lit("kept")).alias("merge_action")
    return store.read(tables.AMENDED_ARCHIVE).select(*EVENT.names, merge_action)


MERGE_MESSAGES_INTO_ARCHIVE_SQL = f"""
WITH stored AS ({WITH_EVENTS} SELECT * FROM archived),
winners AS ({DEDUPLICATED_MESSAGES})
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN winners USING (event_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stored USING (event_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (event_id)"""


def fill_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with missing regions imputed from each tower's majority region."""
    store = create_working_copy(spark, data_dir, tables.EVENTS)
    jobs.fill_regions(store)
    region_source = archive.region_source().alias("region_source")
    return store.read(tables.AMENDED_ARCHIVE).select(*EVENT.names, region_source)


FILL_MISSING_REGIONS_SQL = f"""{WITH_EVENTS},
usual AS (
    SELECT cell_tower_id AS tower, region AS usual_region FROM archived WHERE region <> ''
    GROUP BY 1, 2 QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY cell_tower_id))
SELECT archived.* REPLACE (if(region <> '', region, coalesce(usual_region, region)) AS region),
    CASE WHEN archived.region <> '' THEN 'sender' WHEN tower IS NULL THEN 'missing' ELSE 'tower'
    END AS region_source
FROM archived LEFT JOIN usual ON tower = cell_tower_id"""


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness and cardinality per event type for every field, validated or not."""
    return profiling.field_profile(read(spark, data_dir, tables.EVENTS))


EVENT_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT if(event_type IN ('call', 'sms', 'data_session', 'balance_recharge'),
                  event_type, 'other') AS type_group,
        '{name}' AS field_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count
    FROM usage_events GROUP BY 1""" for name in EVENT.names
)


def tower_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tower's invalid event rate with the network-wide rate."""
    return profiling.compute_tower_fault_rates(read(spark, data_dir, tables.EVENTS))


TOWER_FAULT_RATES_SQL = f"""{WITH_EVENTS}
SELECT cell_tower_id, count(*) AS event_count,
    count(*) FILTER (failed_rules <> '') AS invalid_count,
    invalid_count / event_count AS invalid_share,
    invalid_share / (SELECT nullif(avg((failed_rules <> '')::INT), 0) FROM checked) AS fault_lift
FROM checked GROUP BY 1"""


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a region name to its most frequent spelling."""
    return profiling.profile_region_spellings(read(spark, data_dir, tables.EVENTS))


REGION_SPELLINGS_SQL = """
SELECT region, count(*) AS event_count, first(region) OVER (
    PARTITION BY nfc_normalize(lower(trim(region, ' '))) ORDER BY count(*) DESC, region)
    AS usual_spelling
FROM usage_events WHERE trim(region, ' ') <> '' GROUP BY 1"""


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MSISDNs with a + or 00 prefix or space padding, which split a subscriber across keys."""
    return profiling.profile_msisdn_formats(read(spark, data_dir, tables.EVENTS))


NUMBER_SPELLINGS_SQL = """
WITH numbers AS (
    SELECT msisdn, count(*) AS event_count,
        regexp_replace(trim(msisdn, ' '), '^([+]|00)', '') AS plain_number
    FROM usage_events GROUP BY 1)
SELECT spelt.*, coalesce(plain.event_count, 0) AS plain_events
FROM numbers spelt LEFT JOIN numbers plain ON plain.msisdn = spelt.plain_number
WHERE spelt.plain_number NOT IN (spelt.msisdn, '')"""
