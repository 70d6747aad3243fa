"""DuckDB SQL fragments shared by the queries. Timestamps are returned as timezone-naive UTC."""

EVENT_COLUMNS = """event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount,
    region, cell_tower_id, event_time"""

_EVENT_RULE_CHECKS = """
    if(msisdn IS NULL OR msisdn = '', 'missing_msisdn', NULL),
    if(event_type IN ('call', 'sms', 'data_session', 'balance_recharge'),
       NULL, 'unknown_event_type'),
    if(duration_seconds < 0, 'negative_duration_seconds', NULL),
    if(data_mb < 0, 'negative_data_mb', NULL),
    if(amount < 0, 'negative_amount', NULL),
    if(event_time IS NULL, 'bad_timestamp', NULL),
    if(isnan(data_mb) OR data_mb >= 1e18 OR isnan(amount) OR amount >= 1e18,
       'measure_out_of_range', NULL)"""

# ``checked`` adds failed_rules to every archived event; ``valid`` keeps those that pass all rules.
WITH_EVENTS = f"""
WITH RECURSIVE archived AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM usage_events),
checked AS (SELECT *, concat_ws(',', {_EVENT_RULE_CHECKS}) AS failed_rules FROM archived),
valid AS (SELECT * EXCLUDE (failed_rules) FROM checked WHERE failed_rules = '')"""

# Decodes and validates the JSON in ``raw.body``, producing the ``checked`` and ``valid`` CTEs.
_DECODE_CTES = rf"""
documents AS MATERIALIZED (
    SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL) AS doc FROM raw),
fields AS MATERIALIZED (
    SELECT *,
        doc ->> 'event_id' AS event_id,
        doc ->> 'msisdn' AS msisdn,
        doc ->> 'event_type' AS event_type,
        doc ->> 'event_subtype' AS event_subtype,
        if(json_type(doc, 'duration_seconds') IN ('BIGINT', 'UBIGINT'),
           try_cast(doc ->> 'duration_seconds' AS INTEGER), NULL) AS duration_seconds,
        if(json_type(doc, 'data_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(doc ->> 'data_mb' AS DOUBLE), NULL) AS data_mb,
        if(json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(doc ->> 'amount' AS DOUBLE), NULL) AS amount,
        doc ->> 'region' AS region,
        if(json_type(doc, 'cell_tower_id') IN ('BIGINT', 'UBIGINT'),
           try_cast(doc ->> 'cell_tower_id' AS INTEGER), NULL) AS cell_tower_id,
        regexp_extract(doc ->> 'timestamp',
            '^(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS iso
    FROM documents),
decoded AS (
    SELECT *,
        try_cast(iso.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(iso.sign || iso.hours AS INTEGER) * 60
            + try_cast(iso.sign || iso.minutes AS INTEGER), 0)) AS event_time,
        doc IS NULL
            OR ((doc ->> 'duration_seconds') IS NOT NULL AND duration_seconds IS NULL)
            OR ((doc ->> 'data_mb') IS NOT NULL AND data_mb IS NULL)
            OR ((doc ->> 'amount') IS NOT NULL AND amount IS NULL)
            OR ((doc ->> 'cell_tower_id') IS NOT NULL AND cell_tower_id IS NULL) AS malformed
    FROM fields),
checked AS (
    SELECT *,
        concat_ws(',', if(malformed, 'malformed_payload', NULL), {_EVENT_RULE_CHECKS}) AS failed_rules
    FROM decoded),
valid AS (SELECT * FROM checked WHERE failed_rules = '')"""

WITH_MESSAGES = f"""
WITH raw AS (
    SELECT partition_id, message_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
        try(decode(payload)) AS body
    FROM topic_messages),
{_DECODE_CTES}"""

# The latest valid message per event ID, by arrival order.
DEDUPLICATED_MESSAGES = f"""{WITH_MESSAGES}
SELECT {EVENT_COLUMNS} FROM valid WHERE event_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY broker_time DESC, partition_id DESC, message_offset DESC)"""

WITH_ANOMALIES = f"""
WITH raw AS (
    SELECT make_timestamp(epoch_us(created_at)) AS created_at, event_data AS body FROM anomalies),
{_DECODE_CTES}"""

# ``metrics`` reads the stored rows, ``traffic`` keeps the finite region counts, and ``rolled_up``
# aggregates the region rows into daily statistics.
WITH_METRICS = """
WITH metrics AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(window_end)) AS window_end,
        make_timestamp(epoch_us(created_at)) AS created_at)
    FROM real_time_metrics),
region_rows AS (SELECT * FROM metrics WHERE metric_type = 'region_agg'),
traffic AS (
    SELECT metric_key AS region, window_start, metric_value
    FROM region_rows WHERE isfinite(metric_value)),
rolled_up (stat_date, metric_type, metric_key, metric_value) AS (
    SELECT window_start::DATE, 'total_events_count', 'all_regions', sum(metric_value)
    FROM region_rows GROUP BY 1
    UNION ALL
    SELECT window_start::DATE, 'region_total_events', metric_key, sum(metric_value)
    FROM region_rows GROUP BY 1, 3)"""

# Window metrics computed from the ``valid`` CTE.
VALID_EVENT_METRICS = """
SELECT bucket AS window_start, bucket + INTERVAL 5 MINUTE AS window_end,
    'event_type_agg' AS metric_type,
    event_type || coalesce('_' || event_subtype, '') AS metric_key,
    CASE event_type WHEN 'data_session' THEN sum(data_mb) / 1024
        WHEN 'balance_recharge' THEN sum(amount) ELSE count(*) END AS metric_value
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket FROM valid)
GROUP BY bucket, event_type, event_subtype
UNION ALL
SELECT bucket, bucket + INTERVAL 10 MINUTE, 'region_agg', region, count(*)
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS bucket FROM valid)
GROUP BY bucket, region"""

# Aggregate expressions over the ``valid`` CTE.
CALL_COUNT = "count(*) FILTER (event_type = 'call')"
CALL_SECONDS = "coalesce(sum(duration_seconds) FILTER (event_type = 'call'), 0)::BIGINT"
SMS_COUNT = "count(*) FILTER (event_type = 'sms')"
DATA_MB = "coalesce(sum(data_mb) FILTER (event_type = 'data_session'), 0)"
RECHARGE_AMOUNT = "coalesce(sum(amount) FILTER (event_type = 'balance_recharge'), 0)"
