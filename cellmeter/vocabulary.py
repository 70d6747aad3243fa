"""String constants that producers use in events and that dashboards expect in the stored tables."""

# Event types.
CALL = "call"
SMS = "sms"
DATA_SESSION = "data_session"
RECHARGE = "balance_recharge"
EVENT_TYPES = (CALL, SMS, DATA_SESSION, RECHARGE)

# Values of metric_type in the window metrics.
USAGE_METRIC = "event_type_agg"
REGION_METRIC = "region_agg"

# Values of metric_type in the daily statistics, and the metric_key of the daily total.
DAILY_TOTAL = "total_events_count"
DAILY_REGION = "region_total_events"
ALL_REGIONS = "all_regions"

# The reason stored with every quarantined event.
INVALID_DATA = "invalid_data"

# The topic that producers publish to.
DEFAULT_TOPIC = "telecom_events"
