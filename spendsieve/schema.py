"""Column names, types and schemas for the advertising facts."""

# There is no campaign ID: a campaign segment is identified by its tactic and market keys. A channel is a platform.
SEGMENT = ("platform", "campaign_type", "industry", "country")
MARKET_KEYS = ("industry", "country")
TACTIC_KEYS = ("platform", "campaign_type")

# Fact table fields and their storage types, in feed order.
FIELD_TYPES = {
    "event_date": "date",
    "platform": "string",
    "campaign_type": "string",
    "industry": "string",
    "country": "string",
    "impressions": "int",
    "clicks": "int",
    "ctr": "decimal(6,4)",
    "cpc": "decimal(8,2)",
    "ad_spend": "decimal(12,2)",
    "conversions": "int",
    "cpa": "decimal(10,2)",
    "revenue": "decimal(14,2)",
    "roas": "decimal(10,4)",
}
FIELDS = tuple(FIELD_TYPES)
METRICS = tuple(field for field in FIELDS if field not in ("event_date", *SEGMENT))
COUNT_FIELDS = tuple(field for field in METRICS if FIELD_TYPES[field] == "int")

# Fields whose CSV header name differs from the table column name.
_HEADER_ALIASES = {
    "event_date": "date",
    "ctr": "CTR",
    "cpc": "CPC",
    "cpa": "CPA",
    "roas": "ROAS",
}
HEADER_NAMES = {field: _HEADER_ALIASES.get(field, field) for field in FIELDS}

SEGMENT_DAY_KEYS = ("event_date", *SEGMENT)
CHANNEL_DAY_KEYS = ("platform", "event_date")
REPORT_FIELDS = (*SEGMENT_DAY_KEYS, "ad_spend", "conversions", "revenue")

FIELDS_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in FIELD_TYPES.items()
)
FACT_SCHEMA = f"id bigint, {FIELDS_SCHEMA}, loaded_at timestamp"
FEED_SCHEMA = "line_no bigint, " + ", ".join(f"{field} string" for field in FIELDS)
UPLOAD_SCHEMA = (
    "upload_id bigint, object_key string, uploaded_at timestamp, header_line string"
)
UPLOAD_LINE_SCHEMA = "upload_id bigint, line_no bigint, line_text string"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, raw_path string, start_date string, end_date string, channel string"

# Report metric types. Percentiles have two more decimal places than their input, so that quartiles stay exact.
MONEY_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(20,4)"
MONEY_PERCENTILE_TYPE = "decimal(26,4)"
RATE_PERCENTILE_TYPE = "decimal(24,6)"
