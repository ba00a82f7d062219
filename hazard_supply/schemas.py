"""Fixed schemas of the curated tables and the risk report."""

from pyspark.sql import types as T

ALERT_COLUMNS = [
    "alert_id", "county_fips", "event", "severity", "severity_rank", "certainty", "urgency",
    "area_description", "effective_at", "expires_at", "retrieved_at", "source_url",
]

ALERTS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("severity_rank", T.IntegerType()),
    T.StructField("certainty", T.StringType()),
    T.StructField("urgency", T.StringType()),
    T.StructField("area_description", T.StringType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
])

FACILITY_COLUMNS = [
    "facility_id", "name", "county_fips", "resource_type",
    "on_hand_units", "daily_demand_units", "safety_stock_days",
]

FACILITIES = T.StructType([
    T.StructField("facility_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("on_hand_units", T.IntegerType()),
    T.StructField("daily_demand_units", T.IntegerType()),
    T.StructField("safety_stock_days", T.DoubleType()),
])

MERGED_FACILITIES = T.StructType([
    *FACILITIES.fields,
    T.StructField("change", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

RUN = T.StructType([T.StructField("as_of", T.TimestampType())])

WEATHER_COLUMNS = ["active_alert_count", "highest_severity_rank", "highest_severity", "active_events"]

FACILITY_RISK_COLUMNS = FACILITY_COLUMNS + [
    "days_of_supply", "active_alert_count", "highest_severity_rank", "highest_severity",
    "active_events", "supply_status", "risk_score", "risk_band",
]

SNAPSHOTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

VERDICTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("first_error", T.StringType()),
    T.StructField("error_feature", T.IntegerType()),
])

FACILITY_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("facility_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("county_fips", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("on_hand_units", T.StringType()),
    T.StructField("daily_demand_units", T.StringType()),
    T.StructField("safety_stock_days", T.StringType()),
    T.StructField("site_note", T.StringType()),
])
