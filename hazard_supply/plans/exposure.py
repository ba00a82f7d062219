"""Exposure, scoring and dashboard jobs over alert_areas and facility_stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazard_supply.operators import dashboards, exposure, risk
from hazard_supply.plans.tables import alert_areas, facility_stock

# Evaluation instant used by every SQL statement below: the latest retrieval.
AS_OF_SQL = "(SELECT max(retrieved_at) FROM alert_areas)"

ACTIVE_SQL = f"""
SELECT * FROM alert_areas
WHERE (effective_at IS NULL OR effective_at <= {AS_OF_SQL})
  AND (expires_at IS NULL OR expires_at >= {AS_OF_SQL})
"""

ACTIVE_ALERTS_SQL = ACTIVE_SQL

ATTACH_AS_OF_SQL = f"SELECT alert_id, county_fips, retrieved_at, {AS_OF_SQL} AS as_of FROM alert_areas"

BUILD_COUNTS_SQL = """
SELECT (SELECT count(*) FROM alert_areas) AS alert_rows, (SELECT count(*) FROM facility_stock) AS facility_rows
"""


def _weather(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    alerts = alert_areas(spark, tables_dir)
    return exposure.county_weather(exposure.active_alerts(alerts, as_of))


def active_alerts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Alert-county rows in force at ``as_of`` (default: the latest retrieval)."""
    return exposure.active_alerts(alert_areas(spark, tables_dir), as_of)


def attach_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return exposure.attach_as_of(alert_areas(spark, tables_dir), as_of)


def county_alert_count(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return exposure.county_alert_count(active_alerts(spark, tables_dir, as_of))


def county_max_rank(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return exposure.county_max_rank(active_alerts(spark, tables_dir, as_of))


def county_top_severity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return exposure.county_top_severity(active_alerts(spark, tables_dir, as_of))


def county_event_list(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return exposure.county_event_list(active_alerts(spark, tables_dir, as_of))


def county_weather(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _weather(spark, tables_dir, as_of)


def join_exposure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    fac = facility_stock(spark, tables_dir).select("facility_id", "county_fips")
    return exposure.join_exposure(fac, _weather(spark, tables_dir, as_of))


def build_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in alert_areas (every row) and in facility_stock, as one row."""
    a = alert_areas(spark, tables_dir).select(F.lit(1).alias("a"), F.lit(0).alias("f"))
    f = facility_stock(spark, tables_dir).select(F.lit(0).alias("a"), F.lit(1).alias("f"))
    counts = a.unionByName(f).agg(F.sum("a").alias("alert_rows"), F.sum("f").alias("facility_rows"))
    return counts.select(F.coalesce("alert_rows", F.lit(0)).cast("long").alias("alert_rows"),
                         F.coalesce("facility_rows", F.lit(0)).cast("long").alias("facility_rows"))


def facility_risk(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Flagship: one scored row per facility; also registered as view ``facility_risk``."""
    out = risk.facility_risk(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of)
    out.createOrReplaceTempView("facility_risk")
    return out


def _scored(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    fac = facility_stock(spark, tables_dir)
    exposed = exposure.join_exposure(fac, _weather(spark, tables_dir, as_of))
    return risk.score(exposed, keep_raw=True)


def days_of_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    fac = facility_stock(spark, tables_dir)
    return fac.select("facility_id",
                      risk.days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units")).alias("days_of_supply"))


def risk_score(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _scored(spark, tables_dir, as_of).select("facility_id", "raw_score", "risk_score")


def classify_risk(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _scored(spark, tables_dir, as_of).select("facility_id", "supply_status", "risk_band")


def rank_facilities(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return risk.rank_facilities(facility_risk(spark, tables_dir, as_of))


def risk_band_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return dashboards.risk_band_counts(facility_risk(spark, tables_dir, as_of))


def county_risk_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return dashboards.county_risk_summary(facility_risk(spark, tables_dir, as_of))


def top_facilities_per_county(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return risk.top_per_county(facility_risk(spark, tables_dir, as_of), 3)


def county_units_at_risk(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Units on hand and daily demand per county and resource type under a Severe or Extreme alert."""
    return dashboards.county_units_at_risk(facility_stock(spark, tables_dir), _weather(spark, tables_dir, as_of))
