"""Roll-ups of the facility risk report for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def risk_band_counts(risk: DataFrame) -> DataFrame:
    """Facilities (and exposed facilities) per resource type, supply status and band."""
    return risk.groupBy("resource_type", "supply_status", "risk_band").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(F.when(F.col("active_alert_count") > 0, 1)).alias("exposed"))


def county_risk_summary(risk: DataFrame) -> DataFrame:
    """Per county with facilities: counts, top score and the county's weather."""
    return risk.groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(F.when(F.col("supply_status") == "CRITICAL", 1)).alias("critical"),
        F.count(F.when(F.col("risk_band") == "HIGH", 1)).alias("high"),
        F.max("risk_score").alias("max_risk_score"),
        F.max("highest_severity").alias("highest_severity"),  # equal on all of a county's rows
        F.max("active_alert_count").alias("active_alert_count"))


def county_units_at_risk(facilities: DataFrame, weather: DataFrame, min_rank: int = 3) -> DataFrame:
    """Stock and demand per county and resource type where a severe alert is in force.

    ``weather`` is the county roll-up at the evaluation instant; counties whose
    highest active rank is at least ``min_rank`` (Severe and above by default)
    are kept.  Facilities are summed per (county, resource type) before the
    join, so the join is between two tables keyed by county.
    """
    severe = weather.where(F.col("highest_severity_rank") >= min_rank).select(
        "county_fips", "highest_severity", "active_alert_count")
    stock = facilities.groupBy("county_fips", "resource_type").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum(F.col("on_hand_units").cast("long")).alias("units_on_hand"),
        F.sum(F.col("daily_demand_units").cast("long")).alias("daily_demand"))
    cover = F.round(F.col("units_on_hand") / F.col("daily_demand") * F.lit(100.0), 0) / F.lit(100.0)
    return (stock.join(severe, "county_fips")
            .select("county_fips", "resource_type", "facilities", "units_on_hand", "daily_demand",
                    cover.alias("days_of_cover"), "highest_severity", "active_alert_count"))
