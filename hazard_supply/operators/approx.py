"""Approximate distinct counts and quantiles (sketch-based, mergeable)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.operators.risk import days_of_supply

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_county_alert_count(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("county_fips").agg(
        F.approx_count_distinct("alert_id", DISTINCT_RSD).cast("double").alias("approx_alerts"),
        F.count(F.lit(1)).alias("rows"))


def approx_daily_distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct alerts and the exact number of retrievals."""
    days = alerts.withColumn("day", F.to_date("retrieved_at"))
    approx = days.groupBy("day").agg(
        F.approx_count_distinct("alert_id", DISTINCT_RSD).cast("double").alias("approx_alerts"))
    snaps = (days.select("day", "retrieved_at").distinct()
             .groupBy("day").agg(F.count(F.lit(1)).alias("snapshots")))
    return approx.join(snaps, "day").select("day", "approx_alerts", "snapshots")


def approx_days_of_supply_quantiles(facilities: DataFrame) -> DataFrame:
    d = days_of_supply(F.col("on_hand_units"), F.col("daily_demand_units"))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (facilities.groupBy("resource_type")
            .agg(F.count(F.lit(1)).alias("facilities"), q.alias("_q"))
            .select("resource_type", "facilities", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
