"""Properties of the report that hold for any input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hazard_supply.operators import risk
from hazard_supply.schemas import FACILITY_RISK_COLUMNS


def _tables(spark, folder):
    return (spark.read.parquet(os.path.join(folder, "facility_stock.parquet")),
            spark.read.parquet(os.path.join(folder, "alert_areas.parquet")))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACILITY_RISK_COLUMNS).collect())


def test_one_row_per_facility_and_bounded_scores(spark, sf_mid):
    fac, alerts = _tables(spark, sf_mid)
    out = risk.facility_risk(fac, alerts)
    assert out.count() == fac.count() == out.select("facility_id").distinct().count()
    bad = out.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count()
    assert bad == 0


def test_unchanged_by_partitioning_and_repeated_alert_rows(spark, sf_mid):
    fac, alerts = _tables(spark, sf_mid)
    base = _rows(risk.facility_risk(fac, alerts))
    shuffled = risk.facility_risk(fac.repartition(7, "county_fips"), alerts.repartition(3))
    repeated = risk.facility_risk(fac, alerts.unionByName(alerts.sample(0.3, seed=7)))
    assert _rows(shuffled) == base
    assert _rows(repeated) == base


def test_more_stock_never_raises_the_score(spark, sf_mid):
    fac, alerts = _tables(spark, sf_mid)
    as_of = alerts.agg(F.max("retrieved_at")).collect()[0][0]
    before = risk.facility_risk(fac, alerts, as_of).select("facility_id", F.col("risk_score").alias("a"))
    more = fac.withColumn("on_hand_units", (F.col("on_hand_units") + F.col("daily_demand_units")).cast("int"))
    after = risk.facility_risk(more, alerts, as_of).select("facility_id", F.col("risk_score").alias("b"))
    assert before.join(after, "facility_id").where(F.col("b") > F.col("a")).count() == 0
