"""Resupply, cover forecast, report changes and sensitivity: the tables against SQL, and made-up rows worked by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hazard_supply.operators import confidence, outlook, resupply, risk
from hazard_supply.plans import outlook as plans
from hazard_supply.schemas import ALERTS, FACILITIES
from tests.compare import assert_same
from tests.conftest import data_root

SQL = {
    "resupply_plan": plans.RESUPPLY_PLAN_SQL, "facility_cover_forecast": plans.FACILITY_COVER_FORECAST_SQL,
    "risk_report_changes": plans.RISK_REPORT_CHANGES_SQL, "risk_sensitivity": plans.RISK_SENSITIVITY_SQL,
    "risk_uncertainty": plans.RISK_UNCERTAINTY_SQL, "risk_backtest": plans.RISK_BACKTEST_SQL,
}
NOON = dt.datetime(2026, 8, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_tables_match_sql(spark, scale, name):
    tables = os.path.join(data_root(), scale)
    assert assert_same(getattr(plans, name)(spark, tables), tables, SQL[name])


def facility(name, on_hand, demand=10, safety=3.0, kind="water", county="48201"):
    return name, "", county, kind, on_hand, demand, safety


def alert(severity, rank, start=None, end=None, retrieved=NOON, county="48201"):
    """A made-up alert of a county."""
    return f"urn:{severity}", county, "Dust Storm", severity, rank, "Likely", "Future", "Bay", start, end, retrieved, f"urn:{severity}"


def test_shipments_unit_by_unit(spark):
    """Many facilities of one type, over several tasks; equal scores are common."""
    rows = [facility(f"f{i:03}", i * 37 % 61, safety=float(i % 5), kind="water" if i % 9 else "tents") for i in range(200)]
    report = risk.facility_risk(spark.createDataFrame(rows, FACILITIES).repartition(7), spark.createDataFrame([], ALERTS))
    scores = {r["facility_id"]: r["risk_score"] for r in report.collect()}
    want = {}
    for kind in ("water", "tents"):
        over = {r[0]: r[4] - int(r[6] * r[5]) for r in rows if r[3] == kind}
        needed = [f for f in sorted(over, key=lambda f: (-scores[f], f)) for _ in range(-over[f])]
        spare = [f for f in sorted(over, key=lambda f: (scores[f], f)) for _ in range(over[f])]
        for pair in zip(spare, needed):
            want[(*pair, kind)] = want.get((*pair, kind), 0) + 1
    assert {(r[0], r[1], r[2]): r[3] for r in resupply.resupply_plan(report).collect()} == want


def test_cover_forecast_by_hand(spark):
    day = dt.timedelta(days=1)
    facilities = spark.createDataFrame([
        facility("now", 29), facility("on target", 30), facility("in five days", 75), facility("no target", 0, safety=0.0),
        facility("rounds up", 30_049, 1000, 30.05), facility("after the year 9999", 2_147_483_647, 1), facility("elsewhere", 75, county="1")], FACILITIES)
    alerts = spark.createDataFrame([
        alert("Minor", 1, end=NOON), alert("Severe", 3, NOON + 5 * day, NOON + 5 * day), alert("Extreme", 4, NOON + 5 * day + day / 24)], ALERTS)
    got = {r[0]: tuple(r[2:]) for r in outlook.cover_forecast(facilities, alerts).collect()}
    first, none = dt.date(2026, 8, 1), (0, 0, "None", "None")
    assert got == {
        "now": (first, 1, 1, "Minor", "Dust Storm"), "on target": (first + day, *none), "in five days": (first + 5 * day, 1, 3, "Severe", "Dust Storm"),
        "no target": (None,) * 5, "rounds up": (first + day, *none), "after the year 9999": (None,) * 5, "elsewhere": (first + 5 * day, *none)}


def test_days_until_short_day_by_day(spark):
    stock = spark.range(4000).select((F.col("id") * 7919 % 5000).alias("a"), (F.col("id") * 31 % 97 + 1).alias("d"), ((F.col("id") * 53 % 2000) / 200).alias("s"))
    for r in stock.select("a", "d", "s", outlook.days_until_short(F.col("a"), F.col("d"), F.col("s")).alias("n")).collect():
        def short(n):
            return int(max(r.a - n * r.d, 0) / r.d * 100 + 0.5) / 100 < r.s
        assert (r.n is None and r.s == 0) or (short(r.n) and not (r.n and short(r.n - 1)))


def test_changes_swap_with_the_instants(spark):
    hour = dt.timedelta(hours=1)
    facilities = spark.createDataFrame([facility("a", 0), facility("b", 0, county="1"), facility("c", 99, county="2")], FACILITIES)
    alerts = spark.createDataFrame([
        alert("Severe", 3, NOON, retrieved=NOON - hour), alert("Minor", 1), alert("Minor", 1, county="1"), alert("Unknown", 0, NOON, county="2")], ALERTS)
    changed = [tuple(r) for r in outlook.report_changes(facilities, alerts).collect()]
    assert changed == [("a", "48201", 70.0, 90.0, "HIGH", "HIGH", "Minor", "Severe")]
    swapped = outlook.report_changes(facilities, alerts, as_of=NOON - hour, since=NOON).collect()
    assert [tuple(r) for r in swapped] == [("a", "48201", 90.0, 70.0, "HIGH", "HIGH", "Severe", "Minor")]
    once = alerts.where(F.col("retrieved_at") == F.lit(NOON))
    assert outlook.report_changes(facilities, once).count() == 0


def test_sensitivity_of_no_facilities(spark):
    report = risk.facility_risk(spark.createDataFrame([], FACILITIES), spark.createDataFrame([], ALERTS))
    assert [tuple(r) for r in outlook.sensitivity(report, [60], [1.0]).collect()] == [(60, 1.0, 0, 0, 0, 0)]


def test_chances_by_hand(spark):
    facilities = spark.createDataFrame([facility("empty", 0), facility("full", 99), facility("elsewhere", 0, county="1")], FACILITIES)
    severe, extreme, minor = alert("Severe", 3), alert("Extreme", 4), alert("Minor", 1)
    unsure = extreme[:5] + ("Possible",) + extreme[6:]
    observed = minor[:5] + ("Observed",) + minor[6:]
    alerts = spark.createDataFrame([severe, severe, unsure, observed], ALERTS)
    got = {r[0]: tuple(r[2:]) for r in confidence.risk_uncertainty(facilities, alerts).collect()}
    # Rank 4 with 1/4, else rank 3 with 3/4, else rank 1.
    expected = (4 * 0.25 + 3 * 0.75 * 0.75 + 1 * 0.75 * 0.25) * 10
    assert got == {"empty": (60 + expected, 1.0, 1.0), "full": (expected, 1 - 0.75 * 0.25, 0.0), "elsewhere": (60.0, 1.0, 1.0)}


def test_backtest_by_hand(spark):
    """Both ends of the days ahead count; an alert past its end isn't shown."""
    day = dt.timedelta(days=1)
    facilities = spark.createDataFrame([facility("a", 15), facility("b", 99, county="1")], FACILITIES)
    alerts = spark.createDataFrame([
        alert("Minor", 1, retrieved=NOON), alert("Extreme", 4, retrieved=NOON + 2 * day), alert("Extreme", 4, end=NOON, retrieved=NOON + 3 * day),
        alert("Unknown", 0, retrieved=NOON + 5 * day), alert("Extreme", 4, retrieved=NOON - day / 24, end=NOON - day)], ALERTS)
    found = confidence.risk_backtest(facilities, alerts, days=2).withColumn("retrieved_at", F.unix_seconds("retrieved_at"))
    times = {NOON - day / 24: ("MEDIUM", "MEDIUM"), NOON: ("MEDIUM", "HIGH"), NOON + 2 * day: ("HIGH", "HIGH"), NOON + 3 * day: ("MEDIUM", "MEDIUM")}
    want = {(int(t.timestamp()), *bands, 1) for t, own in times.items() for bands in (own, ("LOW", "LOW"))}
    assert {tuple(r) for r in found.collect()} == want
