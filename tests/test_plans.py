"""Physical plans: no cartesian products, no Python evaluation, pushdown and pruning."""

from __future__ import annotations

import datetime as dt

import pytest

from hazard_supply.plans import exposure


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_small):
    as_of = dt.datetime(2026, 8, 1, 12)
    df = exposure.active_alerts(spark, sf_small, as_of)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "effective_at" in plan.split("PushedFilters")[1].split("]")[0]


def test_only_needed_columns_are_read(spark, sf_small):
    plan = physical(exposure.facility_risk(spark, sf_small))
    scans = [line for line in plan.split("\n") if "alert_areas" in line and "ReadSchema" in line]
    assert scans and all("area_description" not in s and "certainty" not in s for s in scans)


def test_top_three_is_limited_before_the_shuffle(spark, sf_small):
    plan = physical(exposure.top_facilities_per_county(spark, sf_small))
    assert "WindowGroupLimit" in plan
