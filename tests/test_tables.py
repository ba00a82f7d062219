"""Every job with expected-result SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import pytest

from hazard_supply.plans import  history
from tests.compare import assert_same, duckdb_rows


def test_approximate_distinct_counts_within_bound(spark, sf_mid):
    for fn, sql, key in [
        (history.approx_county_alert_count, "SELECT county_fips AS k, count(DISTINCT alert_id) AS n "
                                            "FROM alert_areas GROUP BY 1", "county_fips"),
        (history.approx_daily_distinct_alerts, "SELECT CAST(retrieved_at AT TIME ZONE 'UTC' AS DATE) AS k, "
                                               "count(DISTINCT alert_id) AS n FROM alert_areas GROUP BY 1", "day"),
    ]:
        exact = {str(r.k)[:10]: r.n for r in duckdb_rows(sf_mid, sql).itertuples()}
        got = {str(r[key])[:10]: r["approx_alerts"] for r in fn(spark, sf_mid).collect()}
        assert set(got) == set(exact)
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approximate_quantiles_within_rank_bound(spark, sf_mid):
    sql = """SELECT resource_type, round(on_hand_units::DOUBLE / daily_demand_units * 100) / 100 AS d
             FROM facility_stock"""
    groups: dict[str, list[float]] = {}
    for r in duckdb_rows(sf_mid, sql).itertuples():
        groups.setdefault(r.resource_type, []).append(r.d)
    got = {r["resource_type"]: r for r in history.approx_days_of_supply_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(groups)
    for rt, values in groups.items():
        values.sort()
        n = len(values)
        assert got[rt]["facilities"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = got[rt][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (rt, q, v)


def test_components_match_union_find(spark, sf_mid):
    pairs = duckdb_rows(sf_mid, "SELECT DISTINCT alert_id, county_fips FROM alert_areas")
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_county: dict[str, str] = {}
    for r in pairs.itertuples():
        find(r.county_fips)
        if r.alert_id in first_county:
            a, b = find(first_county[r.alert_id]), find(r.county_fips)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_county[r.alert_id] = r.county_fips
    members: dict[str, list[str]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r["county_fips"]: (r["component"], r["component_size"])
           for r in history.county_alert_components(spark, sf_mid).collect()}
    assert got == want
