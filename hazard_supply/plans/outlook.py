"""Jobs that look beyond one report: resupply, forecast cover, changes, sensitivity and confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazard_supply.operators import confidence, outlook, resupply, risk
from hazard_supply.plans.exposure import AS_OF_SQL
from hazard_supply.plans.history import COUNTY_WEATHER_HISTORY_SQL
from hazard_supply.plans.tables import alert_areas, facility_stock


def risk_sql(as_of: str) -> str:
    """The facility risk report, with its unrounded score as ``raw``, at the instant that an expression gives."""
    return f"""
SELECT *, round(raw * 10) / 10 AS risk_score,
       CASE WHEN raw >= 60 THEN 'HIGH' WHEN raw >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band
FROM (
  SELECT f.*, coalesce(r, 0) AS r, coalesce(severity, 'None') AS severity,
         coalesce(least(60, greatest(0, (safety_stock_days - round(on_hand_units::DOUBLE / daily_demand_units * 100) / 100)
                                        / nullif(safety_stock_days, 0) * 60)), 0) + coalesce(r, 0) / 4.0::DOUBLE * 40 AS raw
  FROM facility_stock f LEFT JOIN (
    SELECT county_fips, max(severity_rank) AS r, arg_min(severity, struct_pack(r := -severity_rank, s := severity)) AS severity
    FROM alert_areas
    WHERE (effective_at IS NULL OR effective_at <= {as_of}) AND (expires_at IS NULL OR expires_at >= {as_of})
    GROUP BY county_fips) USING (county_fips))
"""


RESUPPLY_PLAN_SQL = f"""
WITH stock AS (SELECT *, on_hand_units - ceil(safety_stock_days * daily_demand_units)::BIGINT AS over FROM ({risk_sql(AS_OF_SQL)})),
need AS (SELECT *, sum(-over) OVER (PARTITION BY resource_type ORDER BY risk_score DESC, facility_id) AS e FROM stock WHERE over < 0),
spare AS (SELECT *, sum(over) OVER (PARTITION BY resource_type ORDER BY risk_score, facility_id) AS e FROM stock WHERE over > 0)
SELECT s.facility_id AS from_facility_id, n.facility_id AS to_facility_id, resource_type,
       (least(n.e, s.e) - greatest(n.e + n.over, s.e - s.over))::BIGINT AS units
FROM need n JOIN spare s USING (resource_type)
WHERE least(n.e, s.e) > greatest(n.e + n.over, s.e - s.over)
"""

FACILITY_COVER_FORECAST_SQL = f"""
WITH days AS (
  SELECT facility_id, county_fips, safety_stock_days, on_hand_units, daily_demand_units,
         unnest(range(0, on_hand_units // daily_demand_units + 2)) AS n FROM facility_stock),
due AS (
  SELECT facility_id, min(n) AS n FROM days
  WHERE round(greatest(on_hand_units - n * daily_demand_units, 0)::DOUBLE / daily_demand_units * 100) / 100 < safety_stock_days
  GROUP BY facility_id),
instants AS (
  SELECT facility_id, county_fips, CASE WHEN n < 2900000 THEN {AS_OF_SQL} + to_days(n::INTEGER) END AS t
  FROM facility_stock LEFT JOIN due USING (facility_id)),
weather AS (
  SELECT i.county_fips, t, count(DISTINCT alert_id) AS active_alert_count, max(severity_rank) AS highest_severity_rank,
         arg_min(severity, struct_pack(r := -severity_rank, s := severity)) AS highest_severity,
         string_agg(DISTINCT event, '; ' ORDER BY event) AS active_events
  FROM (SELECT DISTINCT county_fips, t FROM instants) i JOIN alert_areas a ON a.county_fips = i.county_fips
   AND (effective_at IS NULL OR effective_at <= t) AND (expires_at IS NULL OR expires_at >= t)
  GROUP BY i.county_fips, t)
SELECT facility_id, i.county_fips, t::DATE AS below_on,
       CASE WHEN t IS NOT NULL THEN coalesce(active_alert_count, 0) END AS active_alert_count,
       CASE WHEN t IS NOT NULL THEN coalesce(highest_severity_rank, 0) END AS highest_severity_rank,
       CASE WHEN t IS NOT NULL THEN coalesce(highest_severity, 'None') END AS highest_severity,
       CASE WHEN t IS NOT NULL THEN coalesce(active_events, 'None') END AS active_events
FROM instants i LEFT JOIN weather w USING (county_fips, t)
"""

RISK_REPORT_CHANGES_SQL = f"""
SELECT facility_id, a.county_fips, b.risk_score AS score_before, a.risk_score AS score_after, b.risk_band AS band_before,
       a.risk_band AS band_after, b.severity AS severity_before, a.severity AS severity_after
FROM ({risk_sql(AS_OF_SQL)}) a
JOIN ({risk_sql(f"(SELECT max(retrieved_at) FROM alert_areas WHERE retrieved_at < {AS_OF_SQL})")}) b USING (facility_id)
WHERE a.risk_score != b.risk_score
"""

RISK_SENSITIVITY_SQL = f"""
WITH tried AS (
  SELECT p AS supply_points, f AS demand_factor, risk_band,
         coalesce(least(p, greatest(0, (safety_stock_days - round(on_hand_units / (daily_demand_units * f) * 100) / 100)
                                       / nullif(safety_stock_days, 0) * p)), 0) + r / 4.0::DOUBLE * (100 - p) AS raw
  FROM ({risk_sql(AS_OF_SQL)}), (SELECT unnest([40, 50, 60, 70, 80]) AS p), (SELECT unnest([0.5, 1, 1.5, 2])::DOUBLE AS f))
SELECT supply_points, demand_factor, count(*) FILTER (WHERE raw < 30) AS low, count(*) FILTER (WHERE raw >= 30 AND raw < 60) AS medium,
       count(*) FILTER (WHERE raw >= 60) AS high,
       count(*) FILTER (WHERE risk_band != CASE WHEN raw >= 60 THEN 'HIGH' WHEN raw >= 30 THEN 'MEDIUM' ELSE 'LOW' END) AS changed
FROM tried GROUP BY ALL
"""

_SHORTFALL_SQL = """coalesce(least(60, greatest(0, (safety_stock_days - round(on_hand_units::DOUBLE / daily_demand_units * 100) / 100)
                                       / nullif(safety_stock_days, 0) * 60)), 0)"""

RISK_UNCERTAINTY_SQL = f"""
WITH a AS (
  SELECT county_fips, alert_id, max(severity_rank) AS r,
         max(CASE certainty WHEN 'Observed' THEN 1 WHEN 'Likely' THEN 0.75 WHEN 'Possible' THEN 0.25 WHEN 'Unlikely' THEN 0 ELSE 0.5 END)::DOUBLE AS p
  FROM alert_areas
  WHERE (effective_at IS NULL OR effective_at <= {AS_OF_SQL}) AND (expires_at IS NULL OR expires_at >= {AS_OF_SQL})
  GROUP BY ALL),
up_to AS (SELECT county_fips, k, coalesce(product(1 - p) FILTER (WHERE r > k), 1) AS c FROM a, range(0, 5) t(k) GROUP BY ALL),
exactly AS (SELECT county_fips, k, c - coalesce(lag(c) OVER (PARTITION BY county_fips ORDER BY k), 0) AS p FROM up_to),
scored AS (
  SELECT facility_id, f.county_fips, coalesce(p, 1) AS p, {_SHORTFALL_SQL} + coalesce(k, 0) / 4.0::DOUBLE * 40 AS raw
  FROM facility_stock f LEFT JOIN exactly USING (county_fips))
SELECT facility_id, county_fips, sum(p * raw) AS expected_score, coalesce(sum(p) FILTER (WHERE raw >= 30), 0) AS medium_or_high,
       coalesce(sum(p) FILTER (WHERE raw >= 60), 0) AS high
FROM scored GROUP BY ALL
"""

RISK_BACKTEST_SQL = f"""
WITH h AS (SELECT county_fips, retrieved_at, highest_severity_rank AS r FROM ({COUNTY_WEATHER_HISTORY_SQL})),
t AS (SELECT DISTINCT retrieved_at AS t FROM alert_areas WHERE retrieved_at + INTERVAL 168 HOURS <= (SELECT max(retrieved_at) FROM alert_areas)),
c AS (SELECT t, c.county_fips, coalesce(max(r) FILTER (WHERE retrieved_at = t), 0) AS shown, coalesce(max(r), 0) AS reached
      FROM t CROSS JOIN (SELECT DISTINCT county_fips FROM facility_stock) c
      LEFT JOIN h ON h.county_fips = c.county_fips AND retrieved_at BETWEEN t AND t + INTERVAL 168 HOURS GROUP BY ALL),
s AS (SELECT t, {_SHORTFALL_SQL} + shown / 4.0::DOUBLE * 40 AS a, {_SHORTFALL_SQL} + reached / 4.0::DOUBLE * 40 AS b FROM facility_stock JOIN c USING (county_fips))
SELECT t AS retrieved_at, CASE WHEN a >= 60 THEN 'HIGH' WHEN a >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS shown_band,
       CASE WHEN b >= 60 THEN 'HIGH' WHEN b >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS reached_band, count(*) AS facilities
FROM s GROUP BY ALL
"""


def _report(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return risk.facility_risk(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of)


def resupply_plan(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Shipments of spare stock to facilities below their safety target, highest risk first."""
    return resupply.resupply_plan(_report(spark, tables_dir, as_of))


def facility_cover_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """When each facility's cover falls below its target at current demand, and the alerts in force then."""
    return outlook.cover_forecast(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of)


def risk_report_changes(spark: SparkSession, tables_dir: str, as_of=None, since=None) -> DataFrame:
    """Facilities whose score rose or fell since the previous retrieval, or since a given instant."""
    return outlook.report_changes(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of, since)


def risk_sensitivity(spark: SparkSession, tables_dir: str, supply_points: Sequence[int] = (40, 50, 60, 70, 80),
                     demand_factors: Sequence[float] = (0.5, 1.0, 1.5, 2.0), as_of=None) -> DataFrame:
    """How the risk bands shift with the weight of supply against weather, and with demand."""
    return outlook.sensitivity(_report(spark, tables_dir, as_of), list(supply_points), list(demand_factors))


def risk_uncertainty(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Expected risk score of each facility and its chances of a higher band, by the certainty of its county's alerts."""
    return confidence.risk_uncertainty(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of)


def risk_backtest(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """For every past retrieval, how many facilities kept the band shown and how many reached a higher one within ``days``."""
    return confidence.risk_backtest(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), days)
