"""Jobs over the whole alert history (every retrieval in alert_areas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazard_supply.operators import approx, components, history
from hazard_supply.plans.tables import alert_areas, facility_stock

_SELF_ACTIVE_SQL = """
SELECT * FROM alert_areas
WHERE (effective_at IS NULL OR effective_at <= retrieved_at)
  AND (expires_at IS NULL OR expires_at >= retrieved_at)
"""

COUNTY_WEATHER_HISTORY_SQL = f"""
SELECT retrieved_at, county_fips,
       count(DISTINCT alert_id) AS active_alert_count,
       max(severity_rank) AS highest_severity_rank,
       arg_min(severity, struct_pack(r := -severity_rank, s := severity)) AS highest_severity,
       string_agg(DISTINCT event, '; ' ORDER BY event) AS active_events
FROM ({_SELF_ACTIVE_SQL}) GROUP BY retrieved_at, county_fips
"""

ALERT_LIFECYCLE_SQL = """
SELECT alert_id, min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen,
       count(DISTINCT retrieved_at) AS snapshots, count(DISTINCT county_fips) AS counties,
       max(severity_rank) AS max_rank,
       max(expires_at) FILTER (WHERE retrieved_at = last_at) AS last_expires
FROM (SELECT *, max(retrieved_at) OVER (PARTITION BY alert_id) AS last_at FROM alert_areas)
GROUP BY alert_id
"""

SNAPSHOT_CHANGES_SQL = """
WITH inst AS (SELECT retrieved_at, lag(retrieved_at) OVER (ORDER BY retrieved_at) AS previous
              FROM (SELECT DISTINCT retrieved_at FROM alert_areas)),
pairs AS (SELECT DISTINCT alert_id, retrieved_at FROM alert_areas)
SELECT i.retrieved_at, i.previous,
  (SELECT count(*) FROM pairs p WHERE p.retrieved_at = i.retrieved_at
     AND p.alert_id NOT IN (SELECT alert_id FROM pairs q WHERE q.retrieved_at IS NOT DISTINCT FROM i.previous)) AS new_alerts,
  (SELECT count(*) FROM pairs p WHERE p.retrieved_at = i.previous
     AND p.alert_id NOT IN (SELECT alert_id FROM pairs q WHERE q.retrieved_at = i.retrieved_at)) AS dropped_alerts,
  (SELECT count(*) FROM pairs p WHERE p.retrieved_at = i.retrieved_at
     AND p.alert_id IN (SELECT alert_id FROM pairs q WHERE q.retrieved_at IS NOT DISTINCT FROM i.previous)) AS kept_alerts
FROM inst i
"""

LATEST_ALERT_STATE_SQL = """
SELECT alert_id, county_fips, max(retrieved_at) AS last_retrieved,
       count(DISTINCT retrieved_at) AS listings,
       max(retrieved_at) = (SELECT max(retrieved_at) FROM alert_areas) AS still_listed
FROM alert_areas GROUP BY alert_id, county_fips
"""

EVENT_COUNTY_COVERAGE_SQL = """
SELECT event, count(DISTINCT alert_id) AS alerts, count(DISTINCT county_fips) AS counties,
       count(*) AS rows, max(severity_rank) AS max_rank
FROM alert_areas GROUP BY event
"""

COUNTY_ALERT_EPISODES_SQL = """
WITH iv AS (SELECT county_fips, alert_id, effective_at, expires_at, max(severity_rank) AS severity_rank
            FROM alert_areas
            WHERE effective_at IS NOT NULL AND expires_at IS NOT NULL AND effective_at <= expires_at
            GROUP BY county_fips, alert_id, effective_at, expires_at),
m AS (SELECT *, max(expires_at) OVER (PARTITION BY county_fips ORDER BY effective_at, expires_at, alert_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
e AS (SELECT *, sum(CASE WHEN reach IS NULL OR effective_at > reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY county_fips ORDER BY effective_at, expires_at, alert_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT county_fips, min(effective_at) AS episode_start, max(expires_at) AS episode_end,
       count(DISTINCT alert_id) AS alerts, max(severity_rank) AS max_rank
FROM e GROUP BY county_fips, ep
"""

FACILITY_EXPOSURE_HISTORY_SQL = f"""
WITH pc AS (SELECT county_fips, count(DISTINCT retrieved_at) AS exposed_instants,
                   min(retrieved_at) AS first_exposed, max(retrieved_at) AS last_exposed,
                   max(severity_rank) AS worst_rank
            FROM ({_SELF_ACTIVE_SQL}) GROUP BY county_fips)
SELECT f.facility_id, f.county_fips, coalesce(pc.exposed_instants, 0) AS exposed_instants,
       pc.first_exposed, pc.last_exposed, coalesce(pc.worst_rank, 0) AS worst_rank
FROM facility_stock f LEFT JOIN pc USING (county_fips)
"""

RISK_BAND_TIMELINE_SQL = """
WITH inst AS (SELECT DISTINCT retrieved_at AS as_of FROM alert_areas),
w AS (SELECT i.as_of, a.county_fips, max(a.severity_rank) AS r
      FROM inst i JOIN alert_areas a
        ON (a.effective_at IS NULL OR a.effective_at <= i.as_of)
       AND (a.expires_at IS NULL OR a.expires_at >= i.as_of)
      GROUP BY ALL),
f AS (SELECT county_fips,
             least(60.0::DOUBLE, greatest(0.0::DOUBLE, (safety_stock_days - round(on_hand_units::DOUBLE / daily_demand_units * 100) / 100)
                   / nullif(safety_stock_days, 0) * 60)) AS shortfall
      FROM facility_stock),
s AS (SELECT i.as_of, coalesce(f.shortfall, 0) + coalesce(w.r, 0) / 4.0::DOUBLE * 40 AS raw, w.r IS NOT NULL AS exposed
      FROM inst i CROSS JOIN f LEFT JOIN w ON w.as_of = i.as_of AND w.county_fips = f.county_fips)
SELECT as_of, CASE WHEN raw >= 60 THEN 'HIGH' WHEN raw >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band,
       count(*) AS facilities, count(*) FILTER (WHERE exposed) AS exposed
FROM s GROUP BY ALL
"""

COMPACT_ALERT_HISTORY_SQL = """
WITH numbered AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY retrieved_at) AS n FROM alert_areas),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY alert_id, county_fips, event, severity, severity_rank, certainty, urgency,
                                          area_description, effective_at, expires_at, source_url ORDER BY n) AS run FROM numbered)
SELECT alert_id, county_fips, event, severity, severity_rank, certainty, urgency, area_description, effective_at, expires_at, source_url,
       min(retrieved_at) AS first_retrieved, max(retrieved_at) AS last_retrieved, count(*) AS retrievals
FROM runs GROUP BY run, alert_id, county_fips, event, severity, severity_rank, certainty, urgency,
                   area_description, effective_at, expires_at, source_url
"""


def county_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.county_weather_history(alert_areas(spark, tables_dir))


def alert_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.alert_lifecycle(alert_areas(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_changes(alert_areas(spark, tables_dir))


def latest_alert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_alert_state(alert_areas(spark, tables_dir))


def county_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.county_alert_episodes(alert_areas(spark, tables_dir))


def event_county_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.event_county_coverage(alert_areas(spark, tables_dir))


def facility_exposure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.facility_exposure_history(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir))


def risk_band_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.risk_band_timeline(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir))


def approx_county_alert_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_county_alert_count(alert_areas(spark, tables_dir))


def approx_daily_distinct_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_alerts(alert_areas(spark, tables_dir))


def approx_days_of_supply_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_days_of_supply_quantiles(facility_stock(spark, tables_dir))


def county_alert_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.county_alert_components(alert_areas(spark, tables_dir))
