"""Snapshot jobs over alert_snapshots: validation, normalisation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazard_supply.functions import json as J
from hazard_supply.functions.severity import severity_rank
from hazard_supply.operators import feed_fields
from hazard_supply.operators import snapshots as S
from hazard_supply.sources import snapshots as src
from hazard_supply.plans.tables import alert_areas, alert_snapshots

RANK_SEVERITY_SQL = """
SELECT severity,
       CASE severity WHEN 'Unknown' THEN 0 WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2
                     WHEN 'Severe' THEN 3 WHEN 'Extreme' THEN 4 ELSE 0 END AS severity_rank,
       count(*) AS row_count
FROM alert_areas GROUP BY severity
"""

DUPLICATE_SNAPSHOT_NAMES_SQL = """
SELECT file_name, count(*) AS copies, count(DISTINCT payload) AS payloads,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM alert_snapshots GROUP BY file_name HAVING count(*) >= 2
"""

# Stamp of a file name: stem without the last extension, one leading 'alerts_' removed.
_STAMP_SQL = """
CASE WHEN regexp_full_match(
        regexp_replace(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1)
                            ELSE file_name END, '^alerts_', ''),
        '[0-9]{8}T[0-9]{6}Z')
     THEN try_strptime(regexp_replace(CASE WHEN contains(file_name, '.')
                                           THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1)
                                           ELSE file_name END, '^alerts_', ''), '%Y%m%dT%H%M%SZ')
END
"""

STAMP_SNAPSHOTS_SQL = f"""
SELECT file_name, ({_STAMP_SQL})::TIMESTAMP AS retrieved_at,
       CASE WHEN ({_STAMP_SQL}) IS NULL THEN 'bad_stamp' END AS error
FROM (SELECT DISTINCT file_name FROM alert_snapshots)
"""

LANDING_DELAYS_SQL = f"""
SELECT file_name, landed_at, retrieved_at,
       (epoch_us(landed_at) - epoch_us(retrieved_at)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT file_name, landed_at, ({_STAMP_SQL})::TIMESTAMPTZ AS retrieved_at FROM alert_snapshots)
WHERE retrieved_at IS NOT NULL
"""


def _assessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assess_snapshots(alert_snapshots(spark, tables_dir))


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct landed row: whether the payload is one strict JSON value, its type, a features key.

    The checks run on every row first and rows are de-duplicated on a digest
    of the payload, so payloads never travel through the shuffle.
    """
    snaps = alert_snapshots(spark, tables_dir)
    kind = J.document_type(F.col("payload"))
    checked = S.fence(snaps.select("file_name", "landed_at", F.sha2("payload", 256).alias("_digest"),
                                   kind.alias("doc_type"), J.has_key(F.col("payload"), "features").alias("_key")))
    checked = checked.select("file_name", "landed_at", "_digest", F.col("doc_type").isNotNull().alias("parsed"),
                             "doc_type", (F.col("_key") & F.col("doc_type").isNotNull()).alias("feature_key"))
    return checked.dropDuplicates(["file_name", "landed_at", "_digest"]).drop("_digest")


def stamp_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.stamp_snapshots(alert_snapshots(spark, tables_dir))


def select_snapshot(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    return src.select_snapshot(alert_snapshots(spark, tables_dir), name)


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.landing_delays(alert_snapshots(spark, tables_dir))


def duplicate_snapshot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.duplicate_snapshot_names(alert_snapshots(spark, tables_dir))


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.validate_snapshots(alert_snapshots(spark, tables_dir))


def snapshot_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.snapshot_alert_counts(alert_snapshots(spark, tables_dir))


def explode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.explode_features(_assessed(spark, tables_dir))


def resolve_alert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.resolve_alert_ids(_assessed(spark, tables_dir))


def clean_required_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.clean_required_text(_assessed(spark, tables_dir))


def default_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.default_categories(_assessed(spark, tables_dir))


def explode_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.explode_counties(_assessed(spark, tables_dir))


def normalize_county_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.normalize_county_codes(_assessed(spark, tables_dir))


def parse_validity_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_validity_times(_assessed(spark, tables_dir))


def normalize_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.alert_rows(_assessed(spark, tables_dir))


def snapshot_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.snapshot_validation_report(_assessed(spark, tables_dir))


def rank_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every distinct severity text in alert_areas, with its row count."""
    return (alert_areas(spark, tables_dir).groupBy("severity")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("severity", severity_rank(F.col("severity")).alias("severity_rank"), "row_count"))


def feed_field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field the snapshots carry, with its JSON types and when each was first and last seen."""
    return feed_fields.feed_field_history(alert_snapshots(spark, tables_dir))
