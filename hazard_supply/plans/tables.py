"""Access to the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazard_supply.session import configure


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under the library's session settings."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def alert_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "alert_snapshots")


def alert_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "alert_areas")


def facility_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "facility_stock")


def facility_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "facility_rows")
