"""Streaming jobs run over a tables folder until everything available is consumed.

Each function streams one table from ``tables_dir`` (as newly landed files
would arrive), runs the streaming job with an ``availableNow`` trigger and
returns the sink's current contents.  Checkpoints and sinks live in the
session's shared work folder, keyed by job and input folder, so a second
call resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazard_supply.schemas import ALERTS, FACILITY_LINES, SNAPSHOTS
from hazard_supply.session import configure, is_folder, job_dir
from hazard_supply.sources import archive as arc
from hazard_supply.streaming import jobs as sj


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Stream the files of table ``name`` in ``tables_dir``, be it one file or a folder of part files."""
    configure(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _dirs(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, tables_dir)
    return f"{base}/out", f"{base}/checkpoint"


def stream_archive_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_archive", tables_dir)
    sj.archive_stream(spark, table_stream(spark, tables_dir, "alert_snapshots", SNAPSHOTS), out, ckpt)
    return arc.read_archive(spark, out).select("retrieved_at", "retrieved_date", "file_name", "payload")


def stream_normalize_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_normalize", tables_dir)
    sj.normalize_stream(spark, table_stream(spark, tables_dir, "alert_snapshots", SNAPSHOTS), out, ckpt)
    return sj.normalized_rows(spark, out)


def stream_alert_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_lifecycle", tables_dir)
    return sj.lifecycle_stream(spark, table_stream(spark, tables_dir, "alert_areas", ALERTS), out, ckpt)


def stream_county_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_weather_history", tables_dir)
    return sj.weather_history_stream(spark, table_stream(spark, tables_dir, "alert_areas", ALERTS), out, ckpt)


def stream_facility_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_facility_validation", tables_dir)
    return sj.facility_validation_stream(spark, table_stream(spark, tables_dir, "facility_rows", FACILITY_LINES),
                                         out, ckpt)
