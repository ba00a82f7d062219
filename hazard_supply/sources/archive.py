"""Append-only archive of landed snapshots, one payload per retrieval second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazard_supply.functions.timestamps import snapshot_stamp
from hazard_supply.session import configure
from hazard_supply.sources.versions import read_or_empty

ARCHIVE = T.StructType([
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("retrieved_date", T.DateType()),
])


def archivable(snapshots: DataFrame) -> DataFrame:
    """Completely landed rows: a ``.json`` name with a valid stamp and a non-empty payload."""
    ts = snapshot_stamp(F.col("file_name"))
    return (snapshots.where(F.col("file_name").endswith(".json") & (F.length("payload") > 0))
            .withColumn("retrieved_at", ts)
            .where(F.col("retrieved_at").isNotNull()))


def winners(snapshots: DataFrame) -> DataFrame:
    """The copy to archive for each retrieval second: earliest landed, then smallest payload."""
    best = F.min(F.struct(F.col("landed_at").alias("landed_at"), F.col("payload").alias("payload"),
                          F.col("file_name").alias("file_name")))
    return (archivable(snapshots).groupBy("retrieved_at").agg(best.alias("_w"))
            .select("retrieved_at", F.col("_w.file_name").alias("file_name"),
                    F.col("_w.landed_at").alias("landed_at"), F.col("_w.payload").alias("payload"),
                    F.to_date("retrieved_at").alias("retrieved_date")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as a table (empty and typed when nothing is archived yet)."""
    return read_or_empty(spark, path, ARCHIVE)


def archive_snapshots(spark: SparkSession, snapshots: DataFrame, path: str) -> int:
    """Append the winning payload of every retrieval second not yet archived.

    Seconds already in the archive are never replaced, whatever lands later.
    Each second is one row of one output file, and files become visible only
    when Spark's commit renames them, so a reader never sees half a payload;
    after a crash a rerun anti-joins on the archived seconds and writes the
    rest, neither losing nor repeating a second.  Returns the rows appended.
    """
    configure(spark)
    candidates = winners(snapshots).checkpoint()  # fix the batch before reading the archive
    # Only the archive partitions of the candidates' retrieval dates can hold
    # their seconds; the date list has one entry per day in the batch.
    dates = [r["retrieved_date"] for r in candidates.select("retrieved_date").distinct().collect()]
    archived = (read_archive(spark, path).where(F.col("retrieved_date").isin(dates))
                .select("retrieved_at"))
    fresh = candidates.join(archived, "retrieved_at", "left_anti").checkpoint()
    n = fresh.count()
    if n:
        (fresh.select(*[f.name for f in ARCHIVE.fields])
         .write.mode("append").partitionBy("retrieved_date").parquet(path))
    return n
