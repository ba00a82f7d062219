"""Replay-safe batch outputs and change-log tables.

A micro-batch writes its rows into ``<path>/batch_id=<n>/attempt=<id>``
and Spark marks the folder complete with ``_SUCCESS``.  A batch replayed
after a failure writes a second attempt with the same rows; readers take
exactly one complete attempt per batch, so nothing is counted twice and
nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazard_supply.sources.versions import SUCCESS, children, exists


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def batch_paths(spark: SparkSession, path: str) -> list[str]:
    """One complete attempt folder per written batch."""
    out = []
    for batch in children(spark, path, "batch_id="):
        for attempt in children(spark, f"{path.rstrip('/')}/{batch}", "attempt="):
            folder = f"{path.rstrip('/')}/{batch}/{attempt}"
            if exists(spark, f"{folder}/{SUCCESS}"):
                out.append(folder)
                break
    return out


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All rows written by :func:`write_batch`, with ``batch_id``; None when nothing is written.

    Give ``schema`` (the rows' columns, partition columns included) when
    partition values must keep their text type.
    """
    paths = batch_paths(spark, path)
    if not paths:
        return None if schema is None else spark.createDataFrame([], schema).withColumn(
            "batch_id", F.lit(None).cast("long"))
    reader = spark.read.option("basePath", path)
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
        reader = reader.schema(full)
    try:
        df = reader.parquet(*paths)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current state of a change log: for each key, the rows of its latest batch.

    One mergeable aggregate finds each key's latest batch; a semi-join keeps
    that batch's rows.  Rows of one key may be several (e.g. bad lines of a
    file), which is why this is not a simple max-by.
    """
    latest = changes.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return changes.join(latest, keys + ["batch_id"], "left_semi").drop("batch_id")
