"""Replace-by-version folders: outputs are never deleted, readers take the latest complete one.

A job that "replaces" an output writes a new version folder beside the old
ones and marks it complete last; readers pick the greatest complete
version.  Nothing earlier is removed, a half-written version is never
read, and a rerun simply adds a newer identical version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, empty while nothing has been written there."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (sorted)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def new_version(path: str) -> str:
    """A fresh, sortable version folder under ``path``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str, marker: str = SUCCESS) -> str | None:
    """The greatest version folder under ``path`` whose ``marker`` file exists."""
    for name in reversed(children(spark, path, "v=")):
        candidate = f"{path.rstrip('/')}/{name}"
        if exists(spark, f"{candidate}/{marker}"):
            return candidate
    return None
