"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every operator assumes.

    * Instants are compared and printed in UTC.
    * JSON objects with a repeated key keep the last value, as a typical
      JSON loader does, instead of failing the parse.
    * Python workers get and return rows in batches of about 4 MB.  Each task holds
      a batch on both sides, and neither side gives that memory back.
    * A shared checkpoint folder is in place (see :func:`work_dir`), since
      several operators cut lineage with ``checkpoint()``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints, archives and job outputs.

    This is the session's ``spark.checkpoint.dir``, which all executors
    share.  Where it is unset, a folder inside the warehouse is used, which
    is shared as well.
    """
    chosen = spark.conf.get("spark.checkpoint.dir", None)
    if not chosen:
        chosen = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_hazard_supply_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(chosen)
    return chosen.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme and authority, as Spark resolves it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path names a folder, on any file system Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Default folder for one job's outputs over one input folder.

    The folder is keyed by the qualified input path, so reruns over the same
    input reuse (and must leave unchanged) their earlier output wherever they
    are started, while different inputs never share state.
    """
    key = hashlib.sha1(qualified(spark, source).encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/hazard_supply/{job}/{key}"
