"""Landed alert snapshots: reading, de-duplicating, stamping and choosing one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazard_supply.functions.timestamps import snapshot_stamp
from hazard_supply.session import configure


def read_snapshot_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read landed snapshot files as ``(file_name, landed_at, payload)``.

    Each file is one multi-line document, read whole (one row per file) and
    decoded as UTF-8; ``landed_at`` is the file's modification time.  Files
    are spread over tasks, so any number of snapshots can be read at once.

    Spark's file scan skips zero-byte files, but its file listing keeps them:
    listed paths without a scanned row are found with a distributed
    anti-join, and only those (normally none or a few) are added with an
    empty payload, so an empty newest snapshot is rejected rather than
    silently passed over.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path, wholetext=True)
    # The listing spells an empty authority as "scheme:///", the scan as "scheme:/".
    same_form = r"^([A-Za-z][A-Za-z0-9+.-]*):///"
    rows = raw.select(
        F.regexp_replace(F.col("_metadata.file_path"), same_form, "$1:/").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )
    listed = raw.inputFiles()
    if not listed:
        return rows.drop("_path")
    catalogue = (spark.createDataFrame([(p,) for p in listed], "_path string")
                 .select(F.regexp_replace("_path", same_form, "$1:/").alias("_path")))
    missing = [r["_path"] for r in catalogue.join(rows.select("_path"), "_path", "left_anti").collect()]
    if not missing:
        return rows.drop("_path")
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    empty = []
    for p in missing:
        hp = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p))
        status = hp.getFileSystem(conf).getFileStatus(hp)
        landed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000.0, dt.timezone.utc)
        empty.append((hp.getName(), landed.replace(tzinfo=None), ""))
    extra = spark.createDataFrame(empty, "file_name string, landed_at timestamp, payload string")
    return rows.drop("_path").unionByName(extra)


def first_landed(snapshots: DataFrame) -> DataFrame:
    """One row per file name: the earliest landed copy (ties: smallest payload).

    A single mergeable aggregate: each task keeps one candidate per name
    before the shuffle, so repeated landings cost nothing extra.
    """
    best = F.min(F.struct(F.col("landed_at").alias("landed_at"), F.col("payload").alias("payload")))
    return (snapshots.groupBy("file_name").agg(best.alias("_w"))
            .select("file_name", F.col("_w.landed_at").alias("landed_at"),
                    F.col("_w.payload").alias("payload")))


def with_digest(snapshots: DataFrame) -> DataFrame:
    """Add ``digest``: the SHA-256 of the payload, a fixed-size stand-in for it."""
    return snapshots.withColumn("digest", F.sha2("payload", 256))


def first_landed_keys(snapshots: DataFrame) -> DataFrame:
    """``(file_name, landed_at, digest)`` of the copy to use for each file name.

    The earliest landed copy wins; when copies with different payloads land
    at that same instant, the smallest payload wins.  Payloads are read and
    hashed once into a small checkpointed table (one row per name); they are read again
    only when such a tie actually exists, and then only tied rows move.
    """
    configure(snapshots.sparkSession)
    keyed = with_digest(snapshots).select("file_name", "landed_at", "digest")
    # Copies of one name are few, so this window's groups stay small.
    earliest = F.min("landed_at").over(Window.partitionBy("file_name"))
    counts = (keyed.withColumn("_earliest", earliest).where(F.col("landed_at") == F.col("_earliest"))
              .groupBy("file_name", "landed_at")
              .agg(F.count_distinct("digest").alias("_n"), F.min("digest").alias("digest"))
              .checkpoint())
    single = counts.where(F.col("_n") == 1).select("file_name", "landed_at", "digest")
    tied = counts.where(F.col("_n") > 1).select("file_name", "landed_at")
    if not tied.take(1):
        return single
    broken = (snapshots.join(tied, ["file_name", "landed_at"], "left_semi")
              .groupBy("file_name", "landed_at").agg(F.min("payload").alias("_p"))
              .select("file_name", "landed_at", F.sha2("_p", 256).alias("digest")))
    return single.unionByName(broken)


def keep_first_landed(copies: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``copies`` (one per landed copy, with ``digest``) for the winning copies only.

    Identical copies share a key, so one of them is kept.  ``copies`` should
    already be reduced to what later steps need: this is where rows cross
    the network.
    """
    triple = ["file_name", "landed_at", "digest"]
    return copies.join(keys, triple, "left_semi").dropDuplicates(triple)


def stamp_snapshots(snapshots: DataFrame) -> DataFrame:
    """Retrieval instant of each distinct file name; ``bad_stamp`` when malformed."""
    names = snapshots.select("file_name").distinct()
    ts = snapshot_stamp(F.col("file_name"))
    return names.select("file_name", ts.alias("retrieved_at"),
                        F.when(ts.isNull(), F.lit("bad_stamp")).alias("error"))


def is_latest_candidate(file_name) -> F.Column:
    """Names eligible as the newest snapshot: ``alerts_*.json``."""
    return file_name.startswith("alerts_") & file_name.endswith(".json")


class SnapshotSelectionError(ValueError):
    """No snapshot qualifies for a build."""


def choose_snapshot(snapshots: DataFrame, name: str | None = None):
    """Name and retrieval instant of the snapshot a build uses.

    ``name`` for a replay, else the greatest ``alerts_*.json`` name.  Fails
    when no candidate exists, the chosen name has a bad stamp or its first
    landed payload is empty.  Only the name, stamp and payload length reach
    the driver.
    """
    if name is not None:
        candidates = snapshots.where(F.col("file_name") == F.lit(name))
    else:
        names = snapshots.where(is_latest_candidate(F.col("file_name"))).select("file_name")
        newest = names.agg(F.max("file_name").alias("file_name"))
        candidates = snapshots.join(newest, "file_name", "left_semi")
    chosen = first_landed(candidates)
    probe = chosen.select("file_name", snapshot_stamp(F.col("file_name")).alias("retrieved_at"),
                          F.length("payload").alias("n")).collect()
    if not probe:
        what = f"named {name!r}" if name is not None else "named alerts_*.json"
        raise SnapshotSelectionError(f"no snapshot {what} has landed")
    row = probe[0]
    if row["retrieved_at"] is None:
        raise SnapshotSelectionError(f"snapshot {row['file_name']!r} has a malformed retrieval stamp")
    if not row["n"]:
        raise SnapshotSelectionError(f"snapshot {row['file_name']!r} is empty")
    return row["file_name"], row["retrieved_at"]


def select_snapshot(snapshots: DataFrame, name: str | None = None) -> DataFrame:
    """The chosen snapshot as one row ``(file_name, retrieved_at, payload)``; see :func:`choose_snapshot`."""
    chosen_name, _ = choose_snapshot(snapshots, name)
    chosen = first_landed(snapshots.where(F.col("file_name") == F.lit(chosen_name)))
    return chosen.select("file_name", snapshot_stamp(F.col("file_name")).alias("retrieved_at"), "payload")


def landing_delays(snapshots: DataFrame) -> DataFrame:
    """Seconds between each landed copy's retrieval stamp and its landing."""
    ts = snapshot_stamp(F.col("file_name"))
    rows = snapshots.select("file_name", "landed_at").distinct()
    delay = (F.unix_micros("landed_at") - F.unix_micros("retrieved_at")) / F.lit(1_000_000.0)
    return (rows.withColumn("retrieved_at", ts).where(F.col("retrieved_at").isNotNull())
            .withColumn("delay_seconds", delay)
            .select("file_name", "landed_at", "retrieved_at", "delay_seconds"))


def duplicate_snapshot_names(snapshots: DataFrame) -> DataFrame:
    """File names that landed more than once, with how many distinct payloads.

    Distinct payloads are counted by a SHA-256 digest so the aggregate state
    holds fixed-size values instead of whole documents.
    """
    return (snapshots.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.sha2("payload", 256)).alias("payloads"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
        .where(F.col("copies") >= 2))
