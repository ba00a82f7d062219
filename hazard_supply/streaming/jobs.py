"""Streaming versions of the archive, normalisation and history jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazard_supply.operators import facilities as fac_ops
from hazard_supply.operators import exposure, history
from hazard_supply.operators import snapshots as S
from hazard_supply.schemas import ALERT_COLUMNS, ALERTS
from hazard_supply.sources import archive as arc
from hazard_supply.sources.facilities import type_lines
from hazard_supply.streaming.sinks import latest_per_key, read_batches, write_batch


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed batch, and a batch interrupted mid-way is replayed.
    """
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ----------------------------------------------------------------------------- archive

def archive_stream(spark: SparkSession, snapshots: DataFrame, archive_path: str, checkpoint: str) -> None:
    """Archive landed snapshots as they arrive, once per retrieval second.

    Each micro-batch keeps its earliest landed copy per second and drops
    seconds already archived, so a late copy never replaces an archived one
    and a replayed batch adds nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        arc.archive_snapshots(spark, batch, archive_path)

    run_to_end(snapshots, handle, checkpoint)


# ----------------------------------------------------------------------------- normalise

def normalize_stream(spark: SparkSession, snapshots: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Normalise snapshots as they land; quarantine rejected ones.

    Each snapshot name is judged once, by the copy that arrived first: a
    batch skips names already judged (the ledger), keeps the earliest
    landed copy of the rest, and writes accepted rows, rejected snapshots
    and the names judged to its own batch partition of three sinks.
    """
    ledger_path, rows_path, quarantine_path = (f"{out_dir}/ledger", f"{out_dir}/alerts",
                                               f"{out_dir}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger = read_batches(spark, ledger_path)
        fresh = batch
        if ledger is not None:
            # Names judged by earlier batches; a replayed batch judges its own again.
            seen = ledger.where(F.col("batch_id") != batch_id).select("file_name")
            fresh = batch.join(seen, "file_name", "left_anti")
        assessed = S.assess_snapshots(fresh).checkpoint()
        write_batch(S.alert_rows(assessed), batch_id, rows_path)
        write_batch(S.quarantine(assessed), batch_id, quarantine_path)
        write_batch(assessed.select("file_name", "landed_at", "status"), batch_id, ledger_path)

    run_to_end(snapshots, handle, checkpoint)


def normalized_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/alerts", ALERTS).select(*ALERT_COLUMNS)


# ----------------------------------------------------------------------------- keyed upserts

def aggregate_stream(spark: SparkSession, aggregated: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a streaming aggregation and log every updated key to ``out_dir/changes``.

    The aggregation state lives in Spark's state store under the checkpoint,
    so each micro-batch costs work proportional to its own rows and the keys
    it touches, and late rows of old keys simply update those keys.
    """
    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, batch_id, f"{out_dir}/changes")

    run_to_end(aggregated, handle, checkpoint, "update")


def current(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The keyed table kept by :func:`aggregate_stream`.

    With ``schema`` the table is empty while no batch has been written.
    """
    return latest_per_key(read_batches(spark, f"{out_dir}/changes", schema), keys)


def lifecycle_stream(spark: SparkSession, alerts: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Per-alert history records kept in the state store, upserted as rows arrive; returns them."""
    records = alerts.groupBy("alert_id").agg(*history.lifecycle_aggregates())
    aggregate_stream(spark, records, out_dir, checkpoint)
    return current(spark, out_dir, ["alert_id"], records.schema)


def weather_history_stream(spark: SparkSession, alerts: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Per (retrieval instant, county) weather kept in the state store; late rows update old instants.

    Returns the weather of all instants so far.
    """
    active = history.self_active(alerts)
    # Streams can't count distinct values; each set covers one county at one retrieval.
    alert_count = F.array_size(F.collect_set("alert_id")).cast("long")
    weather = active.groupBy("retrieved_at", "county_fips").agg(*exposure.weather_aggregates(alert_count))
    aggregate_stream(spark, weather, out_dir, checkpoint)
    return current(spark, out_dir, ["retrieved_at", "county_fips"], weather.schema)


def facility_validation_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep each inventory file's verdict current; quarantine its bad lines.

    A late line can change which later line repeats a facility id, and nothing
    else about other lines.  So the state store keeps, for each id of a file, the
    numbers of its lines and their errors; a batch updates the ids it brings, and
    no earlier line is read again.  Returns the verdicts of all files so far.
    """
    seen = fac_ops.rule_errors(type_lines(lines)).groupBy("file_name", "facility_id").agg(
        F.collect_set(F.struct("line_no", "error")).alias("lines"))  # copies of a line are equal
    clean = F.array_sort(F.filter("lines", lambda x: x["error"].isNull()))
    repeats = F.transform(F.slice(clean, 2, F.greatest(F.size(clean), F.lit(1))), lambda x: F.struct(
        x["line_no"].alias("line_no"), F.lit("duplicate_facility_id").alias("error")))
    ids = seen.select("file_name", "facility_id", F.size("lines").alias("lines"),
                      F.array_sort(F.concat(F.filter("lines", lambda x: x["error"].isNotNull()), repeats)).alias("bad"))

    aggregate_stream(spark, ids, out_dir, checkpoint)
    return facility_verdicts(spark, out_dir, ids.schema)


def facility_verdicts(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """The verdict on every inventory file that :func:`facility_validation_stream` has met."""
    files = current(spark, out_dir, ["file_name", "facility_id"], schema).groupBy("file_name").agg(
        F.sum("lines").alias("lines"), F.sum(F.size("bad")).alias("bad_lines"), F.min(F.get("bad", 0)).alias("first"))
    return files.select("file_name", "lines", "bad_lines", F.col("first.line_no").alias("first_error_line"), F.col("first.error").alias("first_error"),
                        F.when(F.col("bad_lines") == 0, "valid").otherwise("rejected").alias("status"))


def bad_facility_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of :func:`facility_validation_stream`: every bad line so far, with the rule it breaks."""
    return current(spark, out_dir, ["file_name", "facility_id"]).select("file_name", "facility_id", F.inline("bad"))
