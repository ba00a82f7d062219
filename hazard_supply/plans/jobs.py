"""End-to-end jobs that write outputs: archive, curated tables, reports, history.

Every job takes the folder for its outputs as ``out_dir``.  Without one they go
under the session's shared work folder (``spark.checkpoint.dir``), in a folder
keyed by the job and its input folder, so a rerun over the same input finds
(and must leave unchanged) what the previous run wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazard_supply.operators import exposure, facilities as fac_ops, history, risk, snapshots as S
from hazard_supply.operators.ordering import global_position
from hazard_supply.schemas import (
    ALERT_COLUMNS, ALERTS, FACILITIES, FACILITY_COLUMNS, FACILITY_RISK_COLUMNS, MERGED_FACILITIES, VERDICTS)
from hazard_supply.session import job_dir
from hazard_supply.sources import archive as arc
from hazard_supply.sources import curated, report
from hazard_supply.sources.snapshots import choose_snapshot
from hazard_supply.sources.versions import latest_version, new_version, read_or_empty
from hazard_supply.plans.tables import alert_areas, alert_snapshots, facility_rows, facility_stock


class BuildError(ValueError):
    """Input that fails validation; nothing has been written."""


@dataclass
class BuildResult:
    alert_rows: int
    facility_rows: int
    curated_path: str  # holds all builds
    version_path: str  # holds the tables of this build alone
    report_path: str
    as_of: object


# ----------------------------------------------------------------------------- archive

def ingest_snapshots(spark: SparkSession, snapshots: DataFrame, archive_path: str) -> DataFrame:
    """Archive new retrieval seconds, then report every archived snapshot's feature count."""
    arc.archive_snapshots(spark, snapshots, archive_path)
    archived = arc.read_archive(spark, archive_path)
    return S.fence(archived.select("retrieved_at", "file_name", "landed_at",
                                   S.feature_count(F.col("payload")).alias("feature_count")))


def archive_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append-only archive of alert_snapshots (one payload per retrieval second)."""
    path = out_dir or job_dir(spark, "snapshot_archive", tables_dir)
    arc.archive_snapshots(spark, alert_snapshots(spark, tables_dir), path)
    return arc.read_archive(spark, path).select("retrieved_at", "retrieved_date", "file_name", "payload")


def ingest_alert_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive alert_snapshots and report each archived snapshot's feature count.

    Uses its own archive folder, so it never races :func:`archive_snapshots`.
    """
    path = out_dir or job_dir(spark, "snapshot_ingest", tables_dir)
    return ingest_snapshots(spark, alert_snapshots(spark, tables_dir), path)


# ----------------------------------------------------------------------------- curated tables

def write_curated(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write alert_areas, facility_stock and the run instant as the curated tables."""
    alerts = alert_areas(spark, tables_dir)
    instant = exposure.as_of_column(alerts, as_of)
    path = out_dir or job_dir(spark, "curated", tables_dir)
    return curated.write_curated(spark, alerts, facility_stock(spark, tables_dir), instant, path)


def export_report(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the ranked report CSV and return each facility's place in it."""
    risk_rows = risk.stored_weather_risk(facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), as_of)
    ranked = global_position(risk_rows, risk.report_order())  # sorted and stored once, for the file and the places
    report.write_ranked_csv(ranked, out_dir or job_dir(spark, "report", tables_dir))
    return ranked.select("position", "facility_id", "risk_score", "risk_band")


# ----------------------------------------------------------------------------- build

def _snapshot_alerts(snapshots: DataFrame, name: str) -> DataFrame:
    """Assessed snapshot ``name``; raises BuildError when it is rejected."""
    # One snapshot's assessment, fixed once: read for the verdict, then for the rows.
    assessed = S.assess_snapshots(snapshots.where(F.col("file_name") == F.lit(name))).checkpoint()
    verdict = assessed.select("status", "first_error", "error_feature").collect()
    if verdict and verdict[0]["status"] != "valid":
        v = verdict[0]
        where = "" if v["error_feature"] is None else f" at feature {v['error_feature']}"
        raise BuildError(f"snapshot {name!r} rejected: {v['first_error']}{where}")
    return assessed


def _first_line_error(checked: DataFrame, what: str) -> None:
    bad = (checked.where(F.col("error").isNotNull())
           .select("file_name", "line_no", "error").orderBy("file_name", "line_no").limit(1).collect())
    if bad:
        b = bad[0]
        raise BuildError(f"{what} {b['file_name']!r} rejected: {b['error']} at line {b['line_no']}")


def run_build(spark: SparkSession, snapshots: DataFrame, lines: DataFrame, inventory: str,
              out_dir: str, snapshot: str | None = None) -> BuildResult:
    """Build curated tables and the ranked report from one snapshot and one inventory file.

    Validation comes first and fails fast, naming the rule and position;
    nothing is written for bad input.  Then alerts and facilities replace
    the curated tables (run table last) and the report CSV is replaced.
    """
    checked = fac_ops.validate_facilities(lines.where(F.col("file_name") == F.lit(inventory))).checkpoint()
    return _build(spark, snapshots, checked, out_dir, snapshot)


def _build(spark: SparkSession, snapshots: DataFrame, checked: DataFrame, out_dir: str, snapshot: str | None) -> BuildResult:
    """:func:`run_build` from the validated lines of one inventory file."""
    name, retrieved_at = choose_snapshot(snapshots, snapshot)
    assessed = _snapshot_alerts(snapshots, name)
    _first_line_error(checked, "inventory")
    alerts = S.alert_rows(assessed)
    facilities = fac_ops.as_facilities(checked).drop("file_name")
    cur_path = f"{out_dir}/curated"
    version = curated.write_version(spark, alerts, facilities, F.lit(retrieved_at), cur_path)
    counts = {r["table_name"]: r["row_count"] for r in curated.row_counts(spark, version).collect()}
    rep_path = report.write_report_csv(open_build(spark, version), f"{out_dir}/report")
    return BuildResult(counts["alerts"], counts["facilities"], cur_path, version, rep_path, retrieved_at)


def open_build(spark: SparkSession, version_path: str) -> DataFrame:
    """The ``facility_risk`` rows of one finished build, at its own run instant."""
    as_of = curated.read_version(spark, version_path, "run").first()["as_of"]
    return risk.stored_weather_risk(curated.read_version(spark, version_path, "facilities"),
                                    curated.read_version(spark, version_path, "alerts"), F.lit(as_of))


def first_valid_inventory(checked: DataFrame) -> str | None:
    """Smallest inventory file name whose validated lines are all clean."""
    rep = fac_ops.facility_validation_report(checked)
    row = rep.where(F.col("status") == "valid").agg(F.min("file_name").alias("f")).collect()[0]
    return row["f"]


def _empty_risk(spark: SparkSession) -> DataFrame:
    fac = spark.createDataFrame([], FACILITIES)
    return risk.facility_risk(fac, spark.createDataFrame([], ALERTS), F.lit(None).cast("timestamp"))


def build_facility_risk(spark: SparkSession, tables_dir: str, snapshot: str | None = None,
                        inventory: str | None = None, out_dir: str | None = None) -> DataFrame:
    """End-to-end build; returns the built report rows, or no rows when validation fails.

    Without ``inventory`` the first inventory file (by name) with no bad
    line is used.
    """
    lines = facility_rows(spark, tables_dir)
    if inventory is not None:
        lines = lines.where(F.col("file_name") == F.lit(inventory))
    checked = fac_ops.validate_facilities(lines).checkpoint()  # read to choose the file, then for its rows
    inventory = inventory or first_valid_inventory(checked)
    if inventory is None:
        return _empty_risk(spark)
    try:
        result = _build(spark, alert_snapshots(spark, tables_dir), checked.where(F.col("file_name") == F.lit(inventory)),
                        out_dir or job_dir(spark, "build", tables_dir), snapshot)
    except BuildError:
        return _empty_risk(spark)
    return open_build(spark, result.version_path)


def store_build(spark: SparkSession, facilities: DataFrame, alerts: DataFrame, location: str, as_of=None,
                report_path: str | None = None) -> str:
    """Keep a build's alerts, facilities and instant at ``location``, and its ranked report at a path of its own.

    The build is one new version folder and counts once it is whole, so it replaces
    the earlier build at that place in one step.  Returns the folder of the report.
    """
    version = curated.write_version(spark, alerts, facilities, exposure.as_of_column(alerts, as_of), location)
    return report.write_report_csv(open_build(spark, version), report_path or f"{location.rstrip('/')}-report")


def reopen(spark: SparkSession, location: str) -> DataFrame:
    """The latest whole build at ``location`` as the relation ``facility_risk``, from what was stored alone.

    All tables come from the one version found now, also while a new build is
    written.  Fails where no build was finished.
    """
    out = open_build(spark, curated.latest_build(spark, location))
    out.createOrReplaceTempView("facility_risk")
    return out


def reopen_build(spark: SparkSession, tables_dir: str, as_of=None, location: str | None = None) -> DataFrame:
    """Store a build of alert_areas and facility_stock at ``location``, then reopen it from there."""
    location = location or job_dir(spark, "kept_build", tables_dir)
    store_build(spark, facility_stock(spark, tables_dir), alert_areas(spark, tables_dir), location, as_of)
    return reopen(spark, location)


# ----------------------------------------------------------------------------- inventory merge

def merge_inventories(spark: SparkSession, facilities: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge the clean inventory files of ``lines`` into ``facilities`` by facility id.

    Of the lines with one id, the one in the greatest file name counts.  Files
    with any bad line are left out whole and listed with their first error in the
    new version's ``quarantine``.  The merged table becomes current when its own
    folder ``facilities`` is whole (see :func:`read_inventory`), so readers see the
    earlier one until then; merging the same files into it again changes no facility.

    Returns the merged facilities with ``change`` (added, replaced or kept) and ``source_file``.
    """
    checked = fac_ops.validate_facilities(lines).checkpoint()  # validated once, used for both outputs
    version = new_version(out_dir)
    (fac_ops.facility_validation_report(checked).where(F.col("status") == "rejected")
     .select("file_name", "first_error_line", "first_error").write.mode("errorifexists").parquet(f"{version}/quarantine"))
    values = F.struct(*FACILITY_COLUMNS[1:])
    latest = (fac_ops.as_facilities(fac_ops.clean_files(checked)).groupBy("facility_id")
              .agg(F.max_by(values, "file_name").alias("new"), F.max("file_name").alias("source_file")))
    stored = facilities.select("facility_id", values.alias("old"))
    merged = stored.join(latest, "facility_id", "full").select(
        "facility_id", F.coalesce("new", "old").alias("v"),
        F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added").otherwise("replaced").alias("change"), "source_file")
    path = f"{version}/facilities"
    merged.select("facility_id", "v.*", "change", "source_file").write.mode("errorifexists").parquet(path)
    return spark.read.schema(MERGED_FACILITIES).parquet(path)


def read_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """The facilities of the latest whole merge under ``out_dir``."""
    version = latest_version(spark, out_dir, marker="facilities/_SUCCESS")
    if version is None:
        raise FileNotFoundError(f"no complete merge under {out_dir}")
    return spark.read.schema(FACILITIES).parquet(f"{version}/facilities")


def merge_facility_inventories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every clean inventory file of facility_rows into facility_stock."""
    return merge_inventories(spark, facility_stock(spark, tables_dir), facility_rows(spark, tables_dir),
                             out_dir or job_dir(spark, "merged_inventory", tables_dir))


# ----------------------------------------------------------------------------- inventory reports

def score_inventories(spark: SparkSession, snapshots: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Score every clean inventory file against the newest snapshot; quarantine the rest.

    County weather is computed once and joined to the facilities of all
    clean files together; the reports are written one folder per file, in
    report order, and a large one as several part files.
    """
    name, retrieved_at = choose_snapshot(snapshots)
    assessed = _snapshot_alerts(snapshots, name)
    weather = exposure.county_weather(exposure.active_alerts(S.alert_rows(assessed), F.lit(retrieved_at)))
    checked = fac_ops.validate_facilities(lines)
    checked = checked.checkpoint()  # validated once, used for both outputs
    report_rows = fac_ops.facility_validation_report(checked)
    # Each run writes a new version folder; the latest with reports/_SUCCESS is current.
    version = new_version(out_dir)
    (report_rows.where(F.col("status") == "rejected")
     .write.mode("errorifexists").parquet(f"{version}/quarantine"))
    facilities = fac_ops.as_facilities(fac_ops.clean_files(checked))
    scored = risk.score(exposure.join_exposure(facilities, weather)).select("file_name", *FACILITY_RISK_COLUMNS)
    in_order = ["file_name", *risk.report_order()]
    (scored.repartitionByRange(*in_order).sortWithinPartitions(*in_order).write.mode("errorifexists").partitionBy("file_name")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(f"{version}/reports"))
    return scored


def inventory_risk_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return score_inventories(spark, alert_snapshots(spark, tables_dir), facility_rows(spark, tables_dir),
                             out_dir or job_dir(spark, "inventory_reports", tables_dir))


# ----------------------------------------------------------------------------- incremental history

def load_new_snapshots(spark: SparkSession, history: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Append alert rows of snapshots whose retrieval instant is not loaded yet.

    ``history`` is the existing curated history; rows added by earlier runs
    live in ``out_dir/added`` and give way to the history once it holds
    their instant.  Among accepted snapshots sharing an instant,
    the first landed (ties: smaller name) is loaded.  Each instant's rows
    are written by one task into one file, so an interrupted run leaves
    whole instants or none, and a rerun adds only what is missing.

    ``out_dir/judged`` keeps the verdict on every snapshot, so a run parses
    only those without one, besides valid ones whose instant is no longer loaded.
    All rejected snapshots go to a new version folder under
    ``out_dir/quarantine`` on each run; nothing is deleted.
    Returns the full history: existing rows plus every added row.
    """
    added_path, judged_path = f"{out_dir}/added", f"{out_dir}/judged"
    in_history = history.select("retrieved_at").distinct()
    loaded = in_history.unionByName(read_or_empty(spark, added_path, ALERTS).select("retrieved_at")).distinct()
    copy = ["file_name", "landed_at"]
    used = snapshots.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    judged = read_or_empty(spark, judged_path, VERDICTS)
    settled = (judged.where(F.col("first_error").isNotNull())
               .unionByName(judged.join(loaded, "retrieved_at", "left_semi")).select(*copy))
    open_names = used.join(settled, copy, "left_anti").select("file_name")
    # Parsed once for all uses; fixed before the tables it was chosen by grow.
    assessed = S.assess_snapshots(snapshots.join(open_names, "file_name", "left_semi")).checkpoint()
    pick = F.min(F.struct(F.col("landed_at").alias("landed_at"), F.col("file_name").alias("file_name")))
    firsts = (assessed.where(F.col("status") == "valid").groupBy("retrieved_at")
              .agg(pick["file_name"].alias("file_name")))
    chosen = firsts.join(loaded, "retrieved_at", "left_anti")
    fresh = S.alert_rows(assessed.join(chosen, ["retrieved_at", "file_name"], "left_semi"))
    fresh.repartition("retrieved_at").write.mode("append").parquet(added_path)
    assessed.select(*VERDICTS.names).write.mode("append").parquet(judged_path)
    rejected = read_or_empty(spark, judged_path, VERDICTS).where(F.col("first_error").isNotNull())
    (rejected.join(used, copy, "left_semi").dropDuplicates(copy)
     .write.mode("errorifexists").parquet(new_version(f"{out_dir}/quarantine")))
    added = read_or_empty(spark, added_path, ALERTS).join(in_history, "retrieved_at", "left_anti")
    return history.select(*ALERT_COLUMNS).unionByName(added.select(*ALERT_COLUMNS))


def incremental_alert_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_new_snapshots(spark, alert_areas(spark, tables_dir), alert_snapshots(spark, tables_dir),
                              out_dir or job_dir(spark, "alert_history", tables_dir))


def compact_alert_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write alert_areas without its repetition, as a new version under ``out_dir``, and return it.

    ``operators.history.restore_retrieval`` gives the alerts of any retrieval back from that table.
    """
    version = new_version(out_dir or job_dir(spark, "compact_history", tables_dir))
    compacted = history.compact_history(alert_areas(spark, tables_dir))
    compacted.write.mode("errorifexists").parquet(version)
    return spark.read.schema(compacted.schema).parquet(version)
