"""End-to-end jobs on small made-up inputs written to a scratch folder."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from hazard_supply.operators import exposure, risk
from hazard_supply.plans import jobs
from hazard_supply.schemas import ALERTS, FACILITIES, FACILITY_LINES, SNAPSHOTS
from hazard_supply.sources import archive as arc
from hazard_supply.sources.snapshots import SnapshotSelectionError, read_snapshot_files, select_snapshot
from hazard_supply.sources.versions import latest_version
from tests.compare import assert_same

# Made-up facilities in the shape of a landed inventory file.
FACILITY_CSV = """facility_id,name,county_fips,resource_type,on_hand_units,daily_demand_units,safety_stock_days
depot-a,Harbor Shed,48201,blankets,0,40,3
depot-b,Mill Store,48201,blankets,90,40,3
depot-c,Hill Barn,48339,blankets,160,40,3
depot-d,Quay Annex,48339,blankets,400,40,3
"""


def alert_doc(severity="Extreme"):
    """A made-up alert snapshot: dust in one county for a day."""
    return json.dumps({"type": "FeatureCollection", "features": [{
        "id": "urn:made-up:dust-7", "properties": {
            "event": "Dust Storm Warning", "severity": severity, "certainty": "Observed", "urgency": "Expected",
            "areaDesc": "Bay side", "geocode": {"SAME": ["048201"]},
            "effective": "2026-06-02T03:00:00+00:00", "expires": "2026-06-03T03:00:00+00:00"}}]})


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_snapshot_choice(spark):
    t = dt.datetime(2026, 8, 1)
    rows = [("alerts_20260801T000000Z.json", t, "{}"), ("alerts_20260802T000000Z.json", t, "{}"),
            ("alerts_20260803T000000Z.json.tmp", t, "{}"), ("zz_20260804T000000Z.json", t, "{}")]
    df = spark.createDataFrame(rows, SNAPSHOTS)
    assert select_snapshot(df).collect()[0]["file_name"] == "alerts_20260802T000000Z.json"
    assert select_snapshot(df, "alerts_20260801T000000Z.json").collect()[0]["retrieved_at"] == t
    empty_newest = df.unionByName(spark.createDataFrame([("alerts_20260809T000000Z.json", t, "")], SNAPSHOTS))
    with pytest.raises(SnapshotSelectionError, match="empty"):
        select_snapshot(empty_newest)
    with pytest.raises(SnapshotSelectionError, match="no snapshot"):
        select_snapshot(df.where("false"))
    with pytest.raises(SnapshotSelectionError, match="malformed"):
        select_snapshot(spark.createDataFrame([("alerts_2026.json", t, "{}")], SNAPSHOTS))


@pytest.mark.parametrize("on_hand,demand,safety,rank,days,status,score,band", [
    (0, 10, 0.0, 0, 0.0, "WATCH", 0.0, "LOW"),
    (0, 10, 5.0, 4, 0.0, "CRITICAL", 100.0, "HIGH"),
    (0, 10, 5.0, 0, 0.0, "CRITICAL", 60.0, "HIGH"),
    (400, 100, 4.0, 3, 4.0, "WATCH", 30.0, "MEDIUM"),
    (600, 100, 4.0, 0, 6.0, "STABLE", 0.0, "LOW"),
    (1502, 100, 30.0, 0, 15.02, "CRITICAL", 30.0, "LOW"),
    (2, 100, 30.0, 0, 0.02, "CRITICAL", 60.0, "MEDIUM"),
    (3996, 1000, 4.0, 0, 4.0, "WATCH", 0.0, "LOW"),
    (41, 40, 4.0, 0, 1.02, "CRITICAL", 44.7, "MEDIUM"),
])
def test_scoring_edges(spark, on_hand, demand, safety, rank, days, status, score, band):
    df = spark.createDataFrame([(on_hand, demand, safety, rank)],
                               "on_hand_units int, daily_demand_units int, safety_stock_days double, "
                               "highest_severity_rank int")
    r = risk.score(df).collect()[0]
    assert (r["days_of_supply"], r["supply_status"], r["risk_score"], r["risk_band"]) == (days, status, score, band)


def test_interval_edges(spark):
    t = dt.datetime(2026, 7, 4, 8, 45)
    us = dt.timedelta(microseconds=1)
    rows = [("a", "00001", "E", "Minor", 1, "U", "U", "A", t, t + us, t, "a"),
            ("b", "00001", "E", "Minor", 1, "U", "U", "A", t - us, t, t, "b"),
            ("c", "00001", "E", "Minor", 1, "U", "U", "A", None, None, t, "c"),
            ("d", "00001", "E", "Minor", 1, "U", "U", "A", t + us, None, t, "d"),
            ("e", "00001", "E", "Minor", 1, "U", "U", "A", None, t - us, t, "e"),
            ("f", "00001", "E", "Minor", 1, "U", "U", "A", t + us, t - us, t, "f")]
    df = spark.createDataFrame(rows, ALERTS)
    assert sorted(r["alert_id"] for r in exposure.active_alerts(df, F.lit(t)).collect()) == ["a", "b", "c"]


def test_event_list_and_ties(spark):
    t = dt.datetime(2026, 8, 9)
    rows = [(i, "00001", e, s, r, "U", "U", "A", None, None, t, i)
            for i, e, s, r in [("1", "b", "Unknown", 0), ("2", "B", "Catastrophic", 0), ("3", "a", "Unknown", 0),
                               ("4", "b", "Unknown", 0), ("4", "b", "Unknown", 0)]]
    w = exposure.county_weather(spark.createDataFrame(rows, ALERTS)).collect()[0]
    assert (w["active_events"], w["highest_severity"], w["active_alert_count"]) == ("B; a; b", "Catastrophic", 4)


def test_archive_keeps_first_and_reruns_add_nothing(spark, scratch):
    path = os.path.join(scratch, "archive")
    t = dt.datetime(2026, 8, 1, 12)
    first = [("alerts_20260801T120000Z.json", t, "first"), ("20260801T120000Z.json", t + dt.timedelta(hours=1), "x"),
             ("alerts_20260801T130000Z.json.tmp", t, "tmp"), ("alerts_20260801T140000Z.json", t, "")]
    assert arc.archive_snapshots(spark, spark.createDataFrame(first, SNAPSHOTS), path) == 1
    assert arc.archive_snapshots(spark, spark.createDataFrame(first, SNAPSHOTS), path) == 0
    later = first + [("alerts_20260801T120000Z.json", t - dt.timedelta(days=1), "earlier but late"),
                     ("alerts_20260802T000000Z.json", t, "new")]
    assert arc.archive_snapshots(spark, spark.createDataFrame(later, SNAPSHOTS), path) == 1
    got = {(r["file_name"], r["payload"], str(r["retrieved_date"])) for r in arc.read_archive(spark, path).collect()}
    assert got == {("alerts_20260801T120000Z.json", "first", "2026-08-01"),
                   ("alerts_20260802T000000Z.json", "new", "2026-08-02")}


def test_incremental_history_adds_only_new_instants(spark, scratch, sf_mid):
    from tests import brute
    from tests.compare import duckdb_rows
    snaps = spark.read.parquet(os.path.join(sf_mid, "alert_snapshots.parquet"))
    history = spark.read.parquet(os.path.join(sf_mid, "alert_areas.parquet"))
    out = os.path.join(scratch, "history")
    first = jobs.load_new_snapshots(spark, history, snaps, out)
    again = jobs.load_new_snapshots(spark, history, snaps, out)
    # Expected: existing rows, plus the rows of the first landed accepted
    # snapshot of every instant not yet in the history.
    rows = duckdb_rows(sf_mid, "SELECT file_name, landed_at AT TIME ZONE 'UTC' AS t, payload FROM alert_snapshots")
    triples = list(rows.itertuples(index=False, name=None))
    best = brute.first_landed([(n, t.to_pydatetime(), p) for n, t, p in triples])
    landed = {}
    for n, t, _ in triples:
        landed[n] = min(landed.get(n, t), t)
    loaded = {r[0] for r in history.select("retrieved_at").distinct().collect()}
    by_instant = {}
    for name, payload in best.items():
        err, _, out_rows = brute.assess(name, payload)
        if err is None:
            inst = brute.stamp(name)
            key = (landed[name], name)
            if inst not in loaded and (inst not in by_instant or key < by_instant[inst][0]):
                by_instant[inst] = (key, out_rows)
    expected_new = sum(len(v[1]) for v in by_instant.values())
    assert first.count() == history.count() + expected_new
    assert again.count() == first.count()


def test_history_that_gains_an_added_instant_holds_it_once(spark, scratch):
    """Made-up snapshots: one is loaded, then its rows also arrive in the history."""
    from tests.test_snapshots import doc, feature
    first, bad, later = (f"alerts_2026080{i}T000000Z.json" for i in (1, 2, 3))
    at = dt.datetime(2026, 8, 4)
    rows = [(first, at, doc(feature())), (bad, at, doc(feature(event="")))]
    none = spark.createDataFrame([], ALERTS)
    added = jobs.load_new_snapshots(spark, none, spark.createDataFrame(rows, SNAPSHOTS), scratch).collect()
    assert len(added) == 1
    history = spark.createDataFrame(added, ALERTS)
    snapshots = spark.createDataFrame(rows + [(later, at, doc(feature(event="Late Frost")))], SNAPSHOTS)
    for _ in range(2):
        full = jobs.load_new_snapshots(spark, history, snapshots, scratch)
        assert sorted(r["event"] for r in full.collect()) == ["Hard Freeze Watch", "Late Frost"]
    # Each snapshot was judged once, and the rejected one is still reported.
    assert spark.read.parquet(f"{scratch}/judged").count() == 3
    quarantine = spark.read.parquet(latest_version(spark, f"{scratch}/quarantine"))
    assert [(r["file_name"], r["first_error"]) for r in quarantine.collect()] == [(bad, "bad_event")]
    # A history that loses the instant gets it back.
    assert jobs.load_new_snapshots(spark, none, snapshots, scratch).count() == 2


def test_merging_again_changes_no_facility(spark, scratch):
    """Made-up inventories: two clean files that share an id, and a bad one."""
    def line(file_name, line_no, facility_id, units, county="48201"):
        return file_name, line_no, facility_id, f" {facility_id}", county, None, units, "5", "2", "note"

    stock = spark.createDataFrame([("a", "old", "48201", "water", 1, 2, 3.0), ("b", "old", "48201", "water", 1, 2, 3.0)], FACILITIES)
    lines = [line("i-1.csv", 2, "a", "10"), line("i-1.csv", 2, "a", "10"), line("i-1.csv", 3, "", "7"), line("i-2.csv", 2, "a", "20"),
             line("i-3.csv", 2, "a", "30"), line("i-3.csv", 3, "b", "-1")]
    landed = spark.createDataFrame(lines, FACILITY_LINES)
    with pytest.raises(FileNotFoundError):
        jobs.read_inventory(spark, scratch)
    merged = {r["facility_id"]: (r["name"], r["resource_type"], r["on_hand_units"], r["change"], r["source_file"])
              for r in jobs.merge_inventories(spark, stock, landed, scratch).collect()}
    assert merged == {"a": (" a", "", 20, "replaced", "i-2.csv"), "b": ("old", "water", 1, "kept", None), "": (" ", "", 7, "added", "i-1.csv")}
    quarantine = spark.read.parquet(latest_version(spark, scratch, "quarantine/_SUCCESS") + "/quarantine")
    assert [tuple(r) for r in quarantine.collect()] == [("i-3.csv", 3, "negative_on_hand")]
    current = jobs.read_inventory(spark, scratch)
    os.makedirs(os.path.join(scratch, "v=9999-unfinished", "facilities"))  # a merge that stopped half-way
    before = sorted(map(tuple, jobs.read_inventory(spark, scratch).collect()))
    again = jobs.merge_inventories(spark, current, landed, os.path.join(scratch, "again"))
    assert sorted(map(tuple, again.drop("change", "source_file").collect())) == before


def test_build_is_reopened_from_its_place(spark, scratch, sf_small):
    alerts, stock = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("alert_areas", "facility_stock"))
    here, there = os.path.join(scratch, "here"), os.path.join(scratch, "there")
    with pytest.raises(FileNotFoundError):
        jobs.reopen(spark, here)
    report_folder = jobs.store_build(spark, stock, alerts, here, report_path=os.path.join(scratch, "ranked"))
    jobs.store_build(spark, stock.limit(3), alerts, there, as_of=dt.datetime(2026, 7, 1))
    want = sorted(map(tuple, risk.facility_risk(stock, alerts).collect()))
    assert sorted(map(tuple, jobs.reopen(spark, here).collect())) == want
    assert spark.sql("SELECT * FROM facility_risk").count() == len(want)
    assert jobs.reopen(spark, there).count() == 3
    (file,) = glob.glob(os.path.join(report_folder, "*.csv"))
    with open(file, newline="", encoding="utf-8") as f:
        rows = list(csv.DictReader(f))
    assert [r["facility_id"] for r in rows] == [r[0] for r in sorted(want, key=lambda r: (-r[13], r[0]))]
    # A new build takes the place of the first; one that was cut short does not.
    jobs.store_build(spark, stock.limit(2), alerts, here)
    os.makedirs(os.path.join(here, "v=9999-unfinished", "alerts"))
    assert jobs.reopen(spark, here).count() == 2


def test_empty_newest_file_is_rejected(spark, scratch):
    raw = os.path.join(scratch, "raw")
    land(raw, "alerts_20260801T000000Z.json", alert_doc())
    land(raw, "alerts_20260802T000000Z.json", "")  # landed but empty
    snaps = read_snapshot_files(spark, raw)
    assert sorted(r["file_name"] for r in snaps.collect()) == ["alerts_20260801T000000Z.json",
                                                              "alerts_20260802T000000Z.json"]
    with pytest.raises(SnapshotSelectionError, match="empty"):
        select_snapshot(snaps)
    assert select_snapshot(snaps, "alerts_20260801T000000Z.json").count() == 1


def test_exposure_tables_by_hand(spark, scratch):
    """Made-up alerts: two in force in county 48201 (one listed twice), one expired, one elsewhere."""
    from hazard_supply.plans import exposure as plans
    t = dt.datetime(2026, 6, 2, 10)
    hour = dt.timedelta(hours=1)
    alerts = [("x1", "48201", "Wind", "Severe", 3, "U", "U", "A", None, None, t, "x1"),
              ("x1", "48201", "Wind", "Severe", 3, "U", "U", "A", None, None, t, "x1"),
              ("x2", "48201", "Dust", "Minor", 1, "U", "U", "A", t - hour, t, t, "x2"),
              ("x3", "48201", "Hail", "Extreme", 4, "U", "U", "A", None, t - hour, t - hour, "x3"),
              ("x4", "48001", "Heat", "Moderate", 2, "U", "U", "A", t, None, t, "x4")]
    facilities = [("a", "A", "48201", "cots", 10, 10, 2.0), ("b", "B", "48201", "cots", 30, 10, 2.0),
                  ("c", "C", "48339", "cots", 0, 10, 0.0)]
    spark.createDataFrame(alerts, ALERTS).write.parquet(f"{scratch}/alert_areas.parquet")
    spark.createDataFrame(facilities, FACILITIES).write.parquet(f"{scratch}/facility_stock.parquet")

    def rows(job):
        return sorted(tuple(r) for r in job(spark, scratch).collect())

    assert rows(plans.county_alert_count) == [("48001", 1), ("48201", 2)]
    assert rows(plans.county_max_rank) == [("48001", 2), ("48201", 3)]
    assert rows(plans.county_top_severity) == [("48001", "Moderate"), ("48201", "Severe")]
    assert rows(plans.county_event_list) == [("48001", "Heat"), ("48201", "Dust; Wind")]
    assert rows(plans.days_of_supply) == [("a", 1.0), ("b", 3.0), ("c", 0.0)]
    # Facility a is half short: 30 points, and rank 3 of 4 adds 30.
    assert rows(plans.risk_score) == [("a", 60.0, 60.0), ("b", 30.0, 30.0), ("c", 0.0, 0.0)]
    assert rows(plans.classify_risk) == [("a", "CRITICAL", "HIGH"), ("b", "WATCH", "MEDIUM"), ("c", "WATCH", "LOW")]
    assert rows(plans.rank_facilities) == [(1, "a", 60.0), (2, "b", 30.0), (3, "c", 0.0)]


def test_a_build_stays_readable_after_a_later_one(spark, scratch, sf_small):
    snaps = spark.read.parquet(os.path.join(sf_small, "alert_snapshots.parquet"))
    lines = spark.read.parquet(os.path.join(sf_small, "facility_rows.parquet"))
    inventory = jobs.first_valid_inventory(jobs.fac_ops.validate_facilities(lines))
    first = jobs.run_build(spark, snaps, lines, inventory, scratch)
    before = sorted(tuple(r) for r in jobs.open_build(spark, first.version_path).collect())
    one = lines.where(F.col("file_name") == inventory).orderBy("line_no").limit(1)
    second = jobs.run_build(spark, snaps, one, inventory, scratch)
    assert second.curated_path == first.curated_path
    assert jobs.open_build(spark, second.version_path).count() == 1
    assert sorted(tuple(r) for r in jobs.open_build(spark, first.version_path).collect()) == before


def test_reports_are_written_in_report_order(spark, scratch, sf_small):
    from pathlib import Path
    snaps = spark.read.parquet(os.path.join(sf_small, "alert_snapshots.parquet"))
    lines = spark.read.parquet(os.path.join(sf_small, "facility_rows.parquet"))
    reports = jobs.score_inventories(spark, snaps, lines, scratch)
    for name in {r["file_name"] for r in reports.select("file_name").distinct().collect()}:
        want = [r[0] for r in reports.where(F.col("file_name") == name).orderBy(*risk.report_order()).select("facility_id").collect()]
        got = []
        for part in sorted(Path(scratch).glob(f"v=*/reports/file_name={name}/*.csv")):
            got += [r["facility_id"] for r in spark.read.option("header", True).csv(str(part)).coalesce(1).collect()]
        assert got == want


def test_repeated_ids_within_a_file(spark):
    rows = [("a", 2, None, None), ("a", 3, "", None), ("a", 4, "x", None), ("a", 5, "x", None), ("b", 2, "x", None),
            ("a", 6, "x", "bad"), ("a", 7, "x", None)]
    typed = spark.createDataFrame(rows, "file_name string, line_no int, facility_id string, error string").selectExpr(
        "*", "'37001' AS county_fips", "1L AS on_hand_units", "1L AS daily_demand_units", "1 AS safety_stock_days")
    got = {(r["file_name"], r["line_no"]): r["error"] for r in jobs.fac_ops.line_errors(typed).collect()}
    assert len(got) == len(rows) and got[("a", 6)] == "bad"
    assert {k for k, v in got.items() if v == "duplicate_facility_id"} == {("a", 5), ("a", 7)}


def test_the_report_is_sorted_once(spark, scratch, sf_small, monkeypatch):
    """The file and the places in it come from one stored table."""
    frame, sorts = type(spark.range(1)), []
    order_by = frame.orderBy
    monkeypatch.setattr(frame, "orderBy", lambda self, *columns, **options: sorts.append(columns) or order_by(self, *columns, **options))
    places = jobs.export_report(spark, sf_small, out_dir=scratch)
    assert len(sorts) == 1
    path, = glob.glob(f"{scratch}/v=*/*.csv")
    with open(path, newline="") as file:
        assert [r["facility_id"] for r in csv.DictReader(file)] == [r["facility_id"] for r in places.orderBy("position").collect()]


def test_reopening_moves_no_facilities(spark, scratch, sf_small):
    """County weather is small and goes to them, whatever size the planner expects."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.reopen_build(spark, sf_small, location=f"{scratch}/kept")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan
