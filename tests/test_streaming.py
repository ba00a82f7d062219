"""Streaming jobs fed in several landings, late and repeated rows included.

Each test lands parts of a real table as separate Parquet files, runs the
stream after every landing, and compares the final sink with the batch job
over the whole table.  A last run with nothing new must change nothing.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from hazard_supply.operators import facilities as fac_ops
from hazard_supply.operators import history
from hazard_supply.operators import snapshots as S
from hazard_supply.schemas import ALERTS, FACILITY_LINES, SNAPSHOTS
from hazard_supply.sources import archive as arc
from hazard_supply.streaming import jobs as sj
from tests.compare import rows_of


def split_table(src: str, parts: int, sort_desc: str | None = None):
    table = pq.read_table(src)
    if sort_desc:
        table = table.sort_by([(sort_desc, "descending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def run_in_landings(spark, scratch, src, schema, parts, run, sort_desc=None, repeat_last=True):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pieces = split_table(src, parts, sort_desc)
    if repeat_last:
        pieces.append(pieces[-1])  # the same rows land twice
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(landing, f"part-{i:03d}.parquet"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        run(stream)
    stream = spark.readStream.schema(schema).parquet(landing)
    run(stream)  # nothing new


def same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_lifecycle_counts_late_rows(spark, scratch, sf_small):
    src = os.path.join(sf_small, "alert_areas.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # Newest retrievals land first, so older rows arrive late.
    run_in_landings(spark, scratch, src, ALERTS, 3,
                    lambda s: sj.lifecycle_stream(spark, s, out, ckpt), sort_desc="retrieved_at")
    same(sj.current(spark, out, ["alert_id"]), history.alert_lifecycle(spark.read.parquet(src)))


def test_weather_history_updates_old_instants(spark, scratch, sf_small):
    src = os.path.join(sf_small, "alert_areas.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_landings(spark, scratch, src, ALERTS, 3,
                    lambda s: sj.weather_history_stream(spark, s, out, ckpt), sort_desc="retrieved_at")
    same(sj.current(spark, out, ["retrieved_at", "county_fips"]),
         history.county_weather_history(spark.read.parquet(src)))


def test_facility_verdicts_follow_split_files(spark, scratch, sf_small):
    src = os.path.join(sf_small, "facility_rows.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_landings(spark, scratch, src, FACILITY_LINES, 4,
                    lambda s: sj.facility_validation_stream(spark, s, out, ckpt), sort_desc="line_no")
    checked = fac_ops.validate_facilities(spark.read.parquet(src))
    same(sj.facility_verdicts(spark, out), fac_ops.facility_validation_report(checked))
    columns = ["file_name", "line_no", "facility_id", "error"]
    same(sj.bad_facility_lines(spark, out).select(columns), checked.where("error IS NOT NULL").select(columns))


def test_late_lines_move_the_repeat(spark, scratch):
    """Made-up lines of one file that list an id three times, the earliest last."""
    out, ckpt, landing = (os.path.join(scratch, x) for x in ("out", "ckpt", "landing"))
    for line_no, stock in ((5, "1"), (7, "1"), (7, "1"), (3, "1"), (2, "x")):
        row = ("i.csv", line_no, "a", "", "48201", "water", stock, "1", "1", None)
        spark.createDataFrame([row], FACILITY_LINES).write.mode("append").parquet(landing)
        verdict = sj.facility_validation_stream(spark, spark.readStream.schema(FACILITY_LINES).parquet(landing), out, ckpt)
    assert [tuple(r) for r in verdict.collect()] == [("i.csv", 4, 3, 2, "bad_on_hand_units", "rejected")]
    assert sorted(r["line_no"] for r in sj.bad_facility_lines(spark, out).collect()) == [2, 5, 7]


def test_normalize_stream_judges_each_name_once(spark, scratch, sf_small):
    src = os.path.join(sf_small, "alert_snapshots.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_landings(spark, scratch, src, SNAPSHOTS, 2,
                    lambda s: sj.normalize_stream(spark, s, out, ckpt), sort_desc=None)
    same(sj.normalized_rows(spark, out), S.normalize_alerts(spark.read.parquet(src)))


def test_archive_stream_first_arrival_wins(spark, scratch, sf_small):
    src = os.path.join(sf_small, "alert_snapshots.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    table = pq.read_table(src).sort_by([("landed_at", "ascending")])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(table.num_rows):
        pq.write_table(table.slice(i, 1), os.path.join(landing, f"part-{i:03d}.parquet"))
        sj.archive_stream(spark, spark.readStream.schema(SNAPSHOTS).option("maxFilesPerTrigger", 1)
                          .parquet(landing), out, ckpt)
    got = arc.read_archive(spark, out).select("retrieved_at", "retrieved_date", "file_name", "payload")
    same(got, arc.winners(spark.read.parquet(src)))


def test_streams_over_an_empty_table_give_typed_empty_tables(spark, scratch):
    for i, (run, schema) in enumerate([(sj.lifecycle_stream, ALERTS), (sj.weather_history_stream, ALERTS),
                                       (sj.facility_validation_stream, FACILITY_LINES)]):
        landing = os.path.join(scratch, f"landing{i}")
        os.makedirs(landing)
        got = run(spark, spark.readStream.schema(schema).parquet(landing), f"{scratch}/out{i}", f"{scratch}/ckpt{i}")
        assert got.columns and got.count() == 0
        spark.createDataFrame([], schema).write.mode("append").parquet(landing)
        got = run(spark, spark.readStream.schema(schema).parquet(landing), f"{scratch}/out{i}", f"{scratch}/ckpt{i}")
        assert got.columns and got.count() == 0
