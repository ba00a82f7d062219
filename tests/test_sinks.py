"""Replay and partial-write safety of the outputs that never delete files."""

from __future__ import annotations

import os

from hazard_supply.sources import versions
from hazard_supply.streaming.sinks import latest_per_key, read_batches, write_batch


def test_replayed_batch_is_read_once(spark, scratch):
    path = os.path.join(scratch, "sink")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_batch(df, 0, path)
    write_batch(df, 0, path)  # the same batch written again after a restart
    write_batch(spark.createDataFrame([("a", 3)], "k string, v int"), 1, path)
    rows = read_batches(spark, path)
    assert rows.count() == 3
    assert sorted(tuple(r) for r in latest_per_key(rows, ["k"]).collect()) == [("a", 3), ("b", 2)]


def test_incomplete_attempt_and_version_are_ignored(spark, scratch):
    sink = os.path.join(scratch, "sink")
    write_batch(spark.createDataFrame([("a", 1)], "k string, v int"), 0, sink)
    # An attempt folder left behind by a crash, without its completion marker.
    os.makedirs(os.path.join(sink, "batch_id=1", "attempt=zz"))
    assert read_batches(spark, sink).count() == 1
    out = os.path.join(scratch, "versions")
    first = versions.new_version(out)
    spark.range(3).write.parquet(first)
    later = versions.new_version(out)
    os.makedirs(later)  # started but never completed
    assert versions.latest_version(spark, out) == first
