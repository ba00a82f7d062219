"""Fields of the alert feed, counted in documents made up for the test and in the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pytest

from hazard_supply.operators.feed_fields import count_fields, feed_field_history
from hazard_supply.plans import alerts
from tests.conftest import data_root

SCHEMA = "file_name string, landed_at timestamp, payload string"
DAY = dt.datetime(2026, 8, 1)


def test_document_by_hand():
    found = count_fields('{"a": 1, "a": [1.5, "x", null, [], {"B.c": true}], "big": ' + "9" * 5000 + "}")
    assert found == {("$", "object"): 1, ("$.a", "array"): 1, ("$.a[]", "number"): 1, ("$.a[]", "string"): 1, ("$.a[]", "null"): 1,
                     ("$.a[]", "array"): 1, ("$.a[]", "object"): 1, ("$.a[].B.c", "boolean"): 1, ("$.big", "number"): 1}


def test_first_copy_and_rejected_documents(spark):
    rows = [("alerts_20260801T000000Z.json", DAY, '{"features": [], "x": 1}'), ("alerts_20260801T000000Z.json", DAY, '{"features": [], "x": 1}'),
            ("alerts_20260801T000000Z.json", DAY + dt.timedelta(1), '{"late": 1}'), ("alerts_20260803T000000Z.json", DAY, "[7, 8]"),
            ("alerts_20260804T000000Z.json", DAY, '{"x": '), ("alerts_odd.json", DAY, '{"y": 1}'),
            ("alerts_20260805T000000Z.json", DAY, '{"x": 2, "a": {"b": 1}, "a.b": 2, "\\ud800": 1}')]
    got = {tuple(r)[:4] for r in feed_field_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("$", "object", 2, 2), ("$", "array", 1, 1), ("$[]", "number", 1, 2), ("$.features", "array", 1, 1),
                   ("$.x", "number", 2, 2), ("$.a", "object", 1, 1), ("$.a.b", "number", 1, 2), ("$.?", "number", 1, 1)}
    assert feed_field_history(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_plain_python(spark, scale):
    tables = os.path.join(data_root(), scale)
    usable = {r.file_name: r.retrieved_at for r in alerts.validate_snapshots(spark, tables).collect() if r.error in (None, "no_features_list")}
    landed = duckdb.sql(f"SELECT file_name, landed_at, payload FROM '{tables}/alert_snapshots.parquet' ORDER BY ALL").fetchall()
    want = defaultdict(lambda: defaultdict(int))

    def walk(name, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        want[path, kind][name] += 1
        for key, member in value.items() if kind == "object" else []:
            walk(name, f"{path}.{key}", member)
        for element in value if kind == "array" else []:
            walk(name, f"{path}[]", element)

    for name, payload in {n: p for n, _, p in reversed(landed)}.items():
        if name in usable:
            walk(name, "$", json.loads(payload))
    got = {(r.path, r.json_type): (r.snapshots, r.occurrences, r.first_seen, r.last_seen) for r in alerts.feed_field_history(spark, tables).collect()}
    assert got == {key: (len(by), sum(by.values()), min(usable[n] for n in by), max(usable[n] for n in by)) for key, by in want.items()}
