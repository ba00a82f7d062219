"""Snapshot normalisation: made-up payloads for every rule, and the real tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hazard_supply.operators import snapshots as S
from hazard_supply.schemas import SNAPSHOTS
from tests import brute

T0 = dt.datetime(2026, 8, 9, 17, 0, 0)
NAME = "alerts_20260809T163000Z.json"


def feature(**props):
    """A made-up alert feature; ``props`` override or (with None) drop properties."""
    base = {"id": "urn:made-up:frost-3",
            "properties": {"event": "Hard Freeze Watch", "severity": "Severe", "certainty": "Possible",
                           "urgency": "Future", "areaDesc": "Upper valley",
                           "geocode": {"SAME": ["020173"]},
                           "effective": "2026-05-03T21:00:00-05:00",
                           "expires": "2026-05-04T09:00:00-05:00"}}
    for k, v in props.items():
        if k == "top_id":
            if v is ...:
                base.pop("id")
            else:
                base["id"] = v
        elif v is ...:
            base["properties"].pop(k, None)
        else:
            base["properties"][k] = v
    return base


def doc(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


# Made-up payloads; several are deliberately malformed or truncated.
CASES = {
    "one valid feature": doc(feature()),
    "empty features": doc(),
    "empty payload": "",
    "no features key": json.dumps({"type": "FeatureCollection"}),
    "features null": json.dumps({"features": None}),
    "top-level array": "[1, 2]",
    "truncated": doc(feature())[:-5],
    "feature not object": doc(feature(), "oops"),
    "properties null": json.dumps({"features": [{"id": "x", "properties": None}]}),
    "id absent uses properties id": doc(feature(top_id=..., id="urn:p1")),
    "id empty uses properties id": doc(feature(top_id="", id="urn:p2")),
    "id zero uses properties id": doc(feature(top_id=0, id="urn:p3")),
    "id only spaces": doc(feature(top_id="   ", id="urn:p4")),
    "id numeric": doc(feature(top_id=7)),
    "id padded": doc(feature(top_id="  urn:pad \t")),
    "event blank": doc(feature(event="  ")),
    "event numeric": doc(feature(event=5)),
    "event absent": doc(feature(event=...)),
    "severity absent": doc(feature(severity=...)),
    "severity null": doc(feature(severity=None)),
    "severity tabs": doc(feature(severity="\tSevere\t")),
    "severity lower": doc(feature(severity="severe")),
    "certainty absent": doc(feature(certainty=..., urgency=...)),
    "urgency numeric": doc(feature(urgency=3)),
    "area blank": doc(feature(areaDesc="")),
    "codes repeated and statewide": doc(feature(geocode={"SAME": ["020173", "20173", "001001", "020173", "040000"]})),
    "code seven digits": doc(feature(geocode={"SAME": ["0201734"]})),
    "code four digits": doc(feature(geocode={"SAME": ["3718"]})),
    "code padded": doc(feature(geocode={"SAME": [" 20173"]})),
    "code numeric": doc(feature(geocode={"SAME": [20173]})),
    "second code bad": doc(feature(geocode={"SAME": ["020173", "12"]})),
    "same string": doc(feature(geocode={"SAME": "020173"})),
    "same empty string": doc(feature(geocode={"SAME": ""})),
    "same null": doc(feature(geocode={"SAME": None})),
    "same absent": doc(feature(geocode={"UGC": ["X"]})),
    "same empty object": doc(feature(geocode={"SAME": {}})),
    "geocode null": doc(feature(geocode=None)),
    "geocode array": doc(feature(geocode=["020173"])),
    "effective null": doc(feature(effective=None)),
    "expires absent": doc(feature(expires=...)),
    "effective zoneless": doc(feature(effective="2026-08-09T12:00:00")),
    "expires numeric": doc(feature(expires=1786291200)),
    "effective 30 February": doc(feature(effective="2026-02-30T00:00:00Z")),
    "bad time without codes": doc(feature(effective="garbage", geocode={"SAME": []})),
    "bad time with bad first code": doc(feature(effective="garbage", geocode={"SAME": ["12", "020173"]})),
    "bad time with good first code": doc(feature(effective="garbage", geocode={"SAME": ["020173", "12"]})),
    "duplicate keys keep last": '{"features": [{"id": "a", "id": "b", "properties": {"event": "E", "areaDesc": "A", '
                                '"geocode": {"SAME": ["020173"]}}}]}',
    "second feature bad": doc(feature(), feature(severity=None)),
    "repeated features, last is a list": '{"features": 5, "features": [1], "features": [' + json.dumps(feature()) + "]}",
    "repeated features, last is a number": '{"features": [], "features": 5}',
    "repeated features, last is null": '{"features": [], "features": null}',
    "features is text that spells a list": '{"features": "[]"}',
    "list around an object": "[" + doc(feature()) + "]",
    "text after the document": doc(feature()) + ' {"features": []}',
    "second document after a comma": doc(feature()) + ', {"features": []}',
    "NaN inside": '{"features": [], "x": NaN}',
}


@pytest.fixture(scope="module")
def crafted(spark):
    rows = [(f"alerts_202608{i % 28 + 1:02d}T{i % 24:02d}0000Z.json", T0, payload)
            for i, payload in enumerate(CASES.values())]
    rows.append(("alerts_bad-stamp.json", T0, doc(feature())))
    # Copies of one name: same instant with different payloads (smallest wins),
    # identical repeats, and an earlier copy listed after a later one.
    rows.append(("alerts_20260830T000000Z.json", T0, doc(feature(severity=None))))
    rows.append(("alerts_20260830T000000Z.json", T0, doc(feature(event="Zeta Warning"))))
    rows.append(("alerts_20260830T000000Z.json", T0, doc(feature(event="Zeta Warning"))))
    rows.append(("alerts_20260831T000000Z.json", T0, doc(feature(event="Later"))))
    rows.append(("alerts_20260831T000000Z.json", T0 - dt.timedelta(hours=1), doc(feature(event="Earlier"))))
    df = spark.createDataFrame(rows, SNAPSHOTS)
    return rows, S.assess_snapshots(df).cache()


def test_report_matches_plain_python(crafted):
    rows, assessed = crafted
    want_report, want_rows = brute.normalize(rows)
    got = {r["file_name"]: (r["status"], r["first_error"], r["error_feature"], r["alert_rows"])
           for r in S.snapshot_validation_report(assessed).collect()}
    for name, status, err, idx, n in want_report:
        assert got[name] == (status, err, idx, n), name


def test_rows_match_plain_python(crafted):
    rows, assessed = crafted
    _, want = brute.normalize(rows)
    got = [tuple(r) for r in S.alert_rows(assessed).collect()]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_single_valid_feature(crafted):
    _, assessed = crafted
    row = [r for r in S.alert_rows(assessed).collect() if r["event"] == "Hard Freeze Watch"
           and r["alert_id"] == "urn:made-up:frost-3"][0]
    assert row["county_fips"] == "20173" and row["severity_rank"] == 3
    assert row["effective_at"] == dt.datetime(2026, 5, 4, 2) and row["expires_at"] == dt.datetime(2026, 5, 4, 14)


def test_documents_of_any_size(spark, scratch):
    """A made-up snapshot of 140 MB and one with a text of 25 MB; neither fits one VARIANT."""
    long_text = json.dumps(feature(description="frost in the valley "))[:-3]
    many = F.concat(F.lit('{"features": ['), F.repeat(F.lit(json.dumps(feature(note="x" * 14_000)) + ","), 9_999),
                    F.lit(json.dumps(feature(event="Last One", geocode={"SAME": ["001001", "001003"]})) + "]}"))
    wide = F.concat(F.lit('{"features": [' + long_text), F.repeat(F.lit("0123456789"), 2_500_000), F.lit('"}}]}'))
    names = ["alerts_20260801T000000Z.json", "alerts_20260802T000000Z.json"]
    df = (spark.range(1).select(F.lit(names[0]).alias("file_name"), many.alias("payload"))
          .union(spark.range(1).select(F.lit(names[1]), wide))
          .select("file_name", F.lit(T0).alias("landed_at"), "payload"))
    df.write.parquet(f"{scratch}/landed")
    df = spark.read.parquet(f"{scratch}/landed")
    assert df.where(F.length("payload") > 140_000_000).count() == 1
    assert {tuple(r) for r in S.snapshot_alert_counts(df).collect()} == {(names[0], 10_000), (names[1], 1)}
    rows = S.normalize_alerts(df).groupBy("retrieved_at", "event").count().collect()
    assert sorted((r["retrieved_at"].day, r["event"], r["count"]) for r in rows) == [
        (1, "Hard Freeze Watch", 9_999), (1, "Last One", 2), (2, "Hard Freeze Watch", 1)]


def test_operator_views(crafted):
    _, assessed = crafted
    ef = S.explode_features(assessed)
    assert ef.where(F.col("error") == "feature_not_object").count() == 1
    assert ef.where(F.col("error") == "properties_not_object").count() == 1
    ids = {r["alert_id"] for r in S.resolve_alert_ids(assessed).collect()}
    assert {"urn:p1", "urn:p2", "urn:p3", "urn:pad"} <= ids
    assert S.resolve_alert_ids(assessed).where(F.col("error") == "bad_alert_id").count() == 2
    codes = S.explode_counties(assessed)
    assert codes.where(F.col("error") == "same_not_list").count() == 1
    assert codes.where(F.col("error") == "same_not_string").count() == 1
    assert codes.where(F.col("same_code") == " 20173").count() == 1
    norm = S.normalize_county_codes(assessed)
    assert norm.where(F.col("error") == "bad_county_code").count() == 6
    times = S.parse_validity_times(assessed)
    # Times are only checked for features that list codes.
    assert times.where(F.col("error") == "bad_effective").count() == 4
    cats = S.default_categories(assessed)
    assert cats.where(F.col("severity") == "severe").count() == 1
    assert cats.where(F.col("error") == "bad_severity").count() == 3
    text = S.clean_required_text(assessed)
    assert text.where(F.col("error") == "bad_event").count() == 3


def _snapshots_of(tables_dir):
    path = os.path.join(tables_dir, "alert_snapshots.parquet")
    return duckdb.sql(f"SELECT file_name, landed_at AT TIME ZONE 'UTC', payload FROM '{path}'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_tables_match_plain_python(spark, scale):
    from tests.conftest import data_root
    tables = os.path.join(data_root(), scale)
    rows = _snapshots_of(tables)
    want_report, want_rows = brute.normalize(rows)
    assessed = S.assess_snapshots(spark.read.parquet(os.path.join(tables, "alert_snapshots.parquet")))
    got_report = sorted(tuple(r) for r in S.snapshot_validation_report(assessed).collect())
    assert got_report == sorted(want_report, key=lambda r: r[0])
    got_rows = [tuple(r) for r in S.alert_rows(assessed).collect()]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(got_rows, key=key) == sorted(want_rows, key=key)


def test_snapshot_counts_and_validation(crafted, spark):
    rows, _ = crafted
    df = spark.createDataFrame(rows, SNAPSHOTS)
    counts = {r["file_name"]: r["feature_count"] for r in S.snapshot_alert_counts(df).collect()}
    by_payload = {p: n for n, _, p in rows}
    assert counts[by_payload[CASES["empty features"]]] == 0
    assert counts[by_payload[CASES["no features key"]]] == 0
    assert counts[by_payload[CASES["features null"]]] is None
    assert counts[by_payload[CASES["top-level array"]]] is None
    assert counts[by_payload[CASES["second feature bad"]]] == 2
    errors = {r["file_name"]: r["error"] for r in S.validate_snapshots(df).collect()}
    assert errors["alerts_bad-stamp.json"] == "bad_stamp"
    assert errors[by_payload[CASES["empty payload"]]] == "not_json"
    assert errors[by_payload[CASES["features null"]]] == "no_features_list"
    assert errors[by_payload[CASES["empty features"]]] is None
