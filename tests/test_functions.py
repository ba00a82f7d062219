"""Column functions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazard_supply.functions import json as J
from hazard_supply.functions.codes import county_from_same, is_county_fips
from hazard_supply.functions.numbers import parse_finite_double, parse_long, round_half_away
from hazard_supply.functions.severity import severity_rank
from hazard_supply.functions.text import non_blank, strip_text
from hazard_supply.functions.timestamps import parse_iso_instant, snapshot_stamp
from tests import brute


def one_column(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_strip_matches_unicode_white_space(spark):
    values = ["\tSevere\t", "　x ", "\x1cy\x1f", " ", "a b", "​z"]
    got = one_column(spark, values, strip_text)
    assert got == [brute.strip(v) for v in values]
    assert one_column(spark, [" ", "", None, " k "], non_blank) == [None, None, None, "k"]


@pytest.mark.parametrize("text,ok", [
    ('{"a":1}', True), (' {"a":1}\n', True), ("", False), ("  ", False), ("1 2", False),
    ("[1] 2", False), ('{"a":1}]', False), ("NaN", False), ('{"a":NaN}', False),
    ("{'a':1}", False), ('{"a":1', False), ("null", True), ('"x"', True), ("[]", True),
    ('{"a":01}', False),
])
def test_strict_json(spark, text, ok):
    got = one_column(spark, [text], lambda c: J.document_type(c).isNotNull())[0]
    assert got is ok
    assert brute.strict_load(text)[0] is ok


def test_json_kinds_and_falsiness(spark):
    docs = ['{"v":null}', '{"v":false}', '{"v":0}', '{"v":0.0}', '{"v":""}', '{"v":[]}', '{"v":{}}',
            '{}', '{"v":" "}', '{"v":1}', '{"v":[null]}', '{"v":{"a":1}}', '{"v":"x"}', '{"v":true}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    v = J.field(F.try_parse_json("d"), "v")
    rows = df.select(J.kind(v).alias("k"), J.is_falsy(v).alias("f"),
                     J.typed_falsy(J.typed(v)).alias("tf"), J.as_string(v).alias("s")).collect()
    kinds = [r["k"] for r in rows]
    assert kinds == ["null", "boolean", "number", "number", "string", "array", "object", None,
                     "string", "number", "array", "object", "string", "boolean"]
    import json
    expect = [brute.falsy(json.loads(d).get("v"), "v" in json.loads(d)) for d in docs]
    assert [r["f"] for r in rows] == expect
    assert [r["tf"] for r in rows] == expect
    assert [r["s"] for r in rows][4] == "" and [r["s"] for r in rows][12] == "x"
    assert [r["s"] for r in rows][9] is None  # numbers are not coerced to text


ISO_CASES = [
    "2026-08-09T12:00:00-04:00", "2026-08-09T12:00:00", "20260809T160000Z", "2026-08-09 12Z",
    "2026-02-30T00:00:00Z", "2026-08-09T12:00:00,5+0530", "2026-08-09T24:00:00Z",
    "2026-08-09T12:00:60Z", "2026-08-09T12:00:00.1234567Z", "2026-08-09T12:00:00.000001+23:59",
    "2026-08-09T1200Z", " 2026-08-09T12:00:00Z", "2026-08-09T12:00:00Z\n", "2026-08-09",
    "2026-08-09T12:00:00+05", "2024-02-29T23:59:59.999999Z", "2026-08-09T12:00:00 Z",
    "2026-08-09T12:00:00Europe/Paris", "2026-W32-1T12:00:00Z",
]


@pytest.mark.parametrize("text", ISO_CASES)
def test_iso_instants_match_python(spark, text):
    got = one_column(spark, [text], parse_iso_instant)[0]
    ok, want = brute.instant(text)
    assert got == (want if ok else None)


@pytest.mark.parametrize("name,ok", [
    ("alerts_20260701T120000Z.json", True), ("20260701T120000Z.json", True),
    ("alerts_20260701T120000Z.json.tmp", False), ("alerts_20260230T120000Z.json", False),
    ("alerts_20260529-033320Z.json", False), ("Alerts_20260701T120000Z.json", False),
    ("alerts_alerts_20260701T120000Z.json", False), ("alerts_20260701T120000Z", True),
    ("alerts_20260701t120000Z.json", False), ("alerts_20260701T246000Z.json", False),
])
def test_snapshot_stamps(spark, name, ok):
    got = one_column(spark, [name], snapshot_stamp)[0]
    want = brute.stamp(name)
    assert (got is not None) is ok
    assert got == want


def test_county_codes(spark):
    codes = ["037183", "37183", "001001", "137183", "3718", "03718A", " 37183", "0371834",
             "040000", "٣٧١٨٣"]
    assert one_column(spark, codes, county_from_same) == [brute.county(c) for c in codes]
    assert one_column(spark, ["37183", "037183", " 3718", None], is_county_fips) == [True, False, False, False]


def test_severity_ranks(spark):
    texts = ["Unknown", "Minor", "Moderate", "Severe", "Extreme", "severe", "Catastrophic", ""]
    assert one_column(spark, texts, severity_rank) == [0, 1, 2, 3, 4, 0, 0, 0]


def test_number_parsing(spark):
    longs = [" 12 ", "+4", "-3", "12.0", "", "abc", "2147483648", "99999999999999999999", "1_000", "\t7\n", None]
    assert one_column(spark, longs, parse_long) == [12, 4, -3, None, None, None, 2147483648, None, None, 7, None]
    doubles = ["nan", "inf", "1e999", "1.", "-.5", "5d", "3.0", "+2.5", " 4 ", "1e3", "Infinity"]
    assert one_column(spark, doubles, parse_finite_double) == [None, None, None, 1.0, -0.5, None, 3.0, 2.5, 4.0,
                                                              1000.0, None]


def test_scaled_rounding(spark):
    df = spark.createDataFrame([(23, 40), (41, 40), (3996, 1000), (1502, 100), (2, 3)], "a int, b int")
    got = [r[0] for r in df.select(round_half_away(F.col("a") / F.col("b"), 2)).collect()]
    assert got == [0.57, 1.02, 4.0, 15.02, 0.67]


def test_instants_are_utc(spark):
    got = one_column(spark, ["2026-08-09T12:00:00-04:00"], parse_iso_instant)[0]
    assert got == dt.datetime(2026, 8, 9, 16, 0, 0)
