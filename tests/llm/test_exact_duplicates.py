"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from hazard_supply.llm import exact_duplicates as dup

SCHEMA = "doc_id long, text string, batch string, n int"
#: Made-up texts: null, empty, blank, copies that differ in white space, and near copies.
TEXTS = [None, "", " \t\n", "a b", "ab", "a\x0bb ", "a b", "a b", "AB", "long text " * 3000, "longtext" * 3000, "x", "ab​", "é", "é"]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filters_hold_all_their_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(-2**63, 2**63 - 1, n))
    filter_ = dup.fuse(keys)
    assert dup.may_hold(keys, *filter_).all()
    others = np.random.default_rng(n + 1).integers(-2**63, 2**63 - 1, 20_000)
    assert dup.may_hold(others, *filter_).mean() < 0.008
    assert len(filter_[-1]) < 1.25 * n + 200


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    for text, members in groups.items():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        for m in members:
            yield m[2], best[2], len(members), m == best, hashlib.sha256(text.encode()).hexdigest()


def test_groups_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(dup, "_SHARD_KEYS", 5)
    monkeypatch.setattr(dup, "_HOT", 12)
    chance = random.Random(2)
    rows = [(i, chance.choice(TEXTS) if i % 3 else f"text {i % 40}") for i in range(90)] + [(None, "x"), (None, "only here"), (3, "repeated"), (3, "repeated")]
    chance.shuffle(rows)
    for cuts in ([0, 94], [0, 40, 94], [0, 30, 30, 70, 94]):
        batches = [spark.createDataFrame([(*r, "x", 0) for r in rows[a:b]], SCHEMA) for a, b in zip(cuts, cuts[1:])]
        got = [tuple(r) for r in dup.exact_duplicates(batches).collect()]
        key = lambda r: tuple(map(str, r))
        assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_texts_that_share_a_key_are_told_apart(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(dup.F, "xxhash64", lambda _: F.lit(7).cast("long") + F.length("text_sha256") * 0)
    old = spark.createDataFrame([(1, "a b", "", 0)], SCHEMA)
    new = spark.createDataFrame([(2, "c", "", 0)], SCHEMA)
    same = spark.createDataFrame([(3, "ab", "", 0)], SCHEMA)
    assert {(r.doc_id, r.keep_id) for r in dup.exact_duplicates([old, new, same]).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert dup.exact_duplicates([none]).count() == 0
    assert dup.exact_duplicates([none, none]).count() == 0
