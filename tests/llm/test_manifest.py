"""Merkle proofs against a plain-Python tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hazard_supply.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size int"


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r) -> str:
    values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def build(nodes):
    """The top of a tree, and the (left, right) siblings of each leaf on the way there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            ways[i].append((nodes[start:place], nodes[place + 1:start + 16]))
            at[i] = place // 16
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected(rows, received):
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r.source == s), key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r))) for s in sources]
    trees = [build([leaf(r) for r in group]) for group in members]
    root, upper = build([top for top, _ in trees])
    for group, (top, ways), above in zip(members, trees, upper):
        for r, way in zip(group, ways):
            way = way + above
            folded = leaf(received(r))
            for left, right in way:
                folded = H(*left, folded, *right)
            yield (r.doc_id, leaf(r), top, root, H(*[d for step in way for side in step for d in side]), folded, folded == root)


@pytest.mark.parametrize("sizes", [
    {"b": 1}, {"b": 5}, {None: 16, "": 17, "é": 1, "z": 2}, {"hot": 600, **{f"s{i}": i % 3 + 1 for i in range(20)}, None: 33}])
def test_proofs_match_plain_python(spark, sizes):
    chance = random.Random(5)
    rows = [(source, f"Text {chance.random()} Ä" if chance.random() < 0.9 else None) for source, n in sizes.items() for _ in range(n)]
    ids = chance.sample(range(-500, 2000), len(rows))
    docs = spark.createDataFrame([(i, t, None if i % 7 else "de", s, i % 50, "x", 0) for i, (s, t) in zip(ids, rows)], SCHEMA).repartition(5)
    # Every third row is received with a made-up change.
    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    got = manifest.prove_rows(docs, {"text": changed}).collect()

    def received(r):
        values = r.asDict()
        if r.doc_id % 3 == 0 and r.text is not None:
            values["text"] = r.text.upper()
        return type(r)(**values)

    assert sorted(map(tuple, got)) == sorted(expected(docs.collect(), received))
    assert len({r.verified for r in got}) == (2 if len(rows) > 5 else len({r.verified for r in got}))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, "x", 0), (None, "a", None, None, 1, "x", 0), (3, "", "", "", 0, "x", 0), (3, "", "", "", 0, "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in manifest.prove_rows(docs, {}).collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(expected(docs.collect(), lambda r: r), key=key)
    assert all(r[-1] for r in got)
    assert manifest.prove_rows(docs.limit(0), {}).count() == 0
