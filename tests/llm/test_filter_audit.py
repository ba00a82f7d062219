"""The filter audit against plain Python that applies every order document by document."""

from __future__ import annotations

import re
from itertools import permutations

from hazard_supply.llm.filter_audit import audit_filters, text_failures

#: Made-up texts that fail none, one or several filters.
LONG = " ".join(f"w{i}" for i in range(220))
TEXTS = [LONG, LONG, None, "", "A B C", "ha " * 250, "ha " * 250 + "#", LONG + " 5 %", "HA " * 250, LONG.replace("w", "W"),
         LONG + "\x0b\x0c", LONG + " x", "one |", "A B C", None]


def failing(rows):
    texts = [(i, t or "") for i, t, _ in rows]
    for doc_id, text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text)
        yield {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts)}.items() if fails}


def test_every_order_matches_plain_python(spark):
    langs = ["en", "de", None, ""]
    rows = [(i, t, langs[i % 4]) for i, t in enumerate(TEXTS)] + [(None, LONG, "en"), (None, "x", "fr"), (3, "", "")]
    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 12)] + [(4, 1, 1), (99, 1, 1), (5, None, None)]
    docs = spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id long, text string, lang string, words string, A boolean")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in marks if q == 1}
    toxic = {i for i, _, t in marks if t == 1}
    want, sums = {}, {}
    fails = list(failing(rows))
    for part in {lang or "" for *_, lang in rows}:
        members = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                want[part, order, step] = (
                    len(left), len(out), sum(name in f for _, f in members) - len(out), sum(f == {name} for _, f in members),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
                sums[part, name] = sums.get((part, name), 0) + len(out)
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(text_failures(docs), labels).collect()}
    assert got == {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(text_failures(docs), labels).count() == 0
    one = spark.createDataFrame([(1, LONG, "en")], docs.schema)
    assert {tuple(r[3:]) for r in audit_filters(text_failures(one), labels).collect()} == {(1, 0, 0, 0, 0, 0, 0)}


def test_growing_tables_are_never_sent_whole(spark):
    """Also on a small corpus, where the planner would choose to: its files say little about the rows in them."""
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")
    failures = text_failures(docs)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for table in (failures, audit_filters(failures, labels)):
        plan = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        sent = [line for line in plan.split("\n") if "BroadcastHashJoin" in line]
        assert not [line for line in sent if "LeftAnti" in line or "LeftSemi" in line or "doc_id" in line]
