"""Splitting rows by keys, and components of links."""

from __future__ import annotations

from hazard_supply.operators import components, matching


def test_rows_with_a_partner_are_never_set_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "x") for i in range(1000)] + [(None, "x"), (5, None), (5, "x")], "id int, name string")
    keys = spark.createDataFrame([(i, "x") for i in range(0, 1000, 10)] + [(None, "x"), (5, None)], "id long, name string")
    wanted = {tuple(r) for r in keys.collect()}
    for words in (1 << 18, 1):  # with one word, most rows share a bit with some key
        monkeypatch.setattr(matching, "_WORDS", words)
        likely, others = (list(map(tuple, part.collect())) for part in matching.split_by_keys(rows, keys, ["id", "name"]))
        assert len(likely) + len(others) == 1003 and wanted <= set(likely) and not wanted & set(others)
        assert words == 1 or set(likely) == wanted


def test_links_to_the_smallest_node_need_no_rewriting(spark, monkeypatch):
    steps, attach = [], components._attach_to_smallest
    monkeypatch.setattr(components, "_attach_to_smallest", lambda links: steps.append(1) or attach(links))
    stars = spark.createDataFrame([(1, 2), (3, 1), (1, 3), (7, 9), (4, 4), (None, 1)], "x long, y long")
    assert {tuple(r) for r in components.connected_components(stars).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)}
    assert not steps
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] * 2, "x long, y long")
    assert sorted(map(tuple, components.connected_components(chain).collect())) == [(i, 0) for i in range(51)]
    assert 0 < len(steps) < 8
