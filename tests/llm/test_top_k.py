"""Reading sorted lists: right results, and parts that are never read."""

from __future__ import annotations

import numpy as np
import pytest

from hazard_supply.llm import top_k


@pytest.mark.parametrize("width", [0, 1, 3, 64])
@pytest.mark.parametrize("n", [1, 2, 30, 3000])
def test_block_matches_brute_force(width, n, monkeypatch):
    chance, read = np.random.default_rng(n + width), []
    advance = top_k.SortedLists.advance

    def watched(lists, upto):
        read.append(upto)
        return advance(lists, upto)

    monkeypatch.setattr(top_k.SortedLists, "advance", watched)
    items = np.floor(8 * chance.standard_normal((n, width)))
    items[: n // 3] = items[n // 2]  # many equal vectors
    ids = chance.permutation(5 * n)[:n]
    query_ids = np.concatenate([ids[:4], [-5]])
    queries = np.concatenate([items[:4], np.full((1, width), 3.0)])[-len(query_ids):]
    got = set(zip(*map(np.ndarray.tolist, top_k.top_of_block(queries, query_ids, items, ids, 5))))
    want = set()
    for q, vector in zip(query_ids.tolist(), queries):
        scored = sorted((-float(score), i) for i, score in zip(ids.tolist(), items @ vector) if i != q)[:5]
        want |= {(q, i, -score) for score, i in scored}
    assert got == want
    if n == 3000 and width == 3:
        assert max(read) < n
