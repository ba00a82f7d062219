"""Exact top-k inner products by reading sorted lists, without looking any item up before the end.

A block of candidates has one list for each dimension, largest magnitudes first.
The lists are read from the top, a stretch at a time.  What is not read yet
is at most as large as the last value read, which bounds every score from below and above.  Once
few candidates can still be among the best k, reading stops and their scores are resolved in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.session import configure

_BLOCK = 4096  # queries or candidates in one block


class SortedLists:
    """The components of some items as one list for each dimension, by falling magnitude."""

    def __init__(self, items: np.ndarray):
        self.items, self.order = items, np.argsort(-np.abs(items), axis=0, kind="stable")
        self.read = 0  # entries taken from each list
        self.unread = np.ones_like(items)

    def advance(self, upto: int) -> tuple[np.ndarray, np.ndarray]:
        """Read each list up to a place; returns the new entries at their items, and each list's largest possible rest."""
        at = self.order[self.read : upto], np.arange(self.items.shape[1])
        new = np.zeros_like(self.items)
        new[at] = self.items[at]
        self.unread[at] = 0
        self.read = upto
        return new, np.abs(new[self.order[upto - 1], at[1]])


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best items of each query: query ids, item ids and scores.

    Values are whole numbers in float64.  Ties go to the smaller item id, and an
    item is never its own query's result.
    """
    order = np.argsort(item_ids, kind="stable")
    items, item_ids = items[order], item_ids[order]
    own = [np.flatnonzero(item_ids == q) for q in query_ids]
    counts = np.array([min(k, len(items) - len(o)) for o in own])
    active, out = np.flatnonzero(counts > 0), []
    known, lists = np.zeros((len(active), len(items))), SortedLists(items)
    for share in (0.5, 0.75, 0.875, 1.0):
        if not len(active):
            break
        new, rest = lists.advance(math.ceil(share * len(items)))
        known += queries[active] @ new.T
        slack = np.abs(queries[active]) @ (lists.unread * rest).T
        low, high = known - slack, known + slack
        still = []
        for row, q in enumerate(active):
            low[row, own[q]] = high[row, own[q]] = -np.inf
            least = np.partition(low[row], -counts[q])[-counts[q]]
            left = np.flatnonzero(high[row] >= least)
            left = left[high[row, left] > -np.inf]
            if share < 1 and len(left) > 8 * k:
                still.append(row)
                continue
            scores = items[left] @ queries[q]
            best = np.lexsort((item_ids[left], -scores))[: counts[q]]
            out.append((np.full(len(best), query_ids[q]), item_ids[left[best]], scores[best]))
        active, known = active[still], known[still]
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        values = table.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        values = values.reshape(table.num_rows, -1)
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        found = [np.concatenate(x) for x in zip(*(
            top_of_block(values[asks][i : i + 256], ids[asks][i : i + 256], values[~asks], ids[~asks], k)
            for i in range(0, max(1, int(asks.sum())), 256)), strict=True)]
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2].astype(np.int64)})

    return run


def top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's k rows with the largest inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Components become ``floor(scale * x)``.  ``is_query`` is a condition on
    ``vec_id``.  Rows with a null id, a null vector, or a null or non-finite
    component take no part, repeated rows count once, and vectors are compared
    with those of their own length.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and fewer rows
    come back where there are fewer candidates.

    Queries and candidates are dealt to blocks of bounded size, and each pair of
    blocks is one group, so no side is sent whole to every task.  Scores are
    exact while they stay below 2**53.
    """
    configure(vectors.sparkSession)
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = (vectors.select("vec_id", "embedding").where(usable).dropDuplicates()
            .select(F.col("vec_id").alias("id"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("values"))
            .withColumn("width", F.size("values")))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query.replace("vec_id", "id")))).first()
    parts, ask_parts = max(1, math.ceil(n / _BLOCK)), max(1, math.ceil(asked / _BLOCK))
    spread = F.xxhash64("id")
    items = rows.select("*", F.lit(False).alias("asks"), F.pmod(spread, F.lit(parts)).alias("part"),
                        F.expr(f"explode(sequence(0L, {ask_parts - 1}L))").alias("ask_part"))
    asks = rows.where(is_query.replace("vec_id", "id")).select(
        "*", F.lit(True).alias("asks"), F.expr(f"explode(sequence(0L, {parts - 1}L))").alias("part"),
        F.pmod(spread, F.lit(ask_parts)).alias("ask_part"))
    found = (items.unionByName(asks).groupBy("width", "part", "ask_part")
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
