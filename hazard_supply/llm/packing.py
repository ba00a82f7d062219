"""Pack tokenized documents into as few fixed-length sequences as possible.

Packing depends on lengths alone, and there are at most as many lengths as a
sequence has places.  The search therefore runs on the count of each length,
which stays small for any number of documents: it fills sequences around the
longest documents left and repeats each filling as often as the counts allow.
Spark then ranks the documents of each length and hands them their places.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazard_supply.llm.byte_bpe import Encoding, byte_level_json
from hazard_supply.llm.words import slices
from hazard_supply.session import configure

Filling = tuple[tuple[int, ...], int]  # lengths side by side, and how many sequences are filled so

_RANKED = 50_000  # documents ranked together


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing on counts of lengths."""
    open_: dict[int, dict[tuple[int, ...], int]] = {}  # by free places
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = min((f for f in open_ if f >= length), default=None)
            if free is None:
                filling, have = (), left
                free = capacity
            else:
                filling, have = open_[free].popitem()
                if not open_[free]:
                    del open_[free]
            each = min(free // length, left)
            used = min(have, left // each)
            if free is not capacity and have > used:
                open_.setdefault(free, {})[filling] = have - used
            key = (*filling, *[length] * each)
            rest = open_.setdefault(free - each * length, {})
            rest[key] = rest.get(key, 0) + used
            left -= used * each
    return [(filling, n) for group in open_.values() for filling, n in group.items()]


def completions(lengths: list[int], counts: dict[int, int], room: int, waste: int, calls: int = 400) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with lengths on hand, wasting at most ``waste``.

    A filling is dominated when a longer length on hand fits in place of one of
    its own.  ``lengths`` is ascending.  Long lengths are tried first, and
    ``calls`` bounds the fillings looked at.
    """
    found: set[tuple[int, tuple[int, ...]]] = set()

    def fill(free: int, top: int, chosen: tuple[int, ...]) -> None:
        nonlocal calls
        calls -= 1
        if free <= top and counts.get(free, 0) > chosen.count(free):
            found.add((0, (*chosen, free)))
            return
        if free <= waste:
            found.add((free, chosen))
        for at in range(bisect_right(lengths, min(free, top)) - 1, -1, -1):
            if calls <= 0:
                return
            if counts[lengths[at]] > chosen.count(lengths[at]):
                fill(free - lengths[at], lengths[at], (*chosen, lengths[at]))

    fill(room, room, ())
    kept = []
    for free, chosen in sorted(found, key=lambda x: (x[0], [-c for c in x[1]])):
        longer = (lengths[bisect_right(lengths, c + free) - 1] for c in chosen)
        if free == 0 or all(a <= c or counts[a] <= chosen.count(a) for a, c in zip(longer, chosen, strict=True)):
            kept.append(chosen)
    return kept


def plan_fillings(counts: dict[int, int], capacity: int, steps: int = 2_500) -> list[Filling]:
    """Bin completion: branch over the fillings around the longest length left.

    Best fit gives the first incumbent.  A branch is given up when its sequences
    so far and the least number its remaining lengths need reach the incumbent.
    The search ends at a proven optimum or after ``steps`` branches, with the
    best packing found.
    """
    best = best_fit(counts, capacity)
    best_n = sum(n for _, n in best)
    total = sum(length * n for length, n in counts.items())
    start: tuple[dict[int, int], list[Filling], int, int, Filling] = (counts, [], 0, total, ((), 0))
    stack = [start]
    while stack and steps and best_n > -(-total // capacity):
        steps -= 1
        before, done, n, rest, (filling, times) = stack.pop()
        left = dict(before)
        for length in filling:
            left[length] -= times
            if not left[length]:
                del left[length]
        done, n, rest = [*done, (filling, times)] if times else done, n + times, rest - times * sum(filling)
        if not left:
            if n < best_n:
                best, best_n = done, n
            continue
        spare = (best_n - 1 - n) * capacity - rest
        if spare < 0:
            continue
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        for chosen in reversed(completions(sorted(others), others, capacity - longest, spare)):
            filling = (longest, *chosen)
            times = min(left[x] // filling.count(x) for x in set(filling))
            if free := capacity - sum(filling):
                times = min(times, spare // free)
            stack.append((left, done, n, rest, (filling, times)))
    return best


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give each row a ``sequence_id`` and an ``offset`` there.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row; ``order`` names
    columns that tell rows of one length apart.  Sequences have no gaps from 0
    on.  ``pieces`` is read twice and has to give the same rows each time.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most one row for each length
    fillings = plan_fillings(counts, capacity)
    lengths = sorted(counts)
    base = dict(zip(lengths, np.cumsum([0] + [counts[x] for x in lengths])[:-1].tolist(), strict=True))
    taken, slots, sequence = dict(base), [], 0
    for filling, times in fillings:
        offset = 0
        for length in filling:
            slots.append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = np.array(sorted(slots), np.int64).reshape(-1, 3)
    bases = np.zeros(capacity + 1, np.int64)
    bases[lengths] = [base[x] for x in lengths]

    groups = math.ceil(sum(counts.values()) / _RANKED) or 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (grouped.groupBy("length", "_group").count()
              .select("length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before")))
    ranked = (grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
              .join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
              .select(*pieces.columns, "_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() + bases[batch.column("length").to_numpy()]
            slot = places[np.searchsorted(places[:, 0], rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(slot[:, 2].copy())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


@cache
def _encoding(tokenizer: bytes) -> Encoding:
    return byte_level_json(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, separator: int = 0) -> DataFrame:
    """Tokenize every text, end it with the separator id, and cut what is too long.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty.  Returns one row per piece: ``doc_id``, ``piece``, ``start``
    (ids of its document before it), ``length`` and ``ids_crc32``.  All pieces
    of a long document are full but for the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)
        end = np.array([separator], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array(encoding.encode_special(text or ""), "<u4").tobytes() + end
                size, start = len(ids) // 4, 0
                for piece in range(-(-size // capacity)):
                    stop = size - capacity * (-(-size // capacity) - 1 - piece)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    Columns as in :func:`token_pieces`, and ``sequence_id`` and ``offset``.
    """
    configure(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity).checkpoint()
    return pack(pieces, capacity, ["doc_id", "piece", "start", "length", "ids_crc32"])
