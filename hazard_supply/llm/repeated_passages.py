"""Passages that occur more than once in a corpus, found exactly at word level.

Windows of a fixed number of words are compared.  Each window is filed under its
anchor, the smallest hash among the shorter word runs inside it, so equal windows
always meet under one anchor and most anchors occur once and need no more work.
Where different texts share an anchor, their pieces form a reference shard: a
suffix automaton of the shard tells for every window how often it occurs there.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.llm.words import hash_spans, hash_windows, hash_words, mix, slices, text_bytes, word_bounds
from hazard_supply.operators.matching import split_by_keys
from hazard_supply.session import configure

_GRAM = 8  # words in the runs that anchors are chosen from
_SHARD = 20_000  # pieces compared in one task


class SuffixAutomaton:
    """Counts the occurrences of every run of words in a set of pieces."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.length) - 1

    def _step(self, last: int, word: int) -> int:
        at = self.next[last].get(word)
        new = self._state(self.length[last] + 1, {}, 0) if at is None else -1
        p = last
        while at is None and p != -1:
            self.next[p][word] = new
            p = self.link[p]
            at = self.next[p].get(word) if p != -1 else None
        if at is None:
            return new
        if self.length[at] != self.length[p] + 1:
            copy = self._state(self.length[p] + 1, dict(self.next[at]), self.link[at])
            self.link[at] = copy
            while p != -1 and self.next[p].get(word) == at:
                self.next[p][word] = copy
                p = self.link[p]
            at = copy
        if new == -1:
            return at
        self.link[new] = at
        return new

    def add(self, words: list[int], times: int) -> None:
        """Add a piece that occurs ``times`` times."""
        last = 0
        for word in words:
            last = self._step(last, word)
            self.count[last] += times

    def close(self) -> None:
        """Sum up counts; call it once after the last piece."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[int], size: int) -> list[bool]:
        """For each window of ``size`` words of an added piece: does it occur more than once?"""
        state, out = 0, []
        for i, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i >= size:
                out.append(self.count[state] > 1)
        return out


def anchored_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor, text, first word and number of windows.

    The anchor is one place in the text, so equal windows are always in different runs.
    """
    if len(words) < size:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    gram = min(_GRAM, size)
    low, span, width = hash_windows(words, gram), 1, size - gram + 1
    place = np.arange(len(low))
    while span < width:
        shift = min(span, width - span)
        later = low[shift:] < low[: len(low) - shift]
        low = np.where(later, low[shift:], low[: len(low) - shift])
        place = np.where(later, place[shift:], place[: len(place) - shift])
        span += shift
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + size <= first[1:][text])
    if not len(inside):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(text[inside]) != 0) | (np.diff(place[inside]) != 0)]))
    return low[inside][starts], text[inside][starts], inside[starts], np.diff(np.append(starts, len(inside)))


def _find_runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hash_words(batch.column("text"))
            anchor, text, start, n = anchored_runs(words, first, size)
            piece = hash_spans(words, start, start + n + size - 1)
            yield pa.record_batch([
                batch.column("id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)), pa.array(anchor.view(np.int64)),
                pa.array(piece.view(np.int64)), pa.array((start - first[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
            ], names=["id", "text_key", "anchor", "piece", "start", "n"])

    return run


def _cut_pieces(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hash_words(batch.column("text"))
            words, rows = (words >> np.uint64(32)).astype(np.uint32), []
            for at, wanted in zip(first, batch.column("wanted").to_pylist(), strict=False):
                rows += [(w["anchor"], w["piece"], w["times"], words[at + w["start"] : at + w["start"] + w["n"] + size - 1].tobytes()) for w in wanted]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                  names=["anchor", "piece", "times", "words"])

    return run


def _match(size: int):
    def run(table: pa.Table) -> pa.Table:
        shards, out = defaultdict(dict), []
        for anchor, piece, times, words in zip(*(table.column(c).to_pylist() for c in ("anchor", "piece", "times", "words")), strict=True):
            shards[anchor][piece] = (np.frombuffer(words, np.uint32), times)
        for anchor, pieces in shards.items():
            # Most shards share an anchor but no whole window; hashes show that at once.
            seen = np.concatenate([hash_windows(mix(w.astype(np.uint64)), size) for w, _ in pieces.values()])
            if len(np.unique(seen)) == len(seen) and all(times == 1 for _, times in pieces.values()):
                continue
            automaton = SuffixAutomaton()
            for words, times in pieces.values():
                automaton.add(words.tolist(), times)
            automaton.close()
            for piece, (words, _) in pieces.items():
                mask = np.array(automaton.repeated(words.tolist(), size))
                if mask.any():
                    out.append((anchor, piece, mask.tobytes()))
        columns = list(zip(*out, strict=True)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["anchor", "piece", "mask"])

    return run


def mark_repeated(docs: DataFrame, size: int) -> DataFrame:
    """For each text with repeated windows, a ``marks`` array of ``(start, n, mask)``.

    ``mask`` has a byte for each of the ``n`` windows from word ``start`` on; null
    stands for all of them.  Columns: ``text_key`` (hash of the text), ``marks``.
    """
    spark = configure(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "text", F.xxhash64("text").alias("text_key"))
    runs = texts.mapInArrow(_find_runs(size), "id long, text_key long, anchor long, piece long, start int, n int")
    often = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = runs.join(often, "anchor").checkpoint()
    pieces = runs.groupBy("anchor", "piece").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "text_key", "start", "n")).alias("source"))
    anchors = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"))
    shared = pieces.join(anchors, "anchor").select("anchor", "piece", "times", "different", "source.*").checkpoint()

    compared = shared.where("different > 1")
    wanted = compared.groupBy("id", "text_key").agg(F.collect_list(F.struct("anchor", "piece", "times", "start", "n")).alias("wanted"))
    shards = max(1, math.ceil(compared.count() / _SHARD))
    likely, _ = split_by_keys(texts, compared, ["id", "text_key"])
    masks = (likely.join(wanted, ["id", "text_key"]).select("text", "wanted")
             .mapInArrow(_cut_pieces(size), "anchor long, piece long, times long, words binary")
             .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
             .applyInArrow(_match(size), "anchor long, piece long, mask binary"))
    whole = shared.where("different = 1").select("anchor", "piece", F.lit(None).cast("binary").alias("mask"))
    found = masks.union(whole).checkpoint()
    return (runs.join(found, ["anchor", "piece"]).select("text_key", "start", "n", "mask").distinct()
            .groupBy("text_key").agg(F.collect_list(F.struct("start", "n", "mask")).alias("marks")).checkpoint())


def _with_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the ``marks`` of each text, null where it has none; only texts that may have some are moved."""
    likely, others = split_by_keys(texts, marks, ["text_key"])
    return likely.join(marks, "text_key", "left").unionByName(others.withColumn("marks", F.lit(None).cast(marks.schema["marks"].dataType)))


def repeated_words(n_words: int, marks: list[dict] | None, size: int) -> np.ndarray:
    """Which words of a text lie in a repeated window."""
    change = np.zeros(n_words + 1, np.int64)
    for mark in marks or ():
        mask = np.ones(mark["n"], bool) if mark["mask"] is None else np.frombuffer(mark["mask"], bool)
        at = mark["start"] + np.flatnonzero(mask)
        change[at] += 1
        change[at + size] -= 1
    return np.cumsum(change[:-1]) > 0


def _each_text(size: int, finish: Callable[[pa.RecordBatch, list], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, at = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(raw, at)
            texts = []
            for i, marks in enumerate(batch.column("marks").to_pylist()):
                own = slice(first[i], first[i + 1])
                gone = repeated_words(first[i + 1] - first[i], marks, size)
                texts.append((raw[at[i] : at[i + 1]].tobytes(), starts[own] - at[i], ends[own] - at[i], gone))
            yield finish(batch, texts)

    return run


def repeated_digests(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text has no words.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256``, of the words left, joined by single spaces.
    """

    def finish(batch: pa.RecordBatch, texts: list) -> pa.RecordBatch:
        kept = [b" ".join([raw[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)]) for raw, starts, ends, gone in texts]
        return pa.record_batch([batch.column("doc_id"), pa.array([len(g) for *_, g in texts], pa.int64()), pa.array([int(g.sum()) for *_, g in texts], pa.int64()),
                                pa.array([hashlib.sha256(k).hexdigest() for k in kept])], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    marked = _with_marks(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), mark_repeated(docs, size))
    return marked.select("doc_id", "text", "marks").mapInArrow(_each_text(size, finish), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut repeated passages of at least ``size`` words out of ``text``; other columns stay.

    What is left of a text keeps its white space; texts without such a passage are
    unchanged, and one that consists of them becomes empty.
    """
    columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)]
    names, at = docs.columns, docs.columns.index("text")

    def finish(batch: pa.RecordBatch, texts: list) -> pa.RecordBatch:
        left = []
        for old, (raw, starts, ends, gone) in zip(batch.column("text").is_null().to_pylist(), texts, strict=True):
            cuts = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            parts, done = [], 0
            for a, b in cuts.reshape(-1, 2).tolist():
                parts.append(raw[done : starts[a]])
                done = starts[b] if b < len(starts) else ends[b - 1]
            left.append(None if old else b"".join([*parts, raw[done:]]).decode())
        return pa.record_batch([*batch.columns[: at], pa.array(left, pa.string()), *batch.columns[at + 1 : len(names)]], names=names)

    marked = _with_marks(docs.select(*columns, F.col("text"), F.xxhash64("text").alias("text_key")), mark_repeated(docs, size))
    return marked.select(*[f"c{i}" for i in range(len(columns))], "text", "marks").mapInArrow(_each_text(size, finish), docs.schema)
