"""Token counts of texts of any length under a SentencePiece model.

Huge texts are encoded in overlapping chunks.  Two neighbouring chunks are
spliced at a place inside their overlap where both have a token boundary that no
merge can cross: between two characters that no piece of the vocabulary holds
side by side.  Where an overlap has no such place, the first chunk is doubled
until there is one, so that the work stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hazard_supply.llm.words import slices

_SPACE = "▁"  # how the vocabulary writes a space


class ChunkCounter:
    """Counts tokens, encoding at most ``chunk`` characters at once where it can."""

    def __init__(self, model: bytes, chunk: int = 1 << 14, overlap: int = 256):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        written = [p for i, p in enumerate(pieces) if not self.model.is_byte(i) and not self.model.is_control(i)]
        self.joined = {p[i : i + 2] for p in written for i in range(len(p) - 1)}
        # Characters of each piece; of the byte pieces of one character, the first counts.
        self.chars = np.array([len(p) if not self.model.is_byte(i) else 0x80 > (b := int(p[3:5], 16)) or b >= 0xC0
                               for i, p in enumerate(pieces)], np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def _starts(self, text: str, ids: list[int]) -> np.ndarray | None:
        """Where each token starts in the text; None if the model rewrites it."""
        ends = np.cumsum(self.chars[ids]) - 1  # the model puts a space in front
        return np.concatenate([[-1], ends[:-1]]) if len(ids) and ends[-1] == len(text) else None

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        plans = []
        for text in texts:
            step = self.chunk - self.overlap
            long = len(text) > self.chunk
            plans.append([(i, min(len(text), i + self.chunk)) for i in range(0, len(text) - self.overlap, step)] if long else [(0, len(text))])
        encoded = iter(self._encode([text[a:b] for text, plan in zip(texts, plans, strict=True) for a, b in plan]))
        return [self._spliced(text, [(a, b, next(encoded)) for a, b in plan]) for text, plan in zip(texts, plans, strict=True)]

    def _cut(self, text: str, places: np.ndarray, a: int, end: int) -> int | None:
        """The first of the places inside ``text[a:end]`` that no merge can cross."""
        written = text[a:end].replace(" ", _SPACE)
        if self.model.normalize(text[a:end]) != _SPACE + written:  # the vocabulary sees other characters
            return None
        return next((p for p in map(int, places) if p > a and written[p - a - 1 : p - a + 1] not in self.joined), None)

    def _spliced(self, text: str, chunks: list[tuple[int, int, list[int]]]) -> int:
        (start, end, ids), total, done = chunks[0], 0, 0  # tokens before ``done`` of the first are counted
        one = self._starts(text[start:end], ids) if len(chunks) > 1 else None
        for a, b, following in chunks[1:]:
            if b <= end:  # inside a chunk that was widened
                continue
            two = self._starts(text[a:b], following)
            common = [] if one is None or two is None else np.intersect1d(
                one[np.searchsorted(one, a - start) :] + start, two[: np.searchsorted(two, end - a)] + a)
            cut = self._cut(text, common, a, end)
            if cut is None:
                end = min(len(text), max(b, 2 * end - start))
                (ids,) = self._encode([text[start:end]])
                one = self._starts(text[start:end], ids)
                if done:  # the part already counted ends at a boundary that stays
                    if one is None:
                        return len(self._encode([text])[0])
                    done = int(np.searchsorted(one + start, kept))
                continue
            total += int(np.searchsorted(one + start, cut)) - done
            start, end, ids, one, kept = a, b, following, two, cut
            done = int(np.searchsorted(two + a, cut))
        return total + len(ids) - done


@cache
def _counter(model: bytes) -> ChunkCounter:
    return ChunkCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Count bytes and tokens of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty.  ``model`` is the content of a SentencePiece model file.
    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = pa.array(counter.count(texts), pa.int64())
            size = pa.array([len(text.encode()) for text in texts], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), size, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", counted.n_tokens > limit)
