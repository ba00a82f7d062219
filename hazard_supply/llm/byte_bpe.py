"""Byte-level BPE over long texts: encode pieces of a text and join them as a monoid.

The split pattern reads from left to right without looking back, so only the
last two matches of a piece can change when more text follows (an apostrophe and
a letter may become 're), and matching falls back into step as soon as one new
match ends where an old one did.  Joining two
encoded pieces therefore re-encodes a window around their boundary, which
grows until such a place is found; all ids outside it are final.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from hazard_supply.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_FINAL = 3  # a match that ends so many characters before the text does stays when more text follows
_LONG = 10_000
_LONG_RUN = regex.compile(rf"\p{{White_Space}}{{{_LONG},}}")


class Encoding(tiktoken.Encoding):
    """Splits and encodes texts with white space of any length.

    The look-ahead of the split pattern exhausts the matcher's stack on very long
    runs of white space.  Such a run is one match, less its last character where
    more text follows, so it is cut out here and encoded unsplit.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        super().__init__("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.special_text = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None

    def encode_ordinary(self, text: str) -> list[int]:
        """Ids of the text; strings of special tokens are ordinary text."""
        ids, done = [], 0
        for run in _LONG_RUN.finditer(text) if len(text) >= _LONG else ():
            end = run.end() - (run.end() < len(text))
            ids += super().encode_ordinary(text[done : run.start()]) + self.unsplit.encode_ordinary(text[run.start() : end])
            done = end
        return ids + super().encode_ordinary(text[done:])

    def encode_special(self, text: str) -> list[int]:
        """Ids of the text; strings of special tokens become those tokens."""
        if len(text) < _LONG or not self.special_text:
            return self.encode(text, allowed_special="all")
        parts = self.special_text.split(text)  # every second part is a special token
        return [i for k, part in enumerate(parts) for i in ([self.encode_single_token(part)] if k % 2 else self.encode_ordinary(part))]


def rank_file(content: bytes) -> Encoding:
    """An encoding from a rank file: a base64 token and its id on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}
    return Encoding(ranks, {})


def byte_level_json(content: bytes) -> Encoding:
    """An encoding from a byte-level BPE tokenizer file whose ids follow its merge order.

    Such files write each byte as a printable character: bytes that are
    printable stand for themselves, the others follow from U+0100 on.
    """
    described = json.loads(content)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return Encoding(ranks, special)


@dataclass
class Encoded:
    """A text, its ids, and where its last two matches of the split pattern start."""

    text: str
    ids: list[int]
    open: int


class TreeEncoder:
    """Encodes texts of any length in pieces of at most ``leaf`` characters."""

    def __init__(self, encoding: Encoding, leaf: int = 1 << 15):
        self.encoding, self.leaf = encoding, leaf
        self.pattern = regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text) if len(text) <= self.leaf else self._tree(text).ids

    def decode(self, ids: list[int]) -> bytes:
        """Decode halves and concatenate them."""
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _tree(self, text: str) -> Encoded:
        if len(text) > self.leaf:
            half = len(text) // 2
            return self.join(self._tree(text[:half]), self._tree(text[half:]))
        return Encoded(text, self.encoding.encode_ordinary(text), self._open(text))

    def _open(self, text: str) -> int:
        return ([0, 0] + [m.start() for m in self.pattern.finditer(text)])[-2]

    def _ids(self, text: str, end: int) -> list[int]:
        """Ids of the matches up to ``end``, split as they are when the rest of the text follows."""
        return [i for m in takewhile(lambda m: m.end() <= end, self.pattern.finditer(text)) for i in self.encoding.unsplit.encode_ordinary(m[0])]

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """Encode the joined text from two encoded parts."""
        if not left.text or not right.text:
            return left if left.text else right
        open_part, reach = left.text[left.open :], 64
        text = left.text + right.text
        kept = left.ids[: len(left.ids) - len(self.encoding.encode_ordinary(open_part))]
        while reach < len(right.text):
            near = right.text[:reach]
            window = open_part + near
            own = {m.end() for m in self.pattern.finditer(near) if m.end() + _FINAL <= reach}
            common = next((m.end() for m in self.pattern.finditer(window)
                           if m.end() + _FINAL <= len(window) and m.end() - len(open_part) in own), None)
            if common is not None and (cut := common - len(open_part)) <= right.open:
                return Encoded(text, kept + self._ids(window, common) + right.ids[len(self._ids(near, cut)) :], len(left.text) + right.open)
            reach *= 4
        tail = text[left.open :]
        return Encoded(text, kept + self.encoding.encode_ordinary(tail), left.open + self._open(tail))


@cache
def _encoder(content: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file(content))


def encode_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text and return digests of both directions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty.  ``ranks`` is the content of a rank file.  Returns one row
    per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded bytes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = encoder.encode(text or "")
                rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            n, encoded, decoded = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(encoded), pa.array(decoded)],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
