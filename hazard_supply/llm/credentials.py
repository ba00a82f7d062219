"""Secrets in texts: fixed patterns, and values whose guessing cost gives them away.

Assignments, access keys and long hex strings are found by pattern.  Beyond them,
a value that follows a word such as "password" is a secret when it would take
many guesses: the cheapest way to write it as words, dates, repeats, keyboard
walks and brute-force spans is found by dynamic programming.  Words are those
that many texts of the corpus use; other letters are guessed one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.llm.words import slices
from hazard_supply.session import configure

KINDS = ("assign", "access", "hex", "guess")
_ANY_CASE = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ANY_CASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: The word may be part of a name such as DB_PASSWORD or secret_key_2; up to eight parts may follow it.
_CONTEXT = re.compile(r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)|secret|token|api[ _-]?key|credentials?)(?![A-Za-z0-9])(?:[_-]++[A-Za-z0-9]++){0,8}+_*+["']?\s*(?:is|was|:|=|->)\s*(["']?)([!-~]{8,})""", _ANY_CASE)
#: Where a quoted value ends: at a quote that is not escaped and has no further part of the value behind it.
_CLOSING = {quote: re.compile(rf"(?<!\\){quote}(?![^\s,;:.)\]}}>])") for quote in "\"'"}
_LONG_RUN = re.compile(r"(.)\1{32,}")
_CUES = ("pass", "secret", "token", "api", "credential")

#: Common passwords and words in them, most frequent first.
COMMON_WORDS = (
    "password pass admin welcome login letmein monkey dragon master hello qwerty shadow sunshine princess football "
    "secret summer winter spring autumn love test user root default changeme example company server database"
).split()
_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
#: Words that follow "password is" and the like in prose; a small corpus may not show that they are words.
PROSE_WORDS = frozenset(
    "accepted active already always available because between cached changed checked compromised configured correct created deleted "
    "different disabled displayed empty enabled encrypted entered exactly expired exposed forgotten generated going hashed ignored "
    "important incorrect invalid issued leaked longer looked mandatory matched missing necessary needed never obtained optional "
    "passed placed printed private protected provided public received rejected removed replaced requested required returned revoked "
    "safely saved shared simply something sometimes stolen stored supplied undefined unknown updated usually validated verified without written wrong".split())
#: Rows of a keyboard and of the alphabet, along which walks run.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in WALKS for a, b in zip(row, row[1:], strict=False)} | {b + a for row in WALKS for a, b in zip(row, row[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d")
_ANY_WORD = 5.0  # log10 guesses for a word of the corpus that is not among the common ones
_MOST_WORDS = 10**5  # words taken from the corpus; as many guesses find each of them
_FEWEST_TEXTS = 5  # texts that use a word at least
_HELD = 1 << 18  # words counted in memory before they are passed on
_LETTERS = re.compile(r"[^\W\d_]+")


def guess_cost(value: str, words: Set[str] = frozenset(), enough: float = float("inf")) -> float:
    """Least log10 number of guesses over all ways to cut the value into spans.

    ``words`` are lower-case words that a guesser knows besides the built-in ones.
    Once the cost is sure to reach ``enough``, the rest of the value is not read.
    """
    value = _LONG_RUN.sub(lambda run: run[1] * 32, value)  # a longer run is hardly more to guess
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n
    for i in range(n):
        # No span is longer than 32, so every way to write the value has a cut among the next 32 places.
        if i % 32 == 0 and (least := min(best[i : i + 32])) >= enough:
            return least
        base = best[i] + (log10(2) if i else 0)
        run = walk = True
        letters = value[i].isalpha()
        options = {i + 1: 1.0 if value[i].isdigit() else log10(26) if letters else log10(33)}
        if date := _DATE.match(value, i):
            options[date.end()] = 4.6 if date.end() - i > 4 else 2.1
        for j in range(i + 1, min(n, i + 32)):
            run, walk, letters = run and low[j] == low[i], walk and low[j - 1 : j + 1] in _NEXT, letters and value[j].isalpha()
            size = j + 1 - i
            if size >= 3 and (run or walk):
                options[j + 1] = log10(95 * size)
            elif letters and size >= 3 and ((word := low[i : j + 1]) in _RANK or word in words or word in PROSE_WORDS):
                shape = 0 if value[i + 1 : j + 1].islower() else 0.5 if value[i : j + 1].isupper() else 0.4 * size
                options[j + 1] = min(options.get(j + 1, 99), log10(1 + _RANK.get(word, 10**_ANY_WORD)) + shape)
            if not (run or walk or letters):
                break
        for end, cost in options.items():
            best[end] = min(best[end], base + cost)
    return best[n]


def find_secrets(text: str, guesses: float = 10.0, words: Set[str] = frozenset()) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` by start, then kind, in code points.

    A value in a credential context that costs at least ``10 ** guesses``
    guesses is of kind ``guess``, unless a span of another kind covers all of it.
    ``words`` are known to the guesser.
    """
    low = text.lower()
    found = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    if any(cue in low for cue in _CUES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        fixed = list(found)
        for m in _CONTEXT.finditer(text):
            closing = m[1] and _CLOSING[m[1]].search(m[2])
            value = (m[2][: closing.start()] if closing else m[2]).rstrip(".,;:!?)\"'")
            start, end = m.start(2), m.start(2) + len(value)
            if len(value) >= 8 and not any(a <= start and end <= b for a, b, _ in fixed) and guess_cost(value, words, guesses) >= guesses:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def words_of(text: str) -> set[str]:
    """Lower-case words of 3 to 32 letters a-z, without values that follow a credential word."""
    low = text.lower()
    if any(cue in low for cue in _CUES):
        low = _CONTEXT.sub(" ", low)
    return {word for word in _LETTERS.findall(low) if 3 <= len(word) <= 32 and word.isascii()}


def corpus_words(docs: DataFrame) -> frozenset[str]:
    """The words that most texts use: at most 100,000, each in 5 texts or more.

    Words that as many texts use are taken or left together.
    """
    configure(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(words_of(text or ""))
                if len(seen) >= _HELD:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
                    seen.clear()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counts = (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= _FEWEST_TEXTS).checkpoint())
    least, taken = None, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        taken += words
        if taken > _MOST_WORDS:
            break
        least = n
    return frozenset(r.word for r in counts.where(F.col("n") >= least).select("word").collect()) if least else frozenset()


def scan_secrets(docs: DataFrame) -> DataFrame:
    """List the secrets of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty.  Returns one row per input row: ``doc_id``, ``text_key`` (hash
    of the text) and ``secrets``, an array of ``(start, end, kind)`` by start.
    """
    schema = "doc_id long, text_key long, secrets array<struct<start: int, end: int, kind: string>>"
    words = docs.sparkSession.sparkContext.broadcast(corpus_words(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(text or "", words=words.value)]
                     for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(spans, kind)],
                                  names=["doc_id", "text_key", "secrets"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by ``[kind]``; all other columns stay as they are."""
    words = docs.sparkSession.sparkContext.broadcast(corpus_words(docs))

    def hide(text: str) -> str:
        out, at = [], 0
        for start, end, kind in find_secrets(text, words=words.value):
            if end > at:
                out += [text[at : max(at, start)], f"[{kind}]"]
                at = end
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            clean = [text and hide(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of each fixed kind per text, and all spans as one string.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of
    the spans of the fixed kinds) and ``spans``, written ``kind:start:end`` and
    joined by commas.
    """
    found = scan_secrets(docs)
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    fixed = "filter(secrets, s -> s.kind != 'guess')"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(joined.format(fixed)), 256).alias("base_sha256"), F.expr(joined.format("secrets")).alias("spans"))
