"""Toxicity of texts: a small recurrent network over all overlapping windows.

Each word enters with what it and its characters said about labelled texts: the
evidence of the whole word, and the strongest evidence of its shorter and longer
byte sequences, which carry over to words never seen.  A gated recurrent network
reads each window in both directions, attention pools its states, and a text
scores as high as its worst window.  Everything is trained in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazard_supply.llm.words import gram_hashes, hash_spans, slices, text_bytes, word_bounds
from hazard_supply.session import configure

_SIZE = 1 << 20  # places of hashed words and byte sequences
_GRAMS = (5, 7)  # bytes in a sequence, counting the space around a word
_WINDOW, _STEP, _HIDDEN = 24, 12, 8
_PRIOR = 4.0  # texts that count for the average before any evidence
_LETTERS = np.ones(256, bool)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = False
_LETTER = r"[0-9A-Za-z\x80-\U0010ffff]"
_LONGEST = 1024  # letters in a word; longer runs, as in scripts without spaces, are cut
_OVERLONG = re.compile(f"({_LETTER}{{{_LONGEST}}})(?={_LETTER})")
_PORTION = 100 * _STEP  # words of a text that are scored at a time


def _next_words(n: int) -> re.Pattern[str]:
    return re.compile(f"(?:(?:(?!{_LETTER})[\\x00-\\x7f])*+{_LETTER}++){{{n}}}+")


_NEXT = {n: _next_words(n) for n in (_STEP, _STEP + 1, _PORTION)}


def portions(text: str) -> Iterator[str]:
    """Cut a text into overlapping portions that together have exactly its windows."""
    text, start = _OVERLONG.sub(r"\1 ", text.lower()), 0
    while len(text) - start > _PORTION and (whole := _NEXT[_PORTION].match(text, start)) and _NEXT[_STEP + 1].match(text, whole.end()):
        yield text[start : _NEXT[_STEP].match(text, whole.end()).end()]
        start = whole.end()
    yield text[start:]


def _places(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash places of words and of byte sequences, first bytes of words, first words of lower-case texts.

    A sequence that reaches past its word has place 0, which never holds evidence.
    """
    raw, at = text_bytes(pa.array([f" {text} " for text in texts], pa.large_string()))
    raw = np.where(_LETTERS[raw], raw, np.uint8(32))
    starts, ends, first = word_bounds(raw, at, _LETTERS)
    places = [(hash_spans(raw, starts, ends) % np.uint64(_SIZE - 1)).astype(np.int64) + 1]
    owner_end = np.zeros(len(raw), np.int64)
    if len(starts):
        owner_end[starts[0] - 1 :] = np.repeat(ends, np.diff(np.append(starts - 1, len(raw))))
    position = np.arange(len(raw))
    for size in _GRAMS:
        inside = np.flatnonzero(position + size <= owner_end + 1)
        place = np.zeros(len(raw), np.int64)
        place[inside] = (gram_hashes(raw, size)[inside] % np.uint64(_SIZE - 1)).astype(np.int64) + 1
        places.append(place)
    return places, starts, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Evidence tables and network weights."""

    evidence: np.ndarray  # by kind of input and place
    weights: dict[str, np.ndarray]

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest window score of each text, in memory that doesn't grow with its length."""
        out, some, owners, size = np.zeros(len(texts)), [], [], 0
        for i, text in enumerate(texts):
            for portion in portions(text):
                some.append(portion)
                owners.append(i)
                size += len(portion)
                if size > 1 << 20:
                    np.maximum.at(out, owners, self._score(some))
                    some, owners, size = [], [], 0
        if some:
            np.maximum.at(out, owners, self._score(some))
        return out

    def _score(self, texts: list[str]) -> np.ndarray:
        places, starts, first = _places(texts)
        inputs = word_inputs([table[p] for table, p in zip(self.evidence, places, strict=True)], starts)
        windows, of_text = cut_windows(inputs, first)
        scores = np.concatenate([_forward(self.weights, windows[i : i + 2048])["p"] for i in range(0, len(windows), 2048)])
        return np.maximum.reduceat(scores, of_text)


def word_inputs(evidence: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
    """One row per word, and an empty one at the end that pads windows."""
    out = np.zeros((len(starts) + 1, len(evidence)), np.float32)
    if len(starts):
        out[:-1, 0] = evidence[0]
        for k, values in enumerate(evidence[1:], 1):
            out[:-1, k] = np.maximum.reduceat(values, starts - 1)
    return out


def cut_windows(inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows, and the index of each text's first one.  An empty text has one."""
    counts = np.maximum(1, -(-(np.diff(first) - _WINDOW) // _STEP) + 1)
    of_text = np.cumsum(counts) - counts
    start = np.repeat(first[:-1], counts) + _STEP * (np.arange(counts.sum()) - np.repeat(of_text, counts))
    at = start[:, None] + np.arange(_WINDOW)
    return inputs[np.where(at < np.repeat(first[1:], counts)[:, None], at, len(inputs) - 1)], of_text


def _forward(w: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """States of both directions, attention and score of each window."""
    n, steps, _ = x.shape
    out = {"h": np.zeros((2, steps + 1, n, _HIDDEN), np.float32), "g": np.empty((2, steps, n, 3 * _HIDDEN), np.float32)}
    for d in range(2):
        given = np.ascontiguousarray((x if d == 0 else x[:, ::-1]).transpose(1, 0, 2)) @ w[f"x{d}"] + w[f"b{d}"]
        for t in range(steps):
            h = out["h"][d, t]
            gates = _sigmoid(given[t, :, : 2 * _HIDDEN] + h @ w[f"h{d}"])
            new = 2 * _sigmoid(2 * (given[t, :, 2 * _HIDDEN :] + (gates[:, _HIDDEN:] * h) @ w[f"c{d}"])) - 1
            out["h"][d, t + 1] = h + gates[:, :_HIDDEN] * (new - h)
            out["g"][d, t] = np.concatenate([gates, new], axis=1)
    both = np.concatenate([out["h"][0, 1:], out["h"][1, :0:-1]], axis=2)
    focus = both @ w["focus"]
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = (focus[:, :, None] * both).sum(axis=0)
    return out | {"both": both, "focus": focus, "pooled": pooled, "p": _sigmoid(pooled @ w["out"] + w["bias"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss by backpropagation through time."""
    f = _forward(w, x)
    n, steps, _ = x.shape
    error = (f["p"] - y) / n
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["out"], grad["bias"] = f["pooled"].T @ error, np.array([error.sum()], np.float32)
    to_pooled = error[:, None] * w["out"]
    to_focus = f["focus"] * ((f["both"] * to_pooled).sum(2) - (f["pooled"] * to_pooled).sum(1))
    grad["focus"] = np.einsum("tn,tnh->h", to_focus, f["both"])
    to_both = f["focus"][:, :, None] * to_pooled + to_focus[:, :, None] * w["focus"]
    for d in range(2):
        own = to_both[:, :, :_HIDDEN] if d == 0 else to_both[::-1, :, _HIDDEN:]
        given, carried = x if d == 0 else x[:, ::-1], np.zeros((n, _HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            h, (z, r, new) = f["h"][d, t], np.split(f["g"][d, t], 3, axis=1)
            total = own[t] + carried
            to_new = total * z * (1 - new * new)
            back = to_new @ w[f"c{d}"].T
            gates = np.concatenate([total * (new - h) * z * (1 - z), back * h * r * (1 - r)], axis=1)
            grad[f"c{d}"] += (r * h).T @ to_new
            grad[f"h{d}"] += h.T @ gates
            both = np.concatenate([gates, to_new], axis=1)
            grad[f"x{d}"] += given[:, t].T @ both
            grad[f"b{d}"] += both.sum(0)
            carried = total * (1 - z) + back * r + gates @ w[f"h{d}"].T
    return grad


def train(texts: list[str], toxic: list[int], steps: int = 1200, seed: int = 5) -> Model:
    """Fit evidence and network to labelled texts.

    The label is that of a whole text, so each step learns from the windows that
    scored highest in theirs when last looked at.  While learning, a text's own label is taken out of
    the evidence it meets, as a new text has none there.
    """
    y, random = np.array(toxic, np.int64), np.random.default_rng(seed)
    texts = [_OVERLONG.sub(r"\1 ", text.lower()) for text in texts]
    counts = np.zeros((2, 1 + len(_GRAMS), _SIZE), np.float32)
    for text, label in zip(texts, toxic, strict=True):
        for kind, place in enumerate(_places([text])[0]):
            counts[label, kind, np.unique(place)] += 1
    share = (y.sum() + 1) / (len(y) + 2)

    def evidence(clean: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.log((bad + _PRIOR * share) / (clean + _PRIOR * (1 - share)) * (1 - share) / share)

    windows = []
    for text, label in zip(texts, toxic, strict=True):  # read again, as keeping all places would take much memory
        places, starts, first = _places([text])
        found = [np.where(p > 0, evidence(counts[0, k, p] - (1 - label), counts[1, k, p] - label), 0) for k, p in enumerate(places)]
        windows.append(cut_windows(word_inputs(found, starts), first)[0])
    table = evidence(counts[0], counts[1]).astype(np.float32)
    table[:, 0] = 0

    shapes = {"focus": (2 * _HIDDEN,), "out": (2 * _HIDDEN,), "bias": (1,)}
    for d in range(2):
        shapes |= {f"x{d}": (1 + len(_GRAMS), 3 * _HIDDEN), f"b{d}": (3 * _HIDDEN,), f"h{d}": (_HIDDEN, 2 * _HIDDEN), f"c{d}": (_HIDDEN, _HIDDEN)}
    w = {k: (random.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
    mean, square = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}
    everything, of = np.concatenate(windows), np.cumsum([0] + [len(v) for v in windows])[:-1]
    worst = np.array([int(v.max(2).sum(1).argmax()) for v in windows])
    for step in range(1, steps + 1):
        if step % (steps // 4) == 0:
            scores = np.concatenate([_forward(w, everything[i : i + 4096])["p"] for i in range(0, len(everything), 4096)])
            worst = np.array([int(scores[a : a + len(v)].argmax()) for a, v in zip(of, windows, strict=True)])
        batch = random.integers(0, len(y), 128)
        for k, g in _gradients(w, everything[of[batch] + worst[batch]], y[batch].astype(np.float32)).items():
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
            w[k] = (w[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return Model(table, w)


def train_on(docs: DataFrame, labels: DataFrame, most: int = 4000, longest: int = 20_000) -> Model | None:
    """Train on at most ``most`` labelled texts, leaving out those of over ``longest`` characters.

    ``labels`` has ``doc_id`` and ``toxic``.  The sample is fixed by a hash of the
    doc_id.  Returns None where no text has a label.
    """
    known = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    # The sample has at most ``most`` rows, so it can go to every task.
    rows = (docs.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .orderBy("doc_id", "text", "toxic").limit(most).collect())
    return train([r.text for r in rows], [r.toxic for r in rows]) if rows else None


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """Score every whole text between 0 and 1.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a null
    text is empty.  Returns one row per input row: ``doc_id``, ``text_key`` (hash
    of the text) and ``score``, which is 0 without a model.
    """
    shared = configure(docs.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            scores = shared.value.score(texts) if shared.value else np.zeros(len(texts))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(scores.astype(np.float64))],
                                  names=["doc_id", "text_key", "score"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(run, "doc_id long, text_key long, score double")


def drop_toxic(docs: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """Keep the rows whose text scores below the threshold, with all their columns.

    A null text is scored as an empty one.  Repeated rows stay repeated, and
    without a model all rows stay.
    """
    shared = configure(docs.sparkSession).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(shared.value.score(texts) < threshold)) if shared.value else batch

    return docs.mapInArrow(run, docs.schema)
