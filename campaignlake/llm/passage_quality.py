"""Quality scores by attention over passages: a document is judged by the passages that matter.

Labels say whether a document is good, not where it is bad. Each passage is encoded on its own; a gated attention
layer, learned from the documents' labels alone, weighs the encodings, and the weighted average gives the score.
One page of junk in a long text can so decide, and the weights tell where it is.

A passage is described by its look, which needs no vocabulary and holds for many languages: how often each kind of
character follows each other kind, how long words and lines are, and how much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.samples import bounded_sample, held_out
from campaignlake.llm.textbytes import IS_SPACE, LOWER, ByteHashes, TextSlice, sequence_hashes, text_slices, word_bounds

PASSAGE_WORDS = 64
#: A longer text has longer passages, not more, which bounds what training takes.
MOST_PASSAGES = 64
ENCODED = 16
ATTENTION = 8
#: Labels are held out by a checksum of the id: one part of ``FOLDS``.
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_FROM = 0.7

#: Kinds of characters whose order is counted; all others are the last kind.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"\"'()-", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS))
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes)] = _k
_N_KINDS = len(_KINDS) + 1
FEATURES = _N_KINDS**2 + 5


class Passages(NamedTuple):
    """Features of all passages of a slice, one row each, and the text of each."""

    features: np.ndarray
    text: np.ndarray


class Model(NamedTuple):
    """Scale of the features, the encoder, the two attention gates and their weights, and the final layer."""

    middle: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]


def _repeated(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Whether each value was there before, in the same text or passage."""
    order = np.lexsort((values, within))
    again = np.zeros(len(values), np.bool_)
    again[order[1:]] = (np.diff(values[order].view(np.int64)) == 0) & (np.diff(within[order]) == 0)
    return again


def passages(text: TextSlice) -> Passages:
    """Cut texts into passages of about equal length and describe each. A text without words has none."""
    begins, ends = word_bounds(text, ~IS_SPACE)
    row = np.searchsorted(text.starts, begins, "right") - 1
    per_row = np.bincount(row, minlength=text.n_rows)
    parts = np.minimum(-(-per_row // PASSAGE_WORDS), MOST_PASSAGES)
    first_part, n = np.cumsum(parts) - parts, int(parts.sum())
    if not n:
        return Passages(np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64))
    nth = np.arange(len(begins)) - (np.cumsum(per_row) - per_row)[row]
    passage = first_part[row] + nth * parts[row] // per_row[row]
    words = np.bincount(passage, minlength=n)

    first_word = np.cumsum(words) - words
    starts, stops = begins[first_word], ends[first_word + words - 1]
    size = stops - starts
    at = np.arange(size.sum()) + np.repeat(starts - (np.cumsum(size) - size), size)
    kinds = _KIND[text.data[at]]
    inside = np.repeat(np.arange(n), size)
    pair = (inside[:-1] * _N_KINDS + kinds[:-1]) * _N_KINDS + kinds[1:]
    pairs = np.bincount(pair[inside[:-1] == inside[1:]], minlength=n * _N_KINDS**2).reshape(n, -1)

    hashes = ByteHashes(LOWER[text.data]).of(begins, ends)
    sequences = sequence_hashes(hashes, 3)
    share = lambda flags: np.bincount(passage[: len(flags)], flags, minlength=n) / words
    lines = np.bincount(inside[text.data[at] == 10], minlength=n)
    described = np.stack([
        np.log1p(words), size / words / 8, np.log1p(words / (1 + lines)),
        share(_repeated(hashes, passage)), share(_repeated(sequences, row[: len(sequences)]) if len(sequences) else np.zeros(0)),
    ], 1)
    return Passages(np.hstack([np.sqrt(pairs / np.maximum(size, 1)[:, None]), described]).astype(np.float32), np.repeat(np.arange(text.n_rows), parts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encodings, gates, attention and averages. ``first`` is where each text's passages begin."""
    encode, tangent, gate, attend, _ = weights
    h = np.tanh(x @ encode[:-1] + encode[-1])
    t, g = np.tanh(h @ tangent), _sigmoid(h @ gate)
    urge = (t * g) @ attend
    size = np.diff(np.append(first, len(x)))
    a = np.exp(urge - np.repeat(np.maximum.reduceat(urge, first), size))
    a /= np.repeat(np.add.reduceat(a, first), size)
    return h, t, g, a, np.add.reduceat(a[:, None] * h, first), size


def _gradient(weights: tuple[np.ndarray, ...], x: np.ndarray, first: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
    _, tangent, gate, attend, final = weights
    h, t, g, a, z, size = _forward(weights, x, first)
    error = (_sigmoid(z @ final[:-1] + final[-1]) - good) / len(good)
    on_z = np.repeat(error, size)[:, None] * final[:-1]
    pull = (on_z * h).sum(1)
    urge = a * (pull - np.repeat(np.add.reduceat(a * pull, first), size))
    on_t, on_g = urge[:, None] * attend * g * (1 - t * t), urge[:, None] * attend * t * g * (1 - g)
    on_h = (a[:, None] * on_z + on_t @ tangent.T + on_g @ gate.T) * (1 - h * h)
    return [np.vstack([x.T @ on_h, on_h.sum(0)]), h.T @ on_t, h.T @ on_g, (t * g).T @ urge, np.append(z.T @ error, error.sum())]


def train(found: Passages, good: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01, decay: float = 0.01, seed: int = 3) -> Model:
    """Learn all layers together from the label of each text (1: good), by gradient descent with momentum (Adam)."""
    known, first = np.unique(found.text, return_index=True)
    good = good[known].astype(np.float64)
    middle, spread = found.features.mean(0), found.features.std(0) + 0.02
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES + 1, ENCODED), (ENCODED, ATTENTION), (ENCODED, ATTENTION), (ATTENTION,), (ENCODED + 1,)]
    weights = [rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes]
    share = np.clip(good.mean(), 0.01, 0.99)
    weights[-1][-1] = np.log(share / (1 - share))
    x, size = _scaled(found.features, middle, spread), np.diff(np.append(first, len(found.text)))
    moved, swung = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    steps = 0
    for epoch in range(epochs):
        order = rng.permutation(len(known))
        for start in range(0, len(order), batch):
            some = order[start : start + batch]
            ends = np.cumsum(size[some])
            rows = np.arange(ends[-1]) + np.repeat(first[some] - (ends - size[some]), size[some])
            steps += 1
            for k, slope in enumerate(_gradient(tuple(weights), x[rows], ends - size[some], good[some])):
                moved[k] += 0.1 * (slope - moved[k])
                swung[k] += 0.001 * (slope**2 - swung[k])
                step = moved[k] / (1 - 0.9**steps) / (np.sqrt(swung[k] / (1 - 0.999**steps)) + 1e-8)
                weights[k] = weights[k] - rate * (1 - epoch / epochs) * (step + decay * weights[k])
    return Model(middle, spread, tuple(w.astype(np.float32) for w in weights))


def _scaled(features: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - middle) / spread, -6, 6)


def score(model: Model, found: Passages, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Score of each text, 0 for one without passages, and attention of each passage."""
    scores = np.zeros(n_texts)
    if not len(found.text):
        return scores, np.zeros(0)
    known, first = np.unique(found.text, return_index=True)
    *_, attention, average, _ = _forward(model.weights, _scaled(found.features, model.middle, model.spread), first)
    final = model.weights[-1]
    scores[known] = _sigmoid(average.astype(np.float64) @ final[:-1] + final[-1])
    return scores, attention


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 6000) -> Model:
    """Train on about ``most`` labelled texts outside the held-out fold. Tasks describe the passages of whole texts."""
    known = labels.where(~held_out(id_col, FOLDS, HELD_OUT_FOLD) & F.col("quality").isNotNull())
    known = known.select(id_col, (F.col("quality") > 0).cast("int").alias("_good"))
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(bounded_sample(known, id_col, most)), id_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = passages(part)
                of = pa.array(found.text + part.first_row)
                features = pa.FixedSizeListArray.from_arrays(pa.array(found.features.ravel()), FEATURES).cast(pa.list_(pa.float32()))
                nth = pa.array(np.arange(len(found.text)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(2).take(of), nth, features], ["id", "good", "nth", "features"])

    kind = rows.schema[id_col].dataType.simpleString()
    described = rows.select(id_col, "_text", "_good").mapInArrow(describe, f"id {kind}, good int, nth long, features array<float>")
    table = described.toArrow().sort_by([("id", "ascending"), ("nth", "ascending")])
    if not table.num_rows:
        return Model(np.zeros(FEATURES), np.ones(FEATURES), tuple(np.zeros(s, np.float32) for s in ((FEATURES + 1, 1), (1, 1), (1, 1), (1,), (2,))))
    text = table["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first = np.unique(text, return_index=True)
    features = np.concatenate([c.values.to_numpy()[c.offsets[0].as_py() : c.offsets[-1].as_py()] for c in table["features"].chunks])
    return train(Passages(features.reshape(-1, FEATURES), text), table["good"].to_numpy()[first])


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``(id_col, held_out, score, predicted, passages, weighed_most)``.

    ``predicted`` is 1 from a score of ``GOOD_FROM``. ``weighed_most`` is the passage, from 0, with the highest
    attention. Null, empty and wordless texts have no passages, a score of 0 and a null there. Repeated rows get
    equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                found = passages(part)
                scores, attention = score(shared.value, found, part.n_rows)
                n = np.bincount(found.text, minlength=part.n_rows)
                order = np.lexsort((attention, found.text))
                top = np.full(part.n_rows, -1)
                top[found.text[order]] = order - (np.cumsum(n) - n)[found.text[order]]
                rows = batch.slice(part.first_row, part.n_rows)
                columns = [pa.array(scores), pa.array((scores >= GOOD_FROM).astype(np.int32)), pa.array(n), pa.array(top, mask=n == 0)]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *columns], [id_col, "held_out", "score", "predicted", "passages", "weighed_most"])

    rows = docs.select(id_col, held_out(id_col, FOLDS, HELD_OUT_FOLD).alias("held_out"), docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{id_col}` {kind}, held_out boolean, score double, predicted int, passages long, weighed_most long")
