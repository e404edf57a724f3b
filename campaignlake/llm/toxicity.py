"""Toxicity scores from a linear model over averaged subword vectors.

A word is the bag of its character n-grams, so a misspelt or newly coined insult shares most of its
vectors with the ones seen in training. A passage is the average of its words, and a document is as
toxic as its worst passage, so one insult counts as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.samples import bounded_sample, held_out
from campaignlake.llm.textbytes import IS_ALNUM, LOWER, ByteHashes, TextSlice, text_slices, word_bounds

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
PASSAGE_WORDS = 8
#: Texts that a subword would need to count half as much as its share of toxic texts says.
PRIOR_TEXTS = 5
#: Evidence up to this much is taken for chance.
LEAST_EVIDENCE = 0.7
#: Share of a training sample that toxic texts fill where they are rarer, as far as there are enough.
TOXIC_SHARE = 0.25

#: Lower-case bytes of words; all others become a space, which marks where words begin and end.
_FOLDED = np.where(IS_ALNUM, LOWER, 32).astype(np.uint8)


class Model(NamedTuple):
    """Subword vectors, the direction from clean to toxic, and its offset."""

    vectors: np.ndarray
    direction: np.ndarray
    offset: float

    def gram_scores(self) -> np.ndarray:
        """What each subword adds; with it, averaging vectors and applying the linear layer is one look-up."""
        return (self.vectors @ self.direction).astype(np.float32)


class _Passages(NamedTuple):
    """Subwords of a slice by length, the word of each, and the passage and text of each word."""

    grams: np.ndarray
    word_of_gram: np.ndarray
    weight_of_word: np.ndarray
    passage_of_word: np.ndarray
    text_of_passage: np.ndarray


def _passages(text: TextSlice) -> _Passages:
    spaced = np.full(len(text.data) + 2 * text.n_rows + 1, 32, np.uint8)  # a space on both sides of every text
    rows = np.repeat(np.arange(text.n_rows), np.diff(text.starts))
    spaced[np.arange(len(text.data)) + 2 * rows + 1] = _FOLDED[text.data]
    starts = text.starts + 2 * np.arange(text.n_rows + 1)
    begins, ends = word_bounds(TextSlice(0, spaced, np.append(starts[:-1], len(spaced))), IS_ALNUM)
    hashes = ByteHashes(spaced)
    grams, words = [], []
    for k, length in enumerate(GRAM_LENGTHS):
        count = np.maximum(ends - begins + 2 - length + 1, 0)  # with the spaces around the word
        first = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(begins - 1 - first, count)
        grams.append(((hashes.of(at, at + length) + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int32))
        words.append(np.repeat(np.arange(len(begins), dtype=np.int32), count))
    row = np.searchsorted(starts, begins, "right") - 1
    per_row = np.bincount(row, minlength=text.n_rows)
    nth = np.arange(len(begins)) - (np.cumsum(per_row) - per_row)[row]
    parts = -(-per_row // PASSAGE_WORDS)  # passages of a text are about equally long
    first_part = np.cumsum(parts) - parts
    passage = first_part[row] + nth * parts[row] // np.maximum(per_row[row], 1)
    size = np.bincount(passage, minlength=parts.sum())
    in_word = np.bincount(np.concatenate(words), minlength=len(begins))
    weight = 1 / (np.maximum(size, PASSAGE_WORDS // 2)[passage] * np.maximum(in_word, 1))
    return _Passages(
        np.concatenate(grams), np.concatenate(words), weight, passage, np.repeat(np.arange(text.n_rows), parts)
    )


def _passage_scores(p: _Passages, gram_scores: np.ndarray) -> np.ndarray:
    of_word = np.bincount(p.word_of_gram, gram_scores[p.grams], minlength=len(p.passage_of_word)) * p.weight_of_word
    return np.bincount(p.passage_of_word, of_word, minlength=len(p.text_of_passage))


def _worst(p: _Passages, scores: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest passage score (0 without a word) and that passage (-1)."""
    order = np.lexsort((scores, p.text_of_passage))
    last = np.flatnonzero(np.diff(p.text_of_passage[order], append=-1))
    score, passage = np.zeros(n_texts), np.full(n_texts, -1)
    score[p.text_of_passage[order[last]]] = scores[order[last]]
    passage[p.text_of_passage[order[last]]] = order[last]
    return score, passage


def _evidence(batches: list[tuple[_Passages, np.ndarray]], share: float) -> np.ndarray:
    """How much likelier toxic a text is for holding a subword, as a logarithm drawn to 0 where texts are few."""
    found = np.zeros((2, BUCKETS))
    for p, label in batches:
        text_of_gram = p.text_of_passage[p.passage_of_word[p.word_of_gram]]
        in_text = np.unique(p.grams.astype(np.int64) * len(label) + text_of_gram)
        for k in (0, 1):
            found[k] += np.bincount(in_text[label[in_text % len(label)] == k] // len(label), minlength=BUCKETS)
    evidence = np.log((found[1] + PRIOR_TEXTS * share) / (found.sum(0) + PRIOR_TEXTS) / share)
    return np.sign(evidence) * np.maximum(np.abs(evidence) - LEAST_EVIDENCE, 0)


def _fit_line(scores: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one score."""
    middle, spread = scores.mean(), scores.std() + 1e-9
    x = np.stack([(scores - middle) / spread, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-weights @ x))
        slope = x @ (label - chance) - 0.1 * weights
        weights += np.linalg.solve((x * (chance * (1 - chance))) @ x.T + 0.1 * np.eye(2), slope)
    return float(weights[0] / spread), float(weights[1] - weights[0] * middle / spread)


def train(texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, epochs: int = 5, rate: float = 20.0, seed: int = 1) -> Model:
    """Learn vectors and the linear layer together by gradient descent on each text's worst passage.

    Vectors start from how often toxic texts hold a subword. The gradient of a passage's average reaches
    all its subwords alike, so a step needs one total per subword, whatever the number of dimensions.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros((BUCKETS, 1), np.float32), np.ones(1, np.float32), 4.0 if len(texts) and toxic.min() else -4.0)
    rng = np.random.default_rng(seed)
    batches = [(_passages(part), toxic[part.first_row : part.first_row + part.n_rows]) for part in text_slices(texts, 1 << 18)]
    evidence = _evidence(batches, toxic.mean())
    vectors = rng.normal(0, 0.01, (BUCKETS, dimensions)) * (evidence[:, None] != 0)
    vectors[:, 0] = evidence
    direction = np.eye(dimensions)[0]
    for epoch in range(epochs + 1):
        gram_scores = vectors @ direction
        worst = np.concatenate([_worst(p, _passage_scores(p, gram_scores), len(label))[0] for p, label in batches])
        slope, offset = _fit_line(worst, toxic)
        direction = direction * slope
        if epoch == epochs:
            break
        for k in rng.permutation(len(batches)):
            p, label = batches[k]
            worst, passage = _worst(p, _passage_scores(p, vectors @ direction), len(label))
            error = np.zeros(len(p.text_of_passage))
            known = passage >= 0
            error[passage[known]] = (1 / (1 + np.exp(-worst - offset)) - label)[known]
            step = np.bincount(p.grams, (error[p.passage_of_word] * p.weight_of_word)[p.word_of_gram], minlength=BUCKETS)
            toward = vectors.T @ step
            vectors -= rate * step[:, None] * direction / (direction @ direction)
            direction = direction - rate / 200 * toward
    return Model(vectors.astype(np.float32), direction.astype(np.float32), offset)


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 8000) -> Model:
    """Train on about ``most`` labelled texts outside the held-out fold.

    Toxic texts fill at least ``TOXIC_SHARE`` of a sample, or all of them are in it. The offset is then
    corrected to their share of all labels, so that scores stay chances.
    """
    known = labels.where(~held_out(id_col) & F.col("toxic").isNotNull()).select(id_col, F.col("toxic").cast("int").alias("_toxic"))
    n, n_toxic = known.agg(F.count("*"), F.count_if(F.col("_toxic") == 1)).first()
    chosen, surplus = known, 0.0
    if n > most:
        toxic = min(n_toxic, max(round(most * TOXIC_SHARE), most * n_toxic // n))
        parts = [(F.col("_toxic") == 1, toxic), (F.col("_toxic") != 1, most - toxic)]
        chosen = reduce(DataFrame.unionAll, [bounded_sample(known.where(kind), id_col, size) for kind, size in parts])
        clean = min(n - n_toxic, most - toxic)
        if toxic and clean:
            surplus = float(np.log(toxic / clean) - np.log(n_toxic / (n - n_toxic)))
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(chosen), id_col)
    table = rows.select(id_col, "_text", "_toxic").toArrow().sort_by([(id_col, "ascending")])
    model = train(pa.concat_arrays(table["_text"].chunks or [pa.array([], pa.string())]), table["_toxic"].to_numpy())
    return model._replace(offset=model.offset - surplus)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``(id_col, held_out, score, predicted)``, where ``predicted`` is 1 from a score of 0.5.

    A null text, an empty one and one without words get the model's offset alone, which is a low score.
    Repeated rows get equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.gram_scores(), model.offset))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_scores, offset = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for part in text_slices(batch.column(2)):
                p = _passages(part)
                worst, _ = _worst(p, _passage_scores(p, gram_scores), part.n_rows)
                scores.append(1 / (1 + np.exp(-worst - offset)))
            found = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                [id_col, "held_out", "score", "predicted"],
            )

    rows = docs.select(id_col, held_out(id_col).alias("held_out"), docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, held_out boolean, score double, predicted int")
