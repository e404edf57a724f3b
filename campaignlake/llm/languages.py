"""Languages of texts, as mixtures: a text may hold several, and its own n-grams say in which shares.

Each short run of letters-only words gets a likelihood per language from character n-grams. Expectation
maximisation then estimates the text's language shares, and a language stays in the text's set only if
it makes the text likelier by more than a penalty for its presence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.samples import bounded_sample_by_kind, held_out
from campaignlake.llm.textbytes import LOWER, ByteHashes, TextSlice, text_slices

GRAM = 4
BUCKETS = 1 << 16
#: Bytes of text that speak for one language together.
RUN_BYTES = 48
ROUNDS = 8
#: What a further language must add to a text's log-likelihood.
PENALTY = 12.0

_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_FOLDED = np.where(_IS_LETTER, LOWER, 32).astype(np.uint8)


class Model(NamedTuple):
    languages: list[str]
    #: Log-likelihood of each n-gram bucket by language.
    grams: np.ndarray


def _grams(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that hold a letter and lie in one text, and where each begins."""
    folded = _FOLDED[text.data]
    buckets = (ByteHashes(folded).windows(GRAM) % np.uint64(BUCKETS)).astype(np.int64)
    letters = np.concatenate([[0], np.cumsum(folded != 32)])
    kept = letters[GRAM:] > letters[:-GRAM] if len(buckets) else np.zeros(0, np.bool_)
    for back in range(1, GRAM):
        edge = text.starts[1:-1] - back
        kept[edge[(edge >= 0) & (edge < len(kept))]] = False
    at = np.flatnonzero(kept)
    return buckets[at], at


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 20_000) -> Model:
    """Count n-grams in about ``most`` texts of every language outside the held-out fold, or in all if there are fewer."""
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull()).select(
        id_col, F.col(lang_col).cast("string").alias("_lang"), F.col(text_col).cast("string").alias("_text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for part in text_slices(batch.column(1)):
                buckets, at = _grams(part)
                row = np.searchsorted(part.starts, at, "right") - 1 + part.first_row
                for lang in set(languages[part.first_row : part.first_row + part.n_rows]):
                    found = np.bincount(buckets[languages[row] == lang], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            held = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(found[held])], ["lang", "bucket", "n"])

    counted = bounded_sample_by_kind(known, id_col, "_lang", most).select("_lang", "_text").mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = table["lang"].to_numpy(zero_copy_only=False).astype(str)
    languages = sorted(set(names))
    counts = np.full((len(languages), BUCKETS), 0.1)
    np.add.at(counts, (np.searchsorted(languages, names), table["bucket"].to_numpy()), table["n"].to_numpy())
    return Model(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _likelihood(runs: np.ndarray, text_of_run: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by text, and the texts' log-likelihoods under them."""
    n = len(allowed)
    first = np.searchsorted(text_of_run, np.arange(n))
    size = np.bincount(text_of_run, minlength=n)
    shares = allowed / allowed.sum(1, keepdims=True)
    top = runs.max(1, keepdims=True)
    scaled = np.exp(runs - top) + 1e-30
    for _ in range(ROUNDS):
        weight = scaled * shares[text_of_run]
        total = weight.sum(1)
        shares = np.add.reduceat(weight / total[:, None], first) / size[:, None]
    total = np.log((scaled * shares[text_of_run]).sum(1)) + top[:, 0]
    return shares, np.add.reduceat(total, first)


def mixtures(runs: np.ndarray, text_of_run: np.ndarray, n_texts: int) -> np.ndarray:
    """Language shares of each text, from the log-likelihood of its runs by language.

    Every text needs a run. Languages leave one by one, the least present first, as long as the text's
    likelihood without them falls by less than the penalty.
    """
    allowed = np.ones((n_texts, runs.shape[1]))
    shares, fit = _likelihood(runs, text_of_run, allowed)
    going = np.arange(n_texts)
    for _ in range(runs.shape[1] - 1):
        fewer = allowed[going].copy()
        fewer[np.arange(len(going)), np.where(fewer > 0, shares[going], 2).argmin(1)] = 0
        chosen = np.isin(text_of_run, going)
        less, less_fit = _likelihood(runs[chosen], np.searchsorted(going, text_of_run[chosen]), fewer)
        better = less_fit > fit[going] - PENALTY
        going, fewer = going[better], fewer[better]
        allowed[going], shares[going], fit[going] = fewer, less[better], less_fit[better]
        if not len(going):
            break
    return shares


def _predict(text: TextSlice, model: Model) -> tuple[list[str], np.ndarray, list[str]]:
    names, scores = np.full(text.n_rows, "und", object), np.zeros(text.n_rows)
    sets = np.full(text.n_rows, "", object)
    buckets, at = _grams(text)
    text_of_gram = np.searchsorted(text.starts, at, "right") - 1
    has_letter = np.zeros(text.n_rows, np.bool_)
    ascii_letter = _IS_LETTER[text.data] & (text.data < 128)
    has_letter[np.searchsorted(text.starts, np.flatnonzero(ascii_letter), "right") - 1] = True
    for k in np.flatnonzero(~has_letter & (np.diff(text.starts) > 0)):  # other scripts, or no letter at all
        has_letter[k] = any(map(str.isalpha, text.data[text.starts[k] : text.starts[k + 1]].tobytes().decode(errors="replace")))
    if len(at) and model.languages:
        run = (at - text.starts[text_of_gram]) // RUN_BYTES
        edges = np.flatnonzero(np.diff(text_of_gram, prepend=-1) | np.diff(run, prepend=-1))
        # N-grams overlap, so each carries only a part of its own evidence.
        runs = np.stack([np.add.reduceat(grams[buckets], edges) for grams in model.grams], 1) / GRAM
        present, text_of_run = np.unique(text_of_gram[edges], return_inverse=True)
        shares = mixtures(runs.astype(np.float64), text_of_run, len(present))
        names[present] = np.array(model.languages, object)[shares.argmax(1)]
        scores[present] = shares.max(1)
        sets[present] = [",".join(np.array(model.languages)[row > 0]) for row in shares]
    unread = has_letter & (names == "und")  # letters too few for an n-gram
    if model.languages:
        names[unread], scores[unread] = model.languages[0], 1 / len(model.languages)
    names[~has_letter], scores[~has_letter], sets[~has_letter] = "und", 0, ""
    return list(names), np.clip(scores, 0, 1), list(sets)


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find each whole text's languages: ``(id_col, held_out, lang_pred, score, languages)``.

    ``lang_pred`` is the language with the largest share of the text, ``score`` that share, and
    ``languages`` all languages of the text, comma-joined. A text that is null, empty or without any
    letter is ``und`` with a score of 0. Repeated rows get equal results, other columns are ignored,
    and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                rows = batch.slice(part.first_row, part.n_rows)
                names, scores, sets = _predict(part, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(names, pa.string()), pa.array(scores), pa.array(sets, pa.string())],
                    [id_col, "held_out", "lang_pred", "score", "languages"],
                )

    rows = docs.select(id_col, held_out(id_col).alias("held_out"), docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, held_out boolean, lang_pred string, score double, languages string")
