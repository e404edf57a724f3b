"""Benchmark texts found inside training documents, with a positional inverted index.

The index is sharded by document: every task indexes the documents it reads, so no posting crosses the
network, and the benchmark's terms are looked up in every shard. A phrase starts from the postings of
its rarest term there, which are then intersected with those of its other terms, each list moved by the
term's place in the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.textbytes import IS_ALNUM, LOWER, ByteHashes, TextSlice, text_slices, word_bounds

#: Consecutive words of an item that count as its trace. An item with fewer words is one window.
WINDOW_WORDS = 13
#: Benchmark text that is searched for at once. A larger benchmark is taken in several blocks.
BLOCK_BYTES = 16 << 20


def _words(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and the text of each."""
    begins, ends = word_bounds(text, IS_ALNUM)
    return ByteHashes(LOWER[text.data]).of(begins, ends), np.searchsorted(text.starts, begins, "right") - 1


class Phrases(NamedTuple):
    """Windows of benchmark items: their terms as numbers of ``vocabulary``, or -1 after the last."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    item: np.ndarray


def phrases_of(texts: pa.Array, width: int = WINDOW_WORDS) -> Phrases:
    hashes, rows, lengths, items = [np.zeros((0, width), np.uint64)], [], [], []
    for part in text_slices(texts):
        words, row = _words(part)
        size = np.bincount(row, minlength=part.n_rows)
        first = np.cumsum(size) - size
        count = np.where(size, np.maximum(size - width + 1, 1), 0)
        item = np.repeat(np.arange(part.n_rows), count)
        start = first[item] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(size[item], width)
        hashes.append(np.append(words, np.zeros(width, np.uint64))[start[:, None] + np.arange(width)])
        lengths.append(length)
        items.append(item + part.first_row)
    lengths, items = np.concatenate([[], *lengths]).astype(np.int64), np.concatenate([[], *items]).astype(np.int64)
    table = np.concatenate(hashes)
    inside = np.arange(width) < lengths[:, None]
    vocabulary = np.unique(table[inside])
    return Phrases(vocabulary, np.where(inside, np.searchsorted(vocabulary, table), -1), lengths, items)


class PositionalIndex:
    """Postings of some documents: for every term of a vocabulary its places among all their words."""

    def __init__(self, text: TextSlice, vocabulary: np.ndarray):
        words, self.text_of_word = _words(text)
        place = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == words if len(vocabulary) else np.zeros(len(words), np.bool_)
        self.term_of_word = np.where(known, place, -2)
        at = np.flatnonzero(known)
        self.places = at[np.argsort(place[at], kind="stable")]
        self.counts = np.bincount(place[at], minlength=len(vocabulary))
        self.firsts = np.cumsum(self.counts) - self.counts

    def _rarest(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose terms all occur, once for each posting of the rarest; its place; the terms' order by rarity."""
        often = np.append(self.counts, np.iinfo(np.int64).max)[phrases.terms]
        least = often.min(1) if len(often) else np.zeros(0, np.int64)
        possible = np.flatnonzero(least)
        order = np.argsort(often[possible], 1)
        term = phrases.terms[possible, order[:, 0]]
        count = self.counts[term]
        phrase = np.repeat(np.arange(len(possible)), count)
        posting = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + self.firsts[term][phrase]
        return possible[phrase], self.places[posting], order[phrase]

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that occur word by word, and the place of each one's first word."""
        phrase, place, order = self._rarest(phrases)
        start = place - order[:, 0]
        inside = (start >= 0) & (start + phrases.lengths[phrase] <= len(self.text_of_word))
        phrase, start, order = phrase[inside], start[inside], order[inside]
        same = self.text_of_word[start] == self.text_of_word[start + phrases.lengths[phrase] - 1]
        phrase, start, order = phrase[same], start[same], order[same]
        for k in range(1, phrases.terms.shape[1]):
            term = phrases.terms[phrase, order[:, k]]
            met = (term < 0) | (self.term_of_word[np.minimum(start + order[:, k], len(self.term_of_word) - 1)] == term)
            phrase, start, order = phrase[met], start[met], order[met]
        return phrase, start

    def near(self, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases all of whose terms stand, in any order, within ``reach`` words of a rarest one, and its place."""
        phrase, place, order = self._rarest(phrases)
        n = len(self.text_of_word) + 1
        keys = self.term_of_word[self.places] * n + self.places
        text_first = np.searchsorted(self.text_of_word, self.text_of_word[place])
        text_end = np.searchsorted(self.text_of_word, self.text_of_word[place], "right")
        low, high = np.maximum(place - reach, text_first), np.minimum(place + reach + 1, text_end)
        met = np.ones(len(phrase), np.bool_)
        for k in range(1, phrases.terms.shape[1]):
            term = phrases.terms[phrase, order[:, k]]
            met &= (term < 0) | (np.searchsorted(keys, term * n + low) < np.searchsorted(keys, term * n + high))
        return phrase[met], place[met]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The benchmark's ids (as text) and texts, in blocks of about ``BLOCK_BYTES``."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        table = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        yield tuple(pa.concat_arrays([pa.array([], pa.string()), *table[c].cast(pa.string()).chunks]) for c in ("item", "text"))


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
    reach: int = 0,
) -> DataFrame:
    """Find benchmark windows in whole documents: ``(id_col, n_words, hits, items)``, a row per document.

    ``hits`` lists the matching places as ``(start, end)`` in words, and ``items`` the ids of the items
    they come from, as text. A match is exact, or with ``reach`` one where all of a window's words stand
    within so many words of its rarest, in any order. Rows with the same id count as one document. A null
    or empty text has no words and matches nothing; neither does an item without words.
    """
    spark = docs.sparkSession
    rows = docs.select(id_col, docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, starts array<long>, ends array<long>, items array<string>"

    def search(block) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases, names = block.value
            for batch in batches:
                for part in text_slices(batch.column(1)):
                    index = PositionalIndex(part, phrases.vocabulary)
                    phrase, start = index.near(phrases, reach) if reach else index.exact(phrases)
                    end = start + (1 if reach else phrases.lengths[phrase])
                    row = index.text_of_word[start]
                    order = np.argsort(row, kind="stable")
                    cuts = pa.array(np.searchsorted(row[order], np.arange(part.n_rows + 1)), pa.int32())
                    n_words = np.bincount(index.text_of_word, minlength=part.n_rows)
                    base = np.searchsorted(index.text_of_word, np.arange(part.n_rows))[row]
                    lists = [(start - base)[order], (end - base)[order]]
                    found = names.take(pa.array(phrases.item[phrase][order]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(part.first_row, part.n_rows),
                            pa.array(n_words),
                            *[pa.ListArray.from_arrays(cuts, pa.array(x, pa.int64())) for x in lists],
                            pa.ListArray.from_arrays(cuts, found),
                        ],
                        [id_col, "n_words", "starts", "ends", "items"],
                    )

        return rows.mapInArrow(match, schema)

    blocks = _blocks(benchmark, item_col, benchmark_text_col)
    searched = [search(spark.sparkContext.broadcast((phrases_of(texts), names))) for names, texts in blocks]
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return (
        reduce(DataFrame.unionAll, searched)
        .groupBy(id_col)
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(spans)))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )


def judge_contamination(matches: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Add ``n_hit``, the words inside any match, and ``contaminated``: whether they are ``least_share`` or more."""
    hit = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], hit["end"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    share = F.col("n_hit") >= F.lit(least_share).cast("decimal(9,6)") * F.col("n_words")
    return matches.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & share)
