"""Periodic runs: stretches of a text that say the same words over and over.

Boilerplate, menus and broken generators repeat a phrase many times in a row. A run is such a stretch at its
full extent, with the length of the phrase as its period. Runs are found with a dictionary of basic factors:

* For lengths 1, 2, 4, ... every word sequence of that length gets a name; equal sequences of one text have equal
  names. A sequence's name follows from those of its halves, and sequences that occur once drop out for good.
* A sequence that comes back twice at one distance, no farther than its own length, proposes the distance as a
  period. All the places of a run propose it, one after another, so that the first and the last of them show
  where the run begins and ends.
* Each period belongs to one length only, the first that is no shorter, so each run is found once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.textbytes import IS_SPACE, ByteHashes, TextSlice, mixed, text_slices, word_bounds

#: A run says its phrase at least so often. Periods are sure to be found from four times on.
LEAST_TIMES = 4
LEAST_WORDS = 6

_SPACED = np.where(IS_SPACE, 32, np.arange(256)).astype(np.uint8)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _find_runs(words: np.ndarray, longest: int) -> _Runs:
    """All runs of a sequence of word names, of which no part with a run is longer than ``longest``."""
    name, places, keys, size = np.full(len(words), -1), np.arange(len(words)), words, 1
    found = [np.zeros((3, 0), np.int64)]
    while len(places) and 2 * size < longest:
        order = np.argsort(keys, kind="stable")
        at, again = places[order], np.diff(keys[order]) == 0
        apart = np.diff(at)
        steady = again[1:] & again[:-1] & (apart[1:] == apart[:-1]) & (apart[1:] <= size) & (2 * apart[1:] > size)
        first, period = at[:-2][steady], apart[:-1][steady]
        order = np.lexsort((first, period))
        first, period = first[order], period[order]
        begins = np.ones(len(first), np.bool_)
        begins[1:] = (np.diff(first) != 1) | (np.diff(period) != 0)
        last = first[np.roll(begins, -1)]
        first, period = first[begins], period[begins]
        found.append(np.stack([first, last - first + 2 * period + size, period]))

        known = np.append(again, False) | np.insert(again, 0, False)
        name[:] = -1
        name[at[known]] = np.insert(np.cumsum(~again), 0, 0)[known]
        places = np.flatnonzero((name[:-size] >= 0) & (name[size:] >= 0))
        keys = (name[places] << 32) | name[places + size]
        size *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    order = order[(length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period))[order]]
    return _Runs(start[order], length[order], period[order])


def _collapse(text: TextSlice) -> list[pa.Array]:
    """Words, runs and remaining text of each row."""
    begins, ends = word_bounds(text, ~IS_SPACE)
    row = np.searchsorted(text.starts, begins, "right") - 1
    n_words = np.bincount(row, minlength=text.n_rows)
    first_word = np.cumsum(n_words) - n_words
    names = ByteHashes(text.data).of(begins, ends) ^ mixed(row.astype(np.uint64))  # no run goes on in the next text
    runs = _find_runs(names.view(np.int64), int(n_words.max()))

    surplus = np.zeros(len(begins) + 1, np.int64)
    np.add.at(surplus, runs.start + runs.period, 1)
    np.add.at(surplus, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(surplus)[:-1] == 0)
    # A kept word takes the white space after it along, if another one follows.
    follows = np.append(row[kept][1:] == row[kept][:-1], False)[: len(kept)]
    inside = np.zeros(len(text.data) + 2, np.int8)
    inside[begins[kept]] += 1
    inside[ends[kept] + follows] -= 1
    inside = np.cumsum(inside[: len(text.data)], dtype=np.int8) > 0
    size = np.zeros(len(text.data) + 1, np.int64)
    np.cumsum(inside, out=size[1:])
    wide = pa.py_buffer(size[text.starts])
    left = pa.LargeStringArray.from_buffers(text.n_rows, wide, pa.py_buffer(_SPACED[text.data[inside]]))

    run_row = row[runs.start]
    offsets = np.searchsorted(run_row, np.arange(text.n_rows + 1)).astype(np.int32)
    fields = [pa.array(x) for x in (runs.start - first_word[run_row], runs.length, runs.period)]
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
    return [pa.array(n_words), listed, left.cast(pa.string())]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every periodic run and keep its first phrase only: ``(id_col, n_words, runs, text)``.

    ``runs`` lists ``(start, length, period)`` in words, by start and then period. A run has at least
    ``LEAST_WORDS`` words and says its phrase ``LEAST_TIMES`` times; its period is the smallest one, and no
    neighbouring word continues it. ``text`` has the words that are left, one space apart. Null, empty and
    wordless texts have no runs and an empty text. Repeated rows get equal results, rows without an id are kept,
    other columns are ignored, and an empty table gives an empty result.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids = batch.column(0).slice(part.first_row, part.n_rows)
                yield pa.RecordBatch.from_arrays([ids, *_collapse(part)], [id_col, "n_words", "runs", "text"])

    rows = docs.select(id_col, docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return rows.mapInArrow(collapse, f"`{id_col}` {kind}, n_words long, runs array<{run}>, text string")


def report_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Sum up each text's runs: their number, the one that repeats most often, and checksums.

    Of runs that repeat equally often the first one counts, and of those the one with the shorter period. A text
    without runs has nulls there.
    """
    often = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n")))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapsed.withColumn("_often", often).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_often.s")).alias("start"),
        F.col("_often.n").alias("length"),
        (-F.col("_often.p")).alias("period"),
        F.expr("1000 * _often.n div -_often.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
