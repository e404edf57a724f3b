"""Removal of long byte strings that occur more than once in a corpus, exactly.

A suffix array would order the suffixes of all texts and find repeated strings side by side. Only their
first ``width`` bytes matter here, so this is a radix sort that stops there, most significant digit
first: suffixes that differ in a digit part for good, and a bucket of one is done.

Suffixes go through the passes in runs instead of one by one. The first digit of a suffix is the string
of ``DIGIT`` bytes with the smallest hash among those in its first ``width`` bytes. Neighbouring
suffixes mostly share that very string, and equal ones have equal digits at equal places. The second
digit is all that a run's suffixes cover: runs equal in it are equal throughout. Only runs that share
the first digit but not the second are taken apart into single suffixes for the last pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.textbytes import ByteHashes, TextSlice, text_slices

DIGIT = 40
#: Different runs of one bucket that a single task compares. Those of larger buckets are dealt out by suffix.
COMPARED_TOGETHER = 2000

_PLACE = np.uint64((1 << 28) - 1)


def _runs(text: TextSlice, width: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share their first digit: text, start, count, first digit and second digit."""
    hashes = ByteHashes(text.data)
    digits = hashes.windows(DIGIT)
    span = width - DIGIT + 1
    if len(digits) < span:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    least = (digits & ~_PLACE) | np.arange(len(digits), dtype=np.uint64)  # ties go to the first place
    covered = 1
    while 2 * covered <= span:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < span:
        least = np.minimum(least[: covered - span], least[span - covered :])
    place = (least & _PLACE).astype(np.int64)
    row = np.repeat(np.arange(text.n_rows), np.diff(text.starts))[: len(place)]
    inside = np.arange(len(place)) + width <= text.starts[row + 1]
    new = np.ones(len(place), np.bool_)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new & inside)
    ends = np.searchsorted(np.flatnonzero(new | ~inside), starts, "right")
    ends = np.append(np.flatnonzero(new | ~inside), len(place))[ends]
    row = row[starts]
    return (
        row,
        starts - text.starts[row],
        ends - starts,
        digits[place[starts]].view(np.int64),
        hashes.of(starts, ends + width - 1).view(np.int64),
    )


def _suffixes(strings: pa.Array, counts: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the ``width`` bytes at the first ``counts`` places of each string, and the string of each."""
    for part in text_slices(strings):
        n = counts[part.first_row : part.first_row + part.n_rows]
        string = np.repeat(np.arange(part.n_rows), n)
        at = part.starts[string] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield part.first_row + string, at - part.starts[string], ByteHashes(part.data).of(at, at + width)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return starts[np.append(0, apart)], ends[np.append(apart - 1, len(ends) - 1)]


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Places of all strings of ``width`` bytes that start anywhere else too: ``(id, start, end)``.

    ``texts`` has columns ``id`` and ``text``. Spans of one text may overlap.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                row, *columns = _runs(part, width)
                ids = batch.column(0).take(pa.array(row + part.first_row))
                start, count, first, second = map(pa.array, columns)
                yield pa.RecordBatch.from_arrays(
                    [ids, start.cast(pa.int32()), count.cast(pa.int32()), first.cast(pa.int64()), second.cast(pa.int64())],
                    ["id", "start", "n", "first", "second"],
                )

    all_runs = texts.mapInArrow(runs, f"id {id_type}, start int, n int, first long, second long")
    shared = all_runs.groupBy("first").count().where("count > 1").select("first")
    left = all_runs.join(shared, "first", "left_semi").checkpoint()

    different = left.groupBy("first", "second").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("run"))
    equal = left.join(different.where("copies > 1").select("first", "second"), ["first", "second"], "left_semi")
    found = equal.select("id", "start", (F.col("start") + F.col("n") + (width - 1)).alias("end"))

    buckets = different.groupBy("first").agg(F.count("*").alias("runs")).where("runs > 1")
    wanted = different.join(buckets, "first").groupBy(F.col("run.id").alias("id")).agg(
        F.collect_list(F.struct("first", "runs", "run.start", "run.n")).alias("wanted")
    )

    # A left join, like the one that removes the spans: both then read one shuffle of the texts.
    strings = (
        texts.join(wanted, "id", "left")
        .where("wanted is not null")
        .select("id", F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("bytes"), F.explode("wanted").alias("run"))
        .select(
            F.col("run.first").alias("first"),
            F.col("run.runs").alias("runs"),
            F.struct(
                "id",
                F.col("run.start").alias("start"),
                F.col("run.n").alias("n"),
                F.substring("bytes", F.col("run.start") + 1, F.col("run.n") + (width - 1)).alias("bytes"),
            ).alias("string"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            for k in range(0, len(lists), 500):  # whole buckets
                rows = lists.slice(k, 500).flatten()
                ids, starts, counts, strings = (rows.field(c) for c in range(4))
                parts = list(_suffixes(strings.cast(pa.large_binary()).view(pa.large_string()), counts.to_numpy(), width))
                string, at, hashes = (np.concatenate([p[c] for p in parts]) for c in range(3))
                _, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
                again = often[which] > 1
                string, start = string[again], starts.to_numpy()[string[again]] + at[again]
                first = np.ones(len(start), np.bool_)
                first[1:] = (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1)
                last = np.append(first[1:], True)[: len(start)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(string[first])), pa.array(start[first].astype(np.int32)), pa.array((start[last] + width).astype(np.int32))],
                    ["id", "start", "end"],
                )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, counts, strings = (batch.column(0).field(c) for c in range(4))
            for string, at, hashes in _suffixes(strings.cast(pa.large_binary()).view(pa.large_string()), counts.to_numpy(), width):
                start = (starts.to_numpy()[string] + at).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(string)), pa.array(start), pa.array(hashes.view(np.int64))], ["id", "start", "suffix"])

    small = strings.where(F.col("runs") <= COMPARED_TOGETHER).groupBy("first").agg(F.collect_list("string").alias("strings"))
    large = strings.where(F.col("runs") > COMPARED_TOGETHER).select("string").mapInArrow(deal, f"id {id_type}, start int, suffix long")
    often = large.groupBy("suffix").count().where("count > 1")
    dealt = large.join(often, "suffix", "left_semi").select("id", "start", (F.col("start") + width).alias("end"))
    return found.unionAll(small.select("strings").mapInArrow(compare, f"id {id_type}, start int, end int")).unionAll(dealt)


def remove_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Returns ``(id_col, n_bytes, spans, kept)``: ``spans`` are the removed runs as ``(start, end)`` in
    bytes, as long as possible, and ``kept`` the remaining bytes, joined. Strings lie within one text,
    but the other place may be in the same text and may overlap. A null text is an empty one. Rows that
    share an id must be copies of one text, which then is a repeat of itself; a row without an id is kept
    whole. Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(texts, width).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), 1 << 22):
                sizes, spans, kept = np.diff(part.starts), [], []
                rows = batch.slice(part.first_row, part.n_rows)
                content = part.data.tobytes()
                for k, (start, end) in enumerate(zip(rows.column(2), rows.column(3), strict=True)):
                    text = content[part.starts[k] : part.starts[k + 1]]
                    if start.is_valid:
                        first, last = _merged(start.values.to_numpy(), end.values.to_numpy())
                        spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
                        edges = zip([0, *last.tolist()], [*first.tolist(), len(text)], strict=True)
                        text = b"".join(text[a:b] for a, b in edges)
                    else:
                        spans.append([])
                    kept.append(text)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), pa.array(spans, kind), pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "id", "left").mapInArrow(remove, schema)
