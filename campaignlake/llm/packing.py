"""Packing tokenized documents into sequences of a fixed capacity.

The packing is planned for the whole corpus at once on the number of pieces of each length, a table
that never has more rows than the capacity. Pieces then find their places by their rank among those
of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.llm.pieces import WordCoder, kept_in_worker
from campaignlake.llm.textbytes import text_slices

#: Pieces of one length that are ranked together in one group.
RANKED_TOGETHER = 200_000


class Placement(NamedTuple):
    """Pieces of ``length`` with ranks from ``first`` up to ``last``: ``per_sequence`` to a sequence, side by side."""

    length: int
    first: int
    last: int
    sequence: int
    per_sequence: int
    offset: int


class _Plan:
    def __init__(self, capacity: int):
        self.capacity, self.placements, self.sequences = capacity, [], 0
        self.gaps: list[int] = []  # sorted
        self.open: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, how many)
        self.placed: dict[int, int] = {}

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        first = self.placed.get(length, 0)
        self.placements.append(Placement(length, first, first + count, sequence, each, offset))
        self.placed[length] = first + count

    def leave(self, gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in self.open:
                self.open[gap] = []
                insort(self.gaps, gap)
            self.open[gap].append((sequence, count))

    def start(self, count: int, lengths: list[int]) -> None:
        offset = 0
        for length in lengths:
            self.put(length, count, self.sequences, 1, offset)
            offset += length
        self.leave(self.capacity - offset, self.sequences, count)
        self.sequences += count

    def fit(self, length: int, count: int) -> None:
        """Give ``count`` pieces the smallest gaps that take them, and new sequences once none does."""
        while count:
            k = bisect_left(self.gaps, length)
            if k == len(self.gaps):
                need = -(-count // (self.capacity // length))
                self.leave(self.capacity, self.sequences, need)
                self.sequences += need
                continue
            gap = self.gaps[k]
            sequence, free = self.open[gap].pop()
            if not self.open[gap]:
                del self.open[gap], self.gaps[k]
            each = gap // length
            full = min(free, count // each)
            offset = self.capacity - gap
            if full:
                self.put(length, full * each, sequence, each, offset)
                self.leave(gap - each * length, sequence, full)
                self.leave(gap, sequence + full, free - full)
                count -= full * each
            else:
                self.put(length, count, sequence, count, offset)
                self.leave(gap - count * length, sequence, 1)
                self.leave(gap, sequence + 1, free - 1)
                count = 0


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Plan few sequences for ``counts[length]`` pieces of each length.

    Pieces longer than a third of the capacity meet at most in pairs: the longest takes the longest
    partner that still fits. The smaller ones then fill the gaps, longest first, each the tightest gap.
    """
    plan, left = _Plan(capacity), dict(counts)
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        k = bisect_left(large, capacity - longest + 1) - 1
        if k < 0:
            plan.start(left[longest], [longest])
            large.pop()
            continue
        partner = large[k]
        pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if pairs:
            plan.start(pairs, [longest, partner])
            left[longest] -= pairs
            left[partner] -= pairs
        elif partner == longest:  # one without its like: a shorter partner, if any
            plan.start(1, [longest, large[k - 1]] if k else [longest])
            left[longest] = 0
            if k:
                left[large[k - 1]] -= 1
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        plan.fit(length, left[length])
    return plan.placements


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize texts and cut those longer than ``capacity``: ``(id_col, piece, start, length, ids_crc32, ids)``.

    ``tokenizer_json`` is the content of a word-level tokenizer file that lower-cases and drops white
    space. ``end_id`` closes every document, so a null or empty text is one piece of one token.
    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = shared.value
        encode = kept_in_worker(f"ids {hash(content)}", lambda: WordCoder(content))
        for batch in batches:
            for part in text_slices(batch.column(1)):
                row, piece, ids = [], [], []
                for k, found in enumerate(encode(part), part.first_row):
                    tokens = found.astype("<u4").tobytes() + end
                    for at in range(0, len(tokens), width):
                        row.append(k)
                        piece.append(at // width)
                        ids.append(tokens[at : at + width])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array([p * capacity for p in piece], pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(map(zlib.crc32, ids), pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    [id_col, "piece", "start", "length", "ids_crc32", "ids"],
                )

    rows = docs.select(id_col, docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    All rows are packed together into few sequences, which have no gap but at their end. ``pieces`` is
    checkpointed, since it is read twice. Equal lengths are interchangeable, so ties and repeated rows
    need no order; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    per_length = {n: count for n, count in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(per_length, capacity),
        "_length long, _first long, _last long, _sequence long, _each long, _offset long",
    )
    # A length that many pieces share is ranked in several groups, which then follow one another.
    groups = 1 + max(per_length.values(), default=0) // RANKED_TOGETHER
    dealt = pieces.withColumn("_group", F.col("_part") % groups).drop("_part")
    before = (
        dealt.groupBy("length", "_group")
        .count()
        .select(
            F.col("length").alias("_length_of"),
            F.col("_group").alias("_group_of"),
            (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"),
        )
    )
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns if c != "_part"])
    ranked = dealt.withColumn("_place", F.row_number().over(within) - 1).join(
        before, (F.col("length") == F.col("_length_of")) & (F.col("_group") == F.col("_group_of"))
    )
    rank = F.col("_place") + F.col("_before")
    return (
        ranked.withColumn("_rank", rank)
        .join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")),
        )
        .withColumn("_nth", F.col("_rank") - F.col("_first"))
        .select(
            *[c for c in pieces.columns if c != "_part"],
            (F.col("_sequence") + F.floor(F.col("_nth") / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + F.col("_nth") % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
