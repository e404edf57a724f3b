"""Near duplicates: groups of documents linked by a high Jaccard similarity of their word shingles.

The join is exact, but asks only for what groups need. Its inverted index holds the first shingles of
each set, rarest first, of which similar sets must share one. Relations between sets then save most
comparisons:

* Equal sets are one set.
* The sets of an index list are compared with a few leaders of the list only: the one that looks most like an
  original, and some chosen by chance. Sets that are linked to the same leader are in one group and need no
  comparison with each other.
* For the pairs that remain, an answer follows from the leader's where that settles it: what two sets
  share with a third bounds what they share.
* Lists are cut into blocks of like set sizes, and blocks too far apart are never joined; within them, a
  shared shingle's position in both sets bounds what can follow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.components import components
from campaignlake.llm.textbytes import IS_SPACE, LOWER, ByteHashes, TextSlice, mixed, sequence_hashes, text_slices, word_bounds

SHINGLE_WORDS = 5
LEADERS = 8
#: Indexed shingles that similar sets must share. Each set puts as many more into the index, less one.
WITNESSES = 3
#: Shingles whose frequency is known to all tasks. The others count as equally rare, which costs time only.
FREQUENT = 500_000
_COUNTED_TOGETHER = 4_000_000
#: Ids are sieved by a hash of so many values before their sets are built. Ids that pass by chance do no harm.
SIEVE = 1 << 22


def _shingles(text: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts and the text of each. A shorter text is one shingle, if it has a word."""
    begins, ends = word_bounds(text, ~IS_SPACE)
    hashes = ByteHashes(LOWER[text.data]).of(begins, ends)
    row = np.searchsorted(text.starts, begins, "right") - 1
    found = sequence_hashes(hashes, words)
    inside = row[: len(found)] == row[words - 1 :][: len(found)]
    size = np.bincount(row, minlength=text.n_rows)
    first = np.cumsum(size) - size
    short = np.flatnonzero((size > 0) & (size < words))
    few = [mixed(sequence_hashes(hashes[first[k] : first[k] + size[k]], size[k]) + np.uint64(size[k]))[0] for k in short]
    return np.concatenate([found[inside], np.array(few, np.uint64)]), np.concatenate([row[: len(found)][inside], short])


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ordered, and how frequent each is, as a class from 1 to 4095.

    All texts are counted, but a shingle that is rare within a task's share of them isn't reported.
    """

    def often(seen: list[np.ndarray]) -> pa.RecordBatch:
        value, n = np.unique(np.concatenate(seen), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(value[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for batch in batches:
            for part in text_slices(batch.column(1)):
                seen.append(_shingles(part, words)[0])
                if sum(map(len, seen)) > _COUNTED_TOGETHER:
                    yield often(seen)
                    seen = []
        if seen:
            yield often(seen)

    counted = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingles = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.minimum(1 + 128 * np.log2(top["n"].to_numpy()[order]), 4095).astype(np.uint64)


def _sets(text: TextSlice, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, rarest first, and where each text's set begins."""
    shingles, row = _shingles(text, words)
    known, classes = frequent
    rank = np.zeros(len(shingles), np.uint64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        rank = np.where(known[at] == shingles, classes[at], rank)
    order = np.lexsort(((rank << np.uint64(52)) | (shingles >> np.uint64(12)), row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), np.bool_)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(text.n_rows + 1))


def _enough(shared: Column, percent: int, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` elements are similar enough with so many shared ones."""
    return (100 + percent) * shared >= percent * (n + m)


def near_duplicates(
    docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents by similar word sequences: ``(id_col, n_shingles, component_id)``.

    A document's set holds its different sequences of ``words`` lower-cased words, or all its words as one
    sequence if it has fewer. Two documents are linked if their sets share ``percent`` of their union.
    ``component_id`` is the smallest id that links lead to. A null, empty or wordless text has an empty
    set and is linked with nothing. A row without an id has no component. Repeated rows are in one group, other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(texts, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                shingles, starts = _sets(part, words, shared.value)
                n = np.diff(starts)
                sums = np.zeros((2, len(shingles) + 1), np.uint64)
                np.cumsum([mixed(shingles), mixed(shingles ^ np.uint64(0x5DEECE66D))], axis=1, out=sums[:, 1:])
                keys = [pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for s in sums]
                ids = batch.column(0).slice(part.first_row, part.n_rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), *keys], ["id", "n", "key1", "key2"])

    def index_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                shingles, starts = _sets(part, words, shared.value)
                n = np.diff(starts)
                length = np.minimum(n, n + (-percent * n) // 100 + WITNESSES)
                ends = np.cumsum(length)
                at = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends + length, length)
                first = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(shingles[at].view(np.int64)))
                ids = batch.column(0).slice(part.first_row, part.n_rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), first], ["id", "n", "first"])

    def compared(pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of elements that the sets of ``a`` and ``b`` have in common.

        Within a pair, 32 bits of each element are enough: of 20,000 pairs with sets of 500, about one
        counts a further shared element by chance.
        """
        pairs = pairs.checkpoint()
        slot = F.pmod(F.xxhash64("id"), F.lit(SIEVE)).cast("int").alias("slot")
        wanted = np.zeros(SIEVE, np.bool_)
        ids = pairs.select("a").unionAll(pairs.select("b")).toDF("id")
        wanted[ids.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
        sieve = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

        def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passing = np.unpackbits(sieve.value).astype(np.bool_)
            for batch in batches:
                batch = batch.filter(pa.array(passing[batch.column(2).to_numpy()]))
                for part in text_slices(batch.column(1)):
                    shingles, starts = _sets(part, words, shared.value)
                    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.astype(np.uint32).view(np.int32)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, part.n_rows), lists], ["id", "shingles"])

        sets = texts.select("id", "text", slot).mapInArrow(spell_out, f"id {kind}, shingles array<int>")
        first, second = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"_{c}")) for c in "ab")
        joined = pairs.join(first, "a").join(second, "b").withColumn("shared", F.size(F.array_intersect("_a", "_b")))
        return joined.drop("_a", "_b").distinct()

    signed = texts.mapInArrow(sign, f"id {kind}, n long, key1 long, key2 long").checkpoint()
    same = ["n", "key1", "key2"]
    known = signed.where("n > 0 and id is not null")
    classes = known.groupBy(same).agg(F.min("id").alias("one"))

    block = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int").alias("block")
    # The indexed shingles are derived from the texts each time: kept, they would take as much room as the texts.
    indexed = texts.where("id is not null").mapInArrow(index_shingles, f"id {kind}, n long, first array<long>")
    postings = indexed.select("id", "n", F.posexplode("first").alias("place", "shingle"))
    several = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    index = postings.join(several, "shingle", "left_semi").join(classes.select(F.col("one").alias("id")), "id", "left_semi")
    different = index.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    index = index.join(different.select("shingle"), "shingle", "left_semi").select("*", block).checkpoint()

    entry = F.struct("id", "n", "place")
    # A set with few rarer shingles before the list's own is nearest to what copies have in common, so it leads first.
    central, by_chance = F.struct("place", "id"), [F.xxhash64(F.lit(k), "id") for k in range(1, LEADERS)]
    lists = index.repartition("shingle")  # one shuffle for the leaders and the join with them
    leaders = lists.groupBy("shingle", F.col("block").alias("block_b")).agg(
        F.array_distinct(F.array(*[F.min_by(entry, order) for order in (central, *by_chance)])).alias("leaders")
    )

    def possible(pairs: DataFrame) -> DataFrame:
        """Pairs ``(a, b, n, m)`` that may share enough, judged by what they share in the index.

        That must be ``WITNESSES`` shingles, or all that small sets need, and enough must follow the first.
        """
        most = F.least(F.col("n") - F.min("place"), F.col("m") - F.min("place_b"))
        bounded = pairs.groupBy("a", "b", "n", "m").agg(most.alias("most"), F.count("*").alias("found"))
        needed = F.least(F.lit(WITNESSES), F.ceil(F.greatest("n", "m") * percent / 100))
        return bounded.where(_enough(F.col("most"), percent, F.col("n"), F.col("m")) & (F.col("found") >= needed)).drop("most", "found")

    def may_follow(n: Column, place: Column, m: Column, place_b: Column) -> Column:
        """Whether a shingle at these places can be among the first ``WITNESSES`` that similar sets share."""
        return _enough(F.least(n - place, m - place_b) + (WITNESSES - 1), percent, n, m)

    # Copies of one text may fall into two blocks, so the first leader of a long list leads the blocks beside it too.
    blocks_between = F.abs(F.col("block") - F.col("block_b"))
    near_by = (blocks_between == 0) | ((blocks_between == 1) & (F.size("leaders") > LEADERS // 2))
    suited = F.filter(
        F.when(blocks_between == 0, F.col("leaders")).otherwise(F.slice("leaders", 1, 1)),
        lambda b: (b["id"] != F.col("id")) & may_follow(F.col("n"), F.col("place"), b["n"], b["place"]),
    )
    led = lists.join(leaders, "shingle").where(near_by).select(F.col("id").alias("a"), "n", "place", F.explode(suited).alias("leader"))
    led = led.select("a", "n", "place", F.col("leader.id").alias("b"), F.col("leader.n").alias("m"), F.col("leader.place").alias("place_b"))
    answers = compared(possible(led)).checkpoint()
    linked = _enough(F.col("shared"), percent, F.col("n"), F.col("m"))
    links = answers.where(linked).select("a", "b")
    groups = components(links)

    # What each set shares with its closest leader; a leader is its own.
    nearest = answers.select(F.col("a").alias("id"), "shared", F.col("b").alias("leader"), F.col("m").alias("leader_n"))
    nearest = nearest.unionAll(answers.select("b", "m", "b", "m").distinct())
    nearest = nearest.groupBy("id").agg(F.max(F.struct("shared", "leader", "leader_n")).alias("near"))
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    placed = nearest.join(groups.join(members, "component"), "id", "left")
    grouped = index.join(placed, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # In each list, members of its largest group need comparing with the others only.
    split = grouped.groupBy("shingle").agg(
        F.max(F.struct(F.coalesce("members", F.lit(1)), "component")).alias("largest"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    open_lists = grouped.join(split.where("low != high").select("shingle", F.col("largest.component").alias("main")), "shingle")
    others = open_lists.where("component != main").select(
        "shingle", F.explode(F.array([F.col("block") + k for k in (-1, 0, 1)])).alias("block"),
        F.col("id").alias("b"), F.col("n").alias("m"), F.col("place").alias("place_b"), F.col("component").alias("component_b"), F.col("near").alias("near_b"),
    )
    apart = (F.col("component") != F.col("component_b")) & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("b")))
    left = open_lists.join(others, ["shingle", "block"]).where(apart & may_follow(F.col("n"), F.col("place"), F.col("m"), F.col("place_b")))
    same_leader = F.col("near.leader") == F.col("near_b.leader")
    one, other = F.col("near.shared"), F.col("near_b.shared")
    most = F.least(one + F.col("m") - other, other + F.col("n") - one)
    follows = F.coalesce(same_leader & _enough(one + other - F.col("near.leader_n"), percent, F.col("n"), F.col("m")), F.lit(False))
    excluded = F.coalesce(same_leader & ~_enough(most, percent, F.col("n"), F.col("m")), F.lit(False))
    ordered = F.col("id") < F.col("b")
    in_order = [F.when(ordered, F.col(x)).otherwise(F.col(y)).alias(c) for x, y, c in (("id", "b", "a"), ("n", "m", "n"), ("place", "place_b", "place"))]
    in_order += [F.when(ordered, F.col(y)).otherwise(F.col(x)).alias(c) for x, y, c in (("id", "b", "b"), ("n", "m", "m"), ("place", "place_b", "place_b"))]
    rest = left.where(~excluded).select(*in_order, follows.alias("follows")).checkpoint()
    known_pairs = answers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    asked = possible(rest.where(~F.col("follows"))).join(known_pairs, ["a", "b"], "left_anti")
    further = rest.where("follows").select("a", "b").unionAll(compared(asked).where(linked).select("a", "b"))
    groups = components(links.unionAll(further))

    members = signed.join(classes.select(*same, F.col("one").alias("_class")), same, "left").join(
        groups.select(F.col("id").alias("_class"), "component"), "_class", "left"
    )
    return members.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "_class", "id")).alias("component_id")
    )
