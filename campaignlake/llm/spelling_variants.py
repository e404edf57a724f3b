"""Spelling variants: rare words one letter away from a much more frequent one.

Every pair of words that differ by one letter is found with a trie of letter counts. The alphabet is divided into
groups; a word's path through the trie is how many letters of the first group it has, then of the second, and so
on. One edit adds a letter to one group, takes one from another, or both, so a word finds all its neighbours by a
depth-first search that may meet one letter too many and one too few. Words at the leaves it reaches are verified.

The trie is distributed. Its top, of a bounded number of nodes, is known to all tasks; each branch below it is
built in one task, and words are sent to the branches that their search reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.textbytes import LOWER, ByteHashes, TextSlice, text_slices, word_bounds

#: Letters of the words: A-Z, a-z and the characters from U+00C0 to U+00FF. Each is one byte in Latin-1.
FIRST_ACCENTED = 0xC0
#: Groups of letters, in the order of the trie's levels. Accented letters join them by their code.
GROUPS = ("e", "n", "t", "a", "i", "r", "o", "s", "h", "l", "d", "u", "c", "mg", "pbf", "vwykjxqz")
#: Branches have about as many words as the vocabulary divided by this, but no fewer than ``BRANCH_WORDS``.
BRANCHES = 2000
BRANCH_WORDS = 10_000
LEAF_WORDS = 64
#: Words up to this length are compared in one go, longer ones with others of about their length.
PADDED = 24
ENDS = 3
#: Words searched for together, and candidates verified together.
_BATCH = 1 << 15
_VERIFIED_BYTES = 1 << 20

_GROUP_OF = np.zeros(256, np.int64)
for _k, _letters in enumerate(GROUPS):
    _GROUP_OF[list(_letters.encode())] = _k
_GROUP_OF[FIRST_ACCENTED:] = np.arange(256 - FIRST_ACCENTED) % len(GROUPS)


def count_words(docs: DataFrame, least_letters: int, text_col: str = "text") -> DataFrame:
    """Count the lower-cased words of at least ``least_letters`` letters: ``(word, n)``. Only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0), 1 << 21):
                yield _counted(part, least_letters)

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters: ASCII ones, and both bytes of U+00C0 to U+00FF."""
    folded = data | 0x20
    letters = (folded >= 97) & (folded <= 122)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    letters[lead] = letters[lead + 1] = True
    return letters


def letter_runs(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of letters begins and ends."""
    return word_bounds(text._replace(data=letter_bytes(text.data).astype(np.uint8)), np.arange(256) == 1)


def letter_places(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    places = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=places[1:])
    return places


def _counted(text: TextSlice, least_letters: int) -> pa.RecordBatch:
    begins, ends = letter_runs(text)
    places = letter_places(text.data)
    long = places[ends] - places[begins] >= least_letters
    begins, ends = begins[long], ends[long]
    data = LOWER[text.data]
    _, first, n = np.unique(ByteHashes(data).of(begins, ends), return_index=True, return_counts=True)
    begins, size = begins[first], (ends - begins)[first]
    offsets = np.append(0, np.cumsum(size))
    spelled = data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], size)]
    words = pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelled))
    return pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])


class _Words(NamedTuple):
    """Words as Latin-1 bytes, and what tells words apart that are not near.

    That is how many letters of each group they have, which letters an odd number of times, and their first and last
    letters.
    """

    letters: np.ndarray
    starts: np.ndarray
    size: np.ndarray
    short: np.ndarray
    counts: np.ndarray
    odd: np.ndarray
    head: np.ndarray
    tail: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> _Words:
        encoded = [w.encode("latin-1") for w in column.to_pylist()]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = np.cumsum(size) - size
        letters = np.frombuffer(b"".join(encoded), np.uint8)
        word = np.repeat(np.arange(len(size)), size)
        counts = np.bincount(word * len(GROUPS) + _GROUP_OF[letters], minlength=len(size) * len(GROUPS)).reshape(-1, len(GROUPS))
        short = np.zeros((len(size), PADDED), np.uint8)
        place = np.arange(len(letters)) - np.repeat(starts, size)
        short[word[place < PADDED], place[place < PADDED]] = letters[place < PADDED]
        odd = np.bitwise_xor.reduceat(np.uint64(1) << (letters & 63).astype(np.uint64), starts) if len(size) else np.zeros(0, np.uint64)
        ends = [np.zeros(len(size), np.int32), np.zeros(len(size), np.int32)]
        for k in range(ENDS if len(size) else 0):
            ends[0] = ends[0] * 256 + letters[starts + np.minimum(k, size - 1)]
            ends[1] = ends[1] * 256 + letters[starts + np.maximum(size - 1 - k, 0)]
        return _Words(letters, starts, size, short, np.minimum(counts, 255).astype(np.int16), odd, *ends)

    def padded(self, words: np.ndarray, width: int) -> np.ndarray:
        """The letters of some words of up to ``width``, filled up with zeros."""
        if width == PADDED:
            return self.short[words]
        out = np.zeros((len(words), width), np.uint8)
        for row, word in enumerate(words):
            out[row, : self.size[word]] = self.letters[self.starts[word] : self.starts[word] + self.size[word]]
        return out


Trie = dict[bytes, list[tuple[int, bytes]]]


def _reached(trie: Trie, counts: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """Search depth-first: each leaf, with the words that get there with one letter too many and one too few.

    A node's name is the counts on the way to it. Nodes without an entry in ``trie`` are leaves.
    """
    stack = [(b"", np.arange(len(counts)), np.zeros((2, len(counts)), np.int16))]
    while stack:
        node, words, spent = stack.pop()
        if node not in trie:
            yield node, words
            continue
        own = counts[words, len(node)]
        for count, child in trie[node]:
            now = spent + np.stack([np.maximum(own - count, 0), np.maximum(count - own, 0)])
            within = (now <= 1).all(0)
            if within.any():
                stack.append((child, words[within], now[:, within]))


def _branch_trie(counts: np.ndarray) -> tuple[Trie, dict[bytes, np.ndarray]]:
    """A trie of words by their counts, and the words at each leaf."""
    trie, leaves = {}, {}
    stack = [(b"", np.arange(len(counts)))]
    while stack:
        node, words = stack.pop()
        if len(words) <= LEAF_WORDS or len(node) == len(GROUPS):
            leaves[node] = words
            continue
        own = counts[words, len(node)]
        order = np.argsort(own, kind="stable")
        values, first = np.unique(own[order], return_index=True)
        trie[node] = [(int(v), node + bytes([v])) for v in values]
        stack += zip([child for _, child in trie[node]], np.split(words[order], first[1:]))
    return trie, leaves


def _one_edit_apart(one: _Words, a: np.ndarray, other: _Words, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, of which neither is two letters longer, differ by exactly one edit."""
    apart, longest = np.zeros(len(a), np.bool_), np.maximum(one.size[a], other.size[b])
    order = np.argsort(longest, kind="stable") if longest.max(initial=0) > PADDED else np.arange(len(a))
    while len(order):
        width = max(PADDED, 2 * int(longest[order[0]]))
        n = min(np.searchsorted(longest[order], width, "right"), max(1, _VERIFIED_BYTES // width))
        some, order = order[:n], order[n:]
        x, y = one.padded(a[some], width), other.padded(b[some], width)
        unequal, size = x != y, one.size[a[some]] - other.size[b[some]]
        verdict = unequal.sum(1) == 1
        for longer, shorter, rows in ((x, y, np.flatnonzero(size == 1)), (y, x, np.flatnonzero(size == -1))):
            # From the first unequal letter on, the shorter word goes on with the longer one's next letter.
            from_there = np.arange(width - 1) >= unequal[rows].argmax(1)[:, None]
            verdict[rows] = ~((longer[rows, 1:] != shorter[rows, :-1]) & from_there).any(1)
        apart[some] = verdict
    return apart


def _near_words(known: pa.RecordBatch, trie: Trie, leaves: dict[bytes, np.ndarray], held: _Words, asked: pa.RecordBatch) -> pa.RecordBatch:
    """For each asked word: how many known words are near it, and the most frequent of those."""
    words = _Words.of(asked["word"])
    pairs = [np.zeros((2, 0), np.int64)]
    for leaf, reached in _reached(trie, words.counts):
        here = leaves[leaf]
        odd = held.odd[here]
        for k in range(0, len(reached), _BATCH // len(here) + 1):
            some = reached[k : k + _BATCH // len(here) + 1]
            a, b = np.nonzero(np.bitwise_count(words.odd[some][:, None] ^ odd) <= 2)
            pairs.append(np.stack([some[a], here[b]]))
    a, b = np.concatenate(pairs, 1)
    # One edit leaves the first or the last half of a word as it is.
    close = (words.head[a] == held.head[b]) | (words.tail[a] == held.tail[b]) | (np.minimum(words.size[a], held.size[b]) < 2 * ENDS)
    a, b = a[close], b[close]
    close = np.abs(words.size[a] - held.size[b]) <= 1
    a, b = a[close], b[close]
    near = _one_edit_apart(words, a, held, b)
    a, b = a[near], b[near]
    order = np.lexsort((b, a))  # known words come most frequent first
    a, b = a[order], b[order]
    asking, first, n = np.unique(a, return_index=True, return_counts=True)
    best = known.take(pa.array(b[first]))
    return pa.RecordBatch.from_arrays(
        [asked["word"].take(pa.array(asking)), pa.array(n), best["word"], best["n"]], ["word", "n_near", "form", "form_n"]
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``(word, n)`` that has near ones: ``(word, n_near, form, form_n)``.

    ``form`` is its most frequent near word; of equally frequent ones, the first by code points.
    """
    spark = vocabulary.sparkSession

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _Words.of(batch["word"]).counts.astype(np.uint8)
            nodes, n = np.unique(np.ascontiguousarray(counts).view(f"V{len(GROUPS)}"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in nodes], pa.binary()), pa.array(n)], ["node", "n"])

    vectors = vocabulary.select("word").mapInArrow(paths, "node binary, n long").groupBy("node").agg(F.sum("n").alias("n"))
    ways = F.transform(F.sequence(F.lit(0), F.lit(len(GROUPS))), lambda k: F.substring("node", F.lit(1), k))
    nodes = vectors.select(F.explode(ways).alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n")).checkpoint()
    total = nodes.where(F.length("node") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    most = max(BRANCH_WORDS, total // BRANCHES)
    inner = nodes.where((F.col("n") > most) & (F.length("node") < len(GROUPS))).select(F.col("node").alias("parent"))
    parent = F.expr("substring(node, 1, length(node) - 1)").alias("parent")
    top: Trie = {}
    #: Leaves of the whole trie with too many words are dealt to several tasks.
    shares: dict[bytes, int] = {}
    for node, n in nodes.where("length(node) > 0").select("node", "n", parent).join(inner, "parent").select("node", "n").collect():
        node = bytes(node)
        top.setdefault(node[:-1], []).append((node[-1], node))
        if len(node) == len(GROUPS) and n > most:
            shares[node] = -(-n // most)
    shared = spark.sparkContext.broadcast((top, shares))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word to its own branch, and as a question to all that its search reaches."""
        top, shares = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, _BATCH):
                part = batch.slice(k, _BATCH)
                counts = _Words.of(part["word"]).counts
                own = counts.astype(np.uint8)
                for node, words in _reached(top, counts):
                    path = np.frombuffer(node, np.uint8)
                    held = words[(own[words, : len(path)] == path).all(1)]
                    for share in range(shares.get(node, 1)):
                        mine = held if node not in shares else held[held % shares[node] == share]
                        for asks, which in ((False, mine), (True, words)):
                            some = part.take(pa.array(which))
                            branch = pa.array([node + b"/%d" % share] * len(which), pa.binary())
                            yield pa.RecordBatch.from_arrays([branch, pa.array(np.full(len(which), asks)), some["word"], some["n"]], ["branch", "asks", "word", "n"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each branch from its own words, which come first, and answer the questions that follow."""
        branch, known, built = None, [], None
        for batch in batches:
            names, asks = batch["branch"], batch["asks"].to_numpy(zero_copy_only=False)
            codes = names.dictionary_encode().indices.to_numpy()
            edges = np.flatnonzero((np.diff(codes) != 0) | np.diff(asks)) + 1
            for start, end in zip(np.append(0, edges), np.append(edges, len(codes))):
                part = batch.slice(start, end - start)
                if names[start].as_py() != branch:
                    branch, known, built = names[start].as_py(), [], None
                if not asks[start]:
                    known.append(part.select(["word", "n"]))
                elif known:
                    if built is None:
                        table = pa.Table.from_batches(known).sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
                        words = table.to_batches()[0]
                        held = _Words.of(words["word"])
                        built = words, *_branch_trie(held.counts), held
                    yield _near_words(*built, part)

    sent = vocabulary.select("word", "n").mapInArrow(dealt, "branch binary, asks boolean, word string, n long")
    placed = sent.repartition("branch").sortWithinPartitions("branch", "asks")
    found = placed.mapInArrow(answered, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.n")).alias("form_n")
    )


def group_variants(docs: DataFrame, least_letters: int = 7, least_times: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """Give every word the form it is a variant of: ``(word, form, root, n, n_near, form_n)``.

    Words are runs of Latin letters with at least ``least_letters`` of them that occur ``least_times`` or more; A-Z
    are lower-cased. ``n_near`` counts the words one letter away. ``form`` is the most frequent of those if it is
    ``times`` as frequent as the word, else null. ``root`` is where forms of forms end. Null and empty texts have no
    words, repeated rows count again, other columns are ignored, and an empty table gives an empty result.
    """
    vocabulary = count_words(docs, least_letters, text_col).where(F.col("n") >= least_times).checkpoint()
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_variant = F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    words = near.select(
        "word",
        F.when(is_variant, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    # A form is so much more frequent than its variants that chains are short; each round halves them.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return words.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
