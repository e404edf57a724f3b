"""Quality rules: readable threshold rules, learned from labelled text statistics.

Sequential covering finds one conjunction of thresholds after another. The result is an ordered list
of rules that Spark evaluates as one conditional expression over the statistics' columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.samples import bounded_sample
from campaignlake.llm.textbytes import IS_SPACE, ByteHashes, TextSlice, sequence_hashes, text_slices, word_bounds

REPEAT_WORDS = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_UPPER = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])

#: Statistics of a text, all counted over the whole of it.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")
#: What rules compare: shares, so that they hold for texts of any length.
FEATURES = {
    "mean_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_letters": ("n_upper", "n_letters"),
    "letters_in_words": ("n_letters", "word_chars"),
    "n_words": ("n_words", None),
}


def _per_row(text: TextSlice, flags: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[text.starts])


def _statistics(text: TextSlice) -> list[np.ndarray]:
    n, data = text.n_rows, text.data
    inside = ~IS_SPACE[data]
    characters = inside & ((data & 0xC0) != 0x80)
    begins, ends = word_bounds(text, ~IS_SPACE)
    row = np.searchsorted(text.starts, begins, "right") - 1
    hashes = ByteHashes(data)

    windows = sequence_hashes(hashes.of(begins, ends), REPEAT_WORDS)
    first = np.flatnonzero(row[: len(windows)] == row[REPEAT_WORDS - 1 :][: len(windows)])
    order = first[np.lexsort((windows[first], row[first]))]
    same = (windows[order[1:]] == windows[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    cover = np.zeros(len(begins) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    cover[twice] += 1
    cover[twice + REPEAT_WORDS] -= 1
    repeated = np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([text.starts[:-1], breaks + 1]))
    line_row = np.sort(np.concatenate([np.arange(n), np.searchsorted(text.starts, breaks, "right") - 1]))
    line_ends = np.concatenate([line_starts[1:], text.starts[-1:]])
    last = np.append(line_row[1:] != line_row[:-1], True)
    line_ends = np.where(last, text.starts[line_row + 1], line_ends - 1)
    filled = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_starts)
    line_hash, line_row = hashes.of(line_starts[filled], line_ends[filled]), line_row[filled]
    order = np.lexsort((line_hash, line_row))
    again = (line_hash[order[1:]] == line_hash[order[:-1]]) & (line_row[order[1:]] == line_row[order[:-1]])
    return [
        np.bincount(row, minlength=n),
        _per_row(text, characters),
        _per_row(text, _IS_SYMBOL[data]),
        np.bincount(line_row[order[1:]][again], minlength=n),
        repeated,
        np.bincount(line_row, minlength=n),
        _per_row(text, _IS_UPPER[data]),
        _per_row(text, _IS_LETTER[data] & characters),
    ]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, symbols, repeated lines and repeated word sequences: ``(id_col, *COUNTS)``.

    Words are what stands between white space. A line counts as repeated if it has a word and equals an
    earlier one; a word does if it lies in a sequence of eight words that the text holds twice or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                columns = [pa.array(x.astype(np.int64)) for x in _statistics(part)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first_row, part.n_rows), *columns], [id_col, *COUNTS])

    rows = docs.select(id_col, docs[text_col].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _feature(name: str) -> Column:
    part, whole = FEATURES[name]
    return F.col(part).cast("double") if whole is None else F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _met(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    met = np.ones(n, np.bool_)
    for feature, above, threshold in rule:
        met &= values[feature] > threshold if above else values[feature] <= threshold
    return met


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition that gains most information about bad texts until only they are left."""
    rule, rows = (), np.ones(len(bad), np.bool_)
    while len(rule) < most_conditions and not bad[rows].all():
        before = np.log2(bad[rows].mean())
        best = (0.0, None)
        for feature, column in values.items():
            kept = column[rows]
            # Half way between values, so that a text close to those seen falls on their side.
            seen = np.unique(np.quantile(kept, np.linspace(0, 1, 65), method="nearest"))
            for threshold in (seen[1:] + seen[:-1]) / 2:
                for above in (True, False):
                    met = kept > threshold if above else kept <= threshold
                    hits = bad[rows][met].sum()
                    gain = hits * (np.log2(hits / met.sum()) - before) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(feature, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _met(rule, values, len(bad))
    return rule


def _precision(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    met = _met(rule, values, len(bad))
    return bad[met].sum() / (met.sum() + 1)  # one doubt, so that rules of few texts don't win


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, most_conditions: int = 4
) -> list[Rule]:
    """Learn ordered rules that reject bad texts.

    Each rule grows on two thirds of the texts that no earlier rule covers and is pruned on the rest:
    last conditions go while that doesn't lower its precision. Learning ends with the first rule whose
    precision on the pruning part is too low.
    """
    rules: list[Rule] = []
    prune = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), np.bool_)
    part = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
    while len(rules) < most_rules and bad[left & ~prune].any() and bad[left & prune].any():
        rule = _grow(*part(left & ~prune), most_conditions)
        check = part(left & prune)
        while len(rule) > 1 and _precision(rule[:-1], *check) >= _precision(rule, *check):
            rule = rule[:-1]
        if not rule or _precision(rule, *check) < precision:
            break
        rules.append(rule)
        left &= ~_met(rule, values, len(bad))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text (from 1), or 0, as one Spark expression."""
    out = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        conditions = [_feature(f) > t if above else _feature(f) <= t for f, above, t in rule]
        out = F.when(reduce(Column.__and__, conditions), k).otherwise(out)
    return out


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 20_000) -> list[Rule]:
    """Learn rules from about ``most`` labelled texts, where a ``quality`` of 0 marks a bad one."""
    known = labels.where(F.col("quality").isNotNull()).select(id_col, F.col("quality").cast("int").alias("_quality"))
    chosen = F.broadcast(bounded_sample(known, id_col, most))
    rows = text_statistics(docs.select(id_col, text_col).join(chosen, id_col, "left_semi"), id_col, text_col).join(chosen, id_col)
    table = rows.select(id_col, "_quality", *[_feature(f).alias(f"_{f}") for f in FEATURES]).toArrow().sort_by([(id_col, "ascending")])
    return learn_rules({f: table[f"_{f}"].to_numpy() for f in FEATURES}, table["_quality"].to_numpy() == 0)


def judge_quality(statistics: DataFrame, rules: list[Rule], least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` and ``kept`` to text statistics.

    A text fails the base rules with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them repeated; the learned rules judge the others. Null and empty texts
    have no words and so fail. Repeated rows are judged alike; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "rejected_by": rejecting_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rejected_by") == 0)
    )
