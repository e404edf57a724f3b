import random
import re
from collections import Counter

import pytest

from campaignlake.llm import spelling_variants


def edits(a, b):
    """Edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_groups(texts):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def texts_with_variants(rng):
    """Made-up words, each with rarer misspellings, and misspellings of those."""
    letters = "aaeeiinnttrsolhdéÀÿz"
    texts = []
    for _ in range(40):
        word = "".join(rng.choices(letters, k=rng.randint(6, 11)))
        for times in (300, 25, 2):
            for _ in range(4):
                at, kind = rng.randrange(len(word)), rng.randrange(3)
                other = word[:at] + rng.choice(["", *letters]) * (kind < 2) + word[at + (kind > 0) :]
                texts += [f"{other}{rng.choice(' ,1_ß×')}" * rng.randint(1, times) + "."]
            texts.append(" ".join([word.title() if rng.random() < 0.2 else word] * times))
            word = other
    return texts


@pytest.mark.parametrize("branch_words", [spelling_variants.BRANCH_WORDS, 9])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", branch_words)
    rng = random.Random(11)
    long = "ab" * 40_000
    # Made up for the test: texts without words, anagrams that share one leaf, and words as long as texts.
    anagrams = [" ".join("".join(rng.sample("abcdefgh", 8)) for _ in range(60)) for _ in range(2)]
    odd = [None, "", "1 2 3", "кириллица", "abcdefg", f"{long} {long}", f"{long}x " * 3, f"{long[1:]} " * 40]
    texts = odd + anagrams + anagrams[:1] * 30 + texts_with_variants(rng)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling_variants.group_variants(docs).collect()]
    plain = plain_groups([t for t in texts if t is None or len(t) < 50_000])
    assert {r for r in found if len(r[0]) < 50_000} == plain and len(found) == len(plain) + 3
    assert {r for r in found if len(r[0]) > 50_000} == {
        (long, long[1:], long[1:], 2, 2, 40), (f"{long}x", None, f"{long}x", 3, 1, None), (long[1:], None, long[1:], 40, 1, None)
    }
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0
