import random
import re

import pytest

from campaignlake.llm import near_duplicates as module
from campaignlake.llm.components import components


def expected(texts, percent=80):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


@pytest.mark.parametrize(("leaders", "seed"), [(4, 1), (1, 2)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, leaders, seed):
    monkeypatch.setattr(module, "LEADERS", leaders)
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("the of a and Tree river stone light é wind cold".split()) + rng.choice(["", "s", "ed"]) for _ in range(n)]
    passage = prose(40)
    texts = [prose(rng.randint(0, 120)) + passage * rng.randint(0, 1) + prose(rng.randint(0, 30)) for _ in range(60)]
    for n, most in ((120, 8), (60, 4), (200, 12)):  # copies with a few words changed, about as often linked as not
        original = prose(n)
        for _ in range(40):
            copy = list(original)
            for _ in range(rng.randint(0, most)):
                copy[rng.randrange(len(copy))] = rng.choice(["x", "y", "z"])
            texts.append(copy[: rng.randint(n - n // 8, n)])
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d e f", texts[-1] and "same words", "same\twords"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in module.near_duplicates(docs).collect()}
    assert found == expected(texts)


def test_one_large_group_of_near_copies(spark):
    """Copies so different that many are linked with few others or none, some of them copies of copies."""
    rng = random.Random(9)
    original = [f"w{k}" for k in range(150)]
    texts = [original]
    for k in range(260):
        copy = list(original if k % 3 else rng.choice(texts))
        for _ in range(rng.randint(1, 7)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[f"x{rng.randrange(40)}"], [f"y{k}"], []])
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(None, texts[0])], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in module.near_duplicates(docs).collect()}
    assert found.pop(None)[1] is None
    want = expected(texts)
    assert found == want and 5 < len({c for _, c in want.values()}) < 200


@pytest.mark.parametrize("n_words", [150, 141])
def test_comparisons_follow_the_size_of_a_group(spark, monkeypatch, n_words):
    """Most copies are linked to the original and the others to nothing; 141 words put them into two classes of size."""
    rng = random.Random(5)
    texts = [[f"w{k}" for k in range(n_words)]]
    for k in range(400):
        copy = list(texts[0])
        for at in rng.sample(range(n_words), rng.randint(1, 7)):
            copy[at] = f"x{k}.{at}"
        texts.append(copy[: n_words - rng.randint(0, 3)])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    compared, checkpoint = [], type(docs).checkpoint

    def counted(self, *args):
        kept = checkpoint(self, *args)
        if kept.columns == ["a", "b", "n", "m"]:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(type(docs), "checkpoint", counted)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in module.near_duplicates(docs).collect()}
    assert found == expected([" ".join(t) for t in texts])
    assert len(compared) == 2 and sum(compared) < 10 * len(texts), compared


def test_empty_table(spark):
    assert module.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}
