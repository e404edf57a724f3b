import random
from collections import Counter

import pytest

from campaignlake.llm import repeated_spans


def without_repeats(texts, width):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[k : k + width] for d in data for k in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - width + 1):
            if often[d[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        runs = [k for k in range(len(d)) if gone[k] and not (k and gone[k - 1])]
        out.append((len(d), sum(gone), len(runs), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("together", [2000, 1])
def test_equal_to_comparing_every_string(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_spans, "COMPARED_TOGETHER", together)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared, passage = prose(400), prose(75)
    texts = [prose(rng.randint(0, 300)) for _ in range(25)]
    texts += [prose(50) + shared[a : a + rng.randint(60, 300)] + prose(60) for a in range(0, 300, 20)]
    texts += [prose(rng.randint(1, 9)) + passage + prose(rng.randint(1, 9)) for _ in range(30)]  # one bucket, many runs
    texts += [shared, shared, None, "", "x", "z" * 500, "ab" * 200, prose(100) * 2, "y" * 60, "w" * 61]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(docs, 60).collect()}
    for k, (n_bytes, n_removed, n_spans, kept) in enumerate(without_repeats(texts, 60)):
        r = found[k]
        assert (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) == (n_bytes, n_removed, n_spans, kept), k
    assert repeated_spans.remove_repeats(docs.limit(0), 60).count() == 0
