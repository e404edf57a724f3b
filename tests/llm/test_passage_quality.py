import random

import numpy as np

from campaignlake.llm import passage_quality
from campaignlake.llm.textbytes import text_slices


def sentence(rng, n=12):
    return " ".join("".join(rng.choices(["la", "mo", "ti", "re", "su", "né"], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def junk(rng, n=60):
    """Made up for the test: a menu of link names, or one word said again and again."""
    return rng.choice([" | ".join(sentence(rng, 1) for _ in range(n)), f"{sentence(rng, 1)} " * n])


def test_gradient_follows_the_loss():
    rng = np.random.default_rng(1)
    shapes = [(6, 4), (4, 3), (4, 3), (3,), (5,)]
    weights = [rng.normal(0, 1, s) for s in shapes]
    x, first, good = rng.normal(0, 1, (9, 5)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        average = passage_quality._forward(tuple(weights), x, first)[4]
        chance = passage_quality._sigmoid(average @ weights[-1][:-1] + weights[-1][-1])
        return -np.mean(good * np.log(chance) + (1 - good) * np.log(1 - chance))

    for k, slope in enumerate(passage_quality._gradient(tuple(weights), x, first, good)):
        for at in np.ndindex(shapes[k]):
            values = []
            for step in (1e-6, -1e-6):
                weights[k][at] += step
                values.append(loss())
                weights[k][at] -= step
            assert abs((values[0] - values[1]) / 2e-6 - slope[at]) < 1e-6


def test_one_junk_passage_decides_and_is_found(spark):
    rng = random.Random(3)
    rows = []
    for k in range(700):
        parts = [" ".join(sentence(rng) for _ in range(5)) for _ in range(rng.randint(1, 9))]
        place = rng.randrange(len(parts)) if k % 4 == 0 else None
        if place is not None:
            parts[place] = junk(rng)
        rows.append((k, "\n".join(parts), int(place is None)))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, good, "x") for k, _, good in rows] + [(1, None, "x"), (None, 1, "x")], "doc_id long, quality int, text string")
    model = passage_quality.train_on_labels(docs, labels)
    held_out = passage_quality.score_quality(docs, model).where("held_out").collect()
    right = [r.predicted == rows[r.doc_id][2] for r in held_out]
    assert len(right) > 120 and np.mean(right) > 0.95

    good = " ".join(sentence(rng) for _ in range(60))
    # Made up for the test: odd texts, and a long one with junk in the middle.
    texts = [good, f"{good}\n{junk(rng, 130)}\n{good}", None, "", " \n", "x", "é" * 70_000, f"{good} " * 60]
    table = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)] + [(0, good, 0.1)], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in passage_quality.score_quality(table, model).collect()}
    assert [found[k].predicted for k in range(5)] == [1, 0, 0, 0, 0]
    assert [found[k].score for k in (2, 3, 4)] == [0.0] * 3 and found[2].weighed_most is None
    assert abs(found[1].weighed_most / found[1].passages - 0.5) < 0.2 and found[7].passages == passage_quality.MOST_PASSAGES
    assert all(0 <= r.score <= 1 for r in found.values())
    assert passage_quality.score_quality(table.limit(0), model).count() == 0


def test_without_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert passage_quality.score_quality(docs, passage_quality.train_on_labels(docs, labels)).first().score == 0.5
    parts = next(text_slices(docs.toArrow()["text"].combine_chunks()))
    assert passage_quality.passages(parts).features.shape == (1, passage_quality.FEATURES)
