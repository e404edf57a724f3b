import hashlib
import random
import re

from campaignlake.llm import periodic_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(words[k] == words[k + q] for k in range(len(words) - q)))


def plain_runs(words):
    """Every run by trying each period at each place."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        k = 0
        while k < n - q:
            end = k
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - k + q
            if end > k and length >= max(6, 4 * q) and smallest_period(words[k : k + length]) == q:
                runs.append((k, length, q))
            k = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_report(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    kept = " ".join(w for k, w in enumerate(words) if k not in gone)
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return len(runs), *shown, digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(kept)


def random_text(rng):
    """Words of a small alphabet with phrases repeated in a row, also inside one another."""
    words = []
    while len(words) < rng.randint(0, 200):
        phrase = rng.choices("a b Äé cc ,".split(), k=rng.randint(1, 9))
        if rng.random() < 0.3:
            phrase = phrase * rng.randint(2, 6) + rng.choices("ab", k=1)
        words += (phrase * rng.randint(1, 7))[: rng.randint(1, 90)]
    return rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\n", " \t"]) for w in words).strip(rng.choice([" ", ""]))


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(4)
    # Made up for the test: odd texts of every kind.
    odd = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "a a a a a a", "x y " * 4, "x y " * 3 + "x", "é" * 3000, "b c d " * 2000, "… … … … … …"]
    texts = odd + [random_text(rng) for _ in range(400)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(4, texts[4], 1), (None, "z " * 8, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.report_runs(periodic_runs.collapse_runs(docs)).collect()
    assert len(found) == len(rows)
    want = {k: plain_report(t) for k, t, _ in rows}
    for row in found:
        assert tuple(row)[1:] == want[row.doc_id], rows[row.doc_id or 0]
    assert periodic_runs.report_runs(periodic_runs.collapse_runs(docs.limit(0))).count() == 0


def test_a_phrase_said_often_is_left_once(spark):
    docs = spark.createDataFrame([(1, "go home " + "buy now or  never " * 5 + "buy now bye")], "doc_id long, text string")
    row = periodic_runs.collapse_runs(docs).first()
    assert row.text == "go home buy now or never bye" and [tuple(r) for r in row.runs] == [(2, 22, 4)]
