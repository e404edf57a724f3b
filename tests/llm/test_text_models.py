import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from campaignlake.llm import languages, quality, samples, toxicity

# Made up for the test: odd texts of every kind.
ODD = [None, "", " \n\t ", "a", "\n\n", "x y\nx y\n\nx y", "# $ %\r\nÄ ö – ü", "a b c d e f g h i " * 30, "é" * 5000, "1 2 3", "…—…", "Привет мир"]


def random_texts(n, seed=3):
    rng = random.Random(seed)
    words = ["the", "Ä", "of#", "to", "it's", "día", "x"]
    return ODD + ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(rng.randint(0, 90))) for _ in range(n)]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counting(spark):
    texts = random_texts(150)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r)[1:6] for r in quality.text_statistics(docs).collect()}
    assert found == {k: counted(t or "") for k, t in enumerate(texts)}
    assert quality.judge_quality(quality.text_statistics(docs.limit(0)), []).count() == 0


def test_rules_find_the_planted_thresholds(spark):
    rng = np.random.default_rng(2)
    values = {f: rng.random(3000) for f in quality.FEATURES}
    bad = (values["mean_word"] > 0.8) | ((values["upper_letters"] > 0.6) & (values["repeated_lines"] < 0.3))
    rules = quality.learn_rules(values, bad)
    verdict = np.any([quality._met(rule, values, 3000) for rule in rules], 0)
    assert (verdict == bad).mean() > 0.97
    assert quality.learn_rules(values, np.zeros(3000, bool)) == []
    rows = spark.createDataFrame([(10, 0, 90), (10, 0, 0), (0, 0, 0)], "n_words long, n_symbols long, word_chars long")
    rule = quality.rejecting_rule([(quality.Condition("mean_word", True, 5.0),), (quality.Condition("n_words", False, 1.0),)])
    assert [r[0] for r in rows.select(rule).collect()] == [1, 0, 2]


def sentence(rng, syllables, n=30):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_insults_are_found_in_new_spellings_and_long_texts(spark):
    rng = random.Random(5)
    plain = ["la", "mo", "ti", "re", "su", "ne"]
    # Made up for the test: one invented insult with changing endings.
    insult = lambda: "zorgk" + rng.choice(["a", "el", "up", "ix", "ost"])
    rows = [(k, sentence(rng, plain) + (" " + insult() + " " + sentence(rng, plain, 9) if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels)
    found = toxicity.score_toxicity(docs, model).where("held_out").collect()
    assert len(found) > 60 and all(r.predicted == int(r.doc_id % 3 == 0) for r in found)
    new = [(None, 0), ("", 0), (sentence(rng, plain, 4000), 0), (sentence(rng, plain, 4000) + " ZORGKeth la", 1), ("12 … 3", 0)]
    table = spark.createDataFrame([(k, t, "x") for k, (t, _) in enumerate(new)], "doc_id long, text string, score string")
    assert [r.predicted for r in toxicity.score_toxicity(table, model).orderBy("doc_id").collect()] == [y for _, y in new]
    assert toxicity.score_toxicity(table.limit(0), model).count() == 0
    assert toxicity.train(pa.array([], pa.string()), np.zeros(0, int)).offset < 0


def test_rare_insults_reach_a_bounded_sample(spark):
    rng = random.Random(8)
    plain = ["la", "mo", "ti", "re", "su", "ne"]
    # Made up for the test: invented insults, one in 30 texts.
    insults = ["zorgk", "vixpab", "quhdy", "fwobjak", "gykzad", "bhuvqo"]
    toxic = {k: insults[k // 30 % len(insults)] for k in range(0, 6000, 30)}
    docs = spark.createDataFrame([(k, sentence(rng, plain, 12) + " " + toxic.get(k, "la")) for k in range(6000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k in toxic)) for k in range(6000)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels, most=600)
    found = toxicity.score_toxicity(docs, model).where("held_out").collect()
    assert sum(r.doc_id in toxic for r in found) > 25
    assert all(r.predicted == int(r.doc_id in toxic) for r in found)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, s), lang) for k in range(200) for lang, s in [("aa", ["ka", "lo", "mi"]), ("bb", ["sch", "ung", "ver"]), ("cc", ["que", "oix", "ée"])]]
    return languages.train(spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)] + [(-1, None, "aa"), (-2, "ka", None)], "doc_id long, text string, lang string")), rng


def test_mixed_texts_name_their_languages(spark, language_model):
    model, rng = language_model
    a, b = sentence(rng, ["ka", "lo", "mi"], 200), sentence(rng, ["sch", "ung", "ver"], 80)
    texts = [a, b, f"{a} {b}", None, "", "12 …", "Ж", "x"]
    docs = spark.createDataFrame([(k, t, "zz") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert [found[k].languages for k in range(6)] == ["aa", "bb", "aa,bb", "", "", ""]
    assert [found[k].lang_pred for k in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert 0.5 < found[2].score < 0.9 and found[6].lang_pred != "und" and found[7].lang_pred != "und"
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_a_rare_language_is_learned_from_a_bounded_sample(spark):
    rng = random.Random(7)
    rows = [(k, sentence(rng, ["ka", "lo", "mi"]), "aa") for k in range(3000)] + [(k, sentence(rng, ["sch", "ung"]), "bb") for k in range(3000, 3005)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs, most=50)
    assert model.languages == ["aa", "bb"]
    new = spark.createDataFrame([(1, sentence(rng, ["sch", "ung"]))], "doc_id long, text string")
    assert languages.identify_languages(new, model).first().lang_pred == "bb"
    chosen = dict(samples.bounded_sample_by_kind(docs, "doc_id", "lang", 50).groupBy("lang").count().collect())
    assert chosen["bb"] == 5 and 20 < chosen["aa"] < 90
