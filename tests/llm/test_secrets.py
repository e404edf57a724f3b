import hashlib
import random
import re

from pyspark.sql import functions as F

from campaignlake.llm.secrets import find_secrets, listed, redact

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_spans_equal_plain_matching_and_random_tokens_are_added(spark):
    rng = random.Random(3)
    # Credentials made up for the test.
    key = hashlib.sha256(b"made up").hexdigest()
    words = ["Token = 'abc", "tokens", "api_key:", key, key[:31], "AKIA" + "Z9" * 6, "AKIAAKIA", "xAKIA0", "é", "😀", "password=", "secret", " = ", '"', "sécret", "PASSWD:'x.y=z/0+1", "a"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(200)] + [None, "", "-" * 3000]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    planted = ["note " + "".join(rng.choice(letters) for _ in range(40)) + " end" for _ in range(30)]
    ordinary = ["ofthededthononerererinesthenandthe " * 3, "internationalizationcommittee", "a-very-long-name-with-many-words-in-it", "====================="]
    texts += planted + ordinary
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = find_secrets(docs.drop("spans"), keep=("text",)).withColumn("clean", redact(F.coalesce("text", F.lit("")), F.col("spans")))
    rows = {r.doc_id: r for r in found.withColumn("known", listed(F.filter("spans", lambda s: s["kind"] != "random"))).collect()}
    for k, t in enumerate(texts):
        assert rows[k].known == known(t or ""), t
    first = len(texts) - len(planted) - len(ordinary)
    hits = [rows[first + k] for k in range(len(planted))]
    assert sum([(s.start, s.end, s.kind) for s in r.spans] == [(5, 45, "random")] for r in hits) >= 28
    assert {r.clean for r in hits if r.spans} == {"note [SECRET] end"}
    assert not any(rows[k].spans for k in range(first + len(planted), len(texts)))
    assert find_secrets(docs.limit(0)).count() == 0
