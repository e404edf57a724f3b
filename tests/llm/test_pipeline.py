import random

import corpus_pipeline

WORDS = "the river runs along old stones where small birds wait under tall trees until cold wind brings rain over quiet fields and every farmer walks home".split()


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = " ".join(f"quiz{k}" for k in range(15))
    # The credential is made up for the test.
    texts = [prose(k) for k in range(1, 8)] + [prose(1), prose(2) + " end", prose(20) + " " + item, prose(30) + " password=0123456789ab", "short", None, ""]
    rows = [(k, t, "en" if k else None, None, len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [list(range(11)), [*range(7), 9, 10], [*range(7), 10], [*range(7), 10]]
    found = {r.doc_id: r for r in docs.collect()}
    assert found[10].text == prose(30) + " [SECRET]" and found[10].n_chars == len(found[10].text)
    assert all(found[k].text == texts[k] for k in range(7))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(7), 10}


def test_rows_without_an_id_and_with_a_shared_one_are_judged_by_their_text(spark, tmp_path):
    item = " ".join(f"quiz{k}" for k in range(15))
    # The credentials are made up for the test.
    texts = [(None, prose(1)), (None, prose(2) + " password=0123456789ab"), (None, prose(3) + " " + item), (None, prose(1)), (None, "short")]
    texts += [(7, prose(4)), (7, prose(5) + " secret=0123456789ab"), (7, prose(6) + " " + item), (7, None)]
    schema = "doc_id long, text string, n_chars long, spans string, component_id int, kept string"
    docs = spark.createDataFrame([(k, t, len(t or ""), "s", 1, None) for k, t in texts], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = (stage(spark, table, str(tmp_path)).checkpoint() for table in (docs, empty))
        assert empty.count() == 0 and docs.schema.names == empty.schema.names
    found = sorted((r.doc_id or 0, r.text, r.spans) for r in docs.collect())
    assert found == sorted([(0, prose(1), "s"), (0, prose(2) + " [SECRET]", "s"), (7, prose(4), "s"), (7, prose(5) + " [SECRET]", "s")])
