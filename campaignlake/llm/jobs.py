"""Jobs over a folder of Parquet tables: each reads whole tables and returns its operator's report."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm import (
    conversations,
    decontamination,
    languages,
    near_duplicates,
    packing,
    passage_quality,
    quality,
    repeated_spans,
    secrets,
    token_counts,
    toxicity,
)

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into few training sequences of 2048 tokens."""
    documents = _table(spark, sf_dir, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labelled documents outside the held-out fold."""
    documents = _table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_on_labels(documents, _table(spark, sf_dir, "labels")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, by n-grams of the documents outside the held-out fold."""
    documents = _table(spark, sf_dir, "documents")
    return languages.identify_languages(documents, languages.train(documents))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base rules and learned rules keep it."""
    documents = _table(spark, sf_dir, "documents")
    rules = quality.learn_from_labels(documents, _table(spark, sf_dir, "labels"))
    judged = quality.judge_quality(quality.text_statistics(documents), rules)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model of its passages trained on labelled documents outside the held-out fold."""
    documents = _table(spark, sf_dir, "documents")
    model = passage_quality.train_on_labels(documents, _table(spark, sf_dir, "labels"))
    return passage_quality.score_quality(documents, model)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and whether they contaminate it."""
    matches = decontamination.find_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return decontamination.judge_contamination(matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training texts of all conversations that are no snapshot of a longer one."""
    return conversations.render_chat(conversations.maximal_conversations(_table(spark, sf_dir, "conversations")))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur anywhere else."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return repeated_spans.remove_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known shape, and where all of them are."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.SHAPES],
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths of their five-word sequences."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))
