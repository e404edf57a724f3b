"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last returns the packed pieces. A stage's Parquet output is the next one's input, so a
stopped run loses one stage at most.

Stages judge rows, not ids: a row without an id and rows that share one are each judged by their own text.
Further columns are carried along whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm import decontamination, near_duplicates, packing, quality, secrets
from campaignlake.llm.jobs import SEQUENCE_TOKENS, tokenizer_file


#: Name of the number that stands for a row within a stage.
ROW = "_row_in_stage"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row; it is the same whenever the stage's input is read again."""
    return docs.select(F.monotonically_increasing_id().alias(ROW), "*")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and those learned from labels."""
    rules = quality.learn_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = _numbered(docs)
    kept = quality.judge_quality(quality.text_statistics(rows, ROW), rules).where("kept")
    return rows.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id; texts without words all stay."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, id_col=ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return rows.join(first.select(ROW), ROW, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    rows = _numbered(docs)
    matches = decontamination.find_matches(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    contaminated = decontamination.judge_contamination(matches).where("contaminated")
    return rows.join(contaminated.select(ROW), ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    rows = _numbered(docs)
    found = secrets.find_secrets(rows, id_col=ROW).where("size(spans) > 0").select(ROW, F.col("spans").alias("_secrets_in_stage"))
    spans = F.col("_secrets_in_stage")
    text = F.when(spans.isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), spans))
    clean = rows.join(found, ROW, "left").withColumn("text", text)
    n_chars = F.when(spans.isNull(), F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens and their places in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, keeping each result in the session's checkpoint folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
