"""Prepare a document table for training: filter, deduplicate, mask and pack.

Stages take (spark, docs, tables_dir) and return a DataFrame; each result is written and read
back as the next stage's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import packing, passages, pii, simhash, toxicity
from spokeline.llm.storage import small_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    machine = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score("text", machine) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates exactly one document, the one with the smallest id.

    A document without an id stays unless a document with one is its near-duplicate. Documents
    that share an id but not their text are judged one by one.
    """
    groups = simhash.near_duplicates(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")
    first = groups.groupBy("component").agg(F.min(order).alias("f")).select(F.col("f.doc_id").alias("_id"), F.col("f.text_sha256").alias("_sha256"))
    named = docs.withColumn("_text", simhash.text_digest("text"))
    kept = named.join(first, named["doc_id"].eqNullSafe(first["_id"]) & (named["_text"] == first["_sha256"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has.

    Rows are numbered in the order of their ids, as ids may be missing or repeated.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    rows = stored(docs.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    spans = passages.repeated_passages(rows.select(F.col("_row").alias("doc_id"), "text"))
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans")).withColumnRenamed("doc_id", "_row")
    return rows.join(spans, "_row", "left").withColumn("text", passages.without_words("text", "_spans")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every piece of personal data replaced by its kind."""
    found = pii.with_personal_spans(docs, pii.learn_contexts(docs), "_spans")
    return found.withColumn("text", pii.masked(F.col("text"), F.col("_spans"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of the documents lies in training sequences of 4096 tokens."""
    model = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.packed_documents(docs, model, end_id=2)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mask personal data", mask_personal_data),
    ("pack into sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with small_batches(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
