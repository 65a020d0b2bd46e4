"""Jobs over the text tables of one folder, each taking (spark, tables_dir).

tables_dir holds `documents`, `labels`, `embeddings` and `conversations` as `<name>.parquet`.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import bpe, chat, collocations, contamination, packing, passages, pii, quality, search, simhash, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of a document, from the digits of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; every fifth is held out of the fit."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    machine = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    model = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.packed_documents(_table(spark, tables_dir, "documents"), model, end_id=2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, by integer inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long"), search.integer_components(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether to keep it."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of every document, with digests of the ids and of the decoded text."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    coded = (_table(spark, tables_dir, "documents").select("doc_id", bpe.bpe_encode("text", ranks).alias("ids"))
             .withColumn("decoded", bpe.bpe_decode("ids", ranks)))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what comes back from formatted conversations: turns and texts to learn from."""
    out = chat.format_conversations(turns).withColumn("turns", chat.parse_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: chat.unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       learnt.alias("learnt"), F.char_length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.char_length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_spans(docs, pii.learn_contexts(docs), "found").select("doc_id", "found")
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = pii.written(F.filter("found", lambda s: s["kind"] != pii.OTHER))
    return found.select("doc_id", *[of(k) for k in pii.KINDS], F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        pii.written(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in test items, and which items those are."""
    found = contamination.contaminated_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    hit = contamination.covered_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
