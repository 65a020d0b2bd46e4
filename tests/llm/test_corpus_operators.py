"""Corpus operators on small made-up rows, compared with plain versions."""

import hashlib
import itertools
import os
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokeline.llm import bpe, chat, packing, passages, pii, quality, search, simhash, toxicity

WORDS = [f"w{i}x" for i in range(400)]


def text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, repeated rows, a long text, an extra column with a clashing name."""
    rows = [(1, text(1, 80), "a"), (1, text(1, 80), "a"), (2, None, None), (None, "only text", "b"), (3, "", "a"), (4, " \n\t", "a"),
            (5, "é😀 İ <|endoftext|> " + "9" * 3000 + " " + "ab" * 20000, "b"), (6, text(6, 5000), "b"), (7, text(1, 80), "b")]
    return spark.createDataFrame([(*r, 0.5, 1) for r in rows], "doc_id long, text string, source string, score double, fp int")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return Path(folder, name)


def test_toxicity_learns_words_and_their_inflections(spark, odd, none):
    # Made-up insults: "grubbo" and forms of it.
    docs = spark.createDataFrame([(i, text(i, 60) + (f" grubbo{'abcde'[i % 5]}" if i % 4 == 0 else "")) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 120")
    fm = toxicity.fit_toxicity(docs, labels)
    rows = docs.where("doc_id >= 120").select("doc_id", toxicity.toxicity_score("text", fm).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in rows)
    assert all(0 <= r.s < 0.5 for r in odd.select(toxicity.toxicity_score("text", fm).alias("s")).collect())
    assert none.select(toxicity.toxicity_score("text", toxicity.fit_toxicity(none, labels)).alias("s")).collect() == []


def test_pairs_of_harmless_terms_can_be_toxic():
    x = np.array(list(itertools.product([0, 1], repeat=2)) * 50, dtype=np.float32)
    y = (x[:, 0] != x[:, 1]).astype(float)  # no sum of weights can tell
    fm = toxicity.fit_machine(x, y, np.arange(2), epochs=300)
    assert ((fm.margin(x) > 0) == (y > 0)).all()


def test_toxicity_finds_harmless_pairs_among_many_words(spark):
    # Made-up words: a text is toxic if it holds exactly one of the two.
    said = lambda i: text(i, 40) + " blorp" * (i % 2) + " quint" * (i // 2 % 2)
    docs = spark.createDataFrame([(i, said(i), int(i % 4 in (1, 2))) for i in range(2400)], "doc_id long, text string, toxic int")
    fm = toxicity.fit_toxicity(docs.where("doc_id < 2000"), docs.select("doc_id", "toxic"))
    right = (toxicity.toxicity_score("text", fm) >= 0.5) == (F.col("toxic") == 1)
    assert docs.where("doc_id >= 2000").select(F.avg(right.cast("int"))).first()[0] >= 0.95


def test_toxicity_keeps_the_share_of_toxic_documents(spark):
    docs = spark.createDataFrame([(i, text(i, 60)) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    fm = toxicity.fit_toxicity(docs, labels, per_class=40)  # the texts tell nothing
    assert abs(docs.select(F.avg(toxicity.toxicity_score("text", fm))).first()[0] - 0.1) < 0.02


def test_quality_counts_and_hosts(spark, odd, none):
    assert quality.text_counts("a b\na b\n\n# é*") == (6, 7, 2, 1, 0)
    assert quality.text_counts("1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8")[4] == 16
    rows = quality.quality_verdicts(odd).collect()
    assert len(rows) == 9 and {r.doc_id for r in rows if r.kept} == {1, 6, 7}
    assert quality.quality_verdicts(none).count() == 0
    hosts = spark.createDataFrame([(i, text(i, 30) if i % 10 == 0 or i >= 100 else "short", "bad" if i < 100 else f"h{i % 5}") for i in range(200)],
                                  "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(hosts).where("kept").collect()}
    assert kept == set(range(100, 200))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(120)] + [(200, None), (201, [1.0, None]), (202, [float("nan")] * 8)]
    rows += [(203, rows[3][1]), (3, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", search.integer_components(F.col("v")).alias("vector"))
    found = search.top_k(df, F.col("vec_id") % 10 == 0).collect()
    vectors = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if i < 200 or i == 203}
    want = {(q, rank + 1, i, -s) for q in vectors if q % 10 == 0
            for rank, (s, i) in enumerate(sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5])}
    assert {tuple(r) for r in found} == want
    assert search.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_byte_tokens_equal_a_plain_merge(odd):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    tiktoken = pytest.importorskip("tiktoken")
    known = {t: r for r, t in enumerate(bpe._merger(ranks).tokens) if t}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    rows = odd.select("text", bpe.bpe_encode("text", ranks).alias("ids")).withColumn("back", bpe.bpe_decode("ids", ranks)).collect()
    assert all(r.ids == plain.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "") for r in rows)


def test_packing_places_every_token_once(odd, none):
    from tokenizers import Tokenizer

    model = tokenizer_file("word_bpe_49k.json").read_text()
    plain = Tokenizer.from_str(model)
    plain.encode_special_tokens = True
    rows = packing.packed_documents(odd, model, end_id=2, size=512).collect()
    assert sum(r.length for r in rows) == sum(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        own = list(own)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 512
    assert packing.packed_documents(none, model, end_id=2).count() == 0


def test_packing_plan_is_near_the_least_number():
    histogram = {3: 40, 5: 31, 7: 77, 11: 20, 16: 2}
    plan = packing.packing_plan(histogram, 16)
    assert sum((packing.Counter({s: n * t for s, n in p.items()}) for p, t in plan), packing.Counter()) == histogram
    assert sum(t for _, t in plan) <= -(-sum(s * n for s, n in histogram.items()) // 16) + 6


def test_passages_are_found_and_cut(spark, odd, none):
    shared, near = text(100, 60), text(101, 80).split()
    near[40] = "changed"
    rows = [(1, f"{text(1, 90)} {shared} {text(2, 40)}"), (2, f"{text(3, 33)} {shared}"), (3, text(101, 80)), (4, f"{text(4, 50)} {' '.join(near)}"),
            (5, text(5, 300)), (6, "same word " * 200), (7, "same word " * 200)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: (r.first_doc_id, r.start, r.end) for r in found}
    assert spans.keys() == {2, 4, 7} and spans[2] == (1, 33, 93) and spans[4] == (3, 50, 130)
    cut = spark.createDataFrame([(" a b\nc  d e", [(1, 3)]), ("a", None), (None, None)], "t string, s array<struct<start:int,end:int>>")
    assert [r[0] for r in cut.select(passages.without_words("t", "s")).collect()] == [" a d e", "a", None]
    assert {r.doc_id for r in passages.repeated_passages(odd).collect()} == {7}
    assert passages.repeated_passages(none).count() == 0


def test_passages_are_found_though_earlier_documents_share_parts_of_them(spark):
    shared = text(200, 50).split()
    parts = [(i, f"{text(300 + i, 30)} {' '.join(shared[i:i + 30])} {text(400 + i, 30)}") for i in range(21)]
    changed, added = text(201, 50).split(), text(202, 60).split()
    rows = [*parts, (50, f"{text(7, 40)} {' '.join(shared)} {text(8, 40)}"), (51, f"{text(9, 20)} {' '.join(shared)}"),
            (60, " ".join(changed)), (61, " ".join([*changed[:25], "changed", *changed[26:]])),
            (70, " ".join(added)), (71, " ".join([*added[:30], "added", *added[30:]]))]
    found = {(r.doc_id, r.first_doc_id, r.start, r.end) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(51, 50, 20, 70), (61, 60, 0, 50), (71, 70, 0, 61)}


def test_similar_passages_share_a_mark():
    whole = passages.unbroken(46, 0.8)
    assert whole == 21
    rng = np.random.default_rng(1)
    for _ in range(200):
        same = rng.integers(0, 2**63, whole).astype(np.uint64)
        both = [np.concatenate([rng.integers(0, 2**63, n).astype(np.uint64), same, rng.integers(0, 2**63, 9).astype(np.uint64)]) for n in rng.integers(0, 40, 2)]
        values, _ = passages.run_marks(np.concatenate(both), np.array([len(b) for b in both]), 11, 11)
        assert len(set(values.tolist())) < len(values)


def test_formatted_turns_come_back(spark):
    # Made-up turns that hold marks, escapes and nothing.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|x"), (1, 1, "assistant", "<\\|x"), (1, 2, None, None),
            (None, 0, "a\n<b\\n", "<|"), (2, 0, "assistant", "")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in out.select("conv_id", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [(r[2] or "", r[3] or "") for r in rows[:4]], None: [("a\n<b\\n", "<|")], 2: [("assistant", "")]}


def test_covering_masks_and_components(spark, odd, none):
    for turn in range(3):
        masks = simhash.covering_masks(3, turn)
        assert all(any(not (m >> a & 1 or m >> b & 1 or m >> c & 1) for m in masks) for a, b, c in itertools.combinations(range(64), 3))
    rng = np.random.default_rng(3)
    seeds = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 6)]
    prints = sorted({s ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), replace=False)) for s in seeds for _ in range(40)})
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    want = {(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    # Small buckets make the finer masks work too.
    assert {tuple(r) for r in simhash.near_links(df, bucket=8).collect()} == want
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert {(1, 1), (7, 1), (2, 2), (3, 2), (4, 2), (6, 6)} <= groups
    assert simhash.near_duplicates(none).count() == 0


def test_every_group_of_near_duplicates_keeps_one_document(spark):
    passage = text(40, 60)
    rows = [(None, text(1, 80)), (None, text(2, 80)), (None, text(2, 80)), (1, text(3, 80)), (1, text(4, 80)), (2, text(4, 80)), (None, text(3, 80)),
            (3, passage), (4, text(5, 90)), (4, f"{text(6, 90)} {passage}")]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, text(1, 80)), (None, text(2, 80)), (1, text(3, 80)), (1, text(4, 80)), (3, passage), (4, text(5, 90)), (4, rows[-1][1])]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted(want, key=key)
    # A passage is cut from the text that holds it, not from another with the same id.
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    want[-1] = (4, text(6, 90) + " ")
    assert sorted(((r.doc_id, r.text) for r in cut.collect()), key=key) == sorted(want, key=key)


def test_personal_data_by_form_and_context(spark, odd):
    # Made-up addresses and numbers.
    data = ["a@b.example", "1.2.3.4", "+44 20 7946 0958", "4111 1111 1111 1111", "c.d@e.example", "f@g.example", "h@i.example", "j@k.example", "X12-99"]
    df = spark.createDataFrame([(i, f"see Pass-No: {d} there 300.1.1.1") for i, d in enumerate(data)], "doc_id long, text string")
    contexts = pii.learn_contexts(df)
    assert [r.word for r in contexts.collect()] == ["pass-no:"]
    found = pii.with_personal_spans(df, contexts, "spans")
    rows = found.select("doc_id", pii.written(F.col("spans")).alias("s"), pii.masked(F.col("text"), F.col("spans")).alias("m")).orderBy("doc_id").collect()
    assert [r.s.split(":")[0] for r in rows] == ["email", "ip", "phone", "card", "email", "email", "email", "email", "other"]
    assert rows[8].m == "see Pass-No: [OTHER] there 300.1.1.1" and rows[0].s == "email:13:24"
    assert odd.select(pii.written(pii.personal_spans(F.col("text"))).alias("s")).where("s <> ''").count() == 0
    again = pii.with_personal_spans(odd, contexts, "spans")
    assert again.count() == odd.count() and again.where("size(spans) <> 0").count() == 0


def test_any_number_of_words_may_stand_before_personal_data(spark):
    # Made-up addresses and numbers, after 520 words each of which is credible.
    words = [f"{a}{b}-no:" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(i, " and ".join(f"{w} x{i}@y.example" for w in words)) for i in range(9)]
    odd_forms = " and ".join(f"{w} Q7-{i}" for i, w in enumerate(words[::2]))
    docs = spark.createDataFrame([*rows, (None, odd_forms), (None, odd_forms), (9, None)], "doc_id long, text string")
    contexts = pii.learn_contexts(docs.where("doc_id IS NOT NULL").union(docs.where("doc_id IS NULL").limit(1)))
    assert {r.word for r in contexts.collect()} == set(words[::2])
    found = pii.with_personal_spans(docs, contexts, "spans").select("doc_id", F.size("spans").alias("n")).collect()
    assert sorted((r.doc_id or 0, r.n) for r in found) == sorted([(i, 520) for i in range(9)] + [(0, 260)] * 2 + [(9, 0)])


def test_packing_ends_after_a_model_was_fitted_in_the_same_process():
    rng = np.random.default_rng(5)
    toxicity.fit_machine(rng.integers(0, 2, (4000, 1000)).astype(np.float32), rng.integers(0, 2, 4000).astype(float), np.arange(1000), epochs=1)
    matrix = rng.integers(0, 5, (249, 249)) + np.eye(249)
    assert np.allclose(packing.inverted(matrix) @ matrix, np.eye(249), atol=1e-6)
    histogram = {s: int(n) for s, n in enumerate(rng.integers(0, 400, 129)) if s and n}
    plan = packing.packing_plan(histogram, 128)
    held = sum((Counter({s: n * times for s, n in own.items()}) for own, times in plan), Counter())
    assert held == Counter(histogram) and all(sum(own.elements()) <= 128 for own, _ in plan)
    assert sum(times for _, times in plan) <= 1.1 * sum(s * n for s, n in histogram.items()) / 128 + 1


def test_texts_without_digits_are_not_searched_for_contexts(spark, capsys):
    docs = spark.createDataFrame([(1, "no number stands here"), (2, "her badge: X12 and more"), (3, None)], "doc_id long, text string")
    found = pii.with_personal_spans(docs, spark.createDataFrame([("badge:",)], "word string"), "spans")
    found.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Filter .*rlike.*\[0-9@\]", plan, re.IGNORECASE)
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()} == {1: [], 2: [("other", 11, 14)], 3: []}


def test_pipeline_hands_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    @F.pandas_udf("long")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(option)
    spark.range(3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda _, docs, __: docs.select("doc_id", held("text").alias("held")))])
    sizes = corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*"), F.max("held")).first()
    assert sizes[0] == 3000 and sizes[1] < 5_000_000 and spark.conf.get(option) == before
