"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of the four-letter beginnings of its
longer words, which stand for inflected forms. The machine gives each term a weight and a
vector; the product of two terms' vectors is the weight of their meeting in one document,
so that two harmless words may make a toxic pair.

Only the fit sees a sample: at most `per_class` labelled documents of each class, picked by
a hash of their id. The share of toxic documents among all labelled ones corrects its bias.
Scoring reads every whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
STEM = 4
REMEMBERED = 100_000  # words of one batch whose terms are kept


def hashed_terms(word: str) -> list[int]:
    """The term ids of a lower-cased word: its own and, if it is longer, its beginning's."""
    own = [crc32(word.encode("utf-8", "replace"))]
    return own if len(word) <= STEM else [*own, crc32(b"^" + word[:STEM].encode("utf-8", "replace"))]


@dataclass
class FactorizationMachine:
    """bias + sum of weights + sum over pairs of terms of the products of their factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """x: one row of 0 and 1 per document, one column per term."""
        mixed = x @ self.factors
        pairs = (mixed * mixed - x @ (self.factors * self.factors)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def margin_of(self, own: list[int]) -> float:
        """The margin of one document that holds the terms at these places."""
        factors = self.factors[own]
        mixed = factors.sum(axis=0)
        return float(self.bias + self.weights[own].sum() + (mixed @ mixed - (factors * factors).sum()) / 2)


def fit_machine(x: np.ndarray, toxic: np.ndarray, terms: np.ndarray, rank: int = 4, epochs: int = 40,
                rate: float = 0.1, shrink: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Logistic loss, AdaGrad over small batches. One class only: a constant score."""
    rng = np.random.default_rng(seed)
    n, k = x.shape
    share = (toxic.sum() + 0.5) / (n + 1)
    fm = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(k), rng.normal(0, 0.01, (k, rank)))
    if not k or toxic.min() == toxic.max():
        return fm
    sums = [1e-6, np.full(k, 1e-6), np.full((k, rank), 1e-6)]
    for _ in range(epochs):
        order = rng.permutation(n)
        for rows in np.array_split(order, max(1, n // 256)):
            part = x[rows].astype(float)
            error = (1 / (1 + np.exp(-np.clip(fm.margin(part), -30, 30))) - toxic[rows]) / len(rows)
            mixed = part @ fm.factors
            slopes = [error.sum(), part.T @ error + shrink * fm.weights,
                      part.T @ (error[:, None] * mixed) - (part.T @ error)[:, None] * fm.factors + shrink * fm.factors]
            for s, g in enumerate(slopes):
                sums[s] = sums[s] + g * g
            fm.bias -= rate * slopes[0] / np.sqrt(sums[0])
            fm.weights -= rate * slopes[1] / np.sqrt(sums[1])
            fm.factors -= rate * slopes[2] / np.sqrt(sums[2])
    return fm


@F.pandas_udf(T.ArrayType(T.LongType()))
def _terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted({h for w in set(WORD.findall((t or "").lower())) for h in hashed_terms(w)}))


def telling_pairs(x: np.ndarray, toxic: np.ndarray, least_z: float, block: int = 256) -> np.ndarray:
    """Which columns tell the classes apart only together with another one.

    Both terms of such a pair matter where the other one is present: among the documents with
    one of them, the share of toxic ones differs by whether they hold the other one too.
    """
    found = np.zeros(x.shape[1], dtype=bool)
    bad = x[toxic > 0]
    n, t = x.sum(axis=0, dtype=float), bad.sum(axis=0, dtype=float)
    share = t / np.maximum(n, 1)
    spread = share * (1 - share)
    for a in range(0, x.shape[1], block):
        rows = slice(a, a + block)
        both, both_bad = x[:, rows].T @ x, bad[:, rows].T @ bad
        by_row = np.abs(both_bad - both * share[rows, None]) / np.sqrt(spread[rows, None] * both * (1 - both / np.maximum(n[rows, None], 1)) + 1)
        by_column = np.abs(both_bad - both * share) / np.sqrt(spread * both * (1 - both / np.maximum(n, 1)) + 1)
        pairs = np.minimum(by_row, by_column) >= least_z
        found |= pairs.any(axis=0)
        found[rows] |= pairs.any(axis=1)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_terms: int = 2048,
                 least_z: float = 4.0, least_pair_z: float = 7.0) -> FactorizationMachine:
    """Learn from documents (doc_id, text) with labels (doc_id, toxic).

    A document labelled twice is toxic if any label says so; null labels and labels without
    a document are left out. The machine learns the `max_terms` terms that differ most between
    the classes, by at least `least_z` standard errors, and those of the `max_terms` most
    frequent ones that differ by `least_pair_z` in pairs. The driver receives which sampled
    documents hold them.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
              .select("doc_id", "toxic", _terms("text").alias("terms")).persist())
    labelled = known.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("toxic").agg(F.count("*").alias("n"))
    total = {r["toxic"]: r["n"] for r in labelled.collect()}
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n0, n1 = size.get(0, 0), size.get(1, 0)
    held = sample.select("doc_id", "toxic", F.explode("terms").alias("term"))
    share = (F.col("df1") + F.col("df0")) / F.lit(float(n0 + n1 or 1))
    z = F.abs(F.col("df1") / F.lit(float(n1 or 1)) - F.col("df0") / F.lit(float(n0 or 1))) / F.sqrt(
        share * (1.0 - share) * F.lit(1 / (n0 or 1) + 1 / (n1 or 1)) + F.lit(1e-12))
    counted = (held.groupBy("term").agg(F.sum("toxic").alias("df1"), F.sum(1 - F.col("toxic")).alias("df0"))
               .where((F.col("df1") + F.col("df0") >= 3) & (share < 1)).withColumn("z", z).persist())
    best = counted.where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(max_terms)
    frequent = counted.where(F.col("df1") + F.col("df0") >= least_pair_z**2).orderBy(F.desc(F.col("df1") + F.col("df0")), "term").limit(max_terms)
    alone = np.array([r["term"] for r in best.collect()], dtype=np.int64)
    terms = np.union1d(alone, np.array([r["term"] for r in frequent.collect()], dtype=np.int64))
    counted.unpersist()

    @F.pandas_udf("array<bigint>")
    def chosen(held: pd.Series) -> pd.Series:
        return held.map(lambda own: np.intersect1d(own, terms))

    rows = sample.select("doc_id", "toxic", chosen("terms").alias("terms")).orderBy("doc_id").toPandas()
    sample.unpersist()
    x = np.zeros((len(rows), len(terms)), dtype=np.float32)
    for i, own in enumerate(rows["terms"]):
        x[i, np.searchsorted(terms, np.asarray(own, dtype=np.int64))] = 1
    if not len(rows):
        return FactorizationMachine(terms[:0], -1.0, np.zeros(0), np.zeros((0, 1)))
    toxic = rows["toxic"].to_numpy(dtype=float)
    told = np.isin(terms, alone) | telling_pairs(x, toxic, least_pair_z)
    machine = fit_machine(x[:, told], toxic, terms[told])
    if n0 and n1:
        machine.bias += float(np.log(total[1] / total[0]) - np.log(n1 / n0))
    return machine


def toxicity_score(text: Column | str, fm: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a whole text; a null text scores as an empty one."""
    place = {int(t): i for i, t in enumerate(fm.terms)}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[int, ...]] = {}

        def held(word: str) -> tuple[int, ...]:
            found = known.get(word)
            if found is None:
                if len(known) > REMEMBERED:
                    known.clear()
                found = known[word] = tuple([place[h] for h in hashed_terms(word) if h in place])
            return found

        margins = np.full(len(texts), fm.bias)
        for i, text in enumerate(texts):
            own = sorted({t for w in set(WORD.findall((text or "").lower())) for t in held(w)})
            if own:
                margins[i] = fm.margin_of(own)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score(text)
