"""Exact nearest neighbours by inner product, accumulated term by term.

The candidates lie in blocks. Each block keeps, for every component, a posting list of the
rows that hold it and their weights. A query walks its own components and adds
weight times weight to the scores of the rows on each list; the best of every block are then
merged. Nothing is approximated and no pair is written but a block's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
FOUND = "query_id long, vec_id long, score long"


def integer_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or one of them is unusable."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best_of_block(query_ids: np.ndarray, queries: list[np.ndarray], ids: np.ndarray, rows: list[np.ndarray],
                  k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of each query's k best candidates but itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], [rows[i] for i in order]
    n, width = len(ids), max(map(len, rows))
    weights = np.zeros((width, n), np.int64)
    for i, row in enumerate(rows):
        weights[:len(row), i] = row
    # A list that most rows are on is kept in full, so that adding to it needs no indices.
    postings = [slice(None) if 2 * np.count_nonzero(w) > n else np.flatnonzero(w) for w in weights]
    for query_id, query in zip(query_ids, queries):
        scores = np.zeros(n, np.int64)
        for term in np.flatnonzero(query[:width]):
            held = postings[term]
            scores[held] += query[term] * weights[term][held]
        other = np.flatnonzero(ids != query_id)
        scores = scores[other]
        if len(other) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            best = np.concatenate([above, level[:k - len(above)]])
        else:
            best = np.arange(len(other))
        for i in best:
            yield query_id, ids[other[i]], scores[i]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k candidates of highest inner product for every query row.

    vectors: vec_id and vector (array<long>). Rows with a null in either take no part. Rows
    that share a vec_id count once, with the smallest vector. Components one vector lacks
    count as 0.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    n = rows.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries")).first()
    sides = {"q": max(1, -(-n["queries"] // QUERY_BLOCK)), "c": max(1, -(-n["n"] // CANDIDATE_BLOCK))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in blocks of their side, once for every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(sides[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sides[other] - 1).cast("long")))))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or candidates.empty else best_of_block(
            queries["vec_id"].to_numpy(), list(queries["vector"]), candidates["vec_id"].to_numpy(),
            list(candidates["vector"]), k)
        return pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])

    found = (dealt(rows.where(is_query), "q", "c").groupBy("q", "c")
             .cogroup(dealt(rows, "c", "q").groupBy("q", "c")).applyInPandas(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
