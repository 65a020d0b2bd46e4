"""Quality rules judged per document and per host.

A document fails by itself if it has few words or repeats itself. A host whose documents
mostly fail loses the rest too, since what its pages have in common is seldom text. Hosts
with few documents say little, so each failure rate is drawn towards that of all hosts by
a beta prior fitted to the rates themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of eight that the text holds twice or more, the first run included."""
    runs = len(words) - WINDOW + 1
    if runs < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(runs, np.uint64)
    for i in range(WINDOW):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + runs]
        keys ^= keys >> np.uint64(29)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(keys, twice))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of one text."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - sum(map(len, words))
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


RULES = {
    "few_words": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 5 * n_words",
}
OWN_RULES = ("few_words", "repetitive")


def host_verdicts(judged: DataFrame, most: float = 0.5) -> DataFrame:
    """Hosts of which, for some rule, over `most` of the documents fail after shrinking.

    judged: host and one boolean per rule. Returns host and, per rule, the shrunken rate.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES])
    hosts = stored(hosts, "host-failures")
    moments = hosts.agg(F.count("*").alias("hosts"), F.avg(1 / F.col("n")).alias("noise"),
                        *[F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean") for r in RULES],
                        *[F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in RULES]).first()
    rates = {}
    for r in RULES:
        mean, var, noise = (moments[k] or 0.0 for k in (f"{r}_mean", f"{r}_var", "noise"))
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        between = max(var - mean * (1 - mean) * noise, 1e-4 * mean * (1 - mean))
        weight = max(1.0, mean * (1 - mean) / between - 1)
        rates[r] = (F.col(r) + mean * weight) / (F.col("n") + weight)
    return hosts.select("host", *[v.alias(r) for r, v in rates.items()]).where(F.greatest(*RULES) > most)


def quality_verdicts(docs: DataFrame, most: float = 0.5, broadcast_hosts: int = 100_000) -> DataFrame:
    """Counts, own failure and verdict of every document (doc_id, text, source as host).

    A null text counts as an empty one, which fails. A document without a host is judged by
    itself. Repeated rows stay repeated. Rejected hosts are joined by broadcast up to
    `broadcast_hosts` of them, beyond that by a shuffle.
    """
    judged = stored(docs.select("doc_id", F.col("source").cast("string").alias("host"), _counts("text").alias("c"))
                    .select("doc_id", "host", "c.*").withColumns({r: F.expr(rule) for r, rule in RULES.items()}),
                    "quality-counts")
    bad = host_verdicts(judged, most).select("host", F.lit(True).alias("host_rejected"))
    bad = F.broadcast(bad) if bad.limit(broadcast_hosts + 1).count() <= broadcast_hosts else bad
    own = F.col(OWN_RULES[0]) | F.col(OWN_RULES[1])
    return (judged.join(bad, "host", "left").withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("base_failed", own).withColumn("kept", ~(own | F.col("host_rejected"))))
