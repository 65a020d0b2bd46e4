"""Near-duplicates by SimHash, found with covering bit masks.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most `radius`. Every
bit position gets one of the vectors of radius + 1 bits, and every such vector but zero makes
a mask: the positions whose vector has an odd product with it. Whatever `radius` positions
differ, some mask avoids them all, so that a linked pair always agrees on one masked value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components
from spokeline.llm.storage import stored


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of each bit over the hashes of a text's shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    of, seed = xxhash.xxh64_intdigest, 42
    hashes = [of(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])]
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = np.array(hashes[i:i + 65536], np.uint64)
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    value = int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")
    return value - 2**64 if value >= 2**63 else value


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of a whole text as a signed number; 0 for a text without words."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks of which at least one avoids any `radius` positions.

    turn: shifts the vectors given to the positions, for masks that halve the free positions
    of another turn's masks again.
    """
    kinds = 2 ** (radius + 1) - 1
    vectors = [1 + (i + turn * (i // kinds + 1) * (i % 7 + 1)) % kinds for i in range(64)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & w).bit_count() % 2) for w in range(1, kinds + 1)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(prints: DataFrame, radius: int = 3, bucket: int = 64) -> DataFrame:
    """All pairs a < b of different fingerprints (column fp, distinct) within the radius.

    Pairs are compared inside buckets of at most `bucket` fingerprints. A larger bucket is
    split by the masks of another turn, which fix about half of the positions still free, and
    so on. That ends, as a bucket holds at most one fingerprint for each value of its free bits.
    """
    near = None
    rows, turn = prints.select("fp", F.lit(0).cast("long").alias("fixed")), 0
    while True:
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, turn)])
        keyed = (rows.select("fp", "fixed", F.explode(masks).alias("mask"))
                 .select("fp", F.col("fixed").bitwiseOR(F.col("mask")).alias("fixed"))
                 .withColumn("value", F.col("fp").bitwiseAND(F.col("fixed"))))
        sizes = keyed.groupBy("fixed", "value").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(keyed.join(sizes, ["fixed", "value"]), "simhash-buckets")
        found = (shared.where(F.col("n") <= bucket).groupBy("fixed", "value").agg(F.collect_set("fp").alias("fps"))
                 .select("fps", F.explode("fps").alias("a"))
                 .select("a", F.explode(F.expr(f"filter(fps, b -> b > a AND bit_count(b ^ a) <= {radius})")).alias("b")))
        near = found if near is None else near.union(found)
        rows, turn = shared.where(F.col("n") > bucket).select("fp", "fixed").distinct(), turn + 1
        if rows.isEmpty():
            return near.distinct()


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text; a null text has an empty one."""
    return F.coalesce(F.sha2(F.col(text) if isinstance(text, str) else text, 256), F.lit(""))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fp, component, component_id and text_sha256 of every row of documents (doc_id, text).

    component is the smallest fingerprint that links lead to, component_id the smallest doc_id;
    where an id is repeated with other texts, several components may have the same component_id. Null, empty and blank texts have
    the fingerprint 0 and link like any other; repeated rows stay repeated; a null doc_id is
    never a component's name unless it has no other.
    """
    prints = stored(docs.select("doc_id", simhash("text", shingle).alias("fp"), text_digest("text").alias("text_sha256")), "simhash-prints")
    least = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    joined = connected_components(near_links(least.select("fp"), radius))
    groups = least.join(joined.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(groups.join(names, "component").select("fp", "component", "component_id"), "simhash-names")
    return prints.join(named, "fp")
