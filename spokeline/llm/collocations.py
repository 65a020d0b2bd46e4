"""Collocations: phrases whose words occur together more often than apart.

Texts are cut into pieces at punctuation, and pieces into chunks by prefix-free parsing: wherever
the hash of three words says so, a chunk ends after them and the next one starts with them. The
same words are so cut alike wherever they stand, and copied text adds to the count of a chunk in
the dictionary instead of being read again. A phrase belongs to the chunk in which its first
word stands before the shared words, so that none is counted twice and none is missed.

Phrases are counted in the distinct chunks, weighted by how often each occurs, from short to
long: one can only be frequent if its parts are. Which parts are is told to the tasks by a bitmap
of fixed size over hashes, which may let a rare phrase through, but never drops a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.storage import stored

LONGEST = 4
SHARED = LONGEST - 1  # words that neighbouring chunks share
CHUNK = 24  # mean distance of cuts in words
BITS, BLOCK_BITS, FACTOR = 2**26, 2**15, 1_000_003
BLOCK_CHARS = 4_000_000
#: Bytes of UTF-8 text with A-Z in lower case, tabs as spaces and what ends a piece as a line break.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word and the hash of each number."""
    cells = np.empty(len(words), object)
    cells[:] = words
    codes, distinct = pd.factorize(cells)
    return codes, np.fromiter(map(crc32, distinct), np.int64, len(distinct))


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash below BITS of every run of `size` words, from the hashes of words."""
    found = np.zeros(max(len(words) - size + 1, 0), np.int64)
    for i in range(size):
        found = (found * FACTOR + words[i:i + len(found)]) % BITS
    return found


def _phrase_hash(phrase: Column) -> Column:
    """The same hash of a phrase in a table."""
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), lambda h, w: (h * FACTOR + F.crc32(w.cast("binary"))) % BITS)


def chunks(texts: list[str]) -> Counter:
    """How often each chunk occurs. One that goes on in the next ends with a space."""
    tokens: list[bytes] = []
    for text in texts:
        tokens += text.encode("utf-8", "replace").translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        tokens.append(b"\n")
    tokens = [t for t in tokens if t]
    if not tokens:
        return Counter()
    codes, hashes = _codes(tokens)
    breaks = np.fromiter((t == b"\n" for t in tokens), bool, len(tokens))
    piece = np.cumsum(breaks)
    cut = np.zeros(len(tokens), bool)
    cut[1:] = breaks[:-1]
    cut[0] = True
    runs = len(tokens) - SHARED + 1
    if runs > 0:
        whole = piece[:runs] == piece[SHARED - 1:]  # the break itself counts to the piece after it
        cut[:runs] |= whole & ~breaks[:runs] & (_hashes(hashes[codes], SHARED) % CHUNK == 0)
    starts = np.flatnonzero(cut & ~breaks)
    if not len(starts):
        return Counter()
    following = np.append(starts[1:], len(tokens) - 1)
    goes_on = (piece[following] == piece[starts]) & ~breaks[following]
    ends = np.where(goes_on, following + SHARED, 0)
    stops = np.flatnonzero(breaks)
    ends = np.where(goes_on, ends, stops[np.searchsorted(stops, starts)])
    return Counter([b" ".join(tokens[a:b]) + (b" " if more else b"") for a, b, more in zip(starts.tolist(), ends.tolist(), goes_on.tolist())])


def phrases(held: list[str], times: np.ndarray, sizes: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[tuple[list[str], np.ndarray]]:
    """Phrases of these sizes in chunks that occur `times` times, and how often each occurs.

    frequent: a bitmap of hashes of phrases of one size; others that hold any else are left out.
    """
    words = [c.encode("utf-8", "replace").split(b" ") for c in held]  # one that goes on has an empty word at its end
    length = np.fromiter(map(len, words), np.int64, len(words))
    goes_on = np.fromiter((not w[-1] for w in words), bool, len(words))
    tokens = list(chain.from_iterable(words))
    codes, hashes = _codes(tokens)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(length) - length, length)
    left = np.repeat(length - goes_on, length) - place  # words from here to the end
    own = place < np.repeat(np.where(goes_on, length - 1 - SHARED, length), length)
    weight = np.repeat(times, length)
    known = None
    if frequent is not None:
        part = min(sizes) - 1
        at = _hashes(hashes[codes], part)
        known = np.zeros(len(tokens), bool)
        known[:len(at)] = frequent[at >> 3] >> (at & 7) & 1
    ids = codes.astype(np.int64)
    for size in range(1, max(sizes) + 1):
        if size > 1:
            ids = pd.factorize(ids[:-1] * (int(codes.max()) + 1) + codes[size - 1:])[0]
        if size not in sizes or not len(ids):
            continue
        n = len(ids)
        counted = own[:n] & (left[:n] >= size)
        if known is not None:
            for i in range(size - part + 1):
                counted &= known[i:i + n]
        at = np.flatnonzero(counted)
        kinds, distinct = pd.factorize(ids[at])
        first = np.empty(len(distinct), np.int64)
        first[kinds[::-1]] = at[::-1]
        yield ([b" ".join(tokens[i:i + size]).decode() for i in first.tolist()],
               np.bincount(kinds, weights=weight[at], minlength=len(distinct)).astype(np.int64))


def _gathered(batches: Iterator[pd.DataFrame], column: str) -> Iterator[tuple[str, pd.DataFrame]]:
    """Rows per lang in blocks of about BLOCK_CHARS characters."""
    rows, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            for _, part in batch.groupby(batch[column].str.len().cumsum() // BLOCK_CHARS):
                rows.append(part)
                size += int(part[column].str.len().sum())
                if size >= BLOCK_CHARS:
                    yield from pd.concat(rows).groupby("lang")
                    rows, size = [], 0
        elif rows:
            yield from pd.concat(rows).groupby("lang")


def _counted(lang: str, name: str, found: list[str], count: str, times: list[int] | np.ndarray) -> pd.DataFrame:
    """Rows of strings and their counts."""
    return pd.DataFrame({"lang": pd.Series([lang] * len(found), dtype=object), name: pd.Series(found, dtype=object),
                         count: np.asarray(times, np.int64)})


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts: lang, chunk, times."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, part in _gathered(batches, "text"):
            found = chunks(part["text"].tolist())
            yield _counted(lang, "chunk", [c.decode() for c in found], "times", list(found.values()))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    return texts.mapInPandas(parse, "lang string, chunk string, times long").groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


def phrase_counts(dictionary: DataFrame, sizes: tuple[int, ...], parts: DataFrame | None = None) -> DataFrame:
    """How often phrases of these sizes occur: lang, phrase, a.

    parts: all frequent phrases that are one word shorter than the shortest; a phrase with a part
    that isn't among them may be left out.
    """
    shared = None
    if parts is not None:
        at = parts.select(_phrase_hash(F.col("phrase")).alias("at"))
        blocks = at.groupBy(F.floor(F.col("at") / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(F.col("at") % BLOCK_BITS).alias("bits"))
        frequent = np.zeros(BITS // 8, np.uint8)
        for r in blocks.collect():  # BITS / 8 bytes at most
            frequent[r["block"] * BLOCK_BITS // 8:(r["block"] + 1) * BLOCK_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
        shared = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, part in _gathered(batches, "chunk"):
            for found, times in phrases(part["chunk"].tolist(), part["times"].to_numpy(), sizes, shared and shared.value):
                yield _counted(lang, "phrase", found, "a", times)

    return dictionary.mapInPandas(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def collocations(docs: DataFrame, least: int = 30, contained_percent: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of two to four words per lang: lang, rank, phrase, a, l, r, n, score.

    docs: text and lang, a null lang being `und`; null and empty texts have no phrases, and
    repeated rows count as often. a is how often the phrase occurs, at least `least` times; l and
    r are those of the parts at its weakest cut, n that of all words, and score is
    floor(2000000 a / (l + r)). A phrase that mostly occurs inside a longer one is left out.
    Ties in score go to the more frequent phrase, then to the smaller one.
    """
    dictionary = stored(chunk_dictionary(docs), "chunks")
    words = stored(phrase_counts(dictionary, (1,)), "phrases")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = [words.where(F.col("a") >= least)]
    for sizes in ((2,), (3, 4)):
        frequent.append(stored(phrase_counts(dictionary, sizes, frequent[-1]).where(F.col("a") >= least), "phrases"))
    candidates = frequent[1].union(frequent[2]).withColumn("words", F.split("phrase", " "))
    parts = frequent[0].union(frequent[1]).union(frequent[2])

    size = F.size("words")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    wide = lambda c: c.cast("decimal(20,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide(F.col("a")), wide(F.col("l")) + wide(F.col("r")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("c"))
              .select("lang", "phrase", "a", "c.l", "c.r", "c.score"))

    lengths = F.filter(F.sequence(F.lit(2), F.lit(LONGEST)), lambda n: n < size)
    inside = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: joined(i, n))))
    longer = (candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide(F.col("longer")) * 100 < wide(F.col("a")) * contained_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
