"""Passages that repeat across documents, found through unbroken runs of words.

A text is read as shingles of five words. Changed, added and missing words each break at least
four shingles, so that two similar passages always share an unbroken run of some length. Of the
shorter runs inside, the one with the smallest hash of its neighbourhood is a mark: whatever
two texts share for that length, they share a mark in it.

Each mark is compared with the first document that has it, so that a passage in thousands of
documents costs thousands of comparisons, not their square. That first document may share
the mark only. Around shared marks, texts are therefore also looked up by compact windows, whose
min-hash signatures stand for whole passages of the least length, and by pairs of marks, which
lie on both sides of a changed word. Where any of them meet, the shingles themselves
are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.storage import briefly_stored, stored

SHINGLE = 5
SIGNATURE = 8  # hash functions of a signature
BREAK = 4  # shingles that a changed, added or missing word breaks at least
BLOCK_CHARS = 1_000_000
PART_BYTES = 4_000_000
RUNS = "value long, doc_id long, at int"
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words (lower case), text after text, and how many each has."""
    words = [t.lower().encode("utf-8", "replace").split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes, distinct = pd.factorize(np.fromiter(chain.from_iterable(words), object, int(sizes.sum())))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[codes]
    if len(hashes) < SHINGLE:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    runs = np.zeros(len(hashes) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        runs = (runs ^ hashes[i:i + len(runs)]) * ODD
        runs ^= runs >> np.uint64(31)
    counts = np.maximum(sizes - SHINGLE + 1, 0)
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    return runs[starts + np.arange(counts.sum())], counts


def unbroken(least: int, similarity: float) -> int:
    """Shingles in a row that two passages of at least `least` shingles with this similarity share."""
    lost = (1 - similarity) / (1 + similarity)  # of a passage's shingles, those that the other may lack
    lengths = [(max(least, BREAK * n / lost if n else 0), n) for n in range(least)] if lost else [(least, 0)]
    return max(1, int(min(-(-(size - BREAK * n) // (n + 1)) for size, n in lengths)))


def slide(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """`join` over every run of `size` values, by runs of doubled length."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = join(values[:-step], values[step:]), done + step
    return values


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * ODD + b
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def run_marks(hashes: np.ndarray, counts: np.ndarray, run: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs that are smallest among some `near` runs in a row of one text."""
    if len(hashes) < run + near - 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = slide(hashes, run, _mix)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))  # shingles up to the text's end
    least = slide(values, near, np.minimum)
    least[left[:len(least)] < run + near - 1] = 0
    edge = np.zeros(near - 1, np.uint64)
    at = np.flatnonzero((slide(np.concatenate([edge, least, edge]), near, np.maximum) == values) & (left[:len(values)] >= run))
    return values[at], at


def _marks(run: int, near: int):
    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // BLOCK_CHARS):
                hashes, counts = shingles(part["text"].tolist())
                values, at = run_marks(hashes, counts, run, near)
                text = np.searchsorted(np.cumsum(counts), at, side="right")
                yield pd.DataFrame({"value": values.view(np.int64), "doc_id": part["doc_id"].to_numpy()[text], "at": at - (np.cumsum(counts) - counts)[text]})

    return marks


def compact_windows(hashes: np.ndarray, least: int, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of runs of `least` shingles and where each begins to hold.

    A signature joins the smallest value of the run under several hash functions. Each smallest
    value is the root of a subtree in the Cartesian tree of all values, and neighbouring runs have
    it in common, so that one row stands for all runs with the same signature: a few for every ten
    words. Only runs that begin where `near` holds are of interest.
    """
    joint = np.zeros(len(near), np.uint64)
    for i in range(SIGNATURE):
        joint = _mix(joint, slide(_mix(hashes, np.uint64(i)), least, np.minimum))
    begins = near.copy()
    begins[1:] &= (joint[1:] != joint[:-1]) | ~near[:-1]
    at = np.flatnonzero(begins)
    return joint[at], at


def _runs_at_marks(text: str, marks: np.ndarray, run: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of `least` shingles that hold a mark, and of pairs of marks in one run."""
    hashes = shingles([text])[0]
    if len(hashes) < least:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    marks = np.unique(marks)
    marks = marks[marks <= len(hashes) - run]
    around = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(around, np.maximum(marks - least + run, 0), 1)
    np.add.at(around, marks + 1, -1)
    near = np.cumsum(around)[:len(hashes) - least + 1] > 0
    found = [compact_windows(hashes, least, near)]
    values = slide(hashes, run, _mix)[marks]
    for step in range(1, len(marks)):
        apart = marks[step:] - marks[:-step]
        if apart.min() > least - run:
            break
        both = np.flatnonzero((apart >= run) & (apart <= least - run))
        found.append((_mix(values[both], ~values[both + step]), marks[both]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _passages_at_marks(run: int, least: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // BLOCK_CHARS):
                found = [_runs_at_marks(t, np.asarray(m, np.int64), run, least) for t, m in zip(part["text"], part["marks"])]
                values, at = (np.concatenate(c) for c in zip(*found))
                yield pd.DataFrame({"value": values.view(np.int64), "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(v) for v, _ in found]), "at": at})

    return runs


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every wanted stretch of a text, one row each.

    A text may have hundreds of stretches, which take many times its own room: they are handed
    on as soon as they fill PART_BYTES, however many texts a batch has.
    """
    rows, held = [], 0

    def part() -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "a": pa.int32(), "b": pa.int32(), "runs": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], list(kinds))

    for batch in batches:
        for doc_id, text, starts, ends in zip(*batch.columns):
            runs = (shingles([text.as_py()])[0] >> np.uint64(32)).astype("<u4")
            for a, b in zip(starts.as_py(), ends.as_py()):
                rows.append((doc_id.as_py(), a, b, runs[32 * a:32 * b].tobytes()))
                held += len(rows[-1][-1])
                if held >= PART_BYTES:
                    yield part()
                    rows, held = [], 0
    if rows:
        yield part()


def _best_stretch(same: np.ndarray, cost: float) -> tuple[int, int]:
    """The stretch with most shingles in common, less `cost` for each one that isn't."""
    total = np.concatenate([[0.0], np.cumsum(np.where(same, 1.0, -cost))])
    end = int((total - np.minimum.accumulate(total)).argmax())
    return int(total[:end + 1].argmin()), end


def _longest_stretch(same: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch with this share of shingles in common, from the first to the last of them."""
    total = np.concatenate([[0.0], np.cumsum(same - share)])
    starts = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-9)
    end = int((np.arange(len(total)) - starts).argmax())
    held = starts[end] + np.flatnonzero(same[starts[end]:end])
    return (int(held[0]), int(held[-1]) + 1) if len(held) else (0, 0)


def common_stretches(own: np.ndarray, other: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches of `own` of at least `least` shingles that resemble `other`.

    With a share f of its shingles in the other passage, the two have a Jaccard similarity of
    f / (2 - f). A changed word breaks five shingles in a row: stretches may reach over such
    gaps while they keep that similarity as a whole, else they end there.
    """
    share = 2 * similarity / (1 + similarity)
    same = np.isin(own, other)
    found, todo = [], [(0, len(own))]
    while todo:
        a, b = todo.pop()
        if b - a < least:
            continue
        start, end = _best_stretch(same[a:b], 2.0)
        if end - start < least or same[a + start:a + end].mean() < share:
            start, end = _longest_stretch(same[a:b], share)
        if end - start >= least:
            found.append((a + start, a + end))
        if end > start:
            todo += [(a, a + start), (a + end, b)]
    return sorted(found)


def _shared(runs: DataFrame) -> DataFrame:
    """The runs that several documents have, with the first of these."""
    # A value may belong to most documents. Each step is written, so that joins can split it.
    with briefly_stored(runs, "passage-runs") as every:
        first = (every.groupBy("value").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
                 .where("last > first_doc_id").select("value", "first_doc_id"))
        with briefly_stored(first, "passage-values") as values:
            return stored(every.join(values, "value"), "passage-candidates")


def _with_first(shared: DataFrame) -> DataFrame:
    """Where later documents have a run, and how far from there the first document has it."""
    firsts = stored(shared.where("doc_id = first_doc_id").groupBy("value").agg(F.min("at").alias("first_at")), "passage-firsts")
    return (shared.where("doc_id > first_doc_id").join(firsts, "value")
            .select("doc_id", "first_doc_id", "at", (F.col("at") - F.col("first_at")).alias("shift")))


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least `words` words that an earlier document also has.

    docs: doc_id and text. Returns doc_id, first_doc_id (smaller), start and end (words from 0,
    end exclusive). Passages found against several documents may overlap. Rows without id
    or text take no part; rows that share an id count as one document.
    """
    least = words - SHINGLE + 1
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    whole = unbroken(least, similarity)
    run = (whole + 1) // 2
    marks = _shared(texts.mapInPandas(_marks(run, whole - run + 1), RUNS))
    held = texts.join(marks.groupBy("doc_id").agg(F.collect_list("at").alias("marks")), "doc_id")
    around = _shared(held.mapInPandas(_passages_at_marks(run, least), RUNS))
    pairs = (_with_first(marks).union(_with_first(around)).groupBy("doc_id", "first_doc_id", "shift")
             .agg((F.min("at") - least).alias("left"), (F.max("at") + 2 * least).alias("right")))
    # Stretches on a coarse grid with a margin, so that the same passage of a first document is cut out once.
    low = lambda c: F.greatest(F.floor(c / 32) - 1, F.lit(0)).cast("int")
    high = lambda c: (F.floor(c / 32) + 2).cast("int")
    pairs = stored(pairs.select("doc_id", "first_doc_id", low(F.col("left")).alias("a"), high(F.col("right")).alias("b"),
                                low(F.col("left") - F.col("shift")).alias("first_a"),
                                high(F.col("right") - F.col("shift")).alias("first_b")).distinct(), "passage-pairs")
    wanted = (pairs.select("doc_id", "a", "b").union(pairs.select("first_doc_id", "first_a", "first_b")).distinct()
              .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("cuts")))

    parts = stored(texts.join(wanted, "doc_id").select("doc_id", "text", F.col("cuts.a").alias("a"), F.col("cuts.b").alias("b"))
                   .mapInArrow(cut_stretches, "doc_id long, a int, b int, runs binary"), "passage-shingles")

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def compare(own: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b + SHINGLE - 1} for a, b in common_stretches(
            np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), least, similarity)] for x, y in zip(own, other)], dtype=object)

    first = parts.select(F.col("doc_id").alias("first_doc_id"), F.col("a").alias("first_a"), F.col("b").alias("first_b"), F.col("runs").alias("first_runs"))
    compared = (pairs.join(parts, ["doc_id", "a", "b"]).join(first, ["first_doc_id", "first_a", "first_b"])
                .select("doc_id", "first_doc_id", "a", F.explode(compare("runs", "first_runs")).alias("s")))
    return compared.select("doc_id", "first_doc_id", (F.col("a") * 32 + F.col("s.start")).alias("start"),
                           (F.col("a") * 32 + F.col("s.end")).alias("end")).distinct()


def without_words(text: Column | str, spans: Column | str) -> Column:
    """A text without the words that the spans (start, end) cover; the rest stays as written."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None or own is None or not len(own):
                out.append(text)
                continue
            raw = text.encode("utf-8", "replace")
            inside = np.frombuffer(raw, np.uint8)
            blank = (inside == 32) | ((inside >= 9) & (inside <= 13))
            word = np.cumsum(~blank & np.concatenate([[True], blank[:-1]])) - 1
            gone = np.zeros(len(raw) + 2, np.int64)
            for s in own:
                gone[s["start"]] += 1
                gone[s["end"]] -= 1
            keep = (np.cumsum(gone) == 0)[np.maximum(word, 0)]
            out.append(inside[keep].tobytes().decode("utf-8", "replace"))
        return pd.Series(out, dtype=object)

    return cut(text, spans)
