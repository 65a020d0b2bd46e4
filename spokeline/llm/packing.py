"""Packing of tokenized documents into sequences of fixed length, as a cutting-stock problem.

Documents are cut at every full sequence, which leaves one shorter piece of each. The
lengths of all pieces make a histogram of a few hundred classes, whatever the number of
documents. Over it a linear program looks for the fewest sequences; its columns are
patterns, ways to fill one sequence, and a knapsack program finds the next pattern worth
having. Patterns are used as often as the solution says, rounded down; what is left over
after that is packed first fit. Each piece then takes the place that its rank in its class
points to, which Spark works out for all pieces at once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.storage import stored, text_batches


#: Texts of ASCII and Latin-1 letters, and the parts that the tokenizer encodes one by one, once in lower case.
PLAIN = re.compile("[\\t-\\r -~À-ÖØ-öø-ÿ]*")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^a-z0-9ß-öø-ÿ\s]+")
REMEMBERED_BYTES = 32_000_000
ENTRY_BYTES = 200  # what a short string, its ids and their place in a table take


class Known(dict):
    """Token ids of strings, as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, encode):
        self.encode, self.room = encode, REMEMBERED_BYTES

    def __missing__(self, text):
        ids = np.array(self.encode(text), "<u4").tobytes()
        self.room -= ENTRY_BYTES + len(text) + len(ids)
        if self.room < 0:
            self.clear()
            self.room = REMEMBERED_BYTES
        else:
            self[text] = ids
        return ids


class WordIds:
    """Token ids of whole texts, remembering their parts.

    A plain text is put together from words, digits and symbols, any other from what stands
    between its white space.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(model)
        whole.encode_special_tokens = True
        # How the model writes the bytes of each letter.
        letters = {ord(c): "".join(p for p, _ in whole.pre_tokenizer.pre_tokenize_str(c))
                   for c in map(chr, range(0xDF, 0x100)) if PLAIN.fullmatch(c)}
        rules = whole.model
        self.parts = Known(lambda part: [t.id for t in rules.tokenize(part if part.isascii() else part.translate(letters))])
        self.words = Known(lambda word: whole.encode(word.decode(), add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.parts.__getitem__, PARTS.findall(t.lower()))) if PLAIN.fullmatch(t)
                else b"".join(map(self.words.__getitem__, t.encode("utf-8", "replace").split())) for t in texts]


def token_pieces(text: Column | str, model: str, end_id: int, size: int = 4096) -> Column:
    """The token ids of a whole text and an end id, cut into pieces of `size`, each as
    little-endian 32-bit numbers.

    model: the JSON of a tokenizer that never joins text across white space. A null text is
    an empty one: its only id is the end.
    """

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordIds(model)  # of one task, so that a reused Python process gives the memory back
        end, step = np.array([end_id], "<u4").tobytes(), 4 * size
        for texts in batches:
            for part in text_batches(texts):
                coded = [ids + end for ids in known.encode(part)]
                yield pd.Series([[ids[a:a + step] for a in range(0, len(ids), step)] for ids in coded], dtype=object)

    return cut(text)


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination, row after row.

    The matrix has a few hundred rows. Numpy's own routine would share them between threads of
    the driver, which can wait for each other for ever once a model was fitted in the process.
    """
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        top = i + int(np.abs(both[i:, i]).argmax())
        both[[i, top]] = both[[top, i]]
        both[i] /= both[i, i]
        others = both[:, i].copy()
        others[i] = 0
        rows = np.flatnonzero(others)
        both[rows] -= others[rows, None] * both[i]
    return both[:, n:]


def product(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """matrix @ vector on one thread."""
    return (matrix * vector).sum(axis=1)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence: unbounded knapsack over all fillings."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for full in range(1, room + 1):
        fit = np.searchsorted(sizes, full, side="right")
        best[full] = best[full - 1]
        if fit:
            worth = best[full - sizes[:fit]] + values[:fit]
            top = int(worth.argmax())
            if worth[top] > best[full] + 1e-12:
                best[full], last[full] = worth[top], top
    counts, full = np.zeros(len(sizes)), room
    while full > 0:
        if last[full] < 0:
            full -= 1
        else:
            counts[last[full]] += 1
            full -= sizes[last[full]]
    return float(best[room]), counts


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, by column generation.

    Starts with one pattern per size. The dual prices of the present solution price a new
    pattern; it enters the basis while it is worth more than the one sequence it costs.
    """
    patterns = np.diag((room // sizes).astype(float))
    inverse, uses = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for turn in range(40 * len(sizes)):
        worth, column = best_pattern(inverse.sum(axis=0), sizes, room)
        if worth <= 1 + 1e-7:
            break
        way = product(inverse, column)
        ratio = np.where(way > 1e-9, uses / np.where(way > 1e-9, way, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = column
        step = ratio[out]
        uses = np.maximum(uses - step * way, 0)
        uses[out] = step
        row = inverse[out] / way[out]
        inverse -= np.outer(way, row)
        inverse[out] = row
        if turn % 100 == 99:  # rounding errors build up
            inverse = inverted(patterns)
            uses = np.maximum(product(inverse, demand), 0)
    return patterns, uses


def packing_plan(histogram: dict[int, int], room: int) -> list[tuple[Counter, int]]:
    """Patterns (pieces of each size) and their number, which hold every piece exactly once."""
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes.tolist()], float)
    patterns, uses = solve_patterns(sizes, demand, room)
    times = np.floor(uses + 1e-9)
    while (over := product(patterns, times) - demand > 0.5).any():  # only if rounding errors led too far
        times = np.where((patterns[over] > 0).any(axis=0), np.maximum(times - 1, 0), times)
    plan = [(Counter({int(s): int(n) for s, n in zip(sizes, p) if n}), int(t)) for p, t in zip(patterns.T, times) if t]
    bins: list[tuple[int, Counter]] = []
    for size, n in sorted(zip(sizes.tolist(), np.rint(demand - product(patterns, times)).astype(int).tolist()), reverse=True):
        for _ in range(n):
            fits = [i for i, (left, _) in enumerate(bins) if left >= size]
            if fits:
                i = min(fits, key=lambda i: bins[i][0])
                bins[i] = (bins[i][0] - size, bins[i][1] + Counter([size]))
            else:
                bins.append((room - size, Counter([size])))
    return plan + [(own, 1) for _, own in bins]


def places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows of (size, first rank, first sequence, place in the sequence), in order of size
    and rank: the pieces of that size from that rank on go to successive sequences."""
    taken, rows, sequence = Counter(), [], 0
    for pattern, times in plan:
        for place, size in enumerate(sorted(pattern.elements(), reverse=True)):
            rows.append((size, taken[size], sequence, place))
            taken[size] += times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int = 4096, grain: int = 16) -> DataFrame:
    """Give every piece a sequence_id and an offset in it; offsets start at 0 without gaps.

    pieces: a column `length` from 1 to `size`, others stay as they are. Lengths are packed in
    steps of `grain`, at most one step of which is lost per piece. The driver only sees how
    many pieces each of size / grain classes has.
    """
    pieces = stored(pieces, "packing-pieces")
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / grain).cast("long"))
    histogram = {r["_class"]: r["count"] for r in sized.groupBy("_class").count().collect()}
    table = places(packing_plan(histogram, size // grain))
    # A class may hold most of the pieces: they are ranked in shares, then the shares are.
    shares = max(256, sum(histogram.values()) // 20_000)
    dealt = sized.withColumn("_share", F.pmod(F.xxhash64(*pieces.columns), F.lit(shares)))
    before = Window.partitionBy("_class").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_class", "_share").count()
              .select("_class", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_class", "_share").orderBy(*pieces.columns)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["_class", "_share"])

    @F.pandas_udf("sequence_id long, place long")
    def seat(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys = (table[:, 0] << 48) + table[:, 1]
        row = table[np.searchsorted(keys, (sizes.to_numpy() << 48) + ranks.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + ranks.to_numpy() - row[:, 1], "place": row[:, 3]})

    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.withColumn("_seat", seat("_class", F.col("_start") + F.col("_rank")))
            .select(*pieces.columns, F.col("_seat.sequence_id").alias("sequence_id"), F.col("_seat.place").alias("_place"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).drop("_place"))


def packed_documents(docs: DataFrame, model: str, end_id: int, size: int = 4096) -> DataFrame:
    """Every piece of every document (doc_id, text) with its place: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset. Repeated rows are packed as often."""
    cut = docs.select("doc_id", token_pieces("text", model, end_id, size).alias("pieces"))
    total = (F.size("pieces") - 1).cast("long") * size + F.octet_length(F.element_at("pieces", -1)) / 4
    pieces = (cut.withColumn("doc_tokens", total.cast("long")).select("doc_id", "doc_tokens", F.posexplode("pieces").alias("i", "ids"))
              .select("doc_id", (F.col("i").cast("long") * size).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"),
                      F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack(pieces, size)
