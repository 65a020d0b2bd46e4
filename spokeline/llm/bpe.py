"""Byte-level BPE from a file of token ranks.

The rule: of all neighbouring tokens whose joined bytes are a token, join those of lowest
rank, the leftmost first, until none is left. A segment tree over the byte positions holds
that pair's rank and place at its root. A merge changes three leaves, so that it costs a
walk of logarithmic length to the root. All distinct pieces of a batch that are about as
long are merged side by side, one tree per row of an array.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.storage import text_batches

#: How texts are split before merging: contractions, words, numbers and symbols with the space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(2**62)
REMEMBERED_BYTES = 32_000_000
ENTRY_BYTES = 200  # what a short piece, its ids and their place in a table take


class ByteMerger:
    """Merges of one rank file; made once per Python process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.forget()

    def forget(self) -> None:
        """Drop the pieces merged so far."""
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair in one number, which orders by rank, then from the left."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & (right >= 0)
        return np.where(found, self.merged[at] * width + place, NONE)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, as 32-bit numbers, of pieces of at most `width` bytes, a power of two."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        held = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][held] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(width)
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = np.where(held, self.leaf(ids[:, :-1], ids[:, 1:], place, width), NONE)
        for start in (width >> i for i in range(1, width.bit_length())):
            tree[:, start:2 * start] = np.minimum(tree[:, 2 * start:4 * start:2], tree[:, 2 * start + 1:4 * start:2])
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            ids[rows, left], ids[rows, right] = rank, -1
            then = after[rows, right]
            after[rows, left] = then
            inner = then < width
            before[rows[inner], then[inner]] = left[inner]
            first = before[rows, left]
            tree[rows, width + right] = NONE
            tree[rows, width + left] = self.leaf(rank, ids[rows, then], left, width)
            some = first >= 0
            tree[rows[some], width + first[some]] = self.leaf(ids[rows[some], first[some]], rank[some], first[some], width)
            for leaf in (right, left, np.where(some, first, left)):
                node = (leaf + width) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
            rows = rows[tree[rows, 1] < NONE]
        left_over = ids[:, :width] >= 0
        flat = ids[:, :width][left_over].astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(left_over.sum(axis=1)) * 4])
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def encode(self, texts: list[str], split: regex.Pattern) -> list[np.ndarray]:
        """Token ids of whole texts."""
        if self.room < 0:
            self.forget()
        pieces = [split.findall(t) for t in texts]
        by_width: dict[int, list[str]] = {}
        for piece in set().union(*pieces) - self.known.keys():
            by_width.setdefault(1 << max(1, (len(piece.encode("utf-8", "replace")) - 1).bit_length()), []).append(piece)
        for width, new in by_width.items():
            step = max(1, 2**19 // width)
            for i in range(0, len(new), step):
                part = new[i:i + step]
                merged = self.merge([p.encode("utf-8", "replace") for p in part], width)
                self.known.update(zip(part, merged))
                self.room -= sum(map(len, part)) + sum(map(len, merged)) + ENTRY_BYTES * len(part)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in pieces]


@lru_cache(maxsize=2)
def _merger(ranks: bytes) -> ByteMerger:
    return ByteMerger({base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)})


def bpe_encode(text: Column | str, ranks: bytes, split: str = SPLIT) -> Column:
    """Token ids of a whole text; none for an empty or null one.

    ranks: the content of a rank file, a base64 token and its rank per line.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger, pattern = _merger(ranks), regex.compile(split)
        for texts in batches:
            for part in text_batches(texts):
                yield pd.Series(merger.encode(part, pattern), dtype=object)
        merger.forget()  # a reused Python process gives the memory back

    return encode.asNondeterministic()(text)


def bpe_decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        tokens = _merger(ranks).tokens
        return rows.map(lambda own: None if own is None else b"".join([tokens[i] for i in own.tolist()]))

    return decode(ids)
