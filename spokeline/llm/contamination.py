"""Test questions and answers that stand in training documents.

Items and texts are read as words: runs of digits, letters and whatever is not ASCII, in lower
case. Every run of ten words of an item is a pattern of one Aho-Corasick automaton, which reads
a text once. Its letters are whole words, each distinct word of the patterns being one
character, so that it has at most ten states per pattern and its matches count words.

Only patterns reach the driver. Beyond `PATTERNS` of them they are dealt to several automata,
which read the texts one after another, so that memory stays bounded.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.storage import stored, text_batches

#: Patterns of one automaton: with ten words each, they have fewer distinct words than there are characters.
PATTERNS = 100_000
SPANS = "array<struct<item:string,first:int,last:int,start:int,end:int>>"
UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase
#: Bytes of UTF-8 text with A-Z in lower case and all that is in no word as a space.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Each run of `size` words of each item (item_id, text), or all words of a shorter one, as
    (item, window). Items without words have none."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window")).distinct())


class WordAutomaton:
    """Finds windows in texts, given as pairs (item, window)."""

    def __init__(self, windows: list[tuple[str | None, str]]):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, tuple[int, list[str | None]]] = {}
        for item, window in windows:
            words = window.encode().split(b" ")
            owners.setdefault("".join(map(self._letter, words)), (len(words), []))[1].append(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, owned in owners.items():
            self.automaton.add_word(pattern, owned)
        self.automaton.make_automaton()

    def _letter(self, word: bytes) -> str:
        code = len(self.letters) + 1
        return self.letters.setdefault(word, chr(code if code < 0xD800 else code + 0x800))  # no surrogates

    def find(self, text: str) -> tuple[int, list[tuple]]:
        """The number of words, and per item each stretch of words that its windows cover, as
        (item, first word, last word, start, end) with the place in the original text."""
        plain = text.encode("utf-8", "replace").translate(PLAIN)
        words = plain.split()
        if not self.letters:
            return len(words), []
        letter = self.letters.get
        runs: dict[str | None, list[list[int]]] = {}
        for last, (size, items) in self.automaton.iter("".join([letter(w, "\0") for w in words])):
            first = last - size + 1
            for item in items:
                own = runs.setdefault(item, [])
                if own and first <= own[-1][1] + 1:
                    own[-1][1] = last
                else:
                    own.append([first, last])
        if not runs:
            return len(words), []
        at = [m.span() for m in WORD.finditer(plain)]
        # Bytes that go on a character don't count.
        chars = None if text.isascii() else [0, *accumulate((b & 0xC0) != 0x80 for b in text.encode("utf-8", "replace"))]
        place = (lambda i: i) if chars is None else chars.__getitem__
        return len(words), [(item, a, b, place(at[a][0]), place(at[b][1])) for item, own in runs.items() for a, b in own]


def _finder(windows: list[tuple[str | None, str]], spark) -> callable:
    shared = spark.sparkContext.broadcast(windows)

    @F.pandas_udf(f"n_words long, spans {SPANS}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = WordAutomaton(shared.value)
        for texts in batches:
            for part in text_batches(texts):
                yield pd.DataFrame([automaton.find(t) for t in part], columns=["n_words", "spans"])

    return find.asNondeterministic()


def contaminated_spans(docs: DataFrame, items: DataFrame, size: int = 10, patterns: int = PATTERNS) -> DataFrame:
    """The documents with n_words and spans: where windows of items (item_id, text) stand.

    A null text has no words. Columns of the same names are replaced; repeated documents and
    items count as they are. An item without an id is found too, as a null item. Without
    items, nothing is found.
    """
    windows = stored(item_windows(items, size), "item-windows")
    parts = max(1, -(-windows.count() // patterns))
    of_part = windows.withColumn("part", F.pmod(F.xxhash64("item", "window"), F.lit(parts)))
    found = docs.drop("n_words", "spans").withColumn("spans", F.array().cast(SPANS))
    for part in range(parts):
        own = [(r["item"], r["window"]) for r in of_part.where(F.col("part") == part).collect()]
        now = found.drop("n_words").withColumn("_found", _finder(own, docs.sparkSession)("text"))
        found = now.select(*[c for c in found.columns if c not in ("n_words", "spans")], F.col("_found.n_words").alias("n_words"),
                           F.concat("spans", "_found.spans").alias("spans"))
        if part < parts - 1:
            found = stored(found, "contaminated")
    return found


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("last"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))))
    new = lambda seen, s: F.greatest(s["last"] - F.greatest(seen["last"], s["first"] - 1), F.lit(0))
    return F.aggregate(ordered, start, lambda seen, s: F.struct(
        (seen["n"] + new(seen, s)).alias("n"), F.greatest(seen["last"], s["last"]).alias("last")), lambda seen: seen["n"])
