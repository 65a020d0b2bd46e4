"""Test items in documents, compared with looking for every window at every place."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(text, items, size=10):
    """Words covered, and the items whose windows stand in the text."""
    words, covered, found = WORD.findall(lower(text)), set(), set()
    for item, asked in items:
        own = WORD.findall(lower(asked))
        for i in range(max(1, len(own) - size + 1)) if own else ():
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    covered |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(covered), found


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(4)
    draw = lambda n: " ".join(rng.choice(["Alpha", "beta", "Ça", "x9", "𝒳", "no"], n))
    items = [(i, draw(n)) for i, n in enumerate([12, 14, 10, 3, 25, 11])] + [(6, None), (7, "?!"), (8, "Ça, va"), (9, "Ça, va"), (None, "an item without a name")]
    texts = [f"{draw(9)} -- {items[i % 6][1].replace(' ', sep)}{sep}{draw(7)}" for i, sep in enumerate([" ", ", ", "\n", "_", "  "] * 4)]
    return items, [*texts, None, "", "ÇA VA", "ça va", draw(3000), "An item: without a NAME"]


@pytest.mark.parametrize("patterns", [100_000, 7])
def test_hits_equal_those_found_place_by_place(spark, cases, patterns):
    items, texts = cases
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, spans string")
    asked = spark.createDataFrame(items * 2, "item_id long, text string")
    found = contamination.contaminated_spans(docs, asked, patterns=patterns).withColumn("hit", contamination.covered_words(F.col("spans")))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_hits(r.text, items)
        assert (r.n_words, r.hit, {s.item for s in r.spans}) == (want[0], want[1], {None if i is None else str(i) for i in want[2]})
        for s in r.spans:  # places count characters of the original
            assert WORD.findall(lower(r.text[s.start:s.end])) == WORD.findall(lower(r.text))[s.first:s.last + 1]


def test_nothing_is_found_without_items_or_documents(spark, cases):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans) for r in contamination.contaminated_spans(docs, none).collect()] == [(2, [])]
    asked = spark.createDataFrame(cases[0], "item_id long, text string")
    assert contamination.contaminated_spans(docs.limit(0), asked).collect() == []
