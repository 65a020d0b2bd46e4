"""Collocations compared with counting every phrase by itself."""

import re
from collections import Counter

import numpy as np
import pytest

from spokeline.llm import collocations


def plain_collocations(rows, least, percent, top):
    """The same result, phrase by phrase."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, own = lang or "und", counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in known.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in known.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])}
    return out


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_are_counted_as_one_by_one(spark, top):
    rng = np.random.default_rng(top)
    vocabulary = ["The", "the", "of", "É", "é", "𝒳y", "a-b", "\"q\"", *[f"w{i}" for i in range(20)]]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    rows = []
    for i in range(150):
        words = rng.choice(vocabulary, rng.integers(0, 80), p=weights / weights.sum())
        rows.append((["en", "de", None][i % 3], "".join(w + str(rng.choice([" ", " ", "  ", "\t", " ", ".", ", ", "\r\n"])) for w in words)))
    rows += [("en", "New York City hall. " * 40), ("en", "same same same same same " * 500), ("en", None), (None, ""), ("fr", " .\n")] + [("de", "ein sehr langer Satz ohne Ende")] * 60
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, phrase string").repartition(5)
    found = {tuple(r) for r in collocations.collocations(docs, least=12, top=top).collect()}
    want = plain_collocations(rows, 12, 80, top)
    assert len(want) > 10 and found == want


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []


def test_equal_words_are_cut_alike():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in rng.integers(0, 500, 3000)]
    whole = collocations.chunks([" ".join(words)])
    later = collocations.chunks(["before it " + " ".join(words)])
    assert len(whole) > 50 and len(whole - later) == 1
