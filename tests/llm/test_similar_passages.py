"""Passages with a changed word are found wherever the change is."""

import numpy as np
import pyarrow as pa

from spokeline.llm import passages

WORDS = [f"w{i}x" for i in range(3000)]


def test_a_changed_word_anywhere_hides_no_passage(spark):
    rng = np.random.default_rng(11)
    draw = lambda n: rng.choice(WORDS, n).tolist()
    rows = []
    for i in range(60):  # earlier documents hold parts of the passage
        passage = draw(60)
        rows += [(i, " ".join([*draw(30), *passage[:32], *draw(30)])), (100 + i, " ".join([*draw(40), *passage, *draw(20)]))]
        passage[i] = "changed"
        rows.append((200 + i, " ".join([*draw(25), *passage, *draw(25)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Near an edge, what is left beside the change is a passage of its own.
    hits = {r.doc_id for r in found if r.doc_id >= 200 and r.first_doc_id == r.doc_id - 100 and r.start <= 25 + 12 and r.end >= 25 + 48}
    assert len(hits) >= 57 and {r.doc_id for r in found} <= set(range(200, 260))


def test_shingles_of_many_stretches_are_handed_on_in_small_parts():
    text = " ".join(WORDS)
    starts, ends = [i % 50 for i in range(1500)], [i % 50 + 40 for i in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [7, 8], "text": [text, text], "a": [starts, [0]], "b": [ends, [1]]})
    parts = list(passages.cut_stretches(iter([batch])))
    assert len(parts) > 1 and max(p.nbytes for p in parts) < 1.1 * passages.PART_BYTES
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["doc_id"], r["a"], r["b"]) for r in rows] == [*((7, a, b) for a, b in zip(starts, ends)), (8, 0, 1)]
    every = (passages.shingles([text])[0] >> np.uint64(32)).astype("<u4")
    assert all(r["runs"] == every[32 * r["a"]:32 * r["b"]].tobytes() for r in rows)
