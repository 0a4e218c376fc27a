"""Repeated passages against a search of every window in a dictionary."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from pulsemart.llm import jobs, passages
from pulsemart.llm.text import blocks, tokens


def without_repeats(rows, window):
    """doc_id, number of words, of removed ones, and the text left, by brute force."""
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in sorted(rows)}
    first, found = {}, []
    for doc_id, own in words.items():
        removed = set()
        for start in range(len(own) - window + 1):
            if first.setdefault(tuple(own[start : start + window]), (doc_id, start)) != (doc_id, start):
                removed.update(range(start, start + window))
        found.append((doc_id, len(own), len(removed), " ".join(x for i, x in enumerate(own) if i not in removed)))
    return found


def test_job_equals_brute_force(spark, written, small_corpus):
    got = jobs.drop_repeated_passages(spark, written(small_corpus)).collect()
    wanted = without_repeats([row[:2] for row in small_corpus], 20)
    assert sum(row[2] for row in wanted) > 1000
    assert sorted(map(tuple, got)) == [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in wanted]


@pytest.mark.parametrize("cells", [1 << 20, 8])
def test_a_full_sketch_loses_nothing(spark, small_corpus, cells):
    rows = [row[:2] for row in small_corpus]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string").repartition(4), window=5, cells=cells)
    assert sorted(map(tuple, got.collect())) == without_repeats(rows, 5)


def test_sketch_tells_most_single_anchors_from_repeated_ones(spark):
    texts = spark.createDataFrame([(" ".join(f"{i}-{j}" for j in range(400)),) for i in [*range(20), 0]], "text string").repartition(6)
    sketch = passages.sketch_windows(texts, 20, 1 << 20)
    repeated = []
    for i in (0, 1):
        _, data, offsets = next(blocks(pa.array([" ".join(f"{i}-{j}" for j in range(400))])))
        repeated.append(passages.may_repeat(passages.anchors(tokens(data, offsets).hash, 20)[0], sketch, 1 << 20).mean())
    assert repeated[0] == 1 and repeated[1] < 0.05


def test_anchor_is_the_first_smallest_run_of_each_window():
    words = np.random.default_rng(1).integers(0, 3, 200).astype(np.uint64)
    runs = passages.rolling(words, passages.ANCHOR)
    least, place = passages.anchors(words, 20)
    assert [int(np.argmin(runs[i : i + 13])) + i for i in range(181)] == place.tolist()
    assert (runs[place] == least).all()


def test_repeated_ids_and_rows_and_no_rows(spark):
    text = " ".join(map(str, range(25)))
    rows = [(None, text), (1, text), (1, text), (1, text + " x"), (2, None), (2, None)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, kept string")
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"]) for r in passages.drop_repeated_passages(docs).collect())
    assert got == [(-1, 25, 0), (1, 25, 25), (1, 25, 25), (1, 26, 25), (2, 0, 0), (2, 0, 0)]
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
