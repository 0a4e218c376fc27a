"""The manifest against trees built in one place."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from pulsemart.llm import jobs, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, i):
    steps = []
    for level in levels[:-1]:
        first = i - i % 8
        steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + 8])))
        i //= 8
    return steps


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def folded(text):
    return text and "".join(x.lower() if "A" <= x <= "Z" else x for x in text)


def test_job_equals_trees_built_in_one_place(spark, written, small_corpus):
    leaf = lambda i, text, lang, source, kept: sha("".join(map(field, (i, source, lang, None if text is None else len(text), kept))))
    groups = {}
    for row in sorted(small_corpus):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, x))
    trees = [levels_of([leaf(*row, row[1]) for row in groups[name]]) for name in names]
    top = levels_of([tree[-1][0] for tree in trees])
    wanted = []
    for k, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            steps = path(trees[k], i) + path(top, k)
            node = leaf(*row, folded(row[1]) if zlib.crc32(str(row[0]).encode()) % 3 == 0 else row[1])
            for left, right in steps:
                node = sha(left + node + right)
            wanted.append((row[0], trees[k][0][i], trees[k][-1][0], top[-1][0], sha("".join(a + b for a, b in steps)), node, node == top[-1][0]))
    got = sorted(map(tuple, jobs.prove_documents(spark, written(small_corpus)).collect()))
    assert got == sorted(wanted)
    assert {row[-1] for row in got} == {True, False}


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 500, 512])
def test_positions_address_the_log(leaves):
    levels = levels_of([sha(str(i)) for i in range(leaves)])
    log = manifest.in_completion_order(levels[0], manifest.height(leaves))
    assert len(log) == sum(map(len, levels))
    assert all(log[manifest.position(h, i, leaves)] == node for h, level in enumerate(levels) for i, node in enumerate(level))


@pytest.mark.parametrize("leaves", [512, 513, 5000, 0])
def test_proofs_lead_to_the_root_over_several_passes(spark, leaves):
    rows = spark.range(leaves).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = manifest.prove(rows).withColumn("found", manifest.root_from(F.col("row.leaf"), F.col("proof"))).collect()
    assert len(proved) == leaves
    if leaves:
        root = levels_of([sha(str(i)) for i in range(leaves)])[-1][0]
        assert {(r["subroot"], r["root"], r["found"]) for r in proved} == {(root, root, root)}


def test_repeated_and_unknown_ids(spark):
    rows = spark.createDataFrame([(None, None, "a"), (1, None, "c"), (1, None, "b"), (1, None, "b"), (1, "", "b")], "doc_id long, lang string, leaf string")
    proved = manifest.prove(rows.withColumn("root", F.lit("extra"))).collect()
    unnamed = sha("abbc")
    assert sorted((r["row"]["leaf"], r["subroot"]) for r in proved) == [("a", unnamed), ("b", unnamed), ("b", unnamed), ("b", "b"), ("c", unnamed)]
    assert {r["root"] for r in proved} == {sha(unnamed + "b")}
