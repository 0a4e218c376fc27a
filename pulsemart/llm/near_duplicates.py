"""Near-duplicate documents by Order MinHash and banded alignment.

A text's three-word shingles are numbered by occurrence. For each of several hash
functions, the few shingles with the smallest hashes, kept in text order, make one
key. Texts whose words agree in content and order share keys, so candidates follow
edit similarity rather than mere overlap. With 40 keys of two shingles each, about 98 % of the texts
of which every fifth word was replaced still share one. Candidates are then aligned word by word.

Large groups are first joined by comparing each text with a few others. Whatever
then still shares a key without being linked is compared pair by pair, for keys of many texts where these meet, and
only links that join two groups leave that place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.components import connected_components, stored
from pulsemart.llm.text import blocks, mix, per_text, tokens
from pulsemart.session import new_run_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a text's word profile.
PROFILE_BITS = 4096


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; equal texts have equal keys, NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def numbered(values: np.ndarray) -> np.ndarray:
    """``values`` with the n-th occurrence of a value made a value of its own."""
    order = np.argsort(values, kind="stable")
    held = values[order]
    same = np.concatenate([[False], held[1:] == held[:-1]])[: len(held)]
    if not same.any():
        return values
    place = np.arange(len(held))
    number = np.empty(len(held), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return np.where(number > 0, mix(values + number * _STEP), values)


def order_minhash(words: np.ndarray, sketches: int, smallest: int, shingle: int = 3) -> np.ndarray:
    """``sketches`` keys of a text given its word hashes; a text without words has none.

    A text of fewer than ``shingle`` words is one shingle.
    """
    if not len(words):
        return np.zeros(0, np.int64)
    size = min(shingle, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * _STEP + words[i : i + len(grams)]
    grams = numbered(mix(grams))
    smallest = min(smallest, len(grams))
    factors = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    keys, together = [], max(1, (1 << 20) // len(grams))
    for start in range(0, sketches, together):
        part = factors[start : start + together, None]
        chosen = np.argpartition(grams * part, smallest - 1, axis=1)[:, :smallest]
        found = grams[np.sort(chosen, axis=1)]
        key = part[:, 0]
        for i in range(smallest):
            key = mix(key * _STEP + found[:, i])
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def edit_distance(a: list, b: list, limit: int) -> int:
    """Insertions, deletions and substitutions from ``a`` to ``b``; ``limit`` + 1 if more.

    Only the band of ``limit`` cells on both sides of the diagonal is looked at. Its
    vertical differences are the bits of two integers that move down by one row a step.
    """
    a, b, more = (a, b, limit + 1) if len(a) >= len(b) else (b, a, limit + 1)
    if len(a) - len(b) > limit or not b:
        return min(len(a), more)
    limit = min(limit, len(a))
    at: dict = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    width = 2 * limit + 1
    full, low = (1 << width) - 1, 1 << width - 1
    up, down = full >> limit << limit, 0
    distance, turn = limit, len(a) - limit
    for j, x in enumerate(b):
        match = at.get(x, 0)
        match = (match << limit - j if j < limit else match >> j - limit) & full
        diagonal = ((match & up) + up ^ up | match | down) & full
        right = down | full & ~(diagonal | up)
        left = diagonal & up
        if j < turn:
            distance += not diagonal & low
        else:
            row = 1 << len(a) - 1 - j + limit
            distance += bool(right & row) - bool(left & row)
        if distance > 2 * limit + len(b) - len(a):
            return more
        diagonal >>= 1
        up, down = left | full & ~(diagonal | right), right & diagonal
    return min(distance, more)


def similar(a: list, b: list, similarity: float) -> bool:
    """Whether two texts' words align with at most 1 - ``similarity`` edits per word of the longer one."""
    longer = max(len(a), len(b))
    limit = int((1 - similarity) * longer + 1e-9)
    if longer - (Counter(a) & Counter(b)).total() > limit:
        return False
    return edit_distance(a, b, limit) <= limit


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[similar(x.split(), y.split(), similarity) for x, y in zip(batch["x"], batch["y"])], ["a", "b"]]

    with_texts = (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y"))
    return with_texts.mapInPandas(run, "a binary, b binary")


def word_profile(words: np.ndarray) -> bytes:
    """A bit for every word hash of a text, repeated words counting anew."""
    bits = np.zeros(PROFILE_BITS, bool)
    bits[(numbered(words) % np.uint64(PROFILE_BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Which texts of ``a`` and ``b`` (numbers of words, rows of profiles as 64-bit numbers) can be ``similar``.

    Words in common have a bit in common, unless they share it with other words of their text, so
    the common bits and the words without a bit of their own are at least as many.
    """
    (size_a, bits_a), (size_b, bits_b) = a, b
    own_a, own_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (bits_a, bits_b))
    common = np.zeros((len(size_a), len(size_b)), np.uint16)
    for x, y in zip(bits_a.T, bits_b.T):
        common += np.bitwise_count(x[:, None] & y[None, :])
    common = common + np.minimum((size_a - own_a)[:, None], (size_b - own_b)[None, :])
    longer = np.maximum(size_a[:, None], size_b[None, :])
    return longer - np.minimum(common, np.minimum(size_a[:, None], size_b[None, :])) <= np.floor((1 - similarity) * longer + 1e-9)


def word_pairs(codes: np.ndarray) -> frozenset[int]:
    """Every two neighbouring words of a text, repeated pairs counting anew."""
    codes = codes.astype(np.uint64)
    return frozenset(numbered(codes[:-1] << np.uint64(32) | codes[1:]).tolist())


def enough_pairs(a: frozenset[int], b: frozenset[int], similarity: float) -> bool:
    """Whether texts with these ``word_pairs`` can be ``similar``: an edit breaks two pairs at most."""
    longer = max(len(a), len(b))
    return len(a & b) >= longer - 2 * int((1 - similarity) * (longer + 1) + 1e-9)


def _codes(texts: DataFrame, seed: int) -> DataFrame:
    """``node`` and ``codes`` of texts: 32 bits for each word. Equal words have equal codes, others hardly ever."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text").cast(pa.string())):
                found = tokens(data, offsets)
                at, code = per_text(found.text, len(offsets) - 1), mix(found.hash + np.uint64(seed)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(first, len(at) - 1),
                     pa.array([code[at[i] : at[i + 1]].tobytes() for i in range(len(at) - 1)], pa.binary())], names=["node", "codes"])

    return texts.select("node", F.col("text").cast("string").alias("text")).mapInArrow(run, "node binary, codes binary")


def joining_links(codes: list[np.ndarray], labels: list, left: np.ndarray, right: np.ndarray, similarity: float,
                  own: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Pairs of texts, one of ``left`` and one of ``right``, that are similar and join two groups of labels.

    There is at most one pair less than there are labels. The pairs with most in common are aligned first, and
    those whose groups are joined by then not at all. ``own`` says which pairs are to be looked at here.
    """
    profiles = np.frombuffer(b"".join(word_profile(code.astype(np.uint64)) for code in codes), np.uint64).reshape(len(codes), -1)
    size = np.array([len(code) for code in codes])
    x, y = np.nonzero(may_be_similar((size[left], profiles[left]), (size[right], profiles[right]), similarity))
    common = np.zeros(len(x), np.int64)
    for column in profiles.T:
        common += np.bitwise_count(column[left[x]] & column[right[y]])
    order = np.argsort(-common, kind="stable")
    group = {label: label for label in labels}

    def root(label: object) -> object:
        while group[label] != label:
            group[label] = label = group[group[label]]
        return label

    links, words, pairs = [], {}, {}
    for a, b in zip(left[x[order]].tolist(), right[y[order]].tolist()):
        one, other = root(labels[a]), root(labels[b])
        if one == other or not own(a, b):
            continue
        for i in (a, b):
            if i not in words:
                words[i], pairs[i] = codes[i].tolist(), word_pairs(codes[i])
        if enough_pairs(pairs[a], pairs[b], similarity) and similar(words[a], words[b], similarity):
            group[one] = other
            links.append((a, b))
    return links


def _apart(known: DataFrame) -> DataFrame:
    """Rows of ``known`` (key, node, label) whose key has several labels, with its size and most common label."""
    sizes = known.groupBy("key", "label").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.sum("size").alias("size"), F.max(F.struct("size", "label")).alias("main"), F.count("*").alias("labels"))
    return known.join(sizes.where("labels > 1").drop("labels"), "key")


def _first_pairs(shared: DataFrame, looks: int) -> DataFrame:
    """``a`` and ``b``: every text of ``shared`` (key, node) with up to ``looks`` others that share a key with it."""
    # The first look takes the same text in all of a group's keys, the others take different ones in each.
    orders = [F.col("node"), *(F.xxhash64("node", "key", F.lit(look)) for look in range(1, looks))][:looks]
    pivots = shared.groupBy("key").agg(F.struct(*(F.min_by("node", order).alias(f"p{i}") for i, order in enumerate(orders))).alias("pivots"))
    others = [F.min(F.when(F.col(f"pivots.p{i}") != F.col("node"), F.col(f"pivots.p{i}"))) for i in range(looks)]
    met = shared.join(pivots, "key").groupBy("node").agg(F.array_compact(F.array(*others)).alias("others"))
    return (met.select("node", F.explode("others").alias("other"))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _few_apart(small: DataFrame) -> DataFrame:
    """``a`` and ``b``: all texts with different labels that share a key of ``small``, rows of ``_apart``."""
    small = small.select("key", "node", "label")
    return small.toDF("key", "a", "x").join(small.toDF("key", "b", "y"), "key").where("a < b AND x <> y").select("a", "b").distinct()


def _many_apart(large: DataFrame, texts: DataFrame, similarity: float, tile: int, seed: int) -> DataFrame:
    """``a`` and ``b``: texts that share a key of ``large``, rows of ``_apart``, look similar and join two groups of labels.

    The texts of a key are cut into tiles of about ``tile``, and every two tiles are a piece of work of their own. A pair
    that shares several keys is looked at under the smallest one. Texts of a key's most common label aren't paired with each other.
    """
    tiles = lambda size: F.ceil(size / tile).cast("int")
    rest, main = tiles(F.col("size") - F.col("main.size")), tiles(F.col("main.size"))
    place, is_main = F.xxhash64("node"), F.col("label") == F.col("main.label")
    own = F.when(is_main, rest + F.pmod(place, main)).otherwise(F.pmod(place, rest)).cast("int")
    others = F.sequence(F.lit(0), F.when(is_main, rest).otherwise(rest + main) - 1)
    keys = large.groupBy("node").agg(F.collect_list("key").alias("keys"))
    dealt = (large.select("key", "node", "label", own.alias("tile"), others.alias("others"))
             .join(_codes(texts.join(keys.select("node"), "node", "left_semi"), seed).join(keys, "node"), "node")
             .select("*", F.explode("others").alias("other")).drop("others")
             .withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("other"))

    def compare(table: pa.Table) -> pa.Table:
        node, label = table.column("node").to_pylist(), table.column("label").to_pylist()
        codes = [np.frombuffer(code, np.uint32) for code in table.column("codes").to_pylist()]
        shared = [frozenset(keys) for keys in table.column("keys").to_pylist()]
        key, i, j = (table.column(x)[0].as_py() for x in ("key", "i", "j"))
        own = np.asarray(table.column("tile"))
        first_here = lambda a, b: (i != j or a < b) and min(shared[a] & shared[b]) == key
        links = joining_links(codes, label, np.flatnonzero(own == i), np.flatnonzero(own == j), similarity, first_here)
        ends = [sorted((node[a], node[b])) for a, b in links]
        return pa.table({"a": pa.array([a for a, _ in ends], pa.binary()), "b": pa.array([b for _, b in ends], pa.binary())})

    return dealt.groupBy("key", "i", "j").applyInArrow(compare, "a binary, b binary")


def near_duplicate_texts(docs: DataFrame, similarity: float = 0.8, sketches: int = 40, smallest: int = 2,
                         brief_passes: int = 3, few: int = 12, tile: int = 2048) -> DataFrame:
    """``node`` and ``label`` of every text of ``docs`` that shares a key with another one.

    Texts (by ``text_key``) with the same label are linked by a chain of texts of which
    neighbours have at least ``similarity`` (1 - word edits / words of the longer one).
    Each text is first compared with up to ``brief_passes`` others of its buckets, which already
    joins large groups. Then all pairs that share a key and are still apart are compared;
    ``few`` and ``tile`` say how buckets are cut for that and don't change the result.
    """
    run_dir = new_run_dir(docs.sparkSession, "near-duplicates")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                found = tokens(data, offsets)
                at = per_text(found.text, len(offsets) - 1)
                keys = [order_minhash(found.hash[at[i] : at[i + 1]], sketches, smallest) for i in range(len(at) - 1)]
                node = np.repeat(np.arange(first, first + len(keys)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(node)), pa.array(np.concatenate(keys))], names=["node", "key"])

    texts = docs.select(text_key(F.col("text")).alias("node"), "text")
    keys = stored(texts.mapInArrow(sketch, "node binary, key long"), f"{run_dir}/keys")
    several = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most")
    shared = stored(keys.join(several.select("key"), "key").select("key", "node").distinct(), f"{run_dir}/shared")
    wanted = shared.select("node").distinct()
    held = stored(texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").cast("binary").alias("text")),
                  f"{run_dir}/texts")

    def linked(pairs: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
        """The labels after comparing ``pairs``; without labels every text is a group of its own."""
        ends = stored(_links(pairs, held, similarity), f"{run_dir}/links-{turn}")
        if labels is not None:
            if ends.isEmpty():
                return labels
            # Only the groups that the new links join are looked at, not all links again.
            ends = ends.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        joined = connected_components(ends, f"{run_dir}/joined-{turn}").toDF("label", "first")
        before = held.select("node", F.col("node").alias("label")) if labels is None else labels
        return stored(before.join(joined, "label", "left").select("node", F.coalesce("first", "label").alias("label")),
                      f"{run_dir}/labels-{turn}")

    labels = (linked(_first_pairs(shared, brief_passes), None, 0) if brief_passes
              else stored(held.select("node", F.col("node").alias("label")), f"{run_dir}/labels-0"))
    known = shared.join(labels, "node")
    for turn in count(1):
        apart = stored(_apart(known), f"{run_dir}/apart-{turn}")
        found = stored(_many_apart(apart.where(F.col("size") > few), held, similarity, tile, turn), f"{run_dir}/found-{turn}")
        labels = linked(_few_apart(apart.where(F.col("size") <= few)).union(found), labels, turn)
        # Where codes agreed by chance, groups counted as joined that aren't, and other links between them were passed over.
        ends = found.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b").where("x <> y")
        mistaken = stored(ends.select(F.explode(F.array("x", "y")).alias("label")).distinct(), f"{run_dir}/mistaken-{turn}")
        if mistaken.isEmpty():
            return labels
        known = shared.join(labels.join(mistaken, "label", "left_semi"), "node")


def duplicate_classes(docs: DataFrame, **settings: float) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id and class_id, the smallest doc_id
    among all texts equal to its own or near duplicates of it.

    NULL and empty texts count as equal. Repeated rows stay repeated. A class in which no
    doc_id is known has a NULL class_id.
    """
    nodes = docs.select("doc_id", text_key(F.col("text")).alias("node"))
    labels = near_duplicate_texts(docs, **settings)
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("first"))
    labelled = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("class_id"))
    return nodes.join(labelled.join(groups, "label").select("node", "class_id"), "node").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """One row of ``docs`` for each class of equal or similar texts: the one with the
    smallest doc_id (NULL last). The columns stay as they are, whatever their names."""
    labels = near_duplicate_texts(docs, **settings)
    rows = docs.select(F.struct("*").alias("doc"))
    order = F.struct(F.col("doc.doc_id").isNull().alias("unknown"), F.col("doc.doc_id").alias("id"))
    one = (rows.withColumn("node", text_key(F.col("doc.text"))).withColumn("order", order)
           .groupBy("node").agg(F.min_by("doc", "order").alias("doc"), F.min("order").alias("order")))
    ids = (docs.select(text_key(F.col("text")).alias("node"), F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id")).alias("order"))
           .groupBy("node").agg(F.min("order").alias("order")).join(labels, "node"))
    best = ids.groupBy("label").agg(F.min(F.struct("order", "node")).alias("best"))
    others = ids.join(best, "label").where("node <> best.node").select("node")
    return one.join(others, "node", "left_anti").select("doc.*")
