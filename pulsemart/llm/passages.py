"""Removal of passages that other texts, or the same text, contain before.

A window is a run of consecutive words. Two passes find the windows that occur more than
once. The first counts them in a count-min sketch: every task counts its own texts, the
tasks' sketches are added up, and the sum never gives a window less than its count. The
second pass groups exactly the windows whose estimate is above one, so none is lost.

The sketch doesn't count all windows. Of each it takes the anchor, the run of eight words with
the smallest hash; equal windows have equal anchors, and neighbours mostly share theirs,
so there are about six times fewer of them. The sketch has a fixed size and can always be
broadcast. Where a corpus fills it, more windows reach the second pass, whose work grows
in proportion to the text at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulsemart.llm.text import Tokens, blocks, mix, powers, tokens

#: Words of an anchor.
ANCHOR = 8
#: Rows of the sketch; a window's estimate is the least of its cells.
ROWS = 2
#: Cells that are sent and added up together.
PAGE = 1 << 16
#: Windows that a task gathers before it sends them on.
AT_ONCE = 1 << 20
#: One for each row of the sketch, and one for the second half of a window's hash.
_SEEDS = mix(np.arange(1, ROWS + 2, dtype=np.uint64))


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive ``values``."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(values))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)])])
    return mix((total[size:] - total[:-size]) * down[: len(values) - size + 1])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of ``ANCHOR`` consecutive words within every window, and the place
    of the first run that has it."""
    size = min(ANCHOR, window)
    least = rolling(words, size)
    place, width = np.arange(len(least)), 1
    while width <= window - size and len(least):
        step = min(width, window - size + 1 - width)
        first = least[:-step] <= least[step:]
        least, place = np.where(first, least[:-step], least[step:]), np.where(first, place[:-step], place[step:])
        width += step
    return least, place


def _cells(anchor: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(anchor ^ _SEEDS[row]) % np.uint64(cells)


def _whole(found: Tokens, windows: int, window: int) -> np.ndarray:
    """Which windows lie within one text."""
    return found.text[:windows] == found.text[len(found.text) - windows :] if windows else np.zeros(0, bool)


def sketch_windows(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """``ROWS`` rows of ``cells`` bits: whether a cell counts more than one anchor of ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def pages() -> Iterator[pa.RecordBatch]:
            anchor = np.concatenate(held)
            held.clear()
            for row in range(ROWS):
                cell = np.sort(_cells(anchor, row, cells))
                cell = cell[np.concatenate([[True, True], cell[2:] != cell[:-2]])[: len(cell)]]  # two say as much as more
                page, first = np.unique(cell // np.uint64(PAGE), return_index=True)
                parts = np.split((cell % np.uint64(PAGE)).astype(np.uint16), first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page.astype(np.int64) * ROWS + row), pa.array([x.tobytes() for x in parts], pa.binary())], names=["page", "cells"])

        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                found = tokens(data, offsets)
                least, place = anchors(found.hash, window)
                whole = _whole(found, len(least), window)
                held.append(least[whole][np.unique(place[whole], return_index=True)[1]])
                if sum(map(len, held)) > AT_ONCE:
                    yield from pages()
        if sum(map(len, held)):
            yield from pages()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, part in zip(batch.column("page").to_pylist(), batch.column("cells").to_pylist()):
                count = np.bincount(np.frombuffer(part, np.uint16), minlength=PAGE)
                sums[page] = np.minimum(sums.get(page, 0) + count, 2).astype(np.uint8)
        for page, total in sums.items():
            yield pa.RecordBatch.from_pydict({"page": [page], "several": [np.packbits(total > 1).tobytes()]})

    partitions = max(64, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    added = (texts.select("text").mapInArrow(count, "page long, cells binary").repartition(partitions, "page")
             .mapInArrow(add, "page long, several binary").toArrow())
    sketch = np.zeros((ROWS, -(-cells // PAGE), PAGE // 8), np.uint8)
    for page, several in zip(added.column("page").to_pylist(), added.column("several")):
        sketch[page % ROWS, page // ROWS] = np.frombuffer(several.as_buffer(), np.uint8)
    return sketch.reshape(ROWS, -1)


def may_repeat(anchor: np.ndarray, sketch: np.ndarray, cells: int) -> np.ndarray:
    """Which anchors the sketch estimates to occur more than once."""
    several = np.ones(len(anchor), bool)
    for row, bits in enumerate(sketch):
        cell = _cells(anchor, row, cells)
        several &= (bits[cell >> np.uint64(3)] << (cell & np.uint64(7)).astype(np.uint8) & 128) > 0
    return several


#: Windows in packed columns: the document's id and text hash, the window's first word, and 128 bits of hash.
_ITEM = {"doc": np.int64, "version": np.int64, "start": np.int64, "hash": np.uint64, "check": np.uint64}


def first_and_later(items: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first occurrence of every window and of all others, by document and place."""
    order = np.lexsort([items[x] for x in ("start", "version", "doc", "check", "hash")])
    same = np.ones(len(order), bool)
    for x in ("hash", "check"):
        held = items[x][order]
        same &= np.concatenate([[False], held[1:] == held[:-1]])[: len(order)]
    # A row that occurs twice has the same windows at the same places; neither is before the other.
    begins = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    for_first = order[begins] if len(order) else order
    equal = np.ones(len(order), bool)
    for x in ("doc", "version", "start"):
        equal &= items[x][order] == items[x][for_first]
    return order[~same], order[same & ~equal]


def _by_document(items: dict[str, np.ndarray], of: np.ndarray) -> pa.Table:
    """One row for each document: the first words of its windows ``of``, packed."""
    of = of[np.lexsort([items[x][of] for x in ("start", "version", "doc")])]
    doc, version, start = (items[x][of] for x in ("doc", "version", "start"))
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])])[: len(of)])
    return pa.table({"doc": doc[new], "version": version[new], "starts": pa.array([x.tobytes() for x in np.split(start.astype(np.uint32), new[1:])][: len(new)], pa.binary())})


def later_windows(texts: DataFrame, window: int = 20, cells: int = 1 << 28) -> DataFrame:
    """``doc``, ``version`` and ``starts`` (packed) of windows that occur before, for ``texts`` (doc, version, text).

    A document can have several rows. Before means in a smaller ``doc``, or in the same one at an earlier word.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(sketch_windows(texts, window, cells))
    shards = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            items = {x: np.concatenate([part[x] for part in held]) for x in (*_ITEM, "shard")}
            held.clear()
            # A window that this task has seen before needs no further look, so a frequent one is sent once.
            for chosen, settled in zip(first_and_later(items), (False, True)):
                chosen = chosen[np.lexsort([items[x][chosen] for x in ("start", "doc", "shard")])]
                shard, at = np.unique(items["shard"][chosen], return_index=True)
                columns = [pa.array([part.tobytes() for part in np.split(items[x][chosen], at[1:])][: len(shard)], pa.binary()) for x in _ITEM]
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array([settled] * len(shard), pa.bool_()), *columns],
                                                 names=["shard", "settled", *_ITEM])

        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                found = tokens(data, offsets)
                anchor, _ = anchors(found.hash, window)
                at = np.flatnonzero(_whole(found, len(anchor), window))
                at = at[may_repeat(anchor[at], shared.value, cells)]
                if not len(at):
                    continue
                text = found.text[at]
                held.append({"doc": np.asarray(batch.column("doc"))[first + text], "version": np.asarray(batch.column("version"))[first + text],
                             "start": at - np.searchsorted(found.text, text), "hash": rolling(found.hash, window)[at],
                             "check": rolling(mix(found.hash ^ _SEEDS[ROWS]), window)[at], "shard": (anchor[at] % np.uint64(shards)).astype(np.int64)})
                if sum(len(part["doc"]) for part in held) > AT_ONCE:
                    yield from packed()
        if held:
            yield from packed()

    def settle(rows: pa.Table) -> pa.Table:
        settled = np.asarray(rows.column("settled"))
        old, new = ({x: np.frombuffer(b"".join(part.column(x).to_pylist()), kind) for x, kind in _ITEM.items()}
                    for part in (rows.filter(pa.array(settled)), rows.filter(pa.array(~settled))))
        return pa.concat_tables([_by_document(old, np.arange(len(old["doc"]))), _by_document(new, first_and_later(new)[1])])

    schema = "shard long, settled boolean, " + ", ".join(f"{x} binary" for x in _ITEM)
    return texts.mapInArrow(suspects, schema).groupBy("shard").applyInArrow(settle, "doc long, version long, starts binary")


def without_words(text: bytes, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words of ``text``, how many of them the windows at ``starts`` cover, and the others joined by spaces."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    kept = np.cumsum(edges)[:-1] == 0
    return len(words), len(words) - int(kept.sum()), b" ".join(compress(words, kept))


def drop_repeated_passages(docs: DataFrame, window: int = 20, cells: int = 1 << 28) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words of windows that occur before it.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by spaces. Words are parted by
    ASCII white space. Of the occurrences of a window the one in the smallest doc_id (a whole number, NULL
    first), and there the earliest, stays; windows are judged on the whole input. A text shorter than a window
    stays whole, and a NULL text has no words. Rows with the same doc_id but different texts count as different
    documents; rows that are equal in both keep the same words. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
                       F.xxhash64("text").alias("version"))
    later = (later_windows(rows.select("doc", "version", "text"), window, cells)
             .groupBy("doc", "version").agg(F.collect_list("starts").alias("starts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [without_words(text or b"", np.frombuffer(b"".join(starts or []), np.uint32).astype(np.int64), window)
                     for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts").to_pylist())]
            words, removed, kept = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
    return rows.join(later, ["doc", "version"], "left").select("doc_id", "text", "starts").mapInArrow(remove, schema)
