"""Document fingerprints by I-Match over several randomised lexicons.

Of a text's distinct terms, only those whose inverse document frequency lies within a
band count. A lexicon keeps a random share of them. A text's sorted terms in a lexicon are
hashed together: one changed term changes that hash, but not those of the lexicons that lack it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.text import NOT_LETTERS, blocks, mix, per_text, row_slices, tokens

#: Shares of the lexicon that the random subsets keep: long texts need small ones.
SHARES = tuple(2.0**-i for i in range(1, 10))

#: What one text adds to the count of a term; its copies share it.
ONE_TEXT = 1 << 20


def copied_texts(docs: DataFrame, share: float = 1e-3) -> dict[int, int]:
    """Hash and number of copies of every text that makes up more than ``share`` of all rows: at most 1 / ``share`` texts."""
    most = docs.count() * share
    copies = docs.groupBy(F.xxhash64("text").alias("own")).agg(F.count("*").alias("rows")).where(F.col("rows") > max(1, most))
    return {row["own"]: row["rows"] for row in copies.collect()}


def document_frequencies(docs: DataFrame, copied: dict[int, int]) -> DataFrame:
    """``term`` (hash) and ``texts``: in how many texts of ``docs`` (text) it occurs, in units of 1 / ``ONE_TEXT``.

    All copies of a text in ``copied`` count as one text together, so that a text doesn't make its own terms common.
    """
    own, rows = (np.array(x, np.int64) for x in (sorted(copied), [copied[x] for x in sorted(copied)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, weight = np.asarray(batch.column("own")), np.full(batch.num_rows, ONE_TEXT)
            if len(own):
                near = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
                weight = np.where(own[near] == hashes, np.maximum(1, ONE_TEXT // rows[near]), ONE_TEXT)
            terms, weights = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for first, data, offsets in blocks(batch.column("text")):
                found = tokens(data, offsets, NOT_LETTERS, lower=True)
                order = np.lexsort((found.hash, found.text))
                term, text = found.hash[order], found.text[order]
                new = np.concatenate([[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])[: len(term)]
                terms.append(term[new])
                weights.append(weight[first + text[new]])
            term, at = np.unique(np.concatenate(terms), return_inverse=True)
            count = np.bincount(at, np.concatenate(weights), len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)], names=["term", "texts"])

    return (docs.select("text", F.xxhash64("text").alias("own")).mapInArrow(run, "term long, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts")))


def learn_lexicon(docs: DataFrame, least_share: float = 1e-4, most_share: float = 0.02) -> np.ndarray:
    """Sorted hashes of the terms that between ``least_share`` and ``most_share`` of all
    texts contain, and at least two; a much-copied text counts once.

    The lexicon can't outgrow the driver: a text has so many distinct terms on average, and
    at most that number divided by ``least_share`` terms can be that frequent.
    """
    copied = copied_texts(docs)
    texts = docs.count() - sum(copied.values()) + len(copied)
    band = document_frequencies(docs, copied).where(F.col("texts").between(
        int(max(1.5, texts * least_share) * ONE_TEXT), int(max(2, texts * most_share) * ONE_TEXT)))
    return np.sort(np.asarray(band.select("term").toArrow().column("term"), np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints texts against a lexicon; ``lexicons`` random subsets for each share."""

    def __init__(self, lexicon: np.ndarray, lexicons: int = 6) -> None:
        self.lexicon = lexicon
        self.seeds = mix(np.arange(1, len(SHARES) * lexicons + 1, dtype=np.uint64))
        self.most = np.array([int(s * 2**64) - 1 for s in SHARES for _ in range(lexicons)], np.uint64)

    def hashes(self, texts: list[str]) -> np.ndarray:
        """One row per text, one 16-bit hash per lexicon; 0 where the text has no term.

        A text without a term in the band goes by all its terms, and if no random subset has any of these,
        the first hash stands for all. So only texts without words, or with equal terms, are alike by design.
        """
        result = []
        for _, data, offsets in blocks(pa.array(texts, pa.string()), 1 << 20):
            found = tokens(data, offsets, NOT_LETTERS, lower=True)
            near = np.minimum(np.searchsorted(self.lexicon, found.hash), max(0, len(self.lexicon) - 1))
            known = self.lexicon[near] == found.hash if len(self.lexicon) else np.zeros(len(near), bool)
            known |= np.bincount(found.text[known], minlength=len(offsets) - 1)[found.text] == 0
            at = per_text(found.text[known], len(offsets) - 1)
            terms = found.hash[known]
            for i in range(len(at) - 1):
                own = np.unique(terms[at[i] : at[i + 1]])  # sorted and distinct
                drawn = mix(own[None, :] ^ self.seeds[:, None])
                kept = drawn <= self.most[:, None]
                kept[0] |= not kept.any()
                # Terms are in order, so a sum of position-free hashes stands for the sorted list.
                total = np.where(kept, mix(drawn + np.uint64(1)), np.uint64(0)).sum(1, dtype=np.uint64)
                result.append(np.where(kept.any(1), (mix(total) >> np.uint64(48)) | np.uint64(1), np.uint64(0)))
        return np.array(result, np.uint64).reshape(len(texts), len(self.seeds)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike two texts' hashes are (rows of ``a`` and ``b``), from 0 to 1.

    Small lexicons tell long texts apart and large ones short texts, so each size gives
    the share of equal hashes among its lexicons that have a term of either text, and the highest share
    counts. Sizes of which most lexicons have no term say nothing. If none says anything,
    equal hashes give 1 and others 0.
    """
    a, b = (x.reshape(len(x), len(SHARES), -1) for x in (a, b))
    used = (a != 0) | (b != 0)
    count = used.sum(2)
    share = np.where(count * 2 > a.shape[2], ((a == b) & used).sum(2) / np.maximum(count, 1), -1).max(1)
    return np.where(share >= 0, share, (a == b).all((1, 2)).astype(float))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _next_to_each_other(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt out by ranges of doc_id and sorted within tasks.

    The first row of each range also ends the range before it, with ``part_end`` true (the very
    first row ends the last range), so every row's successor follows it in the same task.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.xxhash64("text"))
    ranges = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cuts = sorted({int(c) for c in cuts})
    before = F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= F.col("doc_id"))
    rows = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(before)))
    least = F.min(F.struct("doc_id", "order"))  # NULL comes first
    firsts = [(r["part"], *r["least"]) for r in rows.groupBy("part").agg(least.alias("least")).orderBy("part").collect()]
    begins = docs.sparkSession.createDataFrame(  # one row for each range
        [(doc_id, order, firsts[i - 1][0]) for i, (_, doc_id, order) in enumerate(firsts)], "first_id long, order long, ended int")
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (rows["order"] == begins["order"])
    rows = rows.join(F.broadcast(begins), same, "left").drop(begins["order"])
    own = F.struct("part", F.lit(False).alias("part_end"))
    end = F.struct(F.col("ended").alias("part"), F.lit(True).alias("part_end"))
    return (rows.withColumn("place", F.explode(F.when(F.col("ended").isNull(), F.array(own)).otherwise(F.array(own, end))))
            .select("doc_id", "text", "order", "place.part", "place.part_end")
            .repartition(ranges, "part").sortWithinPartitions("part", "part_end", "doc_id", "order"))


def compare_with_next(docs: DataFrame, lexicon: np.ndarray, rows_at_once: int = 256) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. The next text is that of the next doc_id, after the last one the first; NULL ids
    come first, and rows with the same id go by their text's hash. A NULL text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Fingerprinter(lexicon)
        last: list[tuple] = []
        for batch in row_slices(batches, rows_at_once):
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(),
                            batch.column("part_end").to_pylist()))
            prints = tool.hashes([text for _, text, _ in rows])
            rows = last + [(*row, own) for row, own in zip(rows, prints)]
            last = rows[-1:]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2]]
            if not pairs:
                continue
            changed = [edited(a[1], b[1]) for a, b in pairs]
            own, following = (np.array([pair[i][3] for pair in pairs]) for i in (0, 1))
            after = tool.hashes(changed)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[0] for a, _ in pairs], pa.int64()), pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                 pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
                 pa.array([x.astype(">u2").tobytes().hex() for x in own]),
                 pa.array([x.astype(">u2").tobytes().hex() for x in after]),
                 pa.array(likeness(own, after)), pa.array(likeness(own, following))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _next_to_each_other(docs).select("doc_id", "text", "part_end").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
