"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms. A factorization machine also
learns a short vector per term, and adds the products of every pair's vectors, so
that two terms can say together what neither says alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pulsemart.llm.text import NOT_LETTERS, blocks, per_text, tokens


class Model(NamedTuple):
    """Bias, a weight and a vector per hashed term, and the number of hash bits."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    bits: int


#: Lengths in bytes of the word beginnings that count as terms, and how often one must
#: occur in a text for each of its terms: inflected and compound words share a beginning.
BEGINNINGS, TIMES = (5, 7), (1, 2, 4)


def terms(column: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By block of texts: the distinct hashed terms of each text, one text after the
    other, and each text's offset.

    Terms are runs of letters with A-Z folded, and their beginnings, once for each of
    ``TIMES`` that their number in the text reaches.
    """
    for _, data, offsets in blocks(column, 1 << 20):
        found = tokens(data, offsets, NOT_LETTERS, True, BEGINNINGS)
        text = found.text.astype(np.int64) << bits
        place = lambda x: (x >> np.uint64(64 - bits)).astype(np.int64)
        keys = [np.unique(text | place(found.hash))]
        for first in found.prefix:
            long = first != 0
            key, count = np.unique(text[long] | place(first[long]), return_counts=True)
            for times in TIMES:
                often = key[count >= times]
                salt = np.int64(times * 0x9E3779B1 & ((1 << bits) - 1))
                keys.append(often ^ salt)
        key = np.unique(np.concatenate(keys))
        yield key & ((1 << bits) - 1), per_text(key >> bits, len(offsets) - 1)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return total[at[1:]] - total[at[:-1]]


def logits(model: Model, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The model's log odds of each text. Every pair's product comes from sums over single terms."""
    vectors = model.vector[ids]
    pairs = (_sums(vectors, at) ** 2 - _sums(vectors**2, at)).sum(1) / 2
    return model.bias + _sums(model.weight[ids], at) + pairs


def fit(ids: list[np.ndarray], labels: np.ndarray, bits: int = 20, factors: int = 4, epochs: int = 4,
        rate: float = 0.1, decay: float = 1e-2, least_texts: int = 8, batch: int = 64,
        rare_weight: float = 2.0, seed: int = 7) -> Model:
    """Learn from the distinct terms of each text and its label, 0 or 1, by Adagrad.

    Terms of fewer than ``least_texts`` texts say
    too little and get no weight. With labels of one class only, or none, every text gets
    that class's smoothed share.
    """
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    table = np.zeros((1 << bits, factors + 1))
    if len(np.unique(labels)) < 2:
        return Model(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32), bits)
    table[:, 1:] = draw.normal(0, 0.01, (1 << bits, factors))
    often = np.bincount(np.concatenate(ids), minlength=1 << bits) >= least_texts
    ids = [x[often[x]] for x in ids]
    table[~often] = 0
    seen, bias_seen = np.full_like(table, 1e-6), 1e-6
    for _ in range(epochs):
        order = draw.permutation(len(ids))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            flat = np.concatenate([ids[i] for i in chosen])
            length = np.array([len(ids[i]) for i in chosen])
            at = np.concatenate([[0], np.cumsum(length)])
            held = Model(bias, table[:, 0], table[:, 1:], bits)
            error = 1 / (1 + np.exp(-np.clip(logits(held, flat, at), -30, 30))) - labels[chosen]
            error *= np.where(labels[chosen] == 1, rare_weight, 1)
            each, total = np.repeat(error, length), np.repeat(_sums(table[flat, 1:], at), length, 0)
            slope = np.column_stack([each, each[:, None] * (total - table[flat, 1:])])
            term, place = np.unique(flat, return_inverse=True)
            order_by = np.argsort(place, kind="stable")
            first = np.searchsorted(place[order_by], np.arange(len(term)))
            slope = np.add.reduceat(slope[order_by], first, 0) / len(chosen) + decay * table[term]
            seen[term] += slope**2
            table[term] -= rate * slope / np.sqrt(seen[term])
            mean = error.mean()
            bias_seen += mean**2
            bias -= rate * mean / np.sqrt(bias_seen)
    return Model(float(bias), table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32), bits)


def learn_toxicity(labelled: DataFrame, max_texts: int = 10_000, bits: int = 20, text_hash: str | None = None) -> Model:
    """Fit on at most ``max_texts`` rows of ``labelled`` (text, toxic), those with the
    smallest text hash. Rows with a NULL label take no part, and a text repeated with the same label counts once. The tasks turn texts into
    hashed terms; the driver gets only these, of the sample.

    ``text_hash`` names a column with the ``xxhash64`` of the text. With one made before texts were joined to
    their labels, only the sample's texts go through that join, and the others are counted by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [ids[at[i] : at[i + 1]].astype(np.int32) for ids, at in terms(batch.column("text"), bits)
                     for i in range(len(at) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), batch.column("toxic")],
                                             names=["ids", "toxic"])

    known = labelled.where("toxic IS NOT NULL").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.col(text_hash) if text_hash else F.xxhash64("text")).alias("order"))
    count = known.select("order", "toxic").distinct().count()
    if count > max_texts:  # a hash threshold needs no sort; the slack covers uneven hashes
        limit = int((min(1.0, max_texts * 1.1 / count) * 2 - 1) * (2**63 - 1))
        known = known.where(F.col("order") <= F.lit(limit))
    different = known.dropDuplicates(["order", "toxic"]).orderBy("order", "toxic").limit(max_texts)
    rows = different.mapInArrow(run, "ids array<int>, toxic int").toArrow()
    ids = [np.asarray(x.values) for x in rows.column("ids")]
    return fit(ids, np.asarray(rows.column("toxic"), dtype=np.int64), bits)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``: the probability from 0 to 1 that a text is toxic.

    A NULL or empty text has no terms and gets the model's bias. ``docs`` needs a
    ``text`` column; a column ``toxicity`` is replaced.
    """
    held = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [logits(model, ids, at) for ids, at in terms(batch.column("text"), model.bits)]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, "toxicity"])

    return held.mapInArrow(run, StructType([*held.schema.fields, StructField("toxicity", DoubleType())]))
