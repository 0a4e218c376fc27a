"""Fill-in-the-middle training texts: the middle of a text moves to its end.

A text is cut at two random places between units, each a word with the white space before it.
One match of the whole text against a repeated group keeps the end of every repetition, which gives
the number of units and the offset of both cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: All units of a text; no repetition is ever given back, so long texts take no memory for that.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


class Rearranged(NamedTuple):
    """A training text, its form, and the sizes of the parts (None in a plain text)."""

    units: int
    form: str
    prefix: int | None
    middle: int | None
    output: str


def rearrange(text: str, draws: tuple[int, int, int, int], share: int = 50, suffix_first: int = 80) -> Rearranged:
    """``text`` in the form that four random numbers choose: two cuts, whether to rearrange, and the order.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of them with the suffix in front. Texts
    that are empty or contain a marker stay plain.
    """
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    units = len(ends) - 1
    if not text or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= share:
        return Rearranged(units, "plain", None, None, text)
    first, last = sorted((ends[draws[0] % (units + 1)], ends[draws[1] % (units + 1)]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first:
        return Rearranged(units, "spm", first, last - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Rearranged(units, "psm", first, last - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def draws_of(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on ``seed`` and ``doc_id`` only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as a training text: doc_id, n, form, prefix_chars, middle_chars, output.

    n counts units. form is plain, psm (prefix, suffix, middle) or spm (suffix, prefix, middle). A NULL text counts as
    empty and stays plain. Rows with the same doc_id, or none, draw the same numbers. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(text or "", draws_of(doc_id, seed), share, suffix_first)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in
                       enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = StructType([docs.schema["doc_id"], StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made. The parts hold no marker, so each marker occurs once."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
