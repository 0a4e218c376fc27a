"""Language identification by compression.

A text is compressed once per language with a Zstandard dictionary that holds
raw text of that language. The dictionary that saves most names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from pulsemart.llm.text import row_slices

UNDETERMINED = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str | None) -> str:
    """The text's words in lower case, one space apart; digits and signs go."""
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_dictionaries(labelled: DataFrame, texts_per_language: int = 256,
                       dictionary_bytes: int = 64 << 10) -> dict[str, bytes]:
    """One raw-content dictionary per non-NULL ``lang`` of ``labelled`` (text, lang).

    A language's sample is bounded: the ``texts_per_language`` different texts with the
    smallest hash, of which ``dictionary_bytes`` are kept, an equal share of each text. Repeated texts count once.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", F.substring("text", 1, dictionary_bytes).alias("sample"), F.xxhash64("text").alias("order"))
    first = Window.partitionBy("lang").orderBy("order")
    chosen = (known.select("lang", "order").distinct().withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= texts_per_language))  # so many rows for each language at most
    kept = known.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "place").agg(F.min("sample").alias("sample"))
    samples: dict[str, list[str]] = {}
    for row in kept.orderBy("lang", "place").toLocalIterator():
        samples.setdefault(row["lang"], []).append(letters(row["sample"]))
    learned = {}
    for lang, texts in samples.items():
        texts = sorted((t for t in texts if t), key=len)
        parts, left = [], dictionary_bytes
        for i, text in enumerate(texts):
            parts.append(text.encode()[: left // (len(texts) - i)])
            left -= len(parts[-1])
        if parts:
            learned[lang] = b" ".join(parts)
    return learned


class Identifier:
    """Holds a prepared compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes], piece_bytes: int = 8 << 10) -> None:
        self.langs = sorted(dictionaries)
        self.piece_bytes = piece_bytes
        self.tools = []
        # The window reaches over dictionary and piece, so even the first words can match.
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=16, chain_log=16, search_log=3, min_match=4,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
            write_checksum=False, write_dict_id=False)
        for lang in self.langs:
            held = zstandard.ZstdCompressionDict(dictionaries[lang],
                                                 dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.tools.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=held))

    def sizes(self, text: bytes) -> np.ndarray:
        """Compressed bytes by language. Long texts go in pieces, so that what a
        text says about itself doesn't outweigh the dictionary."""
        pieces = [text[i : i + self.piece_bytes] for i in range(0, len(text), self.piece_bytes)]
        return np.array([sum(len(tool.compress(p)) for p in pieces) for tool in self.tools])

    def identify(self, text: str | None) -> tuple[str, float, float, int]:
        """Language, score, margin (the runner-up's extra bytes as a share of the
        text's) and the number of bytes judged."""
        words = letters(text).encode()
        if not words or not self.langs:
            return UNDETERMINED, 0.0, 0.0, 0
        sizes = self.sizes(words)
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        margin = float(rest.min() - sizes[best]) / len(words) if len(rest) else 1.0
        score = 1 / np.exp2(-np.minimum(sizes - sizes[best], 60)).sum()
        return self.langs[best], float(score), margin, len(words)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes],
                      min_margin: float = 0.001, min_bytes: int = 200, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: lang, score (0 to 1), margin, rejected.

    A text that is NULL or has no letter gets ``und`` with score 0 and is rejected.
    Any other text gets the language that compresses it best (ties: the first by
    name), and is rejected if the runner-up needs less than ``min_margin`` more bytes
    per byte of text. Texts under ``min_bytes`` say too little to be rejected. ``docs``
    needs a ``text`` column; a column of that name is replaced. Equal texts get equal results. No dictionaries: all ``und``.
    """
    found_type = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                             StructField("margin", DoubleType()), StructField("rejected", BooleanType())])
    held = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Identifier(dictionaries)
        for batch in row_slices(batches, 1000):
            found = [tool.identify(text.as_py()) for text in batch.column("text")]
            lang, score, margin, size = zip(*found)
            rejected = [n == 0 or (n >= min_bytes and m < min_margin) for m, n in zip(margin, size)]
            language = pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(margin, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["lang", "score", "margin", "rejected"])
            yield pa.RecordBatch.from_arrays([*batch.columns, language],
                                             names=[*batch.schema.names, into])

    return held.mapInArrow(run, StructType([*held.schema.fields, StructField(into, found_type)]))
