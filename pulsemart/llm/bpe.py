"""Byte-pair encoding and decoding of whole texts, long ones piece by piece.

Texts are cut where the tokenizer's own word split always cuts: before a single
space between two characters that aren't white space. A run without such a place for
long (a table row, a hash dump, a language without spaces) is halved until the pieces
are short, and the pieces are joined again by tree concatenation: around each join a
growing window is encoded anew until it begins and ends with tokens both sides have.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pulsemart.llm.text import row_slices

#: Before a space with a visible character on either side.
_SURE_CUT = re.compile(r"(?<=\S)(?= \S)")
#: How byte-level vocabularies split text into words: contractions, letters, digits, signs, white space.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The bytes a byte-level vocabulary writes as themselves; it writes the others as
#: the characters from U+0100 on, in order.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens by their bytes, and special tokens, of a byte-level BPE ``tokenizer.json``.

    Merges must be numbered in their order of priority, as they are in such files.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    others = [b for b in range(256) if b not in _PRINTED]
    byte_of = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
            if token not in special}, special


class PieceEncoder:
    """A byte-level BPE tokenizer from ``path`` that takes texts of any length."""

    def __init__(self, path: str, piece_chars: int = 16_384) -> None:
        ranks, special = read_vocabulary(path)
        self.encoding = tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.piece_chars = piece_chars
        longest_first = sorted(special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")

    def _ids(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def _ids_of_all(self, pieces: list[str]) -> list[list[int]]:
        if len(pieces) == 1:
            return [self._ids(pieces[0])]
        return self.encoding.encode_batch(pieces, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        """The ids' text, special tokens included."""
        return self.encoding.decode(ids)

    def encode(self, text: str) -> list[int]:
        """The ids the tokenizer gives for the whole text."""
        ids, start = [], 0
        while len(text) - start > self.piece_chars:
            found = _SURE_CUT.search(text, start + self.piece_chars // 2)
            end = found.start() if found else len(text)
            pieces = self._halves(text[start:end])
            ids += self._concatenate(list(zip(pieces, self._ids_of_all(pieces))))[1]
            start = end
        return ids + self._ids(text[start:])

    def _halves(self, run: str) -> list[str]:
        """``run`` halved until no piece is longer than ``piece_chars``."""
        if len(run) <= self.piece_chars:
            return [run]
        middle = len(run) // 2
        for found in self.special.finditer(run):  # a special token is one token, never two halves
            if found.start() < middle < found.end():
                middle = found.end() if found.end() < len(run) else found.start()
                break
        if not 0 < middle < len(run):
            return [run]
        return self._halves(run[:middle]) + self._halves(run[middle:])

    def _concatenate(self, parts: list[tuple[str, list[int]]]) -> tuple[str, list[int]]:
        """Join neighbours pairwise, then the joined pairs, up to one."""
        while len(parts) > 1:
            pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
            parts = [(p[0][0] + p[1][0], self.join(*p)) if len(p) == 2 else p[0] for p in pairs]
        return parts[0]

    def join(self, left: tuple[str, list[int]], right: tuple[str, list[int]]) -> list[int]:
        """Ids of two neighbouring texts, given each one's own.

        A window of tokens on both sides is encoded as one text. When its outer
        quarters come out as they were on both sides, what lies further out can't
        change; until then the window doubles, at most to both whole texts.
        """
        (left_text, a), (right_text, b) = left, right
        size = 16
        while size < len(a) or size < len(b):
            keep = size // 4
            head, tail = a[-size:], b[:size]
            text = self.decode(head) + self.decode(tail)
            if "\N{REPLACEMENT CHARACTER}" not in text:  # else the window ends within a character
                again = self._ids(text)
                first, last = (0 if size >= len(a) else keep), (0 if size >= len(b) else keep)
                if again[:first] == head[:first] and again[len(again) - last :] == tail[len(tail) - last :]:
                    return a[: len(a) - len(head)] + again + b[len(tail) :]
            size *= 2
        return self._ids(left_text + right_text)


def encode_decode(docs: DataFrame, tokenizer_path: str, rows_at_once: int = 256) -> DataFrame:
    """``docs`` with ``ids`` (array of int) and ``decoded`` (string): every text encoded
    whole, and its ids decoded again.

    A NULL text counts as empty: no ids, empty text. ``docs`` needs a ``text`` column;
    columns ``ids`` and ``decoded`` are replaced. ``tokenizer_path`` must be readable on
    every executor.
    """
    held = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = PieceEncoder(tokenizer_path)
        for part in row_slices(batches, rows_at_once):
            ids = [np.array(tool.encode(text.as_py() or ""), np.int32) for text in part.column("text")]
            decoded = [tool.decode(x.tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                names=[*part.schema.names, "ids", "decoded"])

    return held.mapInArrow(run, StructType([*held.schema.fields, StructField("ids", ArrayType(IntegerType())),
                                            StructField("decoded", StringType())]))
