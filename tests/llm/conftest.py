"""A small folder of documents for the jobs; its texts are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, language string, proof string, row int"


@pytest.fixture(scope="session")
def written(spark):
    """Writes rows (doc_id, text, lang, source) as a table of documents with more columns, whose names clash with results."""
    def write(rows):
        folder = tempfile.mkdtemp(prefix="pulsemart-documents-")
        whole = [(*row, None if row[1] is None else len(row[1]), "x", "y", 1) for row in rows]
        spark.createDataFrame(whole, DOCUMENTS).repartition(5).write.parquet(f"{folder}/documents.parquet")
        return folder
    return write


@pytest.fixture(scope="session")
def small_corpus():
    """Texts with odd, equal, nested and periodic ones among random prose; (doc_id, text, lang, source)."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: "".join(draw.choice(words).capitalize() + draw.choice([" ", " ", "\n", "  "]) for _ in range(n))
    shared = prose(70)
    texts = [prose(draw.randint(0, 120)) for _ in range(80)]
    texts += [prose(9) + shared + prose(5), shared, shared, prose(30) + shared[40:], "word " * 900, "a b " * 60, "a b " * 19, None, "", " ",
              "\n\t", "one", "a <M> marker", "日本語のテキスト " * 30, "no break and wide", "\0 \x1f \x7f"]
    rows = [(i * 3 + 1, text, draw.choice(["en", "en", "en", "de", "", None]), draw.choice("abc")) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    return rows
