"""Fill-in-the-middle texts against cuts found unit by unit."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsemart.llm import fill_in_middle, jobs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_units(doc_id, text):
    units, draws = UNIT.findall(text), [int(sha(f"42:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or "<M>" in text or draws[2] % 100 >= 50:
        return n, "plain", None, None, text
    first, last = sorted(x % (n + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:last], units[last:]))
    if draws[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_job_equals_cuts_between_units(spark, written, small_corpus):
    wanted = []
    for doc_id, text, *_ in small_corpus:
        *head, output = by_units(doc_id, text or "")
        wanted.append((doc_id, *head, sha(output), sha(text or "")))
    got = jobs.fill_documents_in_middle(spark, written(small_corpus)).collect()
    assert Counter(map(tuple, got)) == Counter(wanted)
    assert {r["form"] for r in got} == {"plain", "spm", "psm"}


@given(st.text(alphabet="a<PSM>é \n ", max_size=30), st.tuples(*[st.integers(0, 2**32 - 1)] * 4))
def test_every_text_is_cut_between_units(text, draws):
    made = fill_in_middle.rearrange(text, draws, share=100)
    assert made.units == len(UNIT.findall(text))
    if made.form != "plain":
        parts = made.output.replace("<S>", "|").replace("<P>", "|").replace("<M>", "|")
        assert parts.count("|") == 3 and len(made.output) == len(text) + 9


def test_texts_are_rebuilt_and_odd_rows_stay_plain(spark):
    texts = ["<", "a <", "< < S> <S <", "<P", ">S>", " ", "x " * 300_000, None, "", "has <P>"]
    docs = spark.createDataFrame([(i % 60 or None, texts[i % 10], "z") for i in range(600)], "doc_id int, text string, form string")
    made = fill_in_middle.fill_in_middle(docs, share=100)
    back = made.select("doc_id", "form", fill_in_middle.original_text(F.col("output"), F.col("form")).alias("text")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in back) == Counter((i % 60 or None, texts[i % 10] or "") for i in range(600))
    assert all(r["form"] == "plain" for r in back if r["text"] in ("", "has <P>"))
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
