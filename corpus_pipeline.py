"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes what its predecessor kept. Between stages the documents lie as Parquet in the
shared folder, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm import bpe, language, mixing, near_duplicates, surrogates
from pulsemart.llm.components import stored
from pulsemart.session import new_run_dir
from pulsemart.sources.raw import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear, by the languages that the documents themselves name."""
    found = unused(docs, "language")
    judged = language.identify_language(docs, language.learn_dictionaries(docs), into=found)
    return judged.where(~F.col(f"{found}.rejected")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal or nearly equal ones."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data. With the same PRIVACY_KEY they are the same in every run."""
    replaced = surrogates.replace_private(docs, os.environ.get("PRIVACY_KEY"), into=unused(docs, "replaced"))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang and the token ids of every text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_decode(docs.select("doc_id", "source", "lang", "text"), path).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last one's rows."""
    docs, path = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{path}/{name.replace(' ', '-')}")
    return docs
