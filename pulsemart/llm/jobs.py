"""Each operator applied to a folder of tables named <name>.parquet."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm import (bpe, fill_in_middle, fingerprints, language, language_model, manifest, mixing, near_duplicates, passages,
                           surrogates, toxicity, vector_search)
from pulsemart.sources.raw import read_table


def _held_out(folds: int, fold: int = 0) -> Column:
    """Whether a document is kept from learning, by its id's checksum; not so without an id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(folds)) == fold, F.lit(False))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products of every 50th embedding among all others."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors.where("id % 50 = 0"), vectors)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed to weights 5, 2, 1."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode_decode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~_held_out(5)).select("doc_id", "toxic")
    labelled = docs.withColumn("text_hash", F.xxhash64("text")).join(labels, "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled, text_hash="text_hash"))
    return scored.select("doc_id", _held_out(5).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = language.learn_dictionaries(docs.where(~_held_out(5)))
    found = language.identify_language(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", _held_out(5).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score", "language.margin",
                        "language.rejected")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal or near-duplicate documents that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data, and the list of what was replaced.
    The key comes from PRIVACY_KEY; without it each run draws its own."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, os.environ.get("PRIVACY_KEY"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last quarter is another's text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fingerprints.compare_with_next(docs, fingerprints.learn_lexicon(docs))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from those outside the held-out seventh."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(7, 2))
    model, rare = language_model.learn(docs.where("NOT held_out"))
    scored = language_model.score(docs, model, rare)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 20 words that an earlier document, or an earlier place, has."""
    found = passages.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document, and whether the proof still holds after about a third of the texts
    were folded to lower case."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    fields = [F.col(x) for x in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", manifest.leaf(*fields, F.col("text")).alias("leaf"),
                         F.when(changed, manifest.leaf(*fields, folded)).alias("folded"))
    proved = manifest.prove(leaves).withColumn(
        "folded_root", manifest.root_from(F.coalesce("row.folded", "row.leaf"), F.col("proof")))
    return proved.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def fill_documents_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, by its digest and that of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
