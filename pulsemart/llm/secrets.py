"""Secrets in texts: strings that could be keys, tokens or passwords, judged by a random forest.

A pattern finds every long opaque string, and shorter ones where a password stands: after a name for one, or in
an address. Most are none: long words, checksums, identifiers, placeholders. A forest trained on findings that people have
labelled tells them apart by the string and by what stands around it. All of it runs as
Spark SQL functions and Spark ML, without Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.components import stored
from pulsemart.session import new_run_dir

#: A whole run of at least 16 characters as keys and tokens have them.
LONG_RUN = r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}(?![\p{L}\p{N}])"
#: What is assigned to a name for a secret, from 6 characters on. Its first condition only saves time.
ASSIGNED = (r"(?<=[=:]\s{0,2}[\"'`]?)(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|key)[\"']?\s{0,2}[=:]\s{0,2}[\"'`]?)"
            r"[^\s\"'`<>,;]{5,}[^\s\"'`<>,;.)]")
#: The password in an address such as scheme://user:password@host.
IN_ADDRESS = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{4,}+(?=@)"
#: Both stand after one of a few signs, which is quick to see at every other place.
CANDIDATE = f"(?<=[=:\\s\"'`])(?:{IN_ADDRESS}|{ASSIGNED})|{LONG_RUN}"
#: Characters before and after a candidate that count as its surroundings.
BEFORE, AFTER = 48, 16
#: Words that name a secret, words that name other opaque strings, and words for made-up ones.
SECRET_WORDS = "token|secret|passw|api.?key|access.?key|private.?key|auth|bearer|credential"
OTHER_WORDS = "commit|revision|sha\\d*|md5|hash|checksum|digest|uuid|guid|etag|integrity|\\bid\\b|data:|base64"
SAMPLE_WORDS = "example|sample|test|dummy|fixture|mock|placeholder|your|change.?me|docs?\\b"
#: A secret word that names the finding itself, not just something near it.
NAMED = f"(?:{SECRET_WORDS}|pwd|passphrase)[\\w.-]*[\"'\\])]*\\s*(?:=>|[=:]|\\s)\\s*(?:bearer\\s+)?[\"'`(]?$"
#: Code that reads a secret from elsewhere instead of holding it.
LOOKUP = "^[$%{(*]|\\benv|\\("

FEATURES = ("length", "digits", "capitals", "signs", "distinct", "runs", "usual_pairs", "covered", "assigned",
            "named", "in_address", "lookup", "secret_word", "other_word", "sample_word", "sample_path", "depth")


class Vocabulary(NamedTuple):
    """Patterns for the common words and the common letter pairs of a corpus."""

    words: str
    pairs: str


class Judge(NamedTuple):
    """What judging a finding takes; the forest is None if the labels were all alike, then ``share`` counts."""

    vocabulary: Vocabulary
    forest: RandomForestClassificationModel | None
    share: float


def any_of(words: Iterable[str]) -> str:
    """A pattern for the longest of ``words`` at a place; common beginnings are looked at once."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def branch(node: dict) -> str:
        ways = [letter + branch(below) for letter, below in sorted(node.items()) if letter]
        return f"(?:{'|'.join(ways)}){'?' * ('' in node)}" if ways else ""

    return branch(tree) or "(?!)"


def learn_vocabulary(docs: DataFrame, least_share: float = 0.02, most_pairs: int = 150) -> Vocabulary:
    """Words of at least four letters a-z that ``least_share`` of all ``docs`` (text) contain,
    and the ``most_pairs`` most common letter pairs in them.

    A text has so many different words on average, so their number divided by
    ``least_share`` bounds what goes to the driver, whatever the size of the corpus.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    common = counts.where(F.col("count") >= max(2, least_share * docs.count())).collect()
    pairs: dict[str, int] = {}
    for word, count in common:
        for i in range(len(word) - 1):
            pairs[word[i : i + 2]] = pairs.get(word[i : i + 2], 0) + count
    usual = sorted(pairs, key=lambda pair: (-pairs[pair], pair))[:most_pairs]
    return Vocabulary(any_of(row["word"] for row in common), any_of(usual))


def find_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text and a path): doc_id, path, start, finding,
    before, after. ``start`` counts characters from 0."""
    between = F.transform(F.split("text", CANDIDATE, -1), lambda piece: F.struct(
        F.length(piece).alias("length"), F.right(piece, F.lit(BEFORE)).alias("before"), F.left(piece, F.lit(AFTER)).alias("after")))
    # The row number also keeps the filter above the search, so that texts are searched once.
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(path_column).cast("string").alias("path"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("finding"), between.alias("between"))
    each = found.where(F.size("finding") > 0).select(
        "row", "doc_id", "path", F.posexplode(F.arrays_zip("between", "finding")).alias("place", "item"))
    in_text = Window.partitionBy("row").orderBy("place")
    size = F.col("item.between.length") + F.coalesce(F.length("item.finding"), F.lit(0))
    return (each.withColumn("end", F.sum(size).over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("after", F.lead("item.between.after").over(in_text))
            .where("item.finding IS NOT NULL")
            .select("doc_id", "path", (F.col("end") - F.length("item.finding")).alias("start"),
                    F.col("item.finding").alias("finding"), F.col("item.between.before").alias("before"), "after"))


def _with_features(findings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    text, low = F.col("finding"), F.lower("finding")
    size = F.length(text)
    share = lambda pattern, of=text: F.regexp_count(of, F.lit(pattern)) / size
    near = lambda column, pattern: F.coalesce(F.lower(column).rlike(pattern), F.lit(False)).cast("double")
    values: dict[str, Column] = {
        "length": F.log2(size), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / F.least(size, F.lit(64)),
        "runs": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "usual_pairs": share(f"(?={vocabulary.pairs})", low),
        "covered": 1 - F.length(F.regexp_replace(low, vocabulary.words, "")) / size,
        "assigned": near("before", "[=:]\\s*[\"'`]?$"),
        "named": near("before", NAMED), "in_address": near("before", "://[^\\s/]*:$"), "lookup": near("finding", LOOKUP),
        "secret_word": near("before", SECRET_WORDS), "other_word": near("before", OTHER_WORDS),
        "sample_word": F.greatest(near("before", SAMPLE_WORDS), near("finding", SAMPLE_WORDS), near("after", SAMPLE_WORDS)),
        "sample_path": near("path", SAMPLE_WORDS),
        "depth": F.coalesce(F.regexp_count("path", F.lit("/")), F.lit(0)),
    }
    assert tuple(values) == FEATURES
    rows = findings.select("*", *(value.cast("double").alias(f"feature {name}") for name, value in values.items()))
    return VectorAssembler(inputCols=[f"feature {name}" for name in FEATURES], outputCol="features").transform(rows)


def sample_findings(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different findings with a label, those with the smallest hash; NULL findings and labels are left out.

    Repeated findings count once (as a secret only if every copy is one). A threshold on the hash comes before the
    shuffle, so that no task gets more of a larger table.
    """
    same = ["finding", "before", "after"]
    known = labelled.where("finding IS NOT NULL AND secret IS NOT NULL").withColumn("place", F.xxhash64(*same))
    count = known.agg(F.approx_count_distinct("place", 0.02)).first()[0]
    if count > most:  # the slack covers the estimate and uneven hashes
        known = known.where(F.col("place") <= F.lit(int((min(1.0, most * 1.2 / count) * 2 - 1) * (2**63 - 1))))
    return (known.groupBy("place", *same).agg(F.min(F.struct("secret", "path")).alias("first"))
            .orderBy("place", *same).limit(most).select(*same, "first.*"))


def train(labelled: DataFrame, vocabulary: Vocabulary, most_findings: int = 20_000, trees: int = 40,
          depth: int = 8, seed: int = 5) -> Judge:
    """Fit the forest on findings with a label: finding, before, after, path, secret (0 or 1).

    At most ``most_findings`` are used (see ``sample_findings``). They are stored once, since every pass of the training reads them.
    """
    known = stored(sample_findings(labelled, most_findings), f"{new_run_dir(labelled.sparkSession, 'secrets')}/findings")
    rows = _with_features(known, vocabulary).select("features", F.col("secret").cast("double").alias("secret"))
    count, share = rows.agg(F.count("*"), F.avg("secret")).first()
    if not count or share in (0.0, 1.0):
        return Judge(vocabulary, None, share or 0.0)
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return Judge(vocabulary, forest.fit(rows), share)


def judge(findings: DataFrame, by: Judge) -> DataFrame:
    """``findings`` (finding, before, after, path) with ``score``, the forest's share of votes for a secret."""
    if by.forest is None:
        return findings.withColumn("score", F.lit(by.share))
    voted = by.forest.transform(_with_features(findings, by.vocabulary))
    return voted.select(*(findings[name] for name in findings.columns),
                        vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, by: Judge, path_column: str = "source", least_score: float = 0.5) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text and a path): doc_id, start, finding, score.

    Whole texts are searched, and every occurrence counts. A NULL or empty text has none, and a
    row that occurs twice reports its secrets twice. Other columns are ignored.
    """
    found = judge(find_candidates(docs, path_column), by)
    return found.where(F.col("score") >= least_score).select("doc_id", "start", "finding", "score")
