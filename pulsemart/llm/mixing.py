"""Mixing sources to target weights by systematic sampling, in SQL functions only.

Every source has a target number of words. Its documents line up by size, each as
long as its expected number of copies; one random offset is added, and a document is
taken once for every whole number its stretch crosses. The line is cut into chunks
whose counts are added up first, so no source has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words: runs of anything but a space or the control characters tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (has, name, source_size), one row per source, with ``target``.

    Sources by code point, the one without a name last, take ``weights`` in turn and
    share ``share`` times all sizes in proportion, each at most ``most`` times its own
    size; what is over goes to the others by weight. With the sources sorted by how soon
    they are full, the first ones are full and the rest split what is left.
    """
    if share > most:
        raise ValueError("the sources can't hold that share")
    by_name, soonest = Window.orderBy(F.desc("has"), "name"), Window.orderBy("full_at", F.desc("has"), "name")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(most))
    whole = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    rest = soonest.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight).withColumn("room", room)
            .withColumn("full_at", F.col("room") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("open", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole))
            .withColumn("target", F.when(F.col("open").isNull(), F.col("room"))
                        .otherwise(F.least("room", F.col("open") * F.col("weight"))))
            .select("has", "name", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, carry: Sequence[str] = ("*",)) -> DataFrame:
    """How often to take each document: ``doc`` (the row), size, source_size, target, copies.

    ``docs`` needs doc_id, text and source. ``doc`` holds the columns ``carry``, all unless told
    otherwise; without the text, the shuffles move only a few numbers for each document. The mix holds about ``share`` times all words,
    split by ``source_targets``. Documents of a source are taken floor(r) or ceil(r) times,
    with r its target over its size; as they line up by size, the words taken differ
    from the target by little more than one document. Texts without words are handled alike.
    The same rows and ``seed`` always give the same mix. A source without words isn't taken.
    """
    rows = docs.select(
        F.struct(*carry).alias("doc"), word_count(F.col("text")).alias("size"), F.col("source").isNotNull().alias("has"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    # About as many chunks as a chunk has rows: both the chunks' and the rows' sums stay short.
    spread = max(1, round(docs.count() ** 0.5 / 8))
    rows = (rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
            .withColumn("part", F.floor((F.col("draw") / 2.0**64 + 0.5) * spread).cast("int")))
    chunk = ["has", "name", "class", "part"]
    chunks = rows.groupBy(*chunk).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    sources = source_targets(chunks.groupBy("has", "name").agg(F.sum("words").alias("source_size")), weights, share, most)
    line = Window.partitionBy("has", "name").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("before", F.coalesce(F.sum("rows").over(line), F.lit(0)))
              .join(sources, ["has", "name"]).drop("rows", "words"))
    place = F.row_number().over(Window.partitionBy(*chunk).orderBy("size", "draw")) + F.col("before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.xxhash64("has", "name", F.lit(seed)) / 2.0**64 + 0.5
    return (rows.join(chunks, chunk).withColumn("place", place)
            .select("doc", "size", "source_size", "target",
                    (F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)).alias("copies")))


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    taken = mix_sources(docs, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
