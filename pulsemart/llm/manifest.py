"""A Merkle manifest: one digest for a whole data set, and for each row the proof that it belongs to it.

The rows of a group are the leaves of a tree in which every node is the digest of up to eight
children. Builders take aligned runs of leaves, so each owns whole subtrees, and append every node to
the log as soon as it is complete: children first, in postorder. Where a node stands in that order
follows from the sizes of the subtrees before it, so proofs find siblings by position
without searching. The builders' top nodes are the leaves of the next pass until one node is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.llm.components import stored
from pulsemart.session import new_run_dir

#: Children of a node.
WIDTH = 8
#: Levels that a builder adds, and the leaves it takes for that.
LEVELS = 3
LEAVES = WIDTH**LEVELS

_PROOF = "array<struct<left: string, right: string>>"


def digest(parts: Iterable[str]) -> str:
    """The lowercase hex SHA-256 of ``parts`` put together."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def in_completion_order(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves`` up to ``levels``, each right after its last child."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        level = 0
        log.append(node)
        waiting[0].append(node)
        while level < levels and (len(waiting[level]) == WIDTH or i == len(leaves)):
            node = digest(waiting[level])
            waiting[level].clear()
            level += 1
            waiting[level].append(node)
            log.append(node)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where the log has node ``index`` of ``level``: behind all nodes that earlier leaves complete, and
    behind its own last descendants."""
    last = min((index + 1) * WIDTH**level, leaves) - 1
    return level + sum(last // WIDTH**i for i in range(height(leaves) + 1))


def siblings(log: list[str], place: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """For each level, the digests left and right of the path from leaf ``place`` upwards."""
    steps = []
    for level in range(levels):
        index = place // WIDTH**level
        first = index - index % WIDTH
        end = min(first + WIDTH, -(-leaves // WIDTH**level))
        left, right = ("".join(log[position(level, i, leaves)] for i in run) for run in (range(first, index), range(index + 1, end)))
        steps.append({"left": left, "right": right})
    return steps


def append_log(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The log over ``leaves`` (tree, size, place, node), one table a pass: tree, size, part and log.

    ``place`` counts from 0 and ``size`` is the number of leaves of the tree. A row is what one builder wrote.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows.column("size")[0].as_py()
        log = in_completion_order(rows.column("node").to_pylist(), min(LEVELS, height(size)))
        return pa.table({"tree": rows.column("tree")[:1], "size": rows.column("size")[:1], "part": rows.column("part")[:1], "log": [log]})

    passes: list[DataFrame] = []
    while True:
        parts = (leaves.withColumn("part", F.floor(F.col("place") / LEAVES)).groupBy("tree", "part")
                 .applyInArrow(build, "tree string, size long, part long, log array<string>"))
        passes.append(stored(parts, f"{path}/{len(passes)}"))
        several = passes[-1].where(F.col("size") > LEAVES)
        if several.isEmpty():
            return passes
        leaves = several.select("tree", F.ceil(F.col("size") / LEAVES).alias("size"), F.col("part").alias("place"),
                                F.element_at("log", -1).alias("node"))


def top_nodes(passes: list[DataFrame]) -> DataFrame:
    """``tree`` and ``node``: the last node of every tree."""
    tops = [log.where(F.col("size") <= LEAVES).select("tree", F.element_at("log", -1).alias("node")) for log in passes]
    whole = tops[0]
    for more in tops[1:]:
        whole = whole.union(more)
    return whole


def _paths(leaves: DataFrame, log: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` (tree, place and others) with ``proof`` and ``subroot``: the steps within their part of
    ``log``, then those that ``above`` (tree, part, proof, subroot) has for that part."""
    def address(rows: pa.Table, parts: pa.Table) -> pa.Table:
        steps, subroot = [], None
        if rows.num_rows:
            size, part, nodes, rest, subroot = (parts.column(x)[0].as_py() for x in ("size", "part", "log", "proof", "subroot"))
            here, levels = min(LEAVES, size - part * LEAVES), min(LEVELS, height(size))
            steps = [siblings(nodes, place % LEAVES, here, levels) + rest for place in rows.column("place").to_pylist()]
        step = pa.struct([("left", pa.string()), ("right", pa.string())])
        return (rows.drop_columns("part").append_column("proof", pa.array(steps, pa.list_(step)))
                .append_column("subroot", pa.array([subroot] * len(steps), pa.string())))

    schema = StructType([*leaves.schema, above.schema["proof"], above.schema["subroot"]])
    own = leaves.withColumn("part", F.floor(F.col("place") / LEAVES)).groupBy("tree", "part")
    return own.cogroup(log.join(above, ["tree", "part"]).groupBy("tree", "part")).applyInArrow(address, schema)


def with_proofs(leaves: DataFrame, passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``proof`` and ``subroot``, where ``above`` (tree, proof, subroot) continues each tree's proofs.

    The passes are read from the last one down: the path of a part's top node ends the paths of all its leaves.
    """
    known = None
    for log, following in zip(reversed(passes), [None, *reversed(passes)]):
        ended = log.where(F.col("size") <= LEAVES).select("tree", "part").join(above, "tree")
        if following is not None:
            parts = log.where(F.col("size") > LEAVES).select("tree", F.col("part").alias("place"))
            ended = ended.unionByName(_paths(parts, following, known).withColumnRenamed("place", "part"))
        known = ended
    return _paths(leaves, passes[0], known)


def _in_place(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` (tree, key, node and others) with ``size`` and ``place``, their number and order in each tree by key and node.

    Rows are dealt out by ranges and numbered within each, so no tree has to pass through one task.
    """
    rows = stored(rows.repartitionByRange("tree", "key", "node").withColumn("range", F.spark_partition_id()), f"{path}/ranges")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("tree", "range").agg(F.count("*").alias("rows"))
              .select("tree", "range", F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "node"))
    placed = rows.withColumn("number", number).join(ranges, ["tree", "range"])
    return stored(placed.withColumn("place", F.col("before") + F.col("number") - 1).drop("range", "number", "before"), f"{path}/leaves")


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or a dash for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def prove(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` (doc_id, lang, leaf and any others) with its proof: row, subroot, root, proof.

    Each lang has a tree over its leaves by doc_id; its top node is the subroot. The subroots by lang, NULL first,
    have a tree of their own, and its top node is the root. ``proof`` holds, from the leaf up to the root, the
    digests left and right of the path. Rows with the same doc_id go by their leaf. No rows give no root.
    """
    path = new_run_dir(rows.sparkSession, "manifest")
    # A prefix keeps the unnamed tree apart from one with an empty name, and before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("row.lang")), F.lit(""))
    leaves = _in_place(rows.select(F.struct("*").alias("row")).select(
        tree.alias("tree"), F.col("row.doc_id").alias("key"), F.col("row.leaf").alias("node"), "row"), f"{path}/rows")
    passes = append_log(leaves, f"{path}/log")
    subroots = _in_place(top_nodes(passes).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), f"{path}/subroots")
    upper = append_log(subroots, f"{path}/upper-log")
    root = top_nodes(upper).select("tree", F.array().cast(_PROOF).alias("proof"), F.col("node").alias("subroot"))
    whole = root.first()
    above = with_proofs(subroots, upper, root).select(F.col("key").alias("tree"), "proof", F.col("node").alias("subroot"))
    return with_proofs(leaves.select("tree", "place", "row"), passes, stored(above, f"{path}/above")).select(
        "row", "subroot", F.lit(whole and whole["subroot"]).cast("string").alias("root"), "proof")


def proof_text(proof: Column) -> Column:
    """All siblings of a proof put together, level by level."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def root_from(node: Column, proof: Column) -> Column:
    """The root to which ``proof`` leads from the leaf ``node``."""
    return F.aggregate(proof, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
