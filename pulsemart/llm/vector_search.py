"""Exact top-k search by inner product over integer vectors.

Vectors lie in tiles of rows, stored column by column. For one query a tile's
scores grow block by block of dimensions. After each block, what the remaining
dimensions can still add is bounded by the lengths of the two remainders (Cauchy-Schwarz), and
candidates that can't reach the query's k-th best score any more are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector``: each component x as floor(scale * x), computed in double.

    Rows whose vector is NULL, empty, or holds a NULL or non-finite component are left out.
    """
    x = F.col(vector_column).cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (rows.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & fine)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vector")))


def _tiles(vectors: DataFrame, name: str, rows_per_tile: int) -> DataFrame:
    """Vectors of one length gathered in tiles of about ``rows_per_tile`` rows."""
    count = max(1, -(-vectors.count() // rows_per_tile))
    return (vectors.withColumn("tile", F.pmod(F.xxhash64("id", "vector"), F.lit(count)))
            .groupBy("tile", F.size("vector").alias("width"))
            .agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_values"))
            .withColumnRenamed("tile", f"{name}_tile")), count


#: Doubles hold every integer up to 2**53, so products of vectors whose lengths multiply to less are exact in them,
#: and numpy multiplies them much faster than integers.
_EXACT = 2.0**52


def search_tile(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, left: np.ndarray,
                k: int, block: int, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (id, score) of a tile for one query, leaving out the row ``own``.

    ``columns`` holds one row per dimension; ``left[b]`` the lengths of the candidates
    from block b on. Scores under ``floor`` aren't wanted.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), columns.dtype)
    for b, start in enumerate(range(0, len(query), block)):
        part = query[start : start + block]
        rows = columns[start : start + block]
        # Picking columns copies them, which takes longer than multiplying a few too many.
        score += (part @ rows)[alive] if 4 * len(alive) > len(ids) else part @ rows[:, alive]
        rest = query[start + block :].astype(np.float64)
        if not len(rest) or len(alive) <= k:
            continue
        reach = np.sqrt((rest * rest).sum()) * left[b + 1, alive] * (1 + 1e-9) + 1
        least = score - reach
        bar = np.partition(least, len(least) - k)[len(least) - k]
        bar = bar if floor is None else max(bar, floor)
        keep = score + reach >= bar
        alive, score = alive[keep], score[keep]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best].astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, rows_per_tile: int = 8192,
          queries_per_tile: int = 2048, block: int = 16) -> DataFrame:
    """Each query's ``k`` highest inner products among ``candidates``, itself excluded.

    Both frames have ``id`` and ``vector`` (array of long) as ``integer_vectors`` gives
    them. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and
    a query with fewer candidates gets them all. Vectors of another length than the
    query's are no candidates. Every query tile meets every candidate tile once, and a
    pair of tiles yields at most ``k`` rows per query. Repeated query rows count once.
    """
    left, _ = _tiles(queries.dropDuplicates(["id", "vector"]), "query", queries_per_tile)
    right, n = _tiles(candidates, "candidate", rows_per_tile)
    spread = left.withColumn("candidate_tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    # Spark's size estimate leaves out that every query tile is repeated here, so it would broadcast them all.
    pairs = spread.hint("merge").join(right, ["candidate_tile", "width"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                ids = np.asarray(pair.candidate_ids, np.int64)
                rows = np.asarray(pair.candidate_values, np.int64).reshape(len(ids), pair.width)
                columns = np.ascontiguousarray(rows.T)
                squares = np.cumsum(columns[::-1].astype(np.float64) ** 2, 0)[::-1]
                remainder = np.sqrt(squares[::block])
                own = np.asarray(pair.query_ids, np.int64)
                values = np.asarray(pair.query_values, np.int64).reshape(len(own), pair.width)
                longest = np.sqrt(squares[0].max() * (values.astype(np.float64) ** 2).sum(1).max())
                if longest < _EXACT:
                    columns, values = columns.astype(np.float64), values.astype(np.float64)
                found = [search_tile(q, i, ids, columns, remainder, k, block, None) for i, q in zip(own, values)]
                yield pd.DataFrame({"query_id": np.repeat(own, [len(x) for x, _ in found]),
                                    "vec_id": np.concatenate([x for x, _ in found]),
                                    "score": np.concatenate([s for _, s in found])})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("width", "query_ids", "query_values", "candidate_ids", "candidate_values")
            .mapInPandas(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
