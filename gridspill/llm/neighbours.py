"""Nearest neighbours by inner product: all queries against all vectors, in tiles.

Queries and candidates are dealt into blocks, and each pair of blocks is a tile.
In a tile, vectors are rounded to 8 bits and multiplied as whole numbers, which gives
every inner product with a bound on its error. Only pairs that could still be among a query's
nearest are computed again from the original values, and kept in a heap per query. So
the result is exact, while most pairs cost one small product.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspill.llm.shipping import ship_code
from gridspill.sources.store import cut_lineage

# Queries of a block, and numbers in all vectors of a block. A tile's two blocks are held in memory together.
QUERIES, NUMBERS = 2048, 1 << 21
# Candidates multiplied at once.
STRIP = 1024
FOUND = "query_id long, vec_id long, score double"


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the rows, the step that each code stands for, and the length of the rounding error."""
    step = np.abs(vectors).max(axis=1) / 127
    step[step == 0] = 1  # too small to be divided
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def exact_products(left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of the chosen pairs in double precision; equal pairs of vectors give equal results."""
    total = np.zeros(len(rows))
    for k in range(left.shape[1]):
        total += left[rows, k] * right[columns, k]
    return total


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list:
    """``(query_id, vec_id, score)`` of the ``k`` nearest vectors to each query, other than itself."""
    # Products of codes are whole numbers, which floats of this width hold exactly and multiply fastest.
    width = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    codes, step, error = rounded(queries)
    lengths, left = np.linalg.norm(queries, axis=1), codes.astype(width)
    heaps, bars = [[] for _ in query_ids], np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), STRIP):
        some, some_ids = vectors[at:at + STRIP], ids[at:at + STRIP]
        some_codes, some_step, some_error = rounded(some)
        near = (left @ some_codes.astype(width).T).astype(np.float64) * step[:, None] * some_step
        # |q.v - q'.v'| <= |q| |v - v'| + |q - q'| |v'|, plus what sums in double precision can be off by.
        reach = np.linalg.norm(some, axis=1) + some_error
        slack = lengths[:, None] * some_error + error[:, None] * reach + 1e-12 * lengths[:, None] * reach
        near[query_ids[:, None] == some_ids] = -np.inf
        if len(some) > k:
            # k candidates are at least this near, whatever the rounding hides.
            bars = np.maximum(bars, np.partition(near - slack, -k, axis=1)[:, -k])
        rows, columns = np.nonzero((near + slack >= bars[:, None]) & (near > -np.inf))
        scores = exact_products(queries, rows, some, columns)
        kept = scores >= bars[rows]
        rows = rows[kept]
        for row, vec_id, score in zip(rows.tolist(), some_ids[columns[kept]].tolist(), scores[kept].tolist()):
            heap, entry = heaps[row], (score, -vec_id)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
        full = [row for row in set(rows.tolist()) if len(heaps[row]) == k]
        bars[full] = np.maximum(bars[full], [heaps[row][0][0] for row in full])
    return [(q, -vec, score) for q, heap in zip(query_ids.tolist(), heaps) for score, vec in heap]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def nearest(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            found = search(queries["vec_id"].to_numpy(), _matrix(queries["vector"]),
                           candidates["vec_id"].to_numpy(), _matrix(candidates["vector"]), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return nearest


def _merge(k: int) -> Callable[[Iterator], Iterator]:
    def merged(batches: Iterator) -> Iterator:
        import pandas as pd

        query, heap, done = None, [], []

        def close() -> None:
            done.extend((query, rank, -vec, score) for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1))

        for batch in batches:
            for q, vec, score in zip(batch["query_id"].tolist(), batch["vec_id"].tolist(), batch["score"].tolist()):
                if q != query:
                    close()
                    query, heap = q, []
                entry = (score, -vec)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
            yield pd.DataFrame(done, columns=["query_id", "rank", "vec_id", "score"])
            done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["query_id", "rank", "vec_id", "score"])
    return merged


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``(vec_id, vector, n_dims)`` of the vectors that have a direction, each id and vector once.

    Rows are left out whose id or vector is missing, or whose vector is empty, zero or holds a missing,
    infinite or undefined value.
    """
    limit = F.lit(float("inf"))
    rows = vectors.select("vec_id", F.col(column).alias("vector")).where("vec_id IS NOT NULL AND size(vector) > 0")
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
                      & F.exists("vector", lambda x: x != 0)).withColumn("n_dims", F.size("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, most_queries: int = QUERIES,
                       most_numbers: int = NUMBERS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner product with each query.

    Both tables have ``vec_id`` and ``vector``, as ``usable`` returns them. A query isn't compared with rows of its
    own id, nor with vectors of another length. Equal scores rank by smaller id; a query with fewer candidates gets
    all of them. Where a query's id repeats with other vectors, the smallest vector counts. Of equal vectors, only the ``k + 1`` smallest ids can be among anyone's nearest; so the others
    take no part, and a vector that many rows share costs no more than ``k + 1`` rows.
    """
    ship_code(vectors.sparkSession)
    alike = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= k + 1)
    candidates = cut_lineage(first.dropDuplicates(["vec_id", "vector"]).select("vec_id", "vector", "n_dims"))
    queries = cut_lineage(queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
                          .withColumn("n_dims", F.size("vector")))
    n_queries = queries.count()
    n_left, n_right = (max(1, -(-(rows.agg(F.sum("n_dims")).first()[0] or 0) // most_numbers))
                       for rows in (queries, candidates))
    n_left = max(n_left, -(-n_queries // most_queries))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = queries.select("*", block(n_left).alias("row"), every(n_right).alias("column"))
    right = candidates.select("*", every(n_left).alias("row"), block(n_right).alias("column"))
    tile = ["n_dims", "row", "column"]
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_tile(k), FOUND)
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInPandas(
        _merge(k), "query_id long, rank int, vec_id long, score double")
