"""Exact nearest vectors by inner product, with the threshold algorithm.

For each dimension of a block of vectors there is a sorted list.  A search
reads the lists from the end that helps its query.  No vector beyond the depth
read so far can score more than the bound that the values at this depth give,
so the search stops once the bound falls below its kth result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.session import ship_package

#: Vectors whose lists one task sorts, and queries that it answers with them.
BLOCK, BATCH = 8192, 512
_NONE = np.iinfo(np.int64).min


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest inner products of each query: query ids, vector ids, scores.

    Equal scores go to the smaller id; a vector is no result of its own query.
    All numbers are integers and the results exact.
    """
    by_id = np.argsort(ids)
    vectors, ids = vectors[by_id], ids[by_id]
    n = len(ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    largest = int(np.abs(vectors).max(initial=1)) * int(np.abs(queries).max(initial=1)) * max(1, vectors.shape[1])
    kind = np.float64 if largest < 1 << 52 else np.int64
    rows, columns = vectors.astype(kind), queries.astype(kind).T
    rising, falling = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    scores = np.full((len(queries), n), _NONE)
    seen, active, depth = np.zeros(n, bool), np.arange(len(queries)), 0
    while len(active) and depth < n:
        depth = min(n, max(2 * k, 4 * depth))
        reached = np.zeros(n, bool)
        reached[lists[n - depth :, (rising[active] > 0).any(axis=0)]] = True
        reached[lists[:depth, (falling[active] < 0).any(axis=0)]] = True
        if depth == n:
            reached[:] = True
        new = np.flatnonzero(reached & ~seen)
        seen[new] = True
        scores[np.ix_(active, new)] = (rows[new] @ columns[:, active]).T.astype(np.int64)
        own = np.searchsorted(ids, query_ids[active])
        found = (own < n) & (ids[np.minimum(own, n - 1)] == query_ids[active])
        scores[active[found], own[found]] = _NONE
        if depth < n:
            at = np.arange(vectors.shape[1])
            bound = rising[active] @ rows[lists[n - depth], at] + falling[active] @ rows[lists[depth - 1], at]
            kth = np.partition(scores[active], n - k, axis=1)[:, n - k] if n > k else np.full(len(active), _NONE)
            active = active[(kth == _NONE) | (bound >= kth)]
    best = []
    for row in scores:
        least = np.partition(row, n - k)[n - k] if n > k else _NONE
        at = np.flatnonzero((row >= least) & (row > _NONE))
        best.append(at[np.argsort(-row[at], kind="stable")][:k])
    owner = np.repeat(np.arange(len(best)), [len(b) for b in best])
    at = np.concatenate([np.empty(0, np.int64), *best]).astype(np.int64)
    return query_ids[owner], ids[at], scores[owner, at]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best partners of each query row.

    Components are turned into ``floor(scale * x)``.  Vectors that are null, or
    hold null or non-finite components, take no part; vectors of different
    length are not compared.  Every query meets every block of vectors, and each
    block returns ``k`` rows for it at most.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull()).where(~odd)
    values = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = stored(rows.select(F.col(id_col).cast("bigint").alias("id"), values.alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks")), "integer-vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, batches = -(-total // BLOCK) or 1, -(-asking // BATCH) or 1
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "x", F.size("x").alias("size"), part(blocks, 1).alias("block"), every(batches).alias("batch"))
    right = rows.where("asks").select("id", "x", F.size("x").alias("size"), every(blocks).alias("block"), part(batches, 2).alias("batch"))

    def matrix(table: pa.Table) -> np.ndarray:
        lists = table.column("x").combine_chunks()
        return lists.flatten().to_numpy().reshape(len(lists), -1)

    def run(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if own.num_rows and asked.num_rows:
            found = search(matrix(own), own.column("id").to_numpy(), matrix(asked), asked.column("id").to_numpy(), k)
        return pa.table(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    ship_package(vectors.sparkSession)
    keys = ["size", "block", "batch"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
