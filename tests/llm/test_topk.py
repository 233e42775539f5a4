import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import topk


def expected(rows, k):
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("n,block,batch", [(15, 8192, 512), (700, 100, 9)])
def test_results_equal_brute_force(spark, monkeypatch, n, block, batch):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "BATCH", batch)
    rng = random.Random(n)
    rows = [(i, [round(rng.gauss(0, 0.2), 1) for _ in range(6)]) for i in range(n)]
    rows += [(n + 20, None), (n + 40, [None] * 6), (n + 1, [float("nan")] * 6), (n + 2, [float("inf")] * 6), (n + 3, [0.5]), (10_000, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("id", F.lit("x"))
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(tuple(r) for r in topk.top_k(df, F.col("vec_id") % 20 == 0).collect()) == expected(rows, 20)


def test_search_stops_early_on_skewed_lists():
    """One vector leads every list: the bound rules the others out, and large numbers stay exact."""
    vectors = np.vstack([np.full((1, 4), 1 << 29), np.arange(4000).reshape(-1, 4)])
    q, v, s = topk.search(vectors, np.arange(len(vectors)), np.array([[1 << 29] * 4]), np.array([-1]), 1)
    assert (q.tolist(), v.tolist(), s.tolist()) == ([-1], [0], [4 << 58])


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk.top_k(df, F.col("vec_id") % 20 == 0).collect() == []
