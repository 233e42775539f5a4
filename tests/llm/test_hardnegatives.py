"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hardnegatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, every=5, positives=3, negatives=4):
    rows = sorted((i, [int(np.floor(np.float64(np.float32(v)) * 256)) for v in x], y) for i, x, y in rows)
    score = lambda a, b: sum(p * q for p, q in zip(a, b))
    out = []
    for i, x, y in rows:
        if i % every:
            continue
        others = sorted((-score(x, b), j, z) for j, b, z in rows if j != i)
        for p, j, _ in [o for o in others if o[2] == y][:positives]:
            fit = [(n, v) for n, v, z in others if z != y and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(i, j, rank + 1, v, -p, -n) for rank, (n, v) in enumerate(fit)]
    return sorted(out)


def mined(df, every=5):
    return sorted(map(tuple, hardnegatives.mine(df, F.col("vec_id") % every == 0, 3, 4).collect()))


@pytest.fixture
def small_leaves(monkeypatch):
    for name, value in {"ARITY": 4, "BLOCK": 20}.items():
        monkeypatch.setattr(hardnegatives, name, value)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_comparison_of_all_vectors(spark, small_leaves, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=8)).tolist(), int(i % 3)) for i in range(240)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(60)]  # one vector very often
    table = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit(1)).withColumn("x", F.lit(2))
    assert mined(table) == expected(rows)


def test_rows_that_take_no_part(spark):
    good = [(i, [float(i), 1.0], i % 2) for i in range(1, 30)]
    odd = [(None, [1.0, 1.0], 1), (40, None, 1), (45, [None, 1.0], 1), (50, [float("nan"), 1.0], 0), (55, [float("inf"), 1.0], 0), (60, [1.0, 1.0], None)]
    repeated = [good[4], good[4], (5, [9.0, 9.0], 0)]
    short = [(70, [3.0], 1), (75, [], 0)]
    found = mined(spark.createDataFrame(good + odd + repeated + short, SCHEMA))
    assert found == expected(good + [(70, [3.0, 0.0], 1), (75, [0.0, 0.0], 0)])
    assert mined(spark.createDataFrame(odd, SCHEMA)) == []


def test_tree_leaves_out_far_subtrees_and_nothing_else():
    rng = np.random.default_rng(1)
    rows = (np.repeat(rng.normal(size=(40, 12)), 1000, axis=0) * 100 + rng.normal(size=(40_000, 12))).astype(np.int64)
    longest = float((rows * rows).sum(axis=1).max())
    tree = hardnegatives.Tree(rows[::20], len(rows), longest)

    def visit(node, far, branch):
        for j in np.unique(branch):
            tree.near[node][:, j] = np.minimum(tree.near[node][:, j], far[branch == j].min(axis=0))
            tree.far[node][:, j] = np.maximum(tree.far[node][:, j], far[branch == j].max(axis=0))

    leaf = tree.placed(tree.lifted(rows), visit)
    asks = rows[::997]
    scores = asks @ rows.T
    high = scores.max(axis=1)
    low = (0.97 * high).astype(np.int64)
    reached = set(zip(*(x.tolist() for x in tree.reached(asks, low, high))))
    needed = {(a, leaf[r]) for a, r in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert needed <= reached and len(reached) < 0.5 * len(asks) * tree.leaves
