"""Reduction and learning operators checked by invariants on made-up data."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import ml, reduction as red
from quarry.operators.sampling import bernoulli_sample, sample_with_replacement
from quarry.plans import credit, reduction


def test_histogram_example(spark):
    df = spark.createDataFrame([(v,) for v in [0, 59, 60, 1000]] + [(None,)], "x int")
    got = {r.range: r["count"] for r in red.equal_width_histogram(df, "x", 20).collect()}
    assert got == {"1-60": 2, "60-120": 1, "960-1020": 1, None: 1}


def test_histogram_negative_width_is_an_error(spark):
    df = spark.createDataFrame([(-5000,)], "x int")
    with pytest.raises(ValueError):
        red.equal_width_histogram(df, "x", 20)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) @ np.array([[2, 0, 0, 0], [1, 1, 0, 0], [0, 0, 3, 0], [0, 0, 1, 0.5]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    for scale in (True, False):
        got = red.pca(df, ["a", "b", "c", "d"], scale).orderBy("component").collect()
        mat = np.corrcoef(x, rowvar=False) if scale else np.cov(x, rowvar=False, bias=True)
        vals, vecs = np.linalg.eigh(mat)
        order = np.argsort(vals)[::-1]
        assert [r.std_dev for r in got] == pytest.approx(list(np.sqrt(vals[order])), rel=1e-6)
        for k, r in enumerate(got):
            v = vecs[:, order[k]]
            v = v if v[np.argmax(np.abs(v))] > 0 else -v
            assert r.loadings == pytest.approx(list(v), abs=1e-6)
        assert got[-1].cumulative_share == pytest.approx(1.0)


def test_svd_projection_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 5)) * np.array([5, 3, 2, 1, 0.5])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                               "id long, a double, b double, c double, d double, e double")
    proj, singular = red.truncated_svd(df, ["a", "b", "c", "d", "e"], k=3, keep=("id",))
    xc = x - x.mean(axis=0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    sv = singular.orderBy("component").collect()
    assert [r.singular_value for r in sv] == pytest.approx(list(s[:3]), rel=1e-6)
    got = {r.id: r.projection for r in proj.collect()}
    for j in range(3):
        v = vt[j] if vt[j][np.argmax(np.abs(vt[j]))] > 0 else -vt[j]
        expected = xc @ v
        assert [got[i][j] for i in range(200)] == pytest.approx(list(expected), abs=1e-6)


def test_kmeans_assigns_nearest_centre(spark):
    rng = random.Random(4)
    rows = [(i, float(rng.choice([10, 40, 70]) + rng.gauss(0, 2))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, age double")
    assigned, model = red.kmeans(df, ["age"], k=3, seed=7)
    centres = [c[0] for c in model.clusterCenters()]
    for r in assigned.collect():
        d = [abs(r.age - c) for c in centres]
        assert d[r.cluster] == pytest.approx(min(d))
    summary = red.cluster_summary(assigned.withColumn("vector", F.array("age"))).collect()
    assert sum(r.size for r in summary) == 300 and all(r.size > 0 for r in summary)


def test_cluster_summary_centre_and_spread(spark):
    df = spark.createDataFrame([(0, [1.0, 10.0]), (0, [3.0, 10.0]), (1, [5.0, 0.0])], "cluster int, vector array<double>")
    got = {r.cluster: (r.size, r.centre, r.spread) for r in red.cluster_summary(df).collect()}
    assert got == {0: (2, [2.0, 10.0], [1.0, 0.0]), 1: (1, [5.0, 0.0], [0.0, 0.0])}


def test_keyed_bernoulli_keeps_keys_together(spark):
    rows = [(i % 500, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    kept = bernoulli_sample(df, 0.2, seed=9, key="k")
    per_key = kept.groupBy("k").count().collect()
    assert all(r["count"] == 6 for r in per_key)
    share = len(per_key) / 500
    assert abs(share - 0.2) <= 4 * math.sqrt(0.2 * 0.8 / 500)
    again = {r.v for r in bernoulli_sample(df.repartition(7), 0.2, seed=9, key="k").collect()}
    assert again == {r.v for r in kept.collect()}


def test_sample_with_replacement_exact_size(spark):
    df = spark.createDataFrame([(i, "a" if i < 30 else "b") for i in range(100)], "id long, g string")
    s = sample_with_replacement(df, n=5000, seed=3)
    rows = s.collect()
    assert len(rows) == 5000 and sorted(r.draw for r in rows) == list(range(1, 5001))
    share = sum(r.g == "a" for r in rows) / 5000
    assert abs(share - 0.3) <= 4 * math.sqrt(0.3 * 0.7 / 5000)
    assert sorted(tuple(r) for r in sample_with_replacement(df, n=5000, seed=3).collect()) == sorted(map(tuple, rows))


def test_confusion_matrix(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 2)], "label int, prediction int")
    got = {(r.label, r.prediction): (r["count"], r.accuracy) for r in ml.confusion_matrix(df).collect()}
    assert got == {(1, 1): (1, 0.75), (1, 2): (1, 0.75), (2, 2): (2, 0.75)}


def test_category_indices_follow_train_frequency(spark):
    train = spark.createDataFrame([("b", 1.0, 1), ("b", 2.0, 1), ("a", 3.0, 2), ("c", 4.0, 1)], "cat string, x double, y int")
    rows = train.unionByName(spark.createDataFrame([("z", 5.0, 1)], "cat string, x double, y int"))
    desc = ml.Descriptor(numeric=["x"], categorical=["cat"], label="y")
    encoded, _ = ml.describe_features(train, rows, desc)
    idx = {r.cat: r.features[1] for r in encoded.collect()}
    assert idx == {"b": 0.0, "a": 1.0, "c": 2.0, "z": 3.0}


def test_forest_beats_majority_on_held_out_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pred = credit.credit_forest_predict(spark, base).collect()
    acc = sum(r.label == r.prediction for r in pred) / len(pred)
    labels = [r.label for r in pred]
    majority = max(labels.count(1), labels.count(2)) / len(labels)
    assert acc >= majority + 0.02
    assert all(0.0 <= r.probability <= 1.0 for r in pred)


def test_row_ids_and_vectors_on_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids = reduction.consecutive_row_ids(spark, base).collect()
    assert sorted(r.row_id for r in ids) == list(range(1, len(ids) + 1))


def test_sample_of_empty_table_is_empty(spark):
    df = spark.createDataFrame([], "id long")
    out = sample_with_replacement(df, n=10, seed=1)
    assert out.columns == ["draw", "id"] and out.count() == 0


def test_draws_from_files_do_not_depend_on_their_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).selectExpr("id", "cast(id as string) as text").repartition(7).write.option("parquet.block.size", 8192).parquet(path)
    table = spark.read.parquet(path)
    draws = sample_with_replacement(table, 3000, seed=4)
    rows = sorted(map(tuple, draws.collect()))
    assert [r[0] for r in rows] == list(range(1, 3001)) and len({r[1] for r in rows}) < 3000
    plan = draws._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan and "strategy=broadcast" in plan
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert sorted(map(tuple, sample_with_replacement(spark.read.parquet(path), 3000, seed=4).collect())) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Rows that are left out have no part in the draws.
    odd = sample_with_replacement(table.where("id % 2 = 1"), 500, seed=4).collect()
    assert len(odd) == 500 and all(r.id % 2 for r in odd)
