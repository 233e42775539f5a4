"""Distributed ordering and statistics against brute force on made-up rows."""

import math
import random

from pyspark.sql import functions as F

from quarry.operators.stats import (assign_row_ids, exact_quantiles, modes, value_frequencies)


def _brute_quantile(values, p):
    xs = sorted(values)
    n = len(xs)
    r1 = min(max(math.ceil(n * p), 1), n)
    r2 = min(max(math.floor(n * p) + 1, 1), n)
    return (xs[r1 - 1] + xs[r2 - 1]) / 2


def test_row_ids_are_gap_free_with_a_hot_key(spark):
    rng = random.Random(3)
    # A third of the rows share one key, and some rows are complete copies.
    rows = [(7, "hot")] * 400 + [(rng.randint(0, 50), f"k{i % 9}") for i in range(800)]
    df = spark.createDataFrame(rows, "k int, tag string")
    out = assign_row_ids(df, ["k"], start=1, out="rid").collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, len(rows) + 1))
    keys_by_id = [r.k for r in sorted(out, key=lambda r: r.rid)]
    assert keys_by_id == sorted(keys_by_id)


def test_row_ids_are_stable_across_evaluations(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "k int, v int")
    ids = assign_row_ids(df, ["k", "v"], start=10)
    a = {(r.k, r.v): r.row_id for r in ids.collect()}
    b = {(r.k, r.v): r.row_id for r in ids.collect()}
    assert a == b and min(a.values()) == 10


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(5)
    for n in [1, 2, 3, 4, 7, 40, 333]:
        values = [float(rng.randint(0, 20)) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
        got = exact_quantiles(df, "x", (0.25, 0.5, 0.75))
        for p in (0.25, 0.5, 0.75):
            assert got[p] == _brute_quantile(values, p), (n, p)



def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", (0.5,)) == {0.5: None}


def test_value_frequencies_null_has_zero_count(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A ",), (None,), (None,)], "v string")
    got = {r.value: (r["count"], r.percent) for r in value_frequencies(df, "v").collect()}
    assert got == {"a": (2, 67), "A ": (1, 33), None: (0, 0)}


def test_modes_ties_and_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (2.0,), (3.0,)], "x double")
    assert modes(df, "x").first().modes == [1.0, 2.0]
    singles = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert modes(singles, "x").first().modes == []
    mostly_null = spark.createDataFrame([(None,), (None,), (None,), (4.0,), (4.0,)], "x double")
    assert modes(mostly_null, "x").first().modes == []
    tied_null = spark.createDataFrame([(None,), (None,), (4.0,), (4.0,)], "x double")
    assert modes(tied_null, "x").first().modes == []


def test_quartile_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert exact_quantiles(df, "x") == {0.25: 1.5, 0.5: 2.5, 0.75: 3.5}
    assert df.select(F.count("x")).first()[0] == 4


def test_quantiles_of_repeated_values_match_brute_force(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 500)) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", (0.1, 0.25, 0.5, 0.75, 0.9))
    for p, q in got.items():
        assert q == _brute_quantile(values, p)


def test_quantiles_of_odd_numbers_match_a_sort(spark):
    inf = float("inf")
    rng = random.Random(2)
    values = [-inf, inf, 0.0, -0.0, 5e-324, -1e308, 1e308, 1.0, 1.0000000000000002] + [rng.uniform(-1, 1) ** 9 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for p, q in exact_quantiles(df, "x", (0.01, 0.3, 0.5, 0.9, 0.99)).items():
        assert q == _brute_quantile(values, p)
    close = [1.0 + i * 2.0 ** -52 for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in close], "x double")
    assert exact_quantiles(df, "x", (0.5,))[0.5] == _brute_quantile(close, 0.5)


def test_quantiles_split_large_cells_by_all_their_bits(spark):
    df = spark.range(200_000).select((F.lit(1.0) + F.col("id") * F.lit(2.0 ** -52)).alias("x"))
    low, high = (1.0 + i * 2.0 ** -52 for i in (49_999, 50_000))
    assert exact_quantiles(df, "x", (0.25,)) == {0.25: (low + high) / 2}
