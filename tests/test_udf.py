"""User functions on small made-up rows."""

from pyspark.sql.types import DoubleType, StringType

from quarry.functions.udf import aggregate_udf, scalar_udf, table_udf


def test_scalar_udf_keeps_nulls(spark):
    shout = scalar_udf(lambda s: s.upper() + "!", StringType())
    df = spark.createDataFrame([("a",), (None,)], "s string")
    assert [r[0] for r in df.select(shout("s")).collect()] == ["A!", None]


def test_aggregate_udf_per_group(spark):
    spread = aggregate_udf(lambda v: float(v.max() - v.min()), DoubleType())
    df = spark.createDataFrame([("x", 1.0), ("x", 4.0), ("y", 2.0)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(spread("v").alias("s")).collect()}
    assert got == {"x": 3.0, "y": 0.0}


def test_table_udf_expands_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "")], "id int, text string")
    out = table_udf(df, lambda r: [(r["id"], w) for w in r["text"].split()], "id int, word string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b")]
