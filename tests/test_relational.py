"""Relational helpers on small made-up rows."""

from pyspark.sql import functions as F

from quarry.operators.relational import attach_group_aggregate, collect_group, pipe_through, split_rows, top_k


def test_split_rows_sends_null_predicates_to_otherwise(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, s string")
    parts = split_rows(df, {"small": F.col("id") < 2, "is_c": F.col("s") == "c"})
    assert {k: sorted(r.id for r in v.collect()) for k, v in parts.items()} == {
        "small": [1], "is_c": [3], "otherwise": [2]}


def test_attach_group_aggregate_and_bags(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 5)], "k string, v int")
    rows = attach_group_aggregate(df, ["k"], {"total": F.sum("v")}).collect()
    assert sorted((r.k, r.v, r.total) for r in rows) == [("x", 1, 4), ("x", 3, 4), ("y", 5, 5)]
    bags = {r.k: [b.v for b in r.bag] for r in collect_group(df, ["k"], ["v"]).collect()}
    assert bags == {"x": [1, 3], "y": [5]}
    assert [r.v for r in top_k(df, [F.col("v").desc()], 2).collect()] == [5, 3]


def test_pipe_through_external_program(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id int, s string")
    got = sorted(tuple(r) for r in pipe_through(df, ["cat"], "id int, s string").collect())
    assert got == [(1, "a b"), (2, None)]
