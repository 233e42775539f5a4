"""Cases at the edge of the operators' definitions."""

import sys

import pytest
from pyspark.sql import functions as F

from quarry.operators import entities, reduction, text
from quarry.operators.relational import pipe_through


def test_histogram_width_below_zero(spark):
    df = spark.createDataFrame([(-20,), (-50,), (None,)], "x int")
    got = {r["range"]: r["count"] for r in reduction.equal_width_histogram(df, "x", 5).collect()}
    assert got == {"1-10": 2, None: 1}


def test_kmeans_clusters_are_never_empty(spark):
    df = spark.createDataFrame([(1.0,)] * 200 + [(2.0,), (9.0,), (50.0,)], "age double")
    for seed in range(4):
        assigned, _ = reduction.kmeans(df, ["age"], k=3, seed=seed)
        assert assigned.select("cluster").distinct().count() == 3


def test_exact_stop_words_keep_their_blanks(spark):
    lexicon = spark.createDataFrame([("to ", "stop"), ("of", "stop"), ("to", "dictionary")], "word string, list_name string")
    assert {r["stop"] for r in text.stop_words(lexicon, exact=True).collect()} == {"to ", "of"}
    assert {r["stop"] for r in text.stop_words(lexicon).collect()} == {"to", "of"}


def test_names_that_open_a_sentence(spark):
    docs = spark.createDataFrame([(1, "Ann Lee met Bob Ray. Yesterday Bob Ray left. Then it rained. Ann slept.")], "doc_id int, text string")
    names = spark.createDataFrame([("Ann Lee", "PERSON"), ("Bob Ray", "PERSON"), ("Ann", "PERSON")], "name string, label string")
    found = entities.extract_entities(entities.tag_tokens(docs), names).collect()
    assert sorted((r["sentence"], r["entity"], r["label"]) for r in found) == [
        (1, "Ann Lee", "PERSON"), (1, "Bob Ray", "PERSON"), (2, "Bob Ray", "PERSON"), (4, "Ann", "PERSON"),
    ]


def test_piped_rows_end_at_line_feeds_only(spark):
    df = spark.createDataFrame([("a\u2028b",), ("c\x0bd",)], "v string").coalesce(1)
    copy = [sys.executable, "-c", "import sys; sys.stdout.buffer.write(sys.stdin.buffer.read())"]
    assert [r["v"] for r in pipe_through(df, copy, "v string").collect()] == ["a\u2028b", "c\x0bd"]
    with pytest.raises(Exception, match="CalledProcessError"):
        pipe_through(df.withColumn("x", F.lit(1)), [sys.executable, "-c", "exit(3)"], "v string").collect()
