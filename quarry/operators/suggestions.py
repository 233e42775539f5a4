"""Known words that a misspelt word probably stands for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quarry.session import ship_package

#: Characters at the start of a word by which candidates are looked up.
PREFIX = 12


def edits(a: str, b: str) -> int:
    """Characters inserted, deleted or replaced, or neighbours swapped, to turn ``a`` into ``b``.

    Nothing is edited twice, so ``ca`` and ``abc`` are 3 apart.
    """
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            cost = min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                cost = min(cost, before[j - 2] + 1)
            now.append(cost)
        before, last = last, now
    return last[-1]


@F.pandas_udf(IntegerType())
def edit_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """:func:`edits` on Arrow batches."""
    return pd.Series([edits(x, y) for x, y in zip(a, b)], dtype="int32")


def shortened(word: Column, most: int) -> Column:
    """The start of a word, and all that is left of it after up to ``most`` deletions."""
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    places = lambda text: F.filter(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: i <= F.length(text))
    found = F.array(F.substring(word, 1, PREFIX))
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda text: F.transform(places(text), lambda i: without(text, i))))
        found = F.array_union(found, shorter)
    return found


def suggestions(words: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``(word, suggestions, distance)``: the known words with the fewest edits from each word.

    Both inputs have the column ``word``.  Words within ``most`` edits become
    equal once each has lost up to ``most`` characters, and so do their starts;
    an equi-join on what is left gives the candidates, whose distance is then
    computed.  A word without a known one in reach has no suggestions and a null
    distance.
    """
    ship_package(words.sparkSession)
    words = words.select("word").where("word is not null").distinct()
    left = words.select("word", F.explode(shortened(F.col("word"), most)).alias("part"))
    right = known.select(F.col("word").alias("other")).where("other is not null").distinct()
    right = right.select("other", F.explode(shortened(F.col("other"), most)).alias("part"))
    pairs = left.join(right, "part").where(F.abs(F.length("word") - F.length("other")) <= most).select("word", "other").distinct()
    # A swap counts as two edits there, so nothing in reach is lost.
    near = pairs.where(F.levenshtein("word", "other") <= 2 * most).withColumn("distance", edit_distance("word", "other"))
    each = near.where(F.col("distance") <= most).groupBy("word", "distance").agg(F.sort_array(F.collect_list("other")).alias("suggestions"))
    best = each.groupBy("word").agg(F.min(F.struct("distance", "suggestions")).alias("best"))
    none = F.array().cast("array<string>")
    return words.join(best, "word", "left").select("word", F.coalesce("best.suggestions", none).alias("suggestions"), "best.distance")
