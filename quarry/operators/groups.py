"""Rows that belong together because they share a value, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def shared_value_links(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Links ``(a, b)`` between keys that have an equal value in one of the columns.

    A column is compared with itself only; null, empty and blank values link
    nothing.  Each key is linked to the lowest one with its value, so a value
    that very many rows share gives one link for each of them.
    """
    value = lambda c: F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
    cells = rows.select(F.col(key).alias("a"), F.inline(F.array(*map(value, columns)))).where(F.col("value").rlike(r"\S"))
    lowest = cells.groupBy("column", "value").agg(F.min("a").alias("b"))
    return cells.join(lowest, ["column", "value"]).where("a <> b").select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(key, group)``: the lowest key that each linked key reaches, over chains of any length.

    Each round joins every key's higher neighbours to its lowest one, then its
    lower neighbours.  That shortens chains of n links in the order of log n
    rounds, and only the lowest neighbour of a key is ever aggregated.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        higher = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("m"))
        lower = higher.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = lower.where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    lowest = edges.select(F.col("b").alias("key")).distinct()
    return edges.select(F.col("a").alias("key"), F.col("b").alias("group")).unionByName(lowest.select("key", F.col("key").alias("group")))
