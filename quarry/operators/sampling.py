"""Sampling: Bernoulli (optionally keyed) and exact-size with replacement."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.stats import assign_row_ids


def hash_uniform(*cols, seed: int = 0) -> Column:
    """A deterministic uniform number in [0, 1) from the given columns and seed."""
    h = F.xxhash64(*cols, F.lit(seed).cast("bigint"))
    return F.shiftrightunsigned(h, 11).cast("double") / float(2 ** 53)


def bernoulli_sample(df: DataFrame, fraction: float = 0.2, seed: int = 0, key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key`` the decision depends only on the key value and the seed, so
    rows sharing a key are kept or dropped together and reruns agree on any
    partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(hash_uniform(F.col(key), seed=seed) < F.lit(fraction))


#: Draws that are sent to every task; more of them are shuffled together with the rows.
BROADCAST_DRAWS = 1_000_000


def _file_positions(df: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The rows of a Parquet table with their file and place in it, and each file's number of rows.

    None if ``df`` is not a table as it lies in its files.
    """
    try:
        rows = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    except AnalysisException:
        return None
    files = rows.groupBy("__file").agg(F.count("*").alias("rows"), (F.max("__place") + 1).alias("end"))
    return None if files.where("rows <> end").take(1) else (rows, files.drop("end"))


def sample_with_replacement(df: DataFrame, n: int = 100_000, seed: int = 0, draw: str = "draw") -> DataFrame:
    """Exactly ``n`` uniform draws with replacement, numbered ``draw`` 1..n.

    A draw is a position from 0 to N-1, taken from a hash of its number and
    the seed.  For a table read from Parquet files, positions count the rows
    file by file, so a draw names a file and a row in it: the table is read
    once and stays where it is, and any split of the files into tasks gives
    the same rows.  Other inputs have no such positions; their rows are numbered
    first, which shuffles and stores them.
    """
    spark = df.sparkSession
    found = _file_positions(df)
    if found:
        rows, files = found
        order = Window.orderBy("__file")  # one row for each file
        files = files.withColumn("start", F.sum("rows").over(order) - F.col("rows"))
    else:
        rows = assign_row_ids(df, [], start=0, out="__place").withColumn("__file", F.lit(""))
        files = rows.groupBy("__file").agg(F.count("*").alias("rows")).withColumn("start", F.lit(0).cast("bigint"))
    total, number = files.agg(F.sum("rows"), F.count("*")).first()
    if not total or n <= 0:
        return df.where("false").select(F.lit(0).cast("bigint").alias(draw), "*")
    # Files are looked up by the stretches of an average file's length that they touch.
    stretch = -(-total // number)
    part = lambda position: F.floor(position / stretch)
    files = files.select("*", F.explode(F.sequence(part(F.col("start")), part(F.col("start") + F.col("rows") - 1))).alias("part"))
    draws = spark.range(1, n + 1).select(F.col("id").alias(draw), F.floor(hash_uniform(F.col("id"), seed=seed) * total).alias("position"))
    place = F.col("position") - F.col("start")
    draws = draws.withColumn("part", part(F.col("position"))).join(files, "part").where((place >= 0) & (place < F.col("rows")))
    draws = draws.select(draw, "__file", place.alias("__place"))
    if n <= BROADCAST_DRAWS:
        draws = F.broadcast(draws)
    return rows.join(draws, ["__file", "__place"]).select(draw, *df.columns)
