"""Set-similarity self-join of short texts (job titles) and star clusters.

Pairs are found by prefix filtering (Bayardo et al., WWW 2007): tokens are
ordered globally from rare to common, and two sets can only be within the
distance threshold if their short prefixes share a token.  Candidates come
from an equi-join on prefix tokens, restricted by set sizes, and are then
verified exactly, so no all-pairs product is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shuffle_partitions

OVERLAP = "overlap"
MASI = "masi"
#: Texts with one token that are compared with as many others at a time.
TOKEN_BLOCK = 500


def _distance(a, b, metric: str):
    inter = F.size(F.array_intersect(a, b)).cast("double")
    na = F.size(a).cast("double")
    nb = F.size(b).cast("double")
    if metric == OVERLAP:
        return F.lit(1.0) - inter / F.greatest(na, nb)
    if metric == MASI:
        union = F.size(F.array_union(a, b)).cast("double")
        m = (F.when((inter == na) & (inter == nb), F.lit(1.0))
             .when((inter == na) | (inter == nb), F.lit(2.0 / 3.0))
             .when(inter > 0, F.lit(1.0 / 3.0)).otherwise(F.lit(0.0)))
        return F.lit(1.0) - (inter / union) * m
    raise ValueError(f"unknown metric {metric!r}")


def similar_pairs(df: DataFrame, col: str, threshold: float = 0.5, metric: str = OVERLAP) -> DataFrame:
    """``(title_a, title_b, distance)`` for distinct texts ``a < b`` whose
    whitespace token sets are closer than ``threshold``.

    Both metrics imply ``|A & B| > (1 - threshold) * max(|A|, |B|)``, so a set
    of size s needs only its first ``s - floor((1 - threshold) s)`` tokens in
    the rare-first order to find every partner.
    """
    t = 1.0 - threshold
    texts = (df.select(F.col(col).alias("text")).where(F.col("text").isNotNull() & (F.col("text") != ""))
             .distinct()
             .withColumn("toks", F.array_distinct(F.array_remove(F.split("text", r"\s+"), ""))))
    freq = (texts.select(F.explode("toks").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("f")))
    ordered = (texts.select("text", F.explode("toks").alias("tok")).join(freq, "tok")
               .groupBy("text").agg(F.array_sort(F.collect_list(F.struct("f", "tok")))["tok"].alias("toks"))
               .withColumn("n", F.size("toks")))
    prefix_len = (F.col("n") - F.floor(F.col("n") * F.lit(t))).cast("int")
    prefixes = ordered.withColumn("prefix", F.slice("toks", F.lit(1), prefix_len))
    rows = prefixes.withColumn("tok", F.explode("prefix"))
    # The texts of a frequent token are compared block by block, so that no task gets them all.
    blocks = rows.groupBy("tok").agg(F.ceil(F.count(F.lit(1)) / TOKEN_BLOCK).alias("blocks"))
    rows = rows.join(blocks, "tok").withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    # A given number of partitions: these rows are few, but the pairs are not.
    parts = shuffle_partitions(df.sparkSession)
    a = rows.select("tok", F.col("own").alias("i"), other.alias("j"), F.col("text").alias("title_a"),
                    F.col("toks").alias("ta"), F.col("n").alias("na"), F.col("prefix").alias("pa"))
    b = rows.select("tok", other.alias("i"), F.col("own").alias("j"), F.col("text").alias("title_b"),
                    F.col("toks").alias("tb"), F.col("n").alias("nb"), F.col("prefix").alias("pb"))
    cells = ["tok", "i", "j"]
    # Size filter: the smaller set must exceed t times the larger one.  A pair
    # that shares several prefix tokens is taken at the first one only.
    cand = (a.repartition(parts, *cells).join(b.repartition(parts, *cells).hint("merge"), cells)
            .where((F.col("title_a") < F.col("title_b"))
                   & (F.least("na", "nb") > F.greatest("na", "nb") * F.lit(t) - F.lit(1e-9))
                   & (F.get(F.array_intersect("pa", "pb"), F.lit(0)) == F.col("tok"))))
    dist = _distance(F.col("ta"), F.col("tb"), metric)
    return cand.select("title_a", "title_b", dist.alias("distance")).where(F.col("distance") < F.lit(threshold))


def prefix_length(size: int, threshold: float) -> int:
    """Prefix a set of ``size`` tokens needs for the given distance threshold."""
    return size - math.floor(size * (1.0 - threshold))


def star_clusters(pairs: DataFrame) -> DataFrame:
    """Overlapping clusters from similar pairs ``(title_a, title_b)`` with
    ``title_a < title_b``: each title followed by every later similar title,
    in order.  Titles without a later partner form no cluster."""
    return pairs.groupBy("title_a").agg(F.sort_array(F.collect_list("title_b")).alias("later")).select(
        F.concat(F.array("title_a"), "later").alias("titles"))
