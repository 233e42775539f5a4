"""Bloom filters built and probed with native Spark expressions.

A filter for ``n`` entries at false-positive rate ``p`` has
``m = ceil(-n ln p / (ln 2)^2)`` bits and ``k = max(1, round(m / n ln 2))``
hashes.  Bit positions use double hashing of two 64-bit xxHash values.
Building sets bits with a grouped ``bit_or`` per 64-bit word, so members are
never gathered in one place; the finished filter is ``m / 8`` bytes, its
size fixed by ``n`` and ``p`` and not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.stats import attach_scalars


def filter_size(n: int, p: float) -> tuple[int, int]:
    """``(bits, hashes)`` for ``n`` entries at false-positive rate ``p``."""
    m = math.ceil(-n * math.log(p) / (math.log(2) ** 2))
    k = max(1, round(m / n * math.log(2)))
    return m, k


def _positions(col: Column, m: int, k: int) -> Column:
    mm = F.lit(m).cast("bigint")
    h1 = F.pmod(F.xxhash64(col), mm)
    h2 = F.pmod(F.xxhash64(F.lit("bloom-second-hash"), col), mm)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.pmod(h1 + i.cast("bigint") * h2, mm))


def bloom_build(df: DataFrame, col: str, n: int = 75_000, p: float = 0.1) -> DataFrame:
    """One row ``(n_bits, n_hashes, bits)`` holding the filter of a column."""
    m, k = filter_size(n, p)
    pos = df.select(F.explode(_positions(F.col(col), m, k)).alias("pos")).where(F.col("pos").isNotNull())
    words = (pos.groupBy(F.floor(F.col("pos") / 64).alias("w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(pos % 64 AS INT))")).alias("bits")))
    spark = df.sparkSession
    set_words = {r.w: r.bits for r in words.collect()}  # at most m / 64 rows: the filter itself
    raw = bytearray(math.ceil(m / 8))
    for w, bits in set_words.items():
        for b in range(64):
            if (bits >> b) & 1:
                p_ = w * 64 + b
                raw[p_ // 8] |= 1 << (p_ % 8)
    return spark.createDataFrame([(m, k, bytes(raw))], "n_bits bigint, n_hashes int, bits binary")


def bloom_probe(df: DataFrame, col: str, bloom: DataFrame, out: str = "maybe_member") -> DataFrame:
    """Add ``out``: true when every hashed bit of the value is set in the
    stored filter (no false negatives).  The one-row filter is broadcast."""
    meta = bloom.select("n_bits", "n_hashes").first()
    m, k = int(meta.n_bits), int(meta.n_hashes)
    withf = attach_scalars(df, bloom.select(F.col("bits").alias("__bits")))

    def bit_set(p: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("__bits"), (F.floor(p / 8) + 1).cast("int"), 1)), 16, 10).cast("int")
        return (F.floor(byte / F.pow(F.lit(2), p % 8)) % 2) == 1

    probe = F.forall(_positions(F.col(col), m, k), bit_set)
    return withf.withColumn(out, F.coalesce(probe, F.lit(False))).drop("__bits")
