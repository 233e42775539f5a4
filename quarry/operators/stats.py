"""Statistics and ordering primitives that stay distributed.

Global positions (row numbers, ranks of distinct values) are computed by
range-partitioning the data, numbering rows inside each range and adding the
running total of the ranges before it.  No step moves all rows into one task:
only the per-range totals (one row per shuffle partition) are combined in a
single place.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir, shuffle_partitions

#: Rows up to which the values of a cell are counted one by one.
FEW_ROWS = 1 << 16
_LOW_BITS = (1 << 63) - 1


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    The one-row side is broadcast; the join key is a constant, so this is a
    hash join against a single row.
    """
    key = "__scalar_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
        .drop(key)
    )


def scalars(one_row: DataFrame) -> dict:
    """The values of a one-row aggregate as a dict; each is one number, so
    only that row reaches the driver."""
    row = one_row.first()
    return row.asDict() if row is not None else {c: None for c in one_row.columns}


def global_positions(df: DataFrame, order: Sequence, weight: str | None = None,
                     lo: str = "pos_lo", hi: str = "pos_hi", buckets: int | None = None) -> DataFrame:
    """Give each row its 1-based span of positions in a total order.

    Without ``weight`` every row takes one position (``lo == hi``), which is a
    gap-free row number when ``order`` has no ties.  With ``weight`` a row
    stands for that many rows (for example a distinct value and its count)
    and spans ``[lo, hi]``.

    Rows are range-partitioned on ``order`` into ``buckets`` ranges and the
    result is checkpointed, so the range bounds are fixed once (the range
    sampler is not repeatable across evaluations) and the lineage is cut.
    Rows are then numbered inside each range, and each range is shifted by
    the total of all earlier ranges (one small row per range).
    """
    spark = df.sparkSession
    keys = [_c(c) for c in order]
    wt = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    shared_dir(spark)
    n = buckets or shuffle_partitions(spark)
    parted = df.repartitionByRange(n, *keys).withColumn("__bucket", F.spark_partition_id()).checkpoint()
    if weight is None:
        # After a local sort, the low bits of monotonically_increasing_id are
        # the row's index inside its partition, which is one range.
        local = parted.sortWithinPartitions(*keys).withColumn(
            "__run", (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))) + 1)
    else:
        in_range = Window.partitionBy("__bucket").orderBy(*keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        local = parted.withColumn("__run", F.sum(wt).over(in_range))
    totals = parted.groupBy("__bucket").agg(F.sum(wt).alias("__total"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the partition count, so it is broadcast.
    offsets = totals.select("__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    out = local.join(F.broadcast(offsets), "__bucket")
    out = out.withColumn(hi, F.col("__offset") + F.col("__run"))
    out = out.withColumn(lo, F.col(hi) - wt + 1)
    return out.drop("__bucket", "__run", "__offset")


def assign_row_ids(df: DataFrame, order: Sequence, start: int = 1, out: str = "row_id") -> DataFrame:
    """Number rows consecutively from ``start`` in the given order.

    Equal order keys are broken by a hash of the whole row and then by the
    row's scan position, so even a key shared by a large part of the table is
    spread over many ranges.  Rows that are complete copies may swap numbers,
    which changes nothing visible.
    """
    tie = [F.xxhash64(*[F.col(c) for c in df.columns]).alias("__tie_hash"),
           F.monotonically_increasing_id().alias("__tie_pos")]
    tagged = df.select("*", *tie)
    keys = [_c(c) for c in order] + [F.col("__tie_hash"), F.col("__tie_pos")]
    ranked = global_positions(tagged, keys, lo="__lo", hi="__hi")
    return ranked.withColumn(out, F.col("__hi") + F.lit(start - 1)).drop("__lo", "__hi", "__tie_hash", "__tie_pos")


def quantile_ranks(n: int, p: float) -> tuple[int, int]:
    """The two 1-based ranks averaged for probability ``p`` over ``n`` values:
    ``ceil(n p)`` and ``floor(n p) + 1``, each clamped to ``1..n``."""
    r1 = min(max(math.ceil(n * p), 1), n)
    r2 = min(max(math.floor(n * p) + 1, 1), n)
    return r1, r2


def ordered_bits(value: Column) -> Column:
    """A number's 64 bits as a bigint that sorts like the number; NaN comes last."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value.cast("double") + F.lit(0.0)).cast("bigint")
    return F.when(bits >= 0, bits).otherwise(bits.bitwiseXOR(F.lit(_LOW_BITS)))


def _number(key: int) -> float:
    return struct.unpack("<d", struct.pack("<q", key if key >= 0 else key ^ _LOW_BITS))[0]


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> dict[float, float | None]:
    """Exact quantiles: for each ``p`` the mean of the values at ranks
    ``ceil(n p)`` and ``floor(n p) + 1`` of the sorted non-null values.

    Found by counting, without a sort: the first pass counts rows by the top 16
    bits of the number, and each further one splits the cells that hold a wanted
    rank by the next 16 bits.  A cell with one value ends the search for its
    ranks, so two passes are usual and four the most.  A pass returns at most
    65,536 counts for each wanted cell.
    """
    keys = df.where(F.col(col).isNotNull()).select(ordered_bits(F.col(col)).alias("key"))

    def cells(rows: DataFrame, shift: int) -> list:
        cell = F.shiftright("key", shift).alias("cell")
        return sorted(rows.groupBy(cell).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect())

    shift = 48
    parts = {None: cells(keys, shift)}
    n = sum(part.n for part in parts[None])
    if not n:
        return {p: None for p in probs}
    # For each cell that was split: the ranks wanted in it, and which row of the cell each one is.
    wanted = {None: {rank: rank for p in probs for rank in quantile_ranks(n, p)}}
    found: dict[int, float] = {}
    while wanted:
        inside: dict[int, dict[int, int]] = {}
        rows = 0
        for cell, ranks in wanted.items():
            for rank, left in ranks.items():
                for part in parts[cell]:
                    if left <= part.n:
                        break
                    left -= part.n
                if part.low == part.high:
                    found[rank] = _number(part.low)
                else:
                    rows += 0 if part.cell in inside else part.n
                    inside.setdefault(part.cell, {})[rank] = left
        if inside:
            above, shift = shift, 0 if rows <= FEW_ROWS else shift - 16
            split = cells(keys.where(F.shiftright("key", above).isin(list(inside))), shift)
            parts = {cell: [part for part in split if part.cell >> (above - shift) == cell] for cell in inside}
        wanted = inside
    return {p: sum(found[rank] for rank in quantile_ranks(n, p)) / 2.0 for p in probs}


def quantiles_frame(df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """:func:`exact_quantiles` as a DataFrame ``(p double, q double)``."""
    q = exact_quantiles(df, col, probs)
    return df.sparkSession.createDataFrame([(float(p), q[p]) for p in probs], "p double, q double")


def value_counts(df: DataFrame, col, name: str = "value") -> DataFrame:
    """Rows per distinct value, the null value included: ``(value, count)``."""
    return df.groupBy(_c(col).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def value_frequencies(df: DataFrame, col, name: str = "value") -> DataFrame:
    """Count and integer percentage per distinct value.

    The null value keeps its group but shows count 0 and is left out of the
    denominator; ``percent = floor(100 * count / non-null rows + 0.5)``.
    """
    counts = value_counts(df, col, name)
    counts = counts.withColumn("count", F.when(F.col(name).isNull(), F.lit(0).cast("bigint")).otherwise(F.col("count")))
    total = scalars(counts.agg(F.sum("count").alias("total")))["total"] or 0
    pct = F.floor(F.lit(100.0) * F.col("count") / F.lit(total) + F.lit(0.5)).cast("int")
    return counts.select(name, "count", (pct if total > 0 else F.lit(None).cast("int")).alias("percent"))


def modes(df: DataFrame, col) -> DataFrame:
    """One row ``modes``: every non-null value tied at the highest frequency,
    sorted, when that frequency is above one.  There are none when null is as
    frequent."""
    counts = value_counts(df, col, "v")
    most = counts.agg(F.max("count").alias("top"), F.max(F.when(F.col("v").isNull(), F.col("count"))).alias("nulls")).first()
    top = most["top"] or 0
    return (counts.filter((F.col("count") == top) & F.lit(top > max(1, most["nulls"] or 0)))
            .agg(F.sort_array(F.collect_list("v")).alias("modes")))
