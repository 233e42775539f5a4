"""Validation and cleansing with a reason for every rejected row.

Checks take a DataFrame and return it with a nullable ``reason`` column:
null means the row is valid so far.  A check never overwrites an earlier
reason, so chaining checks keeps the first failure.  :func:`split_valid`
turns the tagged table into the valid and the rejected table, which
together are the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import (full_match, is_boolean_text, is_double_text, is_int_text, is_long_text,
                              is_text_with_letter)
from quarry.operators.stats import exact_quantiles, global_positions

REASON = "reason"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_reason(df: DataFrame, failed: Column, reason: str, col: str = REASON) -> DataFrame:
    """Set ``reason`` on rows where ``failed`` is true and no reason is set."""
    if col not in df.columns:
        df = df.withColumn(col, F.lit(None).cast("string"))
    return df.withColumn(col, F.when(F.col(col).isNull() & F.coalesce(failed, F.lit(False)), F.lit(reason))
                         .otherwise(F.col(col)))


def split_valid(df: DataFrame, col: str = REASON) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reason column, rejected rows with it)."""
    return df.filter(F.col(col).isNull()).drop(col), df.filter(F.col(col).isNotNull())


_TYPE_TESTS = {
    "int": is_int_text,
    "long": is_long_text,
    "float": is_double_text,
    "double": is_double_text,
    "boolean": is_boolean_text,
    "text": is_text_with_letter,
    "chararray": is_text_with_letter,
}


def type_test(col, type_name: str) -> Column:
    """True when the text value is of ``type_name``; null passes."""
    try:
        test = _TYPE_TESTS[type_name.lower()]
    except KeyError:
        raise ValueError(f"unknown type {type_name!r}; expected one of {sorted(_TYPE_TESTS)}") from None
    c = _c(col)
    return c.isNull() | test(c)


def check_type(df: DataFrame, col: str, type_name: str) -> DataFrame:
    """Reject values that are not of the declared type:
    ``Invalid Datatype for <col>``."""
    return add_reason(df, ~type_test(col, type_name), f"Invalid Datatype for {col}")


def median_floor(df: DataFrame, col: str) -> int | None:
    """Floor of the median of the non-null values, or None if there are none."""
    m = exact_quantiles(df, col, (0.5,))[0.5]
    return None if m is None else int(m // 1)


def impute_median(df: DataFrame, col: str, source: DataFrame | None = None,
                  where: Column | None = None) -> DataFrame:
    """Replace nulls by the floored median of the present values.

    The median is taken over ``source`` (default ``df``); ``where`` limits
    which rows get imputed (default all).
    """
    m = median_floor(source if source is not None else df, col)
    if m is None:
        return df
    dtype = dict(df.dtypes)[col]
    filled = F.coalesce(F.col(col), F.lit(m).cast(dtype))
    return df.withColumn(col, filled if where is None else F.when(where, filled).otherwise(F.col(col)))


def impute_constant(df: DataFrame, col: str, value: str = "XXXXX", where: Column | None = None) -> DataFrame:
    """Replace nulls by a constant; empty or blank text is left as it is."""
    filled = F.coalesce(F.col(col), F.lit(value))
    return df.withColumn(col, filled if where is None else F.when(where, filled).otherwise(F.col(col)))


def check_reference(df: DataFrame, master: DataFrame, key: str, master_key: str | None = None) -> DataFrame:
    """Reject rows whose key is absent from the master table (exact text):
    ``Referential check Failed for <key>``.  Null keys are rejected.

    The master keys are de-duplicated first, so a row is never multiplied;
    they are broadcast when a bounded count shows them small.
    """
    mk = master_key or key
    keys = master.select(F.col(mk).alias("__master_key")).where(F.col("__master_key").isNotNull()).distinct()
    keys = (keys.withColumn("__found", F.lit(True)))
    joined = df.join(keys, F.col(key) == F.col("__master_key"), "left")
    out = add_reason(joined, F.col("__found").isNull(), f"Referential check Failed for {key}")
    return out.drop("__master_key", "__found")


def check_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Reject values outside ``[low, high]`` (column bounds allowed); bounds
    are valid and null is rejected: ``<col> not within range``."""
    v = F.col(col)
    inside = v.isNotNull() & (v >= _c(low)) & (v <= _c(high))
    return add_reason(df, ~F.coalesce(inside, F.lit(False)), f"{col} not within range")


def validate_patterns(df: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Apply ``(column, regex, reason)`` rules in order; a value must be
    covered by the regex in full, and null fails the rule."""
    for col, pattern, reason in rules:
        df = add_reason(df, ~F.coalesce(full_match(col, pattern), F.lit(False)), reason)
    return df


def smooth_by_bin_boundaries(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Replace each value by the nearer boundary (min or max) of its bin.

    Rows with a value are ranked 1..N by value and put in bin
    ``(rank - 1) * bins div N``; each value becomes the nearer of its bin's
    minimum and maximum, the minimum on a tie.  Nulls stay null.

    Only distinct values are ranked: a value holding ranks ``lo..hi`` lies
    in bins ``b(lo)..b(hi)``.  If that spans several bins, the value is a
    boundary of each of them and stays as it is; otherwise it takes the
    nearer bound of its one bin.  So the work is on (value, count) pairs, the
    bin bounds are at most ``bins`` rows, and rows are only joined back to a
    value-to-smoothed table.
    """
    counts = (df.select(F.col(col).alias("__v")).where(F.col("__v").isNotNull())
              .groupBy("__v").agg(F.count(F.lit(1)).alias("__c")))
    ranked = global_positions(counts, ["__v"], weight="__c", lo="__lo", hi="__hi")
    n = ranked.agg(F.max("__hi")).first()[0]
    if not n:
        return df

    def bin_of(rank):
        return F.floor((rank - 1) * bins / F.lit(n)).cast("int")

    ranked = ranked.select("__v", bin_of(F.col("__lo")).alias("__b0"), bin_of(F.col("__hi")).alias("__b1"))
    bounds = (ranked.select("__v", F.explode(F.sequence("__b0", "__b1")).alias("__bin"))
              .groupBy("__bin").agg(F.min("__v").alias("__min"), F.max("__v").alias("__max")))
    single = ranked.where(F.col("__b0") == F.col("__b1")).join(F.broadcast(bounds), F.col("__b0") == F.col("__bin"))
    v = F.col("__v")
    nearer = F.when(v - F.col("__min") <= F.col("__max") - v, F.col("__min")).otherwise(F.col("__max"))
    mapping = single.select("__v", nearer.alias("__s")).unionByName(
        ranked.where(F.col("__b0") != F.col("__b1")).select("__v", F.col("__v").alias("__s")))
    dtype = dict(df.dtypes)[col]
    out = df.join((mapping), F.col(col) == F.col("__v"), "left")
    return out.withColumn(col, F.col("__s").cast(dtype)).drop("__v", "__s")


def smooth_by_position(df: DataFrame, col: str, position: str, bins: int = 10) -> DataFrame:
    """Replace each value by the nearer boundary of the bin that its position falls in.

    With N the greatest position, a row's bin is ``(position - 1) * bins div
    N``; rows without a position form one more bin.  The minimum is taken on a
    tie, and nulls stay null and set no boundary.  N below 1 is an error.
    """
    n = df.agg(F.max(position)).first()[0]
    if n is not None and n < 1:
        raise ValueError(f"the greatest {position} must be at least 1, not {n}")
    place = F.col(position).cast("decimal(20,0)") - 1
    rows = df.withColumn("__bin", F.call_function("div", place * bins, F.lit(n or 1).cast("decimal(20,0)")))
    bounds = rows.groupBy(F.col("__bin").alias("__of")).agg(F.min(col).alias("__min"), F.max(col).alias("__max"))
    v, low, high = F.col(col), F.col("__min"), F.col("__max")
    wide = lambda x: x.cast("double")
    nearer = F.when(wide(v) - wide(low) <= wide(high) - wide(v), low).when(v.isNotNull(), high)
    return rows.join(bounds, F.col("__bin").eqNullSafe(F.col("__of"))).withColumn(col, nearer).select(df.columns)


def outlier_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float] | None:
    """``(Q1 - k IQR, Q3 + k IQR)`` of the non-null values, or None."""
    q = exact_quantiles(df, col, (0.25, 0.75))
    if q[0.25] is None:
        return None
    iqr = q[0.75] - q[0.25]
    return q[0.25] - k * iqr, q[0.75] + k * iqr


def check_outliers(df: DataFrame, col: str, k: float = 1.5, source: DataFrame | None = None) -> DataFrame:
    """Reject values outside the interquartile fences (bounds valid, null
    rejected): ``<col> identified as Outlier``."""
    fences = outlier_fences(source if source is not None else df, col, k)
    v = F.col(col)
    if fences is None:
        inside = F.lit(False)
    else:
        inside = v.isNotNull() & (v >= F.lit(fences[0])) & (v <= F.lit(fences[1]))
    return add_reason(df, ~F.coalesce(inside, F.lit(False)), f"{col} identified as Outlier")
