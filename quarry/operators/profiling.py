"""Column profiling: inferred types, numeric and text profiles, shape masks.

Each profile is one aggregation pass (plus a grouped pass where values must
be counted); the results are small tables, and the report renderers turn
them into numbered text lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions import classify_type, full_match, shape_mask
from quarry.operators.stats import attach_scalars, modes, value_frequencies


def _percent(count: Column, total: Column) -> Column:
    return F.when(total > 0, F.floor(F.lit(100.0) * count / total + F.lit(0.5)).cast("int"))


def profile_all_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Inferred data types of several text columns in one pass.

    Every row yields one (column, type) pair per column; the pairs are counted
    with a map-side partial aggregate, so the shuffle carries at most six
    types per column and task.  Output ``(column_name, type, count, percent,
    dominance)``: percent of all rows, ``Dominant`` for every type tied at the
    column's highest count (``nulls`` included), else ``Other``.
    """
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), classify_type(c).alias("type")) for c in cols])
    counted = (df.select(F.inline(pairs)).groupBy("column_name", "type")
               .agg(F.count(F.lit(1)).alias("count")))
    per_col = Window.partitionBy("column_name")
    return counted.select(
        "column_name", "type", "count",
        _percent(F.col("count"), F.sum("count").over(per_col)).alias("percent"),
        F.when(F.col("count") == F.max("count").over(per_col), "Dominant").otherwise("Other").alias("dominance"),
    )


def profile_types(df: DataFrame, col: str) -> DataFrame:
    """Inferred data types of one text column: ``(type, count, percent, dominance)``."""
    return profile_all_types(df, [col]).drop("column_name")


def type_report(profile: DataFrame, column: str, declared_type: str) -> DataFrame:
    """Render a type profile as numbered report lines ``(line_no, line)``.

    Header lines name the column and its declared type, then the null count,
    then the dominant and the other types, each in descending count.
    """
    rows = profile.collect()  # at most six rows, one per type
    nulls = sum(r["count"] for r in rows if r["type"] == "nulls")
    typed = sorted((r for r in rows if r["type"] != "nulls"), key=lambda r: (-r["count"], r["type"]))
    lines = [f"Column Name : {column}", f"Defined Datatype : {declared_type}", f"Null Count: {nulls}",
             "Inferred Dominant Datatype(s):"]
    fmt = "{t}, Count: {c} Percentage: {p}%"
    lines += [fmt.format(t=r["type"], c=r["count"], p=r["percent"]) for r in typed if r["dominance"] == "Dominant"]
    lines.append("Inferred Other Datatype(s):")
    lines += [fmt.format(t=r["type"], c=r["count"], p=r["percent"]) for r in typed if r["dominance"] != "Dominant"]
    spark = profile.sparkSession
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")


def profile_numeric(df: DataFrame, col: str) -> DataFrame:
    """One row: row, null and distinct counts, max, min, sum, mean,
    population variance, standard deviation and the sorted modes.

    Empty input still gives one row.
    """
    v = F.col(col).cast("double")
    stats = df.agg(
        F.lit(col).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_distinct(v).alias("distinct_count"),
        F.max(v).alias("max"), F.min(v).alias("min"), F.sum(v).alias("sum"),
        F.avg(v).alias("mean"), F.var_pop(v).alias("variance"), F.stddev_pop(v).alias("std_dev"),
    )
    return attach_scalars(stats, modes(df.select(v.alias(col)), col))


def _num_text(c: Column) -> Column:
    """A number with at most six decimals and no trailing zeros."""
    return F.regexp_replace(F.format_string("%.6f", c.cast("double")), r"\.?0+$", "")


def numeric_report(profile: DataFrame) -> DataFrame:
    """``Label: value`` lines of a numeric profile, numbered from 1."""
    p = profile
    modes_text = F.when(F.size("modes") > 0, F.array_join(F.transform("modes", _num_text), ", ")).otherwise("NONE")
    labelled = [
        ("Column Name", F.col("column_name")),
        ("Row Count", F.col("row_count").cast("string")),
        ("Null Count", F.col("null_count").cast("string")),
        ("Distinct Count", F.col("distinct_count").cast("string")),
        ("Highest Value", _num_text(F.col("max"))),
        ("Lowest Value", _num_text(F.col("min"))),
        ("Total Value", _num_text(F.col("sum"))),
        ("Mean Value", _num_text(F.col("mean"))),
        ("Variance", _num_text(F.col("variance"))),
        ("Standard Deviation", _num_text(F.col("std_dev"))),
        ("Mode", modes_text),
    ]
    lines = F.array(*[F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit(""))) for label, value in labelled])
    return p.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def profile_string(df: DataFrame, col: str) -> DataFrame:
    """One row describing a text column.

    Counts rows and nulls; total, longest, shortest and mean length in code
    points; words (whitespace tokens that are entirely word characters):
    their total, and the highest and lowest frequency of any word (0 with no
    words); and ``values``, every distinct value with its count and integer
    percentage, by count descending then value, null last with count 0.
    """
    c = F.col(col)
    length = F.length(c)
    summary = df.agg(
        F.lit(col).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_chars"),
        F.max(length).cast("int").alias("max_chars"),
        F.min(length).cast("int").alias("min_chars"),
        F.avg(length).alias("avg_chars"),
    )
    words = (df.select(F.explode(F.split(c, r"\s+")).alias("w"))
             .where(full_match("w", r"\w+"))
             .groupBy("w").agg(F.count(F.lit(1)).alias("n")))
    word_stats = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("word_count"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_words"),
        F.coalesce(F.min("n"), F.lit(0)).cast("bigint").alias("min_words"),
    )
    freq = value_frequencies(df, c, "value")
    value_list = freq.agg(F.sort_array(F.collect_list(F.struct(
        F.col("value").isNull().alias("k0"), (-F.col("count")).alias("k1"), F.col("value").alias("k2"),
        F.struct("value", "count", "percent").alias("entry")))).alias("sorted"))
    value_list = value_list.select(F.transform("sorted", lambda e: e["entry"]).alias("values"))
    return attach_scalars(attach_scalars(summary, word_stats), value_list)


def string_report(profile: DataFrame) -> DataFrame:
    """``Label: value`` lines of a text profile, then ``Distinct Values`` and
    one line per value: value, two tabs, count, two tabs, percent and ``%``."""
    labelled = [
        ("Column Name", F.col("column_name")),
        ("Row Count", F.col("row_count").cast("string")),
        ("Null Count", F.col("null_count").cast("string")),
        ("Total Char Count", F.col("total_chars").cast("string")),
        ("Max Chars", F.col("max_chars").cast("string")),
        ("Min Chars", F.col("min_chars").cast("string")),
        ("Avg Chars", _num_text(F.col("avg_chars"))),
        ("Word Count", F.col("word_count").cast("string")),
        ("Max Words", F.col("max_words").cast("string")),
        ("Min Words", F.col("min_words").cast("string")),
    ]
    head = [F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit(""))) for label, value in labelled]
    head.append(F.lit("Distinct Values"))
    table = F.transform("values", lambda v: F.concat(
        F.coalesce(v["value"], F.lit("")), F.lit("\t\t"), v["count"].cast("string"), F.lit("\t\t"),
        F.coalesce(v["percent"].cast("string"), F.lit("")), F.lit("%")))
    lines = F.concat(F.array(*head), table)
    return profile.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def profile_patterns(df: DataFrame, col: str) -> DataFrame:
    """Shape masks of a column with count and integer percentage:
    ``(pattern, count, percent)``; nulls form a null mask with count 0."""
    return value_frequencies(df, shape_mask(col), "pattern")


def split_patterns(profile: DataFrame, accepted: Sequence[str]) -> DataFrame:
    """Flag each mask ``valid`` when any accepted regex covers it in full.
    The null mask is invalid."""
    cond = F.lit(False)
    for p in accepted:
        cond = cond | full_match("pattern", p)
    return profile.withColumn("valid", F.coalesce(cond, F.lit(False)))
