"""Visitor analytics over parsed access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def daily_uniques(df: DataFrame, visitor: str, day: str, out: str = "visitors") -> DataFrame:
    """Distinct visitors per day: ``(day, out)``.

    The (day, visitor) pairs are de-duplicated with a map-side partial
    aggregate first, so a single host sending a large share of all lines
    costs one row per day and task, not one row per line.
    """
    return (df.select(day, visitor).where(F.col(visitor).isNotNull() & F.col(day).isNotNull())
            .groupBy(day).agg(F.count_distinct(visitor).alias(out)))


def compare_daily_uniques(df: DataFrame, visitor: str, day: str, period_a: tuple[str, str],
                          period_b: tuple[str, str], threshold: int = 2600, limit: int | None = 5,
                          label_format: str = "dd-MMM") -> DataFrame:
    """Distinct visitors per day in two periods, paired by day of month.

    ``period_a`` and ``period_b`` are inclusive ``(first, last)`` ISO dates.
    One pass counts distinct visitors per day of both periods; the two
    periods' days are then lined up by day of month with a grouping of the
    small per-day table, not a join.  Pairs where both counts are strictly
    above ``threshold`` are kept, sorted by the day of period A and cut to
    ``limit`` rows (a top-k report).  Days are labelled with ``label_format``
    (``04-Jul``).  Output: ``(date_a, count_a, date_b, count_b)``.
    """
    d = F.col(day)

    def within(p):
        return (d >= F.lit(p[0]).cast("date")) & (d <= F.lit(p[1]).cast("date"))

    tagged = df.filter(within(period_a) | within(period_b)).withColumn(
        "__period", F.when(within(period_a), F.lit("a")).otherwise(F.lit("b")))
    per_day = (tagged.select("__period", day, visitor).where(F.col(visitor).isNotNull())
               .groupBy("__period", day).agg(F.count_distinct(visitor).alias("__n")))
    per_day = per_day.filter(F.col("__n") > threshold)
    paired = per_day.groupBy(F.dayofmonth(day).alias("__dom")).agg(
        F.collect_list(F.when(F.col("__period") == "a", F.struct(d.alias("day"), F.col("__n").alias("n")))).alias("a"),
        F.collect_list(F.when(F.col("__period") == "b", F.struct(d.alias("day"), F.col("__n").alias("n")))).alias("b"))
    rows = paired.select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b"))
    out = rows.orderBy(F.col("a.day"), F.col("b.day")).select(
        F.date_format("a.day", label_format).alias("date_a"),
        F.col("a.n").cast("bigint").alias("count_a"),
        F.date_format("b.day", label_format).alias("date_b"),
        F.col("b.n").cast("bigint").alias("count_b"),
    )
    return out.limit(limit) if limit is not None else out


def compare_visitors(df: DataFrame, visitor: str, day: str, period_a: tuple[str, str], period_b: tuple[str, str]) -> DataFrame:
    """Visitors of two periods by day of month: how many came, came again, stayed away or are new."""
    within = lambda p: F.col(day).between(F.lit(p[0]).cast("date"), F.lit(p[1]).cast("date"))
    a, b = F.col("a"), F.col("b")
    seen = (df.where((within(period_a) | within(period_b)) & F.col(visitor).isNotNull())
            .groupBy(F.dayofmonth(day).alias("day"), F.col(visitor).alias("visitor"))
            .agg(F.max(within(period_a)).alias("a"), F.max(within(period_b)).alias("b")))
    return seen.groupBy("day").agg(
        F.count_if(a).alias("visitors_a"), F.count_if(b).alias("visitors_b"), F.count_if(a & b).alias("returned"),
        F.count_if(a & ~b).alias("lost"), F.count_if(~a & b).alias("gained"))


def sessions(df: DataFrame, visitor: str, time: str, size: str, pause_minutes: int = 30) -> DataFrame:
    """Visits of each visitor: requests with no pause of more than ``pause_minutes`` between them.

    Requests are first summed by second and joined to visits within each day,
    so that one busy visitor does not end up in one task; these are then
    joined across midnight.
    """
    spans = (df.where(F.col(visitor).isNotNull() & F.col(time).isNotNull())
             .groupBy(F.col(visitor).alias("addr"), F.col(time).alias("session_start"))
             .agg(F.count("*").alias("requests"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))
             .withColumn("session_end", F.col("session_start")))

    def joined(spans: DataFrame, keys: list) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("session_start")
        last = F.lag("session_end").over(order) + F.make_dt_interval(mins=F.lit(pause_minutes))
        starts = spans.withColumn("new", (F.col("session_start") > last).cast("int"))
        return (starts.withColumn("visit", F.sum(F.coalesce("new", F.lit(1))).over(order)).groupBy(*keys, "visit")
                .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                     F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))

    by_day = joined(spans.withColumn("day", F.to_date("session_start")), ["addr", "day"])
    return joined(by_day.drop("day", "visit"), ["addr"]).drop("visit")


def profile_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per numeric column: row, null and distinct counts, min, max, mean and
    population variance, one output row per measure.

    All measures are aggregated in one pass over ``df`` and then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, m in enumerate(measures):
        v = F.col(m).cast("double")
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"), F.count_distinct(v).alias(f"d{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"), F.var_pop(v).alias(f"var{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("row_count"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").alias("distinct_count"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max"), F.col(f"mu{i}").alias("mean"),
                 F.col(f"var{i}").alias("variance"))
        for i, m in enumerate(measures)
    ])
    return wide.select(F.inline(rows))


__all__ = ["daily_uniques", "compare_daily_uniques", "compare_visitors", "sessions", "profile_measures"]
