"""Integration, aggregation, normalisation and generalisation of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import round_half_up
from quarry.operators.stats import scalars

# Currency divisors that bring costs to one unit (INR costs are about 60x).
DEFAULT_DIVISORS = {"INR": 60}


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union of several tables, duplicates kept."""
    return reduce(DataFrame.union, dfs)


def convert_units(df: DataFrame, value: str, unit: str, divisors: Mapping[str, float] | None = None,
                  out: str | None = None) -> DataFrame:
    """Divide ``value`` by the divisor of its ``unit`` (exact text); values in
    units without a divisor pass through.  Result in double."""
    divs = DEFAULT_DIVISORS if divisors is None else divisors
    v = F.col(value).cast("double")
    expr: Column | None = None
    for u, d in divs.items():
        expr = (F.when(F.col(unit) == u, v / F.lit(float(d))) if expr is None
                else expr.when(F.col(unit) == u, v / F.lit(float(d))))
    converted = v if expr is None else expr.otherwise(v)
    return df.withColumn(out or value, converted)


def integrate_and_compare(facts: Sequence[DataFrame], unit_products: DataFrame, units: DataFrame,
                          divisors: Mapping[str, float] | None = None) -> DataFrame:
    """Expected against actual output and converted cost per month, unit and
    product, most productive first.

    The fact tables are unioned and joined to the unit-product master
    (capacity, cost) and the unit master (currency) on exact ids; facts with
    unknown ids drop out.  ``expected = hours * capacity``, ``cost =
    converted unit cost * quantity``; ``percent = 100 * actual div
    expected``.  Both masters are small tables, broadcast after a bounded count.
    """
    runs = union_all(*facts)
    enriched = _enrich(runs, unit_products, units, divisors)
    grouped = enriched.groupBy(
        F.month("production_date").alias("production_month"), "manufacturing_unit_id", "product_id"
    ).agg(
        F.sum(F.col("production_hours").cast("bigint") * F.col("capacity_per_hour")).cast("bigint").alias("expected_quantity"),
        F.sum("produced_quantity").cast("bigint").alias("actual_quantity"),
        F.sum(F.col("unit_cost") * F.col("produced_quantity")).alias("manufacturing_cost"),
    )
    pct = F.when(F.col("expected_quantity") != 0,
                 F.expr("(100 * actual_quantity) div expected_quantity")).cast("bigint")
    return (grouped.withColumn("percent", pct)
            .select("production_month", "manufacturing_unit_id", "product_id", "expected_quantity",
                    "actual_quantity", "percent", "manufacturing_cost")
            .orderBy(F.col("percent").desc_nulls_last(), "production_month", "manufacturing_unit_id", "product_id"))


def _enrich(runs: DataFrame, unit_products: DataFrame, units: DataFrame,
            divisors: Mapping[str, float] | None) -> DataFrame:
    up = unit_products.select("manufacturing_unit_id", "product_id", "capacity_per_hour",
                              F.col("manufacturing_cost").cast("double").alias("unit_cost"))
    un = units.select("manufacturing_unit_id", "currency")
    joined = (runs.join((up), ["manufacturing_unit_id", "product_id"])
              .join((un), "manufacturing_unit_id"))
    return convert_units(joined, "unit_cost", "currency", divisors)


def cost_summary(facts: DataFrame, unit_products: DataFrame, units: DataFrame, kind: str = "cube",
                 divisors: Mapping[str, float] | None = None) -> DataFrame:
    """Total converted cost over unit, product and month grouping sets.

    ``kind='cube'`` gives all eight sets, ``'rollup'`` the four prefixes.
    Dimensions outside a set are null and ``grouping_id`` (unit highest bit)
    tells subtotals from real nulls.  Cost is summed in double and rounded
    half up once per group.
    """
    enriched = _enrich(facts, unit_products, units, divisors).withColumn(
        "production_month", F.month("production_date"))
    enriched = enriched.withColumn("row_cost", F.col("unit_cost") * F.col("produced_quantity"))
    dims = ["manufacturing_unit_id", "product_id", "production_month"]
    # Summed by all dimensions first, so the grouping sets multiply few rows.
    enriched = enriched.groupBy(*dims).agg(F.sum("row_cost").alias("row_cost"))
    grouped = enriched.cube(*dims) if kind == "cube" else enriched.rollup(*dims)
    if kind not in ("cube", "rollup"):
        raise ValueError("kind must be 'cube' or 'rollup'")
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_id"),
                       round_half_up(F.sum("row_cost")).cast("bigint").alias("total_cost"))


def normalize_min_max(df: DataFrame, cols: Sequence[str], pad: float = 1, offset: float = 1) -> DataFrame:
    """Rescale columns by their global range:
    ``(x - (min - pad)) / ((max + pad) - (min - pad)) + offset``.

    The defaults give values strictly between 1 and 2; ``pad=0, offset=0``
    is the textbook 0-to-1 form.  The ranges are one aggregate row whose
    numbers become literals of the rescaling expression.
    """
    ranges = scalars(df.agg(*[F.min(c).alias(f"min{i}") for i, c in enumerate(cols)],
                            *[F.max(c).alias(f"max{i}") for i, c in enumerate(cols)]))
    out = df
    for i, c in enumerate(cols):
        if ranges[f"min{i}"] is None:
            out = out.withColumn(c, F.lit(None).cast("double"))
            continue
        lo = F.lit(float(ranges[f"min{i}"]) - pad)
        hi = F.lit(float(ranges[f"max{i}"]) + pad)
        out = out.withColumn(c, (F.col(c) - lo) / (hi - lo) + F.lit(float(offset)))
    return out


def pairwise_distance(df: DataFrame, ids: Sequence[str], cols: Sequence[str], block: str | None = None) -> DataFrame:
    """Euclidean distance between every ordered pair of rows, self-pairs included.

    The output is quadratic in the input, so callers aggregate first (one row
    per unit, say).  With ``block`` only rows sharing that column are paired,
    which keeps the join an equi-join on the block key.
    """
    a = df.select(*[F.col(i).alias(f"{i}_a") for i in ids], *[F.col(c).alias(f"__a{j}") for j, c in enumerate(cols)],
                  *([F.col(block).alias("__block")] if block else [F.lit(0).alias("__block")]))
    b = df.select(*[F.col(i).alias(f"{i}_b") for i in ids], *[F.col(c).alias(f"__b{j}") for j, c in enumerate(cols)],
                  *([F.col(block).alias("__block")] if block else [F.lit(0).alias("__block")]))
    pairs = a.join(b, "__block")
    sq = reduce(lambda x, y: x + y, [F.pow(F.col(f"__a{j}") - F.col(f"__b{j}"), 2) for j in range(len(cols))])
    return pairs.select(*[f"{i}_a" for i in ids], *[f"{i}_b" for i in ids], F.sqrt(sq).alias("dist"))


def concept_hierarchy(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Order attributes from general to specific by their number of distinct
    non-null values: ``(attribute_name, attribute_count)``.

    Each row is unpivoted to (column, value) pairs, which are de-duplicated
    and counted per column in one shuffle instead of one distinct count each.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute_name"), F.col(c).cast("string").alias("v")) for c in cols])
    distinct = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
    counts = distinct.groupBy("attribute_name").agg(F.count(F.lit(1)).alias("attribute_count"))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "attribute_name string")
    return (present.join(counts, "attribute_name", "left")
            .select("attribute_name", F.coalesce("attribute_count", F.lit(0)).cast("bigint").alias("attribute_count"))
            .orderBy("attribute_count", "attribute_name"))


def monthly_uniques(df: DataFrame, ts: str, distinct_cols: Mapping[str, str]) -> DataFrame:
    """Per calendar year and month: distinct count of each named column and
    the number of rows."""
    return df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        *[F.count_distinct(c).alias(name) for name, c in distinct_cols.items()],
        F.count(F.lit(1)).alias("runs"))
