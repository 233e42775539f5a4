"""Manufacturing jobs over ``production`` runs and their master tables.

``production`` holds one row per production run (date and shift, hours,
unit, product, quantity); ``unit_products`` gives each unit's capacity and
cost per product in the unit's currency; ``mfg_units`` names the units and
their currency.  Ids are matched as exact text: runs with padded or unknown
ids do not join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import transform as tf
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_delimited, write_parquet, write_xml


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "production"), read_table(spark, base_dir, "unit_products"),
            read_table(spark, base_dir, "mfg_units"))


def convert_unit_costs(spark: SparkSession, base_dir: str, divisors: dict | None = None) -> DataFrame:
    """Unit product costs brought to one currency unit by per-currency divisors."""
    _, up, units = _tables(spark, base_dir)
    joined = up.join(units.select("manufacturing_unit_id", "currency"), "manufacturing_unit_id")
    out = tf.convert_units(joined, "manufacturing_cost", "currency", divisors, out="converted_cost")
    return out.select("manufacturing_unit_id", "product_id", "currency", "converted_cost")


def production_integration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected against actual output and converted cost per month, unit and
    product, written as an ordered tab-separated report."""
    runs, up, units = _tables(spark, base_dir)
    report = tf.integrate_and_compare([runs], up, units)
    path = out_dir or output_dir(spark, "production_integration")
    write_parquet(report, path + "/table")
    out = spark.read.parquet(path + "/table")
    ordered = out.orderBy(F.col("percent").desc_nulls_last(), "production_month", "manufacturing_unit_id",
                          "product_id")
    write_delimited(ordered, path + "/report")
    return ordered


def production_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products made as listed, made though unlisted, and listed but never made, by unit."""
    runs, up, units = _tables(spark, base_dir)
    pair = ["manufacturing_unit_id", "product_id"]
    made = runs.groupBy(pair).agg(F.count("*").alias("runs"), F.sum("produced_quantity").alias("produced_quantity")).alias("made")
    listed = up.select(pair).distinct().withColumn("listed", F.lit(True)).alias("listed")
    same = [F.col(f"made.{k}").eqNullSafe(F.col(f"listed.{k}")) for k in pair]
    both = made.join(listed, same[0] & same[1], "full")
    status = F.when(F.col("runs").isNull(), "idle").when(F.col("listed").isNull(), "unlisted").otherwise("matched")
    known = units.select(F.col("manufacturing_unit_id").alias("known")).distinct()
    return (both.select(*[F.coalesce(f"made.{k}", f"listed.{k}").alias(k) for k in pair], status.alias("status"),
                        "runs", "produced_quantity")
            .join(known, F.col("manufacturing_unit_id") == F.col("known"), "left")
            .select(*pair, "status", F.col("known").isNotNull().alias("unit_known"),
                    F.coalesce("runs", F.lit(0)).alias("runs"),
                    F.coalesce("produced_quantity", F.lit(0)).alias("produced_quantity")))


def _cost(spark: SparkSession, base_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    runs, up, units = _tables(spark, base_dir)
    path = out_dir or output_dir(spark, f"production_cost_{kind}")
    write_parquet(tf.cost_summary(runs, up, units, kind), path)
    return spark.read.parquet(path)


def production_cost_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converted cost over every combination of unit, product and month."""
    return _cost(spark, base_dir, "cube", out_dir)


def production_cost_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Converted cost by unit, product and month prefixes, and overall."""
    return _cost(spark, base_dir, "rollup", out_dir)


def _unit_totals(runs: DataFrame, product: str) -> DataFrame:
    return (runs.filter(F.col("product_id") == product)
            .groupBy("manufacturing_unit_id", "product_id")
            .agg(F.sum("production_hours").cast("double").alias("production_hours"),
                 F.sum("produced_quantity").cast("double").alias("produced_quantity")))


def production_min_max_normalize(spark: SparkSession, base_dir: str, product: str = "C001") -> DataFrame:
    """Hours and quantity per unit for one product, rescaled by their padded range."""
    runs = read_table(spark, base_dir, "production")
    return tf.normalize_min_max(_unit_totals(runs, product), ["production_hours", "produced_quantity"])


def production_pairwise_distance(spark: SparkSession, base_dir: str, product: str = "C001",
                                 out_dir: str | None = None) -> DataFrame:
    """Distance between every ordered pair of normalised unit profiles of a
    product.  Runs are first reduced to one row per unit, so the pairing is
    bounded by the number of units."""
    norm = production_min_max_normalize(spark, base_dir, product)
    dist = tf.pairwise_distance(norm, ["manufacturing_unit_id", "product_id"],
                                ["production_hours", "produced_quantity"], block="product_id")
    dist = dist.select(F.col("manufacturing_unit_id_a").alias("unit_a"), F.col("product_id_a").alias("product_a"),
                       F.col("manufacturing_unit_id_b").alias("unit_b"), F.col("product_id_b").alias("product_b"),
                       "dist")
    path = out_dir or output_dir(spark, "production_pairwise_distance")
    write_parquet(dist, path)
    return spark.read.parquet(path)


def concept_hierarchy(spark: SparkSession, base_dir: str, table: str = "retail_txns",
                      columns: tuple[str, ...] = ("country_code", "area", "prod_subclass", "prod_id", "cust_id")) -> DataFrame:
    """Attributes ordered from general to specific by distinct value count."""
    return tf.concept_hierarchy(read_table(spark, base_dir, table), list(columns))


def production_monthly_uniques(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products and active units per calendar month of production."""
    runs = read_table(spark, base_dir, "production")
    return tf.monthly_uniques(runs, "production_date",
                              {"distinct_products": "product_id", "distinct_units": "manufacturing_unit_id"})


PRODUCTION_XML_FIELDS = ["production_date", "production_hours", "manufacturing_unit_id", "manufacturing_unit_name",
                         "currency", "product_id", "quantity_produced"]


def production_to_xml(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Production runs enriched with unit name and currency written as XML
    documents (root ``production_details``, one ``production`` element per
    run), then read back as text."""
    runs, _, units = _tables(spark, base_dir)
    rows = runs.join(units.select("manufacturing_unit_id", "manufacturing_unit_name", "currency"),
                     "manufacturing_unit_id")
    flat = rows.select(
        F.date_format("production_date", "yyyy-MM-dd'T'HH:mm:ss").alias("production_date"),
        F.col("production_hours").cast("string").alias("production_hours"),
        "manufacturing_unit_id", "manufacturing_unit_name", "currency", "product_id",
        F.col("produced_quantity").cast("string").alias("quantity_produced"))
    path = out_dir or output_dir(spark, "production_to_xml")
    write_xml(flat, path, root_tag="production_details", row_tag="production")
    schema = ", ".join(f"{c} string" for c in PRODUCTION_XML_FIELDS)
    return (spark.read.format("xml").option("rowTag", "production").option("ignoreSurroundingSpaces", False)
            .schema(schema).load(path))


_ENRICHED = """
WITH e AS (
  SELECT p.*, up.capacity_per_hour,
         CASE WHEN u.currency = 'INR' THEN CAST(up.manufacturing_cost AS DOUBLE) / 60
              ELSE CAST(up.manufacturing_cost AS DOUBLE) END AS unit_cost
  FROM production p
  JOIN unit_products up ON p.manufacturing_unit_id = up.manufacturing_unit_id AND p.product_id = up.product_id
  JOIN mfg_units u ON p.manufacturing_unit_id = u.manufacturing_unit_id)
"""

# Results stated in SQL (DuckDB dialect), for tests.
CONVERT_UNIT_COSTS_SQL = """
SELECT up.manufacturing_unit_id, up.product_id, u.currency,
       CASE WHEN u.currency = 'INR' THEN CAST(up.manufacturing_cost AS DOUBLE) / 60
            ELSE CAST(up.manufacturing_cost AS DOUBLE) END AS converted_cost
FROM unit_products up JOIN mfg_units u ON up.manufacturing_unit_id = u.manufacturing_unit_id
"""

PRODUCTION_INTEGRATION_SQL = _ENRICHED + """
, g AS (
  SELECT CAST(month(production_date) AS INTEGER) AS production_month, manufacturing_unit_id, product_id,
         CAST(sum(CAST(production_hours AS BIGINT) * capacity_per_hour) AS BIGINT) AS expected_quantity,
         CAST(sum(produced_quantity) AS BIGINT) AS actual_quantity,
         sum(unit_cost * produced_quantity) AS manufacturing_cost
  FROM e GROUP BY ALL)
SELECT production_month, manufacturing_unit_id, product_id, expected_quantity, actual_quantity,
       CASE WHEN expected_quantity <> 0 THEN CAST(trunc(100 * actual_quantity / expected_quantity) AS BIGINT) END AS percent,
       manufacturing_cost
FROM g
"""

_COST_COLS = """manufacturing_unit_id, product_id, production_month,
       CAST(GROUPING(manufacturing_unit_id, product_id, production_month) AS INTEGER) AS grouping_id,
       CAST(floor(sum(unit_cost * produced_quantity) + 0.5) AS BIGINT) AS total_cost"""

PRODUCTION_COST_CUBE_SQL = _ENRICHED + f"""
, m AS (SELECT *, CAST(month(production_date) AS INTEGER) AS production_month FROM e)
SELECT {_COST_COLS} FROM m GROUP BY CUBE (manufacturing_unit_id, product_id, production_month)
"""

PRODUCTION_COST_ROLLUP_SQL = _ENRICHED + f"""
, m AS (SELECT *, CAST(month(production_date) AS INTEGER) AS production_month FROM e)
SELECT {_COST_COLS} FROM m GROUP BY ROLLUP (manufacturing_unit_id, product_id, production_month)
"""

PRODUCTION_MIN_MAX_NORMALIZE_SQL = """
WITH g AS (SELECT manufacturing_unit_id, product_id, CAST(sum(production_hours) AS DOUBLE) AS h,
                  CAST(sum(produced_quantity) AS DOUBLE) AS q
           FROM production WHERE product_id = 'C001' GROUP BY ALL)
SELECT manufacturing_unit_id, product_id,
       (h - (min(h) OVER () - 1)) / ((max(h) OVER () + 1) - (min(h) OVER () - 1)) + 1 AS production_hours,
       (q - (min(q) OVER () - 1)) / ((max(q) OVER () + 1) - (min(q) OVER () - 1)) + 1 AS produced_quantity
FROM g
"""

PRODUCTION_PAIRWISE_DISTANCE_SQL = f"""
WITH n AS ({PRODUCTION_MIN_MAX_NORMALIZE_SQL})
SELECT a.manufacturing_unit_id AS unit_a, a.product_id AS product_a, b.manufacturing_unit_id AS unit_b,
       b.product_id AS product_b,
       sqrt(pow(a.production_hours - b.production_hours, 2) + pow(a.produced_quantity - b.produced_quantity, 2)) AS dist
FROM n a CROSS JOIN n b
"""

CONCEPT_HIERARCHY_SQL = """
SELECT * FROM (
  SELECT 'country_code' AS attribute_name, count(DISTINCT country_code) AS attribute_count FROM retail_txns
  UNION ALL SELECT 'area', count(DISTINCT area) FROM retail_txns
  UNION ALL SELECT 'prod_subclass', count(DISTINCT prod_subclass) FROM retail_txns
  UNION ALL SELECT 'prod_id', count(DISTINCT prod_id) FROM retail_txns
  UNION ALL SELECT 'cust_id', count(DISTINCT cust_id) FROM retail_txns)
"""

PRODUCTION_MONTHLY_UNIQUES_SQL = """
SELECT CAST(year(production_date) AS INTEGER) AS year, CAST(month(production_date) AS INTEGER) AS month,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT manufacturing_unit_id) AS distinct_units,
       count(*) AS runs
FROM production GROUP BY ALL
"""

PRODUCTION_TO_XML_SQL = """
SELECT strftime(p.production_date, '%Y-%m-%dT%H:%M:%S') AS production_date,
       coalesce(CAST(p.production_hours AS VARCHAR), 'null') AS production_hours,
       p.manufacturing_unit_id, u.manufacturing_unit_name, u.currency, p.product_id,
       coalesce(CAST(p.produced_quantity AS VARCHAR), 'null') AS quantity_produced
FROM production p JOIN mfg_units u ON p.manufacturing_unit_id = u.manufacturing_unit_id
"""
