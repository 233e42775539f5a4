"""Data reduction jobs over ``retail_txns``: histograms, samples, row ids,
feature vectors, covariance, PCA, SVD and k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import int_text_to_int
from quarry.operators import reduction as red
from quarry.operators.sampling import bernoulli_sample as bernoulli
from quarry.operators.sampling import sample_with_replacement as srswr
from quarry.operators.stats import assign_row_ids
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_txns")


def equal_width_histogram(spark: SparkSession, base_dir: str, column: str = "sales_price", buckets: int = 20,
                          out_dir: str | None = None) -> DataFrame:
    """Equal-width histogram of a transaction column, written to a folder."""
    path = out_dir or output_dir(spark, "equal_width_histogram")
    write_parquet(red.equal_width_histogram(_txns(spark, base_dir), column, buckets), path)
    return spark.read.parquet(path)


def sample_with_replacement(spark: SparkSession, base_dir: str, n: int = 100_000, seed: int = 11,
                            out_dir: str | None = None) -> DataFrame:
    """Exactly ``n`` transactions drawn uniformly with replacement."""
    txns = _txns(spark, base_dir).select("transaction_id", "cust_id", "sales_price", "area")
    path = out_dir or output_dir(spark, "sample_with_replacement")
    write_parquet(srswr(txns, n, seed), path)
    return spark.read.parquet(path)


def bernoulli_sample(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = 5,
                     key: str | None = "transaction_id") -> DataFrame:
    """Transactions kept with probability ``fraction``, decided per key."""
    txns = _txns(spark, base_dir).select("transaction_id", "cust_id", "sales_price")
    return bernoulli(txns, fraction, seed, key)


def consecutive_row_ids(spark: SparkSession, base_dir: str, start: int = 1) -> DataFrame:
    """Gap-free row numbers in transaction id order, keeping the id."""
    txns = _txns(spark, base_dir).select("transaction_id")
    return assign_row_ids(txns, ["transaction_id"], start).select("row_id", "transaction_id")


def feature_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve-feature dense vectors per transaction, stored as a table."""
    feats = red.transaction_features(_txns(spark, base_dir))
    path = out_dir or output_dir(spark, "feature_vectors")
    write_parquet(red.to_vectors(feats, ["transaction_id"], red.TRANSACTION_FEATURES), path)
    return spark.read.parquet(path)


def covariance_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample covariance and correlation matrices of the twelve features."""
    feats = red.transaction_features(_txns(spark, base_dir), keep=())
    return red.covariance_correlation(feats, red.TRANSACTION_FEATURES)


def pca_summary(spark: SparkSession, base_dir: str, scale: bool = True) -> DataFrame:
    """Principal components of the twelve features."""
    feats = red.transaction_features(_txns(spark, base_dir), keep=())
    return red.pca(feats, red.TRANSACTION_FEATURES, scale)


def truncated_svd(spark: SparkSession, base_dir: str, k: int = 7, out_dir: str | None = None) -> DataFrame:
    """Rank-k SVD of the centred features: per-row projections; the singular
    values and vectors are stored beside them."""
    feats = red.transaction_features(_txns(spark, base_dir))
    proj, singular = red.truncated_svd(feats, red.TRANSACTION_FEATURES, k)
    path = out_dir or output_dir(spark, "truncated_svd")
    write_parquet(singular, path + "/singular")
    write_parquet(proj, path + "/projection")
    return spark.read.parquet(path + "/projection")


def _ages(spark: SparkSession, base_dir: str) -> DataFrame:
    txns = _txns(spark, base_dir)
    return (txns.select("transaction_id", int_text_to_int("age").alias("age"))
            .where(F.col("age").isNotNull())
            .withColumn("age_d", F.col("age").cast("double")))


def kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 3,
                    out_dir: str | None = None) -> DataFrame:
    """Transactions clustered by customer age; the centres are saved."""
    assigned, model = red.kmeans(_ages(spark, base_dir), ["age_d"], k=k, max_iter=15, tol=0.01, seed=seed)
    path = out_dir or output_dir(spark, "kmeans_clusters")
    model.save(path + "/model")
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    write_parquet(spark.createDataFrame(centres, "cluster int, centre array<double>"), path + "/centres")
    write_parquet(assigned.select("transaction_id", "age", "cluster"), path + "/assigned")
    return spark.read.parquet(path + "/assigned")


def cluster_summary(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 3) -> DataFrame:
    """Size, centre and spread of each age cluster."""
    assigned = kmeans_clusters(spark, base_dir, k, seed)
    return red.cluster_summary(assigned.withColumn("vector", F.array(F.col("age").cast("double"))))


_FEATURES_SQL = """
SELECT transaction_id,
       CAST(CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS DOUBLE) AS age,
       CAST(amt AS DOUBLE) AS amt, CAST(asset AS DOUBLE) AS asset, CAST(sales_price AS DOUBLE) AS sales_price,
       CAST(service_rating AS DOUBLE) AS service_rating, CAST(product_rating AS DOUBLE) AS product_rating,
       CAST(curr_stock AS DOUBLE) AS curr_stock, CAST(payment_mode AS DOUBLE) AS payment_mode,
       CAST(reward_points AS DOUBLE) AS reward_points, CAST(distance_to_store AS DOUBLE) AS distance_to_store,
       CAST(prod_bin_age AS DOUBLE) AS prod_bin_age, CAST(cust_height AS DOUBLE) AS cust_height
FROM retail_txns"""

# Results stated in SQL (DuckDB dialect), for tests.
FEATURE_VECTORS_SQL = f"""
WITH f AS ({_FEATURES_SQL})
SELECT transaction_id, [age, amt, asset, sales_price, service_rating, product_rating, curr_stock, payment_mode,
       reward_points, distance_to_store, prod_bin_age, cust_height] AS features
FROM f WHERE age IS NOT NULL AND sales_price IS NOT NULL
"""

_NAMES = ["age", "amt", "asset", "sales_price", "service_rating", "product_rating", "curr_stock",
          "payment_mode", "reward_points", "distance_to_store", "prod_bin_age", "cust_height"]
COVARIANCE_CORRELATION_SQL = f"""
WITH f AS ({_FEATURES_SQL}), g AS (SELECT * FROM f WHERE age IS NOT NULL AND sales_price IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, covar_samp({a}, {b}) AS cov, "
    f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN corr({a}, {b}) END AS corr FROM g"
    for a in _NAMES for b in _NAMES)

CONSECUTIVE_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY transaction_id) AS row_id, transaction_id FROM retail_txns
"""

EQUAL_WIDTH_HISTOGRAM_SQL = """
WITH w AS (SELECT (CAST(ceil(max(sales_price) / 20.0) AS BIGINT) // 10 + 1) * 10 AS w FROM retail_txns),
b AS (SELECT CASE WHEN sales_price IS NOT NULL THEN least(greatest(CAST(floor(sales_price / w) AS BIGINT), 0), 19) END AS b, w
      FROM retail_txns, w)
SELECT CASE WHEN b IS NULL THEN NULL WHEN b = 0 THEN '1-' || w ELSE (b * w) || '-' || ((b + 1) * w) END AS range,
       count(*) AS count
FROM b GROUP BY b, w
"""
