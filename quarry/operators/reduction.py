"""Data reduction: histograms, feature vectors, covariance, PCA, SVD, k-means.

Everything that grows with the rows runs as Spark aggregates (MLlib's
vector summariser and correlation, combined in a tree); only d x d matrices,
with d the number of features, reach the driver for the eigen-decomposition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.functions import int_text_to_int
from quarry.operators.merging import triangular_factor


def equal_width_histogram(df: DataFrame, col: str, buckets: int = 20) -> DataFrame:
    """Equal-width buckets sized from the maximum: ``(range, count)``.

    Width ``w = (ceil(max / n) div 10 + 1) * 10``.  Bucket ``i`` is
    ``[i w, (i+1) w)``, labelled ``i w-(i+1) w``; the first is labelled
    ``1-w`` and also takes zero and negatives, the last takes overflow.
    Null values form a row with a null range.  Empty buckets are absent.
    """
    v = F.col(col)
    top = df.agg(F.max(v)).first()[0]
    if top is None:
        width = None
    else:
        # The division by ten drops the fraction, also below zero.
        width = (int(np.ceil(top / buckets) / 10) + 1) * 10
        if width <= 0:
            raise ValueError(f"bucket width {width} is not positive (maximum {top})")
    if width is None:
        bucket = F.lit(None).cast("int")
    else:
        raw = F.floor(v / F.lit(width))
        bucket = F.when(v.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int"))
    counted = df.select(bucket.alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("count"))
    lo = (F.col("b") * F.lit(width or 0)).cast("bigint")
    label = F.when(F.col("b") == 0, F.lit(f"1-{width}")).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width or 0)).cast("string")))
    return counted.select(F.when(F.col("b").isNotNull(), label).alias("range"), "count")


# Twelve numeric attributes of a store transaction, in model order.
TRANSACTION_FEATURES = ["age", "amt", "asset", "sales_price", "service_rating", "product_rating", "curr_stock",
                        "payment_mode", "reward_points", "distance_to_store", "prod_bin_age", "cust_height"]


def transaction_features(txns: DataFrame, keep: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """The twelve features as doubles (age parsed from text); rows with any
    missing feature are left out."""
    cols = [(int_text_to_int("age") if f == "age" else F.col(f)).cast("double").alias(f)
            for f in TRANSACTION_FEATURES]
    out = txns.select(*keep, *cols)
    return out.dropna(subset=TRANSACTION_FEATURES)


def to_vectors(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], out: str = "features") -> DataFrame:
    """Named dense vectors: id columns plus an array of the columns as doubles."""
    return df.select(*id_cols, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def _moment_matrices(df: DataFrame, cols: Sequence[str]):
    """Row count, means, sample variances and the Pearson correlation matrix.

    Both are MLlib vector aggregations (one pass each, combined in a tree),
    so the cost is one scan per pass and a d x d result, whatever the rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    vec = VectorAssembler(inputCols=list(cols), outputCol="__v", handleInvalid="skip").transform(df).select("__v")
    summary = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("__v")).alias("s")).first().s
    n = int(summary["count"])
    d = len(cols)
    if n == 0:
        nan = np.full(d, np.nan)
        return 0, nan, nan, np.full((d, d), np.nan)
    means = np.array(summary["mean"].toArray(), dtype=float)
    var = np.array(summary["variance"].toArray(), dtype=float) if n > 1 else np.full(d, np.nan)
    corr = np.array(Correlation.corr(vec, "__v").first()[0].toArray(), dtype=float) if n > 1 else np.full((d, d), np.nan)
    return n, means, var, corr


def _covariance(var: np.ndarray, corr: np.ndarray) -> np.ndarray:
    """Sample covariance from variances and correlations; a constant column
    has zero covariance with everything."""
    sd = np.sqrt(var)
    cov = corr * np.outer(sd, sd)
    const = var == 0
    cov[const, :] = 0.0
    cov[:, const] = 0.0
    return cov


def _moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and population co-moment matrix."""
    n, means, var, corr = _moment_matrices(df, cols)
    cov = _covariance(var, corr) * ((n - 1) / n if n else np.nan)
    return n, means, cov


def covariance_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance and Pearson correlation of every ordered pair of
    columns, diagonal included: ``(a, b, cov, corr)``.  Correlation is null
    when either variance is zero.  The d x d result is built on the driver."""
    n, _, var, corr = _moment_matrices(df, cols)
    cov = _covariance(var, corr)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            c = None if n < 2 else float(cov[i, j])
            r = None if n < 2 or var[i] == 0 or var[j] == 0 else float(1.0 if i == j else corr[i, j])
            rows.append((a, b, c, r))
    return df.sparkSession.createDataFrame(rows, "a string, b string, cov double, corr double")


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, k])))
        if out[idx, k] < 0:
            out[:, k] = -out[:, k]
    return out


def pca(df: DataFrame, cols: Sequence[str], scale: bool = True) -> DataFrame:
    """Principal components: ``(component, std_dev, variance_share,
    cumulative_share, loadings)`` in descending eigenvalue.

    Scaled: eigen-decomposition of the correlation matrix; unscaled: of the
    covariance matrix with divisor N.  Moments come from MLlib vector
    aggregates; only the d x d matrix is decomposed on the driver.
    """
    n, _, cov = _moments(df, cols)
    if scale:
        sd = np.sqrt(np.diag(cov))
        mat = cov / np.outer(sd, sd)
    else:
        mat = cov
    vals, vecs = np.linalg.eigh(mat)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = _orient(vecs[:, order])
    total = vals.sum()
    rows = []
    cum = 0.0
    for k in range(len(cols)):
        share = float(vals[k] / total) if total > 0 else None
        cum += share or 0.0
        rows.append((k + 1, float(np.sqrt(vals[k])), share, cum if total > 0 else None,
                     [float(x) for x in vecs[:, k]]))
    return df.sparkSession.createDataFrame(
        rows, "component int, std_dev double, variance_share double, cumulative_share double, loadings array<double>")


def truncated_svd(df: DataFrame, cols: Sequence[str], k: int = 7, keep: Sequence[str] = ("transaction_id",)):
    """Exact rank-k SVD of the column-centred data.

    Returns ``(projections, singular)``: per row the coordinates ``U Sigma``
    on the top k right singular vectors, and a small table of singular values
    and vectors.  Each vector's largest-magnitude entry is made positive.
    They come from the d x d factor of a QR decomposition, so small singular
    values keep their digits; the projection is a native linear expression
    per row.
    """
    _, means, _ = _moments(df, cols)
    _, sing, rows = np.linalg.svd(triangular_factor(df, list(cols), list(means)))
    vecs = _orient(rows[:k].T)
    centred = [F.col(c) - F.lit(float(means[i])) for i, c in enumerate(cols)]
    comps: list[Column] = []
    for j in range(vecs.shape[1]):
        terms = [centred[i] * F.lit(float(vecs[i, j])) for i in range(len(cols))]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        comps.append(expr)
    projections = df.select(*keep, F.array(*comps).alias("projection"))
    singular = df.sparkSession.createDataFrame(
        [(j + 1, float(sing[j]), [float(x) for x in vecs[:, j]]) for j in range(vecs.shape[1])],
        "component int, singular_value double, vector array<double>")
    return projections, singular


def kmeans(df: DataFrame, features: Sequence[str], k: int = 3, max_iter: int = 15, tol: float = 0.01,
           seed: int = 1, init_mode: str = "random"):
    """Euclidean k-means (MLlib) from random initial centres; every row gets
    ``cluster``.  Returns ``(assigned rows, fitted model)``.

    The model is fitted on distinct points weighted by their rows, so that no
    two initial centres are equal.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(features), outputCol="__features")
    vec = assembler.transform(df)
    points = df.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("__rows")).orderBy(*features)
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode=init_mode, weightCol="__rows",
                   featuresCol="__features", predictionCol="cluster").fit(assembler.transform(points))
    assigned = model.transform(vec).drop("__features")
    return assigned.withColumn("cluster", F.col("cluster").cast("int")), model


def cluster_summary(df: DataFrame, cluster: str = "cluster", vector: str = "vector") -> DataFrame:
    """Per cluster: size, per-dimension mean (centre) and population standard
    deviation (spread) of an array column."""
    exploded = df.select(F.col(cluster).alias("cluster"), F.posexplode(vector).alias("dim", "x"))
    per_dim = exploded.groupBy("cluster", "dim").agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"))
    dims = per_dim.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("dim", "mu", "sd"))).alias("d"))
    sizes = df.groupBy(F.col(cluster).alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(dims, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "size",
        F.coalesce(F.transform("d", lambda e: e["mu"]), F.array().cast("array<double>")).alias("centre"),
        F.coalesce(F.transform("d", lambda e: e["sd"]), F.array().cast("array<double>")).alias("spread"))


def sparse_vectors(cells: DataFrame, key: str, index: str, value: str, size: int) -> DataFrame:
    """One sparse vector for each key, from cells ``(key, index, value)``: ``(key, size, indices, values)``.

    Repeated cells are added up; absent ones are zero and not stored.
    """
    summed = cells.groupBy(key, F.col(index).cast("int").alias("i")).agg(F.sum(F.col(value).cast("double")).alias("v"))
    found = summed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("cells"))
    return found.select(key, F.lit(size).cast("int").alias("size"), F.col("cells.i").alias("indices"), F.col("cells.v").alias("values"))


def store_vectors(vectors: DataFrame, key: str, path: str, column: str = "features") -> DataFrame:
    """Store sparse vectors and read them back as an MLlib vector column: ``(key, features)``.

    The stored columns are those that MLlib keeps for a vector, so none passes through Python.
    """
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), "size", "indices", "values")
    vectors.select(key, sparse.alias(column)).write.parquet(path)
    schema = StructType([vectors.schema[key], StructField(column, VectorUDT())])
    return vectors.sparkSession.read.schema(schema).parquet(path)
