"""Credit-risk classification over ``credit_apps``.

Applications carry twenty attributes and a class (1 good, 2 bad); the
``dataset`` column marks training and held-out test rows.  A random forest
is fitted on the training rows with the encoding descriptor saved beside it,
and the saved model scores the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet

# The attributes of a credit application and their kinds.
CREDIT_DESCRIPTOR = ml.Descriptor(
    numeric=["duration_months", "credit_amount", "installment_rate", "residence_since", "age_years",
             "existing_credits", "dependents"],
    categorical=["checking_status", "credit_history", "purpose", "savings", "employment_since",
                 "personal_status", "other_debtors", "property", "other_plans", "housing", "job", "telephone",
                 "foreign_worker"],
    label="credit_class",
)
FOREST_TREES = 100
FEATURES_PER_SPLIT = 5


def _apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "credit_apps")


def credit_describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every application encoded by the descriptor fitted on training rows."""
    from pyspark.ml.functions import vector_to_array

    apps = _apps(spark, base_dir)
    encoded, _ = ml.describe_features(apps.filter(F.col("dataset") == "train"), apps, CREDIT_DESCRIPTOR)
    return encoded.select("app_id", "dataset", F.col("credit_class").cast("int").alias("label"),
                          vector_to_array("features").alias("features"))


def train_credit_forest(spark: SparkSession, base_dir: str, seed: int = 17, model_dir: str | None = None):
    """Fit the forest on training rows and save it; returns (model, path)."""
    apps = _apps(spark, base_dir)
    model = ml.train_forest(apps.filter(F.col("dataset") == "train"), CREDIT_DESCRIPTOR, FOREST_TREES,
                            FEATURES_PER_SPLIT, seed)
    path = model_dir or output_dir(spark, "credit_forest")
    model.write().overwrite().save(path) if model_dir else model.save(path)
    return model, path


def credit_forest_train(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """Fit and save the forest; one row per tree with its node count."""
    model, _ = train_credit_forest(spark, base_dir, seed)
    return spark.createDataFrame(ml.tree_sizes(model), "tree int, nodes int")


def credit_forest_predict(spark: SparkSession, base_dir: str, seed: int = 17, model_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Held-out applications scored by the saved forest, written to a folder."""
    from pyspark.ml import PipelineModel

    if model_dir is None:
        _, model_dir = train_credit_forest(spark, base_dir, seed)
    model = PipelineModel.load(model_dir)
    test = _apps(spark, base_dir).filter(F.col("dataset") == "test")
    scored = ml.predict_forest(model, test, "credit_class", keep=["app_id"])
    path = out_dir or output_dir(spark, "credit_forest_predict")
    write_parquet(scored, path)
    return spark.read.parquet(path)


def forest_confusion_matrix(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """Confusion matrix and accuracy of the forest on the test applications."""
    return ml.confusion_matrix(credit_forest_predict(spark, base_dir, seed))


def credit_forest_quality(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """Accuracy of the saved forest on the training and on the held-out
    applications, beside each set's majority-class share:
    ``(dataset, rows, accuracy, majority_share)``."""
    from pyspark.ml import PipelineModel

    _, model_dir = train_credit_forest(spark, base_dir, seed)
    model = PipelineModel.load(model_dir)
    apps = _apps(spark, base_dir)
    scored = ml.predict_forest(model, apps, "credit_class", keep=["dataset"])
    per_set = scored.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.sum((F.col("label") == 1).cast("bigint")).alias("__good"))
    share = F.greatest(F.col("__good"), F.col("rows") - F.col("__good")) / F.col("rows")
    return per_set.select("dataset", "rows", "accuracy", share.alias("majority_share"))
