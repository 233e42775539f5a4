"""Classification with a feature descriptor: encode, train, score, evaluate.

A descriptor names the numeric, categorical and label columns.  Category
codes are indexed on the training rows (most frequent first, ties in text
order; unseen codes get the next index), and the whole encoding is part of
the saved pipeline so scoring uses exactly the training descriptor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Descriptor:
    numeric: Sequence[str]
    categorical: Sequence[str]
    label: str


def encoder_stages(desc: Descriptor):
    """StringIndexers for the categories and an assembler: numeric values
    first, then category indices, in descriptor order."""
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="frequencyDesc", handleInvalid="keep")
           for c in desc.categorical]
    assembler = VectorAssembler(inputCols=list(desc.numeric) + [f"{c}__idx" for c in desc.categorical],
                                outputCol="features", handleInvalid="keep")
    return idx + [assembler]


def describe_features(train: DataFrame, rows: DataFrame, desc: Descriptor):
    """Fit the descriptor on ``train`` and encode ``rows``; returns
    ``(encoded rows, fitted encoder)`` with ``features`` as a vector."""
    from pyspark.ml import Pipeline

    model = Pipeline(stages=encoder_stages(desc)).fit(train)
    return model.transform(rows), model


def train_forest(train: DataFrame, desc: Descriptor, trees: int = 100, features_per_node: int = 5,
                 seed: int = 1, max_depth: int = 10):
    """Fit encoder and random forest as one pipeline.

    The label is indexed in ascending order, so class ``i`` of the forest is
    the i-th smallest label.  ``max_bins`` covers the largest category count.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer

    counts = train.agg(*[F.count_distinct(c) for c in desc.categorical]).first() if desc.categorical else []
    max_cats = max(list(counts) + [2])
    label_idx = StringIndexer(inputCol=desc.label, outputCol="__label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="__label", numTrees=trees,
                                    featureSubsetStrategy=str(features_per_node), seed=seed,
                                    maxDepth=max_depth, maxBins=max(32, max_cats + 1))
    return Pipeline(stages=encoder_stages(desc) + [label_idx, forest]).fit(train)


def tree_sizes(pipeline_model) -> list[tuple[int, int]]:
    """``(tree, nodes)`` for each tree of the fitted forest."""
    forest = pipeline_model.stages[-1]
    return [(i, int(t.numNodes)) for i, t in enumerate(forest.trees)]


def predict_forest(pipeline_model, rows: DataFrame, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows: ``prediction`` as the original label value and
    ``probability`` of the larger label."""
    from pyspark.ml.functions import vector_to_array

    labels = [int(x) for x in pipeline_model.stages[-2].labelsArray[0]]
    scored = pipeline_model.transform(rows)
    back = F.element_at(F.array(*[F.lit(v) for v in labels]), (F.col("prediction").cast("int") + 1))
    return scored.select(*keep, F.col(label).cast("int").alias("label"), back.cast("int").alias("prediction"),
                         F.element_at(vector_to_array("probability"), len(labels)).alias("probability"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, count, accuracy)`` for each pair that occurs;
    accuracy is the share of all rows predicted right."""
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    from quarry.operators.stats import scalars

    totals = scalars(counts.agg(
        F.sum("count").alias("all"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("hit")))
    accuracy = totals["hit"] / totals["all"] if totals["all"] else None
    return counts.select("label", "prediction", "count", F.lit(accuracy).cast("double").alias("accuracy"))
