"""Topic models (latent Dirichlet allocation) on term-count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_lda(vectors: DataFrame, k: int = 2, max_iter: int = 5, seed: int = 1):
    """Fit LDA with the online variational optimiser over full batches."""
    from pyspark.ml.clustering import LDA

    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="features", optimizer="online",
              subsamplingRate=1.0, topicDistributionCol="mixture")
    return lda.fit(vectors)


def topic_mixture(model, vectors: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, topic, weight)``: each document's topic mixture."""
    from pyspark.ml.functions import vector_to_array

    mixed = model.transform(vectors).select(doc_id, vector_to_array("mixture").alias("w"))
    return mixed.select(doc_id, F.posexplode("w").alias("topic", "weight")).select(
        doc_id, F.col("topic").cast("int"), "weight")


def topic_terms(model, dictionary: DataFrame, n: int = 10) -> DataFrame:
    """``(topic, rank, term, weight)``: the ``n`` most probable terms per topic."""
    topics = model.describeTopics(n)
    exploded = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    ranked = exploded.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                             F.col("tw.termIndices").cast("int").alias("term_index"),
                             F.col("tw.termWeights").alias("weight"))
    return (ranked.join((dictionary.select("term", "term_index")), "term_index")
            .select("topic", "rank", "term", "weight"))
