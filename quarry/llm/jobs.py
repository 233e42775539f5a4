"""Jobs that prepare language-model training data from a folder of tables.

Each takes ``(spark, base_dir)`` and returns a DataFrame.  ``documents`` holds
the texts, ``labels`` marks some of them as toxic and ``embeddings`` has one
vector for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import divergence, language_model, linededup, packing, personal, pieces, recompression, simhash, topk, toxicity
from quarry.session import read_table


def _fold(folds: int, id_col: str = "doc_id"):
    """Fold of a document by its id, to keep some out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_log_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a language model; fold 1 of 5 took no part in training."""
    scores = language_model.score(read_table(spark, base_dir, "documents"), _fold(5) == 1)
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return divergence.quality(read_table(spark, base_dir, "documents"))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.FactorizationMachine:
    """Fit on labelled documents outside of fold 2 of 4."""
    labels = read_table(spark, base_dir, "labels").where(_fold(4) != 2)
    return toxicity.train(read_table(spark, base_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 took no part in training."""
    docs = read_table(spark, base_dir, "documents")
    scores = toxicity.score(docs, toxicity_model(spark, base_dir))
    return scores.select(
        F.col("id").alias("doc_id"),
        (_fold(4, "id") == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus."""
    return linededup.removed_lines(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by integer inner product, of every vector whose id is divisible by 20."""
    return topk.top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    table = pieces.piece_table(spark, model_path or pieces.default_model())
    coded = pieces.encode(read_table(spark, base_dir, "documents"), table)
    # The encoder puts a blank in front of each text.
    return coded.select("doc_id", "ids", F.regexp_replace(pieces.decoded(F.col("ids"), table), "^ ", "").alias("decoded"))


def packed_documents(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents cut into training windows of 1024 tokens with a steady mix of sources."""
    return packing.pack(read_table(spark, base_dir, "documents"), ranks_path or packing.default_ranks())


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, as counts and text positions."""
    return personal.find(read_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 words or more of an earlier one, and a digest of the rest."""
    kept = recompression.without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
