"""Statistical and quality laws of the jobs on the test tables."""

import math
import os

from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import credit, profiling, text


def _base(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_sampled_profile_stays_within_bounds(spark):
    base = _base("sf0.1")
    full = profiling.numeric_profile(spark, base).first()
    sample = profiling.numeric_profile_sampled(spark, base).first()
    n = full.row_count
    assert abs(sample.row_count - 0.2 * n) <= 4 * math.sqrt(0.2 * 0.8 * n)
    kept = sample.row_count - sample.null_count
    assert abs(sample.mean - full.mean) <= 4 * full.std_dev / math.sqrt(kept)
    assert sample.min >= full.min and sample.max <= full.max


def test_bloom_spelling_never_flags_known_words(spark):
    base = _base()
    exact = {r.word: r.misspelt for r in text.spelling_check(spark, base).collect()}
    bloom = {r.word: r.misspelt for r in text.spelling_check_bloom(spark, base).collect()}
    assert exact.keys() == bloom.keys()
    assert all(exact[w] for w, flagged in bloom.items() if flagged)
    absent = [w for w, m in exact.items() if m]
    wrongly_known = sum(1 for w in absent if not bloom[w])
    assert wrongly_known <= 0.12 * len(absent)


def test_forest_fits_training_rows_at_least_as_well(spark):
    base = _base()
    model, _ = credit.train_credit_forest(spark, base)
    apps = spark.read.parquet(os.path.join(base, "credit_apps.parquet"))

    def accuracy(rows):
        scored = ml.predict_forest(model, rows, "credit_class")
        return scored.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]

    train = accuracy(apps.filter(F.col("dataset") == "train"))
    test = accuracy(apps.filter(F.col("dataset") == "test"))
    assert train >= test - 0.02
    trees = credit.credit_forest_train(spark, base).collect()
    assert len(trees) == 100 and all(r.nodes >= 1 for r in trees)


def test_full_cleansing_partitions_the_claims(spark):
    from quarry.plans import claims

    base = _base()
    out = claims.claims_full_cleansing(spark, base)
    regex = claims.claims_regex_validation(spark, base)
    rejected_by_pattern = regex.filter(F.col("reason").isNotNull()).count()
    distinct_valid = regex.filter(F.col("reason").isNull()).drop("reason").distinct().count()
    assert out.count() == rejected_by_pattern + distinct_valid
    stages = {r.stage: r["count"] for r in out.groupBy("stage").count().collect()}
    assert set(stages) <= {None, "regex", "constraint", "outlier"} and stages["regex"] == rejected_by_pattern
    assert out.filter(F.col("stage").isNull() & F.col("reason").isNotNull()).count() == 0
    assert out.filter(F.col("stage").isNotNull() & F.col("reason").isNull()).count() == 0


def test_forest_quality_rows(spark):
    rows = {r.dataset: r for r in credit.credit_forest_quality(spark, _base()).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].accuracy >= rows["test"].accuracy - 0.02
    assert rows["test"].accuracy >= rows["test"].majority_share + 0.02
