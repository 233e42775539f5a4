import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model


def corpus():
    """Invented texts in which each word tells much about the next."""
    rng = random.Random(9)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A a É é\x0bA"), (5, "never seen words here")]
    for i in range(10, 400):
        word, text = rng.randrange(50), []
        for _ in range(rng.randrange(1, 120)):
            word = (word * 7 + rng.choice([1, 1, 1, 2])) % 50
            text.append(f"W{word}")
        rows.append((i, " ".join(text)))
    return rows


def test_scores(spark, documents):
    rows = corpus()
    df = documents(rows).withColumn("word", F.lit("x")).withColumn("n", F.lit(1))
    got = {r["doc_id"]: r for r in language_model.score(df, F.col("doc_id") % 5 == 0).collect()}
    split = {i: "".join(c.lower() if c.isascii() else c for c in text or "").split() + [None] for i, text in rows}
    counts = Counter(w for i, words in split.items() if i % 5 for w in words)
    total = sum(counts.values())
    assert set(got) == set(split)
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
    held_out = [i for i in got if i % 5 == 0 and i >= 10]
    assert sum(got[i]["score"] for i in held_out) > 0.6 * sum(got[i]["base_score"] for i in held_out)


def table_weights(n):
    """Weight of 1 to n tables for n customers of one dish, by seating them one by one."""
    row = [1.0]
    for seated in range(1, n):
        more = [0.0] + row
        row = [more[t] + ((seated - (t + 1) / 2) * row[t] if t < len(row) else 0) for t in range(seated + 1)]
    return np.array(row)


@pytest.mark.parametrize("n, weight", [(1, 3.0), (2, 0.3), (30, 0.07), (30, 20.0), (60, 400.0)])
def test_tables_are_drawn_from_their_distribution(n, weight):
    chances = (np.arange(100_000) + 0.5) / 100_000
    tables = language_model.draw_tables(np.full(100_000, n), np.full(100_000, weight), chances)
    exact = table_weights(n) * weight ** np.arange(1, n + 1)
    assert np.allclose(np.bincount(tables, minlength=n + 1)[1:] / 100_000, exact / exact.sum(), atol=2e-5)


def test_sweeps_reach_the_exact_posterior():
    """One restaurant, two dishes, a fixed parent: mean tables against a sum over all table counts."""
    dishes, parent, strength = (30, 4), (0.05, 0.2), language_model.STRENGTH
    exact, total = np.zeros(2), 0.0
    for a, x in enumerate(table_weights(30) * 0.05 ** np.arange(1, 31), 1):
        for b, y in enumerate(table_weights(4) * 0.2 ** np.arange(1, 5), 1):
            p = x * y * math.prod(strength + i / 2 for i in range(a + b))
            exact, total = exact + p * np.array([a, b]), total + p
    runs = np.arange(40_000)
    tables = np.ones((2, len(runs)))
    for sweep in range(12):
        rate = language_model.gamma(2 * strength + tables.sum(0), runs, sweep)
        for i in range(2):
            chance = language_model.uniform(runs, 50_000 + 2 * sweep + i)
            tables[i] = language_model.draw_tables(np.full(len(runs), dishes[i]), rate * parent[i] / 2, chance)
    assert np.allclose(tables.mean(1), exact / total, rtol=0.01)


@pytest.mark.parametrize("shape", [0.5, 1.5, 40.0])
def test_gamma_variates(shape):
    drawn = language_model.gamma(np.full(400_000, shape), np.arange(400_000) * 7919, 5)
    assert abs(drawn.mean() - shape) < 0.01 * shape and abs(drawn.var() - shape) < 0.02 * shape


def test_probabilities_after_each_context_add_up_to_one(spark):
    rng = random.Random(3)
    seen = Counter((rng.randrange(12), int(rng.expovariate(0.3))) for _ in range(3000))
    seen.update((word, 0) for _, word in list(seen))  # every word is followed by another
    seen.update((context, word) for context in range(12) for word in range(12))
    pairs = spark.createDataFrame([(a, b, n) for (a, b), n in seen.items()], "context bigint, word bigint, n bigint")
    model = language_model.sample_seatings(pairs, 1, 2)
    words = {b for _, b in seen} | {-1}  # one word stands for all unseen ones
    contexts = {a for a, _ in seen} | {-2}
    asked = spark.createDataFrame([(a, b, seen[a, b]) for a in contexts for b in words], pairs.schema)
    # Visits of a context are its own customers here, not its count as a word.
    visits = Counter()
    for (a, _), n in seen.items():
        visits[a] += n
    own = spark.createDataFrame(list(visits.items()), "word bigint, visits bigint")
    model.words, model.tokens = model.words.drop("visits").join(own, "word", "left"), 1 << 25
    sums = Counter()
    for r in language_model.predict(asked, model).collect():
        assert r["chance"] > 0
        sums[r["context"]] += r["chance"]
    assert set(sums) == contexts and all(math.isclose(s, 1, rel_tol=1e-9) for s in sums.values())


def test_scores_depend_on_neither_partitions_nor_repeated_rows(spark, documents):
    rows = corpus()
    rows = rows + rows[7:9]
    scores = [
        sorted((r["doc_id"], r["n_tokens"], round(r["score"], 6)) for r in language_model.score(documents(rows).repartition(n), F.col("doc_id") % 5 == 0).collect())
        for n in (1, 7)
    ]
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)


def test_empty_table_and_nothing_to_learn_from(spark, documents):
    assert language_model.score(documents([]), F.lit(False)).collect() == []
    (row,) = language_model.score(documents([(1, "a b")]), F.lit(True)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and math.isfinite(row["score"])
