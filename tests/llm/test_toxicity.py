import random
from itertools import combinations

import numpy as np

from quarry.llm import toxicity


def corpus(pairs):
    """Invented texts; some hold an insult, a group's name, or both."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(5, 60))]
        insult, group = rng.random() < 0.4, rng.random() < 0.4
        words += ["Fool!"] * insult + ["neighbours"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and (group or not pairs))))
    return rows


def test_learns_terms_and_pairs(spark):
    for pairs in (False, True):
        rows = corpus(pairs)
        schema = "doc_id bigint, text string, toxic int"
        known = spark.createDataFrame(rows[:2000] + [(-1, None, None), (-2, "x", 5)], schema)
        model = toxicity.train(known.drop("toxic"), known.select("doc_id", "toxic"))
        held_out = rows[2000:] + [(9001, None, 0), (9002, "", 0)]
        got = {r["id"]: r["score"] for r in toxicity.score(spark.createDataFrame(held_out, schema), model).collect()}
        assert len(got) == len(held_out) and all(0 <= s <= 1 for s in got.values())
        right = sum((got[i] >= 0.5) == bool(y) for i, _, y in held_out)
        assert right >= 0.97 * len(held_out)


def test_without_labels(spark):
    model = toxicity.train(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, toxic int"))
    (row,) = toxicity.score(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), model).collect()
    assert row["score"] < 0.01
    assert toxicity.score(spark.createDataFrame([], "doc_id bigint, text string"), model).collect() == []


def test_margin_is_the_sum_over_terms_and_pairs():
    rng = np.random.default_rng(2)
    model = toxicity.FactorizationMachine(9, 0.3, np.ones(9, bool), rng.normal(size=9), rng.normal(size=(9, 4)))
    texts = [[0, 3, 4, 8], [], [2]]
    plain = [0.3 + sum(model.weights[t] for t in own) + sum(model.factors[a] @ model.factors[b] for a, b in combinations(own, 2)) for own in texts]
    at = np.repeat(np.arange(3), [len(t) for t in texts])
    assert np.allclose(model.margins(at, np.array(sum(texts, [])), 3), plain)
