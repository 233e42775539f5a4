"""Spelling suggestions against a comparison of all words, on made-up words."""

import random

from quarry.operators.suggestions import edits, suggestions
from quarry.plans import text


def expected(words, known, most):
    out = {}
    for w in words:
        near = sorted((edits(w, k), k) for k in known)
        least = near[0][0] if near and near[0][0] <= most else None
        out[w] = ([k for d, k in near if d == least], least)
    return out


def test_edits():
    cases = {("ca", "abc"): 3, ("clutser", "cluster"): 1, ("", "ab"): 2, ("a", "a"): 0, ("abcd", "badc"): 2, ("kitten", "sitting"): 3}
    assert {pair: edits(*pair) for pair in cases} == cases == {pair: edits(*reversed(pair)) for pair in cases}


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 16)))
    known = {word() for _ in range(400)} | {"cluster", "x" * 40 + "ab"}
    words = {word() for _ in range(150)} | {"clutser", "", "x" * 40 + "ba", "zzzzzzz", *list(known)[:5]}
    frame = lambda rows: spark.createDataFrame([(w,) for w in [*rows, *list(rows)[:9], None]], "word string")
    for most in (1, 2):
        got = suggestions(frame(words), frame(known), most).collect()
        assert {r.word: (r.suggestions, r.distance) for r in got} == expected(words, known, most) and len(got) == len(words)


def test_job_suggests_for_every_misspelt_word(spark, odd_dir):
    got = {r.word: r for r in text.spelling_suggestions(spark, odd_dir).collect()}
    misspelt = {r.word for r in text.spelling_check(spark, odd_dir).where("misspelt").collect()} - {"dummy string"}
    assert set(got) == misspelt and all(bool(r.suggestions) == (r.distance is not None) for r in got.values())
