"""Removal of repeated passages, against a comparison of all windows."""

import random

import numpy as np
import pytest

from quarry.llm import recompression


def expected(rows, window):
    """Every window of a text is looked up among those of the texts with smaller ids."""
    first, out = {}, []
    texts = [(i, (t or "").split()) for i, t in rows]
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, i), i)
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def made_up(seed, vocabulary):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop"[:vocabulary])
    shared = [[word() for _ in range(rng.randint(5, 60))] for _ in range(8)] + [["a"] * 30, ["a", "b"] * 15]
    texts = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 25))] for _ in range(rng.randint(0, 6))]
        texts.append(" ".join(sum(parts, [])))
    return list(enumerate(texts)) + [(100 + i, t) for i, t in enumerate(texts[:15])]


@pytest.mark.parametrize("vocabulary, chunk", [(2, 1 << 19), (16, 1 << 19), (5, 37)])
def test_equals_comparison_of_all_windows(vocabulary, chunk, monkeypatch):
    rows = made_up(vocabulary, vocabulary)
    assert _local(rows, 10, chunk, monkeypatch) == expected(rows, 10)


def _local(rows, window, chunk, monkeypatch):
    """The Spark job's steps in one process, so that the chunk size can be set."""
    import pyarrow as pa

    monkeypatch.setattr(recompression, "CHUNK", chunk)
    batch = pa.record_batch({"doc": [i for i, _ in rows], "tag": pa.array([0] * len(rows), pa.int32()), "text": [t for _, t in rows]})
    sections = pa.Table.from_batches(list(recompression._sections([batch], window))).to_pylist()
    symbols, first = {}, {}
    for s in sections:
        first[s["a"], s["b"]] = min(first.get((s["a"], s["b"]), s["doc"]), s["doc"])
        symbols.setdefault(s["symbol"], set()).add((s["a"], s["b"]))
    texts = {i: t.split() for i, t in rows}
    windows = {}
    for s in sections:
        for at in range(s["start"], s["start"] + s["windows"]):
            windows.setdefault((s["symbol"], *texts[s["doc"]][at : at + window]), []).append((s["doc"], at))
    # Equal windows must have met at an equal symbol.
    assert len({w[1:] for w in windows}) == len(windows)
    gone = {i: set() for i in texts}
    for places in windows.values():
        for doc, at in places:
            if min(places)[0] < doc:
                gone[doc].update(range(at, at + window))
    return sorted((i, len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i])) for i, w in texts.items())


def test_job_equals_comparison_of_all_windows(spark, documents):
    rows = made_up(1, 9) + [(200, None), (201, ""), (202, " \t\n"), (203, "é" * 5000), (7, "a b"), (7, "a b")]
    extra = documents(rows).selectExpr("*", "1 AS doc", "2 AS tag", "3 AS start").repartition(4)
    found = recompression.without_repeats(extra, 10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_null_ids_come_last_and_do_not_judge_each_other(documents):
    text = " ".join(map(str, range(60)))
    found = recompression.without_repeats(documents([(None, text), (None, text), (5, text + " x")]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 60), (0, 60), (5, 0)]
    assert sorted(r.n_removed for r in recompression.without_repeats(documents([(None, text), (None, text)])).collect()) == [0, 0]


def test_empty_table(documents):
    assert recompression.without_repeats(documents([(1, "a")]).where("false")).count() == 0


def test_long_texts_meet_at_few_symbols():
    rng = np.random.default_rng(1)
    line = np.r_[0, rng.integers(1, 1 << 63, 20_000, np.uint64) | np.uint64(1), 0].astype(np.uint64)
    start, windows, _ = recompression.anchored(line, 50)
    assert windows.sum() == 20_000 - 49 and len(start) < 20_000 / 10
