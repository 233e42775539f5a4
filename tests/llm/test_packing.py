import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing


def corpus():
    rng = random.Random(6)
    words = ["the", "River,", "naïve", "x=1", "don't", "42", "…", "日本"]
    rows = [(0, None, None), (1, "", "a"), (2, "two  blanks \n and\ttabs ", "a"), (3, " x", "b"), (4, "it's <b>\nnew line", "c"), (1000, "an <|endoftext|>end<|endoftext|><|endoftext|> here <|endof", "a")]
    for i in range(5, 260):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 200)))
        rows.append((i, text, rng.choice(["hot"] * 4 + ["a", "b", "c"] + [f"small{k}" for k in range(40)])))
    rows.append((999, "long text " * 20_000, "b"))
    return rows


@pytest.mark.parametrize("targets", [None, {"a": 2, "b": 1, "hot": 3}])
def test_pieces_hold_every_token_once(spark, targets):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    got = packing.pack(df, packing.default_ranks(), 256, targets, with_ids=True).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, windows = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == r["length"] > 0 and zlib.crc32(ids.astype("<u4").tobytes()) == r["ids_crc32"]
        docs[r["doc_id"]].append((r["start"], ids.tolist(), r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"], r["doc_id"]))
    for i, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, ids, _ in sorted(docs[i]) for x in ids] == want
        assert {n for _, _, n in docs[i]} == {len(want)}
    assert sorted(windows) == list(range(len(windows)))
    for number, pieces in windows.items():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert end == 256 or number == len(windows) - 1
    if not targets:
        source = {i: s for i, _, s in rows}
        shares = [sum(n for _, n, d in pieces if source[d] == "hot") for k, pieces in windows.items() if k < len(windows) - 1]
        assert max(shares) - min(shares) <= 17


def test_many_sources_are_served_all_along():
    """None of 300 equal sources is ever over two runs of 32 tokens ahead of its share, or behind it."""
    ways = packing.mixed({f"s{k}": 5_000 for k in range(300)}, 1024)
    windows = np.zeros((300, -(-300 * 5_000 // 1024)), np.int64)
    for k in range(300):
        runs, at, offsets, begins, ends = packing.placed_runs(ways[f"s{k}"], np.arange(0, 5_000, 100), np.full(50, 100))
        assert (ends - begins).sum() == 5_000
        np.add.at(windows[k], at, ends - begins)
    assert (windows.sum(axis=0)[:-1] == 1024).all()
    served = np.cumsum(windows[:, :-1], axis=1)
    due = np.arange(1, served.shape[1] + 1) * 1024 / 300
    assert np.abs(served - due).max() <= 64


def test_schedule_serves_everything_in_order():
    for sizes, weights in [([5000, 3, 0, 700], None), ([5000, 900, 40, 700], [1, 2, 0, 1]), ([7], None), ([3 << 40, 5 << 38], None)]:
        plan = packing.Schedule(sizes, 64, weights)
        last = -(-sum(sizes) // 64)
        near = np.unique(np.clip(np.r_[0:200, last - 5 : last + 1, last // 2 : last // 2 + 50], 0, last))
        served = np.array([plan.before(q, near) for q in range(len(sizes))])
        assert served[:, -1].tolist() == sizes and (np.diff(served, axis=1) >= 0).all()
        assert (served.sum(axis=0) == np.minimum(near * 64, sum(sizes))).all()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert packing.pack(df, packing.default_ranks()).collect() == []
