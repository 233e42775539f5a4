import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash


def expected(rows, most=3):
    prints = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        runs = [words[k : k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] > group[i] and (prints[i] ^ prints[j]).bit_count() <= most:
                    group[j] = group[i]
                    changed = True
    return {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def texts(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "ÄB äb"), (7, "a b c " * 3000), (8, "a b c " * 3001)]
    for k in range(12):
        base = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            rows.append((100 + len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("small,block", [(12, 50_000), (2, 3)])
def test_groups_equal_brute_force(spark, documents, monkeypatch, small, block):
    monkeypatch.setattr(simhash, "CELL_BLOCK", block)
    rows = texts()
    df = documents(rows).withColumn("bits", F.lit("x")).withColumn("id", F.lit(0))
    got = {tuple(r) for r in simhash.near_duplicates(df).collect()}
    assert got == expected(rows)
    assert len({g for _, _, g in got}) < len(rows)


def test_search_in_large_cells_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 1 << 12, 300).astype(np.uint64) * np.uint64(0x11000100000001)
    ids = rng.permutation(300) + 10
    a, b = simhash._groups_of(bits, ids, 2)
    group = {i: i for i in ids.tolist()}
    group.update(zip(b.tolist(), a.tolist()))
    want = {i: i for i in ids.tolist()}
    for _ in range(30):
        for i, x in zip(ids.tolist(), bits):
            near = ids[np.bitwise_count(bits ^ x) <= 2].tolist()
            low = min(want[j] for j in near)
            for j in near:
                want[j] = low
    assert group == want


def test_segment_counts_bound_the_bit_distance(spark):
    rng = random.Random(1)
    rows = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(50)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = df.select("a", "b", simhash.segment_counts(F.col("a")).alias("x"), simhash.segment_counts(F.col("b")).alias("y")).collect()
    for a, b, x, y in got:
        counts = [[(v & (1 << 64) - 1) >> s & 3 for s in range(0, 64, 2)] for v in (x, y)]
        assert counts[0] == [(a >> s & 3).bit_count() for s in range(0, 64, 2)]
        distance = sum(abs(p - q) for p, q in zip(*counts))
        assert distance <= (a ^ b).bit_count()
        assert distance == simhash._manhattan(*(np.array([v & (1 << 64) - 1], np.uint64) for v in (x, y)))[0]


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []


def test_no_join_broadcasts_a_table_for_its_small_file(spark, documents):
    found = simhash.near_duplicates(documents(texts()))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().toString()
    prints = spark.range(100).select("id", F.xxhash64("id").alias("bits"))
    assert "BroadcastHashJoin" not in simhash.close_pairs(prints)._jdf.queryExecution().toString()
