"""Merkle manifest against a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves, arity):
    """Root, and for each leaf the (left, right) digests up to it."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        parents, above = [], []
        for start in range(0, len(level), arity):
            run = level[start : start + arity]
            for slot in range(len(run)):
                for leaf in owners[start + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(sha(*run))
            above.append(sum(owners[start : start + arity], []))
        level, owners = parents, above
    return level[0], paths


def expected(rows, arity):
    """(id, group, leaf) rows to (id, leaf, subroot, root, proof), sorted."""
    groups = {}
    for i, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((i, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[n]], arity) for n in names]
    root, tops = tree([t[0] for t in trees], arity)
    return sorted(
        ((i, leaf, sub, root, path + top) for n, (sub, paths), top in zip(names, trees, tops) for (i, leaf), path in zip(groups[n], paths)), key=str
    )


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_equals_a_tree_built_in_order(spark, arity):
    sizes = {"en": 70, "de": 9, "fr": 8, "é": 1, "": 2, None: 17}
    rows = [(i * 7 % 1009, lang) for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "en"), (5, "en"), (None, "en"), (None, None)]  # repeated rows and ids, null ids
    leaves = [(i, lang, sha(str(i), str(lang))) for i, lang in rows]
    table = spark.createDataFrame(leaves, "doc_id bigint, lang string, leaf string").repartition(5)
    found = merkle.manifest(table.withColumn("tree", F.lit(1)).withColumn("size", F.lit(2)), "doc_id", "lang", arity)
    assert found.columns == ["doc_id", "lang", "leaf", "tree", "size", "subroot", "root", "proof"]
    got = found.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["again"] == r["root"] for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=str) == expected(leaves, arity)


def test_record_digest_tells_null_from_text_and_counts_bytes(spark):
    df = spark.createDataFrame([(1, None), (1, "-"), (12, "é")], "a bigint, b string")
    got = [r[0] for r in df.select(merkle.record_digest([F.col("a"), F.col("b")])).collect()]
    assert got == [sha("1:1-"), sha("1:11:-"), sha("2:122:é")]


def test_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "en", sha(str(i))) for i in range(20)], "doc_id bigint, lang string, leaf string")
    signed = merkle.manifest(rows, "doc_id", "lang")
    wrong = signed.select("root", merkle.folded(F.sha2(F.lit("other").cast("binary"), 256), F.col("proof")).alias("found"))
    assert wrong.where("found = root").count() == 0


def test_empty_table_and_single_row(spark):
    rows = spark.createDataFrame([(1, None, sha("a"))], "doc_id bigint, lang string, leaf string")
    assert merkle.manifest(rows.where("false"), "doc_id", "lang").count() == 0
    assert merkle.manifest(rows, "doc_id", "lang").first()["root"] == sha("a")
