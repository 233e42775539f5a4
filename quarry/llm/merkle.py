"""Merkle manifest of a table: one digest that commits to every row.

Rows are leaves of one tree for each group, such as a language, and the groups'
roots are leaves of a last tree.  Every level is one self-join: each node
computes the index of the first node of its run and meets it there, and that
node, in slot zero, emits the parent.  A parent keeps the digests of its run,
so that a proof is read off the parents instead of being stored for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.session import shuffle_partitions

#: Hexadecimal digits of a digest.
WIDTH = 64


def digest(*texts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts, joined."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def record_digest(columns: Sequence[Column]) -> Column:
    """Digest of one row: each value as its byte count, a colon and its text, or ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``spot``, a row's place from 0 in its tree, and ``size``, the tree's rows.

    Rows are range-partitioned by tree and order, so a tree of any size is
    spread over many tasks.  They are numbered where they lie; what lies in
    earlier ranges is added from one row for each tree and range.
    """
    n = shuffle_partitions(rows.sparkSession)
    keys = ["tree", *order]
    run = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    rows = stored(rows.select("*", F.spark_partition_id().alias("part"), run.alias("run")), "leaves")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("run").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = rows.join(parts, ["tree", "part"]).withColumn("spot", F.col("run") + F.col("shift"))
    return placed.drop("part", "run", "shift")


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """The level above: each run's digest, and in ``run`` the digests that it was made of."""
    slot = F.col("spot") % arity
    first = F.col("spot").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("spot") - slot
    siblings = nodes.where(slot > 0).select("tree", first.alias("spot"), F.struct(slot.alias("slot"), "digest").alias("sibling"))
    joined = nodes.where(slot == 0).join(siblings, ["tree", "spot"], "left")
    runs = joined.groupBy("tree", "spot").agg(
        F.first("size").alias("size"), F.first("digest").alias("own"), F.sort_array(F.collect_list("sibling")).alias("siblings")
    )
    run = F.concat("own", F.array_join("siblings.digest", ""))
    runs = runs.select("tree", F.expr(f"spot div {arity}").alias("spot"), F.ceil(F.col("size") / arity).alias("size"), run.alias("run"))
    return runs.withColumn("digest", digest(F.col("run")))


def _grown(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, leaves first.  A tree ends at the level where it has one node."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1].where("size > 1"), arity), "level"))
        most = -(-most // arity)
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with what leads from each to the top.

    ``tops`` has ``(tree, proof, subroot, root)`` for each tree.  Works from
    the top level down, so that the long proofs meet the many leaves once.
    """
    carried, above = ["proof", "subroot", "root"], None
    for level in reversed(levels):
        found = level.where("size = 1").join(tops, "tree")
        if above is not None:
            slot = (F.col("spot") % arity).cast("int")
            step = F.struct(
                F.substring("family", F.lit(1), slot * WIDTH).alias("left"),
                F.substring("family", (slot + 1) * WIDTH + 1, F.lit(arity * WIDTH)).alias("right"),
            )
            parents = above.select("tree", F.col("spot").alias("parent"), F.col("run").alias("family"), *carried)
            low = level.where("size > 1").withColumn("parent", F.expr(f"spot div {arity}")).join(parents, ["tree", "parent"])
            found = found.unionByName(low.withColumn("proof", F.concat(F.array(step), "proof")).select(found.columns))
        above = found
    return above


def manifest(rows: DataFrame, order: str, group: str, arity: int = 8) -> DataFrame:
    """Commit to all rows; each gets its ``subroot``, the ``root`` and its ``proof``.

    ``rows`` has the column ``leaf``, as :func:`record_digest` gives it; other
    columns are kept.  Leaves stand in ascending ``order`` in the tree of their
    ``group``; groups stand in bytewise order, null first.  Runs of ``arity``
    nodes, the last one perhaps shorter, become one node until one is left.
    ``proof`` lists, from leaf to root, the digests to the ``left`` and
    ``right`` of the node in its run.

    Null order values come first; rows that are equal in order stand by their
    digests, so row order and partitioning change nothing.  Repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    if arity < 2:
        raise ValueError("arity must be 2 or more")
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("kept")
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col("leaf").alias("digest"), kept)
    levels = _grown(_placed(leaves, ["place", "digest"]).drop("place"), arity)
    roots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest"))
    one = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    crown = _grown(_placed(one, ["name"]), arity)
    none = F.array().cast("array<struct<left:string,right:string>>")
    top = crown[-1].where("size = 1").select("tree", none.alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _proved(crown, top, arity).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    tops = stored(tops, "subroots")
    return _proved(levels, tops, arity).select("kept.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; it differs if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings_of(proof: Column) -> Column:
    """All digests of a proof, joined: each run's left to right, from leaf to root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
