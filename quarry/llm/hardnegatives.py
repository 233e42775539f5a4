"""Hard negatives for contrastive training: close vectors that carry another label.

The vectors are indexed by a multiway tree in the manner of GNAT.  Each node has
a few split points, and a vector belongs to the nearest of them, so hyperplanes
part the subtrees.  Each split point knows how near and how far the vectors of
every sibling subtree lie.  A search asks for scores within a window, which is a
ring around its vector; a subtree whose distances cannot meet the ring is left
out.  What remains is compared exactly, in leaves that Spark deals out.

For distances to follow from inner products, each vector gets one more component
that makes all of them equally long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import map_arrow, stored

#: Split points of a node, levels of nodes, and vectors that one task compares at a time.
ARITY, DEPTH, BLOCK = 16, 3, 8192
#: Vectors that split points are chosen from.
SAMPLE = 4096
_MOST = 1 << 62


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Tree:
    """Split points, and the distances from each to the vectors of its siblings' subtrees.

    A child is the number of a node, or ``~leaf``.
    """

    def __init__(self, sample: np.ndarray, total: int, longest: float):
        self.width, self.longest, self.leaves = sample.shape[1], longest, 0
        self.points, self.children, self.near, self.far = [], [], [], []
        lifted = self.lifted(sample)
        self.root = self._grown(lifted, total / max(1, len(sample)), DEPTH)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that makes them equally long."""
        rows = rows.astype(np.float64)
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows * rows).sum(axis=1), 0))])

    def _grown(self, rows: np.ndarray, share: float, depth: int) -> int:
        if not depth or len(rows) * share <= BLOCK or len(rows) < 2 * ARITY:
            self.leaves += 1
            return ~(self.leaves - 1)
        chosen = [0]
        nearest = _distances(rows, rows[:1])[:, 0]
        while len(chosen) < ARITY and nearest.max() > 0:
            # Among the first rows only, so that split points are far apart but not all outliers.
            chosen.append(int(nearest[: 3 * ARITY].argmax()) if nearest[: 3 * ARITY].max() > 0 else int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            return self._grown(rows, share, 0)
        node, points = len(self.points), rows[chosen]
        self.points.append(points)
        self.children.append([])
        self.near.append(np.full((len(points),) * 2, np.inf))
        self.far.append(np.full((len(points),) * 2, -np.inf))
        branch = _distances(rows, points).argmin(axis=1)
        self.children[node] = [self._grown(rows[branch == j], share, depth - 1) for j in range(len(points))]
        return node

    def placed(self, rows: np.ndarray, visit=None) -> np.ndarray:
        """The leaf of each lifted row; ``visit`` gets every node with the distances measured there."""
        leaf, todo = np.zeros(len(rows), np.int32), [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                leaf[at] = ~node
            elif len(at):
                far = _distances(rows[at], self.points[node])
                branch = far.argmin(axis=1)
                if visit:
                    visit(node, far, branch)
                todo += [(child, at[branch == j]) for j, child in enumerate(self.children[node])]
        return leaf

    def reached(self, asks: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ask and leaf that can hold inner products from ``low`` to ``high``."""
        square = (asks.astype(np.float64) ** 2).sum(axis=1) + self.longest
        slack = 1e-6 * np.sqrt(self.longest + 1)
        inner = np.sqrt(np.maximum(square - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(square - 2.0 * low, 0)) + slack
        found, todo = [(np.empty(0, np.int64),) * 2], [(self.root, np.arange(len(asks)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                found.append((at, np.full(len(at), ~node)))
            elif len(at):
                away = np.sqrt(np.maximum(square[at, None] - 2 * asks[at] @ self.points[node][:, :-1].T, 0))[:, :, None]
                near, far = self.near[node], self.far[node]
                meets = (np.maximum(near - away, away - far) <= outer[at, None, None]) & (away + far >= inner[at, None, None])
                meets = meets.all(axis=1)
                todo += [(child, at[meets[:, j]]) for j, child in enumerate(self.children[node])]
        return tuple(np.concatenate(x) for x in zip(*found))


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, equal ones in their order."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _compared(width: int, k: int, same: bool):
    """Compare asks with the vectors of their block, which come before them."""

    def run(batches):
        block, own, parts = None, None, []
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "block", "asks")]).astype(np.int64)
            edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                rows = _matrix(part.column("x"), width)
                if tuple(keys[start, :2]) != block:
                    block, own, parts = tuple(keys[start, :2]), None, []
                if not keys[start, 2]:
                    parts.append((ids, labels, rows))
                    continue
                if own is None and parts:
                    own = [np.concatenate(x) for x in zip(*parts)]
                    order = np.argsort(own[0], kind="stable")
                    own = [x[order] for x in own]
                if own is None:
                    continue
                yield answers(own, ids, labels, rows, *(part.column(c).to_numpy(zero_copy_only=False) for c in ("goal", "low", "high")))

    def answers(own, ids, labels, rows, goals, low, high):
        _, first, which = np.unique(ids, return_index=True, return_inverse=True)
        exact = float(np.abs(own[2]).max(initial=1)) * float(np.abs(rows).max(initial=1)) * width < 1 << 52
        kind = np.float64 if exact else np.int64
        scores = (rows[first].astype(kind) @ own[2].astype(kind).T).astype(np.int64)
        found = []
        for i, row in enumerate(which):
            allowed = (scores[row] >= low[i]) & (scores[row] <= high[i]) & ((own[1] == labels[i]) == same) & (own[0] != ids[i])
            found.append(_best(scores[row], allowed, k))
        ask = np.repeat(np.arange(len(found)), [len(x) for x in found])
        at = np.concatenate(found)
        columns = [ids[ask], goals[ask], own[0][at], scores[which[ask], at]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "goal", "found", "score"])

    return run


class Index:
    """Vectors ``(id, label, x)`` dealt out to the leaves of a tree."""

    def __init__(self, rows: DataFrame):
        square = F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
        total, width, longest = rows.agg(F.count("*"), F.max(F.size("x")), F.max(square)).first()
        part = min(1.0, SAMPLE / max(1, total))
        sample = rows.select("x").sample(part, seed=1).limit(2 * SAMPLE).toArrow().column("x").combine_chunks()
        self.width = width or 1
        self.tree = tree = Tree(_matrix(sample, self.width), total, longest or 0.0)

        def place(batches):
            for batch in batches:
                leaf = tree.placed(tree.lifted(_matrix(batch.column("x"), tree.width)))
                yield batch.append_column("leaf", pa.array(leaf))

        def measure(batches):
            seen = {}

            def visit(node, far, branch):
                near, most = seen.setdefault(node, (np.full((far.shape[1],) * 2, np.inf), np.full((far.shape[1],) * 2, -np.inf)))
                for j in np.unique(branch):
                    near[:, j] = np.minimum(near[:, j], far[branch == j].min(axis=0))
                    most[:, j] = np.maximum(most[:, j], far[branch == j].max(axis=0))

            for batch in batches:
                tree.placed(tree.lifted(_matrix(batch.column("x"), tree.width)), visit)
            for node, (near, most) in seen.items():
                pairs = np.arange(near.size, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(near.size, node, np.int32)), *map(pa.array, (pairs, near.ravel(), most.ravel()))], ["node", "pair", "near", "far"])

        self.rows = stored(map_arrow(rows, place, "id bigint, label string, x array<bigint>, leaf int"), "placed-vectors")
        measured = map_arrow(self.rows, measure, "node int, pair int, near double, far double")
        # One row for each pair of siblings, at most ARITY ** 2 for each of the few nodes.
        for r in measured.groupBy("node", "pair").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            tree.near[r.node].flat[r.pair], tree.far[r.node].flat[r.pair] = r.near, r.far
        self.sizes = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))

    def _answers(self, asks: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best answers of each ask in the leaves that its rows name."""
        sizes = F.broadcast(self.sizes)  # at most ARITY ** DEPTH rows
        none = F.lit(None).cast("bigint")
        block = F.pmod(F.monotonically_increasing_id(), F.col("blocks"))
        rows = self.rows.join(sizes, "leaf").select("leaf", block.alias("block"), F.lit(0).alias("asks"), "id", "label", "x", *(none.alias(c) for c in ("goal", "low", "high")))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
        asks = asks.join(sizes, "leaf").select("leaf", every.alias("block"), F.lit(1).alias("asks"), "id", "label", "x", "goal", "low", "high")
        both = rows.unionByName(asks).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks")
        found = map_arrow(both, _compared(self.width, k, same), "id bigint, goal bigint, found bigint, score bigint")
        order = Window.partitionBy("id", "goal").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def search(self, asks: DataFrame, k: int, same: bool) -> DataFrame:
        """``(id, goal, found, score, rank)``: the ``k`` highest scores from ``low`` to ``high``.

        ``asks`` are rows of the index with ``goal``, which tells the windows
        of one vector apart, ``low`` and ``high``.  With ``same`` only vectors
        of the same label answer, else only those of others.  The asking
        vector's own leaf is searched first; its kth answer narrows the ring.
        """
        tree = self.tree
        near = self._answers(asks, k, same).where(F.col("rank") == k).select("id", "goal", F.col("score").alias("kth"))
        asks = asks.drop("leaf").join(stored(near, "first-answers"), ["id", "goal"], "left")
        asks = asks.withColumn("low", F.greatest("low", "kth")).drop("kth")

        def route(batches):
            for batch in batches:
                low, high = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
                ask, leaf = tree.reached(_matrix(batch.column("x"), tree.width), low, high)
                yield batch.take(pa.array(ask)).append_column("leaf", pa.array(leaf.astype(np.int32)))

        columns = ["id", "label", "x", "goal", "low", "high"]
        routed = map_arrow(asks.select(columns), route, "id bigint, label string, x array<bigint>, goal bigint, low bigint, high bigint, leaf int")
        return self._answers(routed, k, same)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    An anchor's positives are its ``positives`` best partners of the same
    label.  Negatives are the best ``negatives`` of another label that score
    from ``low`` to ``high`` percent of the positive.  A score is the inner
    product of vectors with components ``floor(scale * x)``; equal scores go to
    the smaller id.  Returns ``(anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)``.

    Rows without id or label, and vectors that are null or hold null or
    non-finite components take no part.  Of rows that share an id, the one with
    the least vector counts.  Shorter vectors end in zeros.  A positive without
    such negatives, or with a score below zero, gives no rows.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    x = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("bigint"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(~odd)
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.struct(x.alias("x"), F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    index = Index(rows.select("id", "label", "x"))
    anchors = stored(index.rows.join(rows.where("asks").select("id"), "id"), "anchors")
    whole = anchors.select("*", F.lit(0).cast("bigint").alias("goal"), F.lit(-_MOST).alias("low"), F.lit(_MOST).alias("high"))
    pairs = index.search(whole, positives, same=True)
    pairs = stored(pairs.select("id", F.col("found").alias("goal"), F.col("score").alias("positive_score")), "positives")
    least, most = F.ceil(F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100)
    asks = anchors.join(pairs, "id").select("id", "label", "x", "leaf", "goal", least.cast("bigint").alias("low"), most.cast("bigint").alias("high"))
    found = index.search(asks.where("low <= high"), negatives, same=False).join(pairs, ["id", "goal"])
    return found.select(
        F.col("id").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
