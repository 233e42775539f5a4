"""Packing of documents into windows of fixed length with a steady mix of sources.

Each source is a queue of tokens.  Every window takes from every queue its
target share, in deficit round-robin: what rounding withholds from a queue is
carried to later windows, so its total never falls a token behind.  Because the
amount served up to any window follows from the shares alone, every document
finds its windows by arithmetic, and all partitions agree without talking.
A window can serve only so many queues, so the smallest sources are first mixed
in the same way into a common queue.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import map_arrow, slices, stored

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids one worker keeps at hand.
CACHED_WORDS = 400_000
#: Text that the vocabulary has as one token of its own, numbered after all others.
END_OF_TEXT = "<|endoftext|>"


class WordCache(dict):
    """Token ids of words with their leading blank, as packed 16-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = np.array([len(ranks)], "<u2").tobytes()

    def pack(self, text: str) -> bytes:
        return np.array(self.encoder.encode_ordinary(text), "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.pack(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return self.end_of_text.join(map(self._encode_plain, text.split(END_OF_TEXT)))

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text in which no token stands for itself.

        A blank between two characters that are not white space always starts a
        new piece, so such texts are encoded word by word from the cache.
        """
        first, *rest = text.split(" ")
        if not all(rest) or any(w[0].isspace() or w[-1].isspace() for w in rest) or first[-1:].isspace():
            return self.pack(text)
        return self.pack(first) + b"".join(map(self.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte-level vocabulary file: one base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def tokenized(docs: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str, source_col: str, end_id: int = 0) -> DataFrame:
    """Stored token ids of every document, followed by ``end_id``.

    ``part`` and ``start`` place the document in its source's queue: the task
    that read it, and the tokens of the same source before it in that task.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([end_id], "<u2").tobytes()

    def run(batches):
        cache, served = WordCache(sent.value), {}
        part_id = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [cache.encode(t or "") + end for t in part.column("text").to_pylist()]
                sizes, starts = [len(x) // 2 for x in ids], []
                for source, size in zip(part.column("source").to_pylist(), sizes):
                    starts.append(served.get(source, 0))
                    served[source] = starts[-1] + size
                columns = [part.column("id"), part.column("source"), pa.array([part_id] * len(ids), pa.int64())]
                columns += [pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "start", "n", "ids"])

    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), source.alias("source"), F.col(text_col).cast("string").alias("text"))
    return stored(map_arrow(rows, run, "doc_id bigint, source string, part bigint, start bigint, n bigint, ids binary"), "token-ids")


class Schedule:
    """How many tokens of each queue the windows before any window hold.

    Up to ``switch`` windows follow the target weights; then some queue would
    run dry, and the others go on in proportion to what they have left.  In
    both phases the largest queue takes up the rounding of the others.
    """

    def __init__(self, sizes: list[int], window: int, weights: list[int] | None = None):
        self.window, self.total = window, sum(sizes)
        self.phases = []  # first window, served before it, weights
        served, self.switch = [0] * len(sizes), 0
        if weights and sum(weights):
            share = sum(weights)
            full = [max(0, n - len(sizes)) * share // (w * window) for n, w in zip(sizes, weights) if w]
            self.switch = max(0, min(full) - 1)
            self.phases.append((0, served, weights))
            served = [self._from(self.phases[0], q, np.array([self.switch], object))[0] for q in range(len(sizes))]
        self.phases.append((self.switch, served, [n - s for n, s in zip(sizes, served)]))

    def _from(self, phase, queue: int, windows: np.ndarray) -> np.ndarray:
        first, served, weights = phase
        total = sum(weights)
        tokens = (windows - first) * self.window
        if phase is self.phases[-1] and self.switch == first:
            tokens = np.minimum(tokens, total)
        part = lambda q: tokens * weights[q] // max(total, 1)
        largest = weights.index(max(weights))
        if queue != largest:
            return served[queue] + part(queue)
        return served[queue] + tokens - sum(part(q) for q in range(len(weights)) if q != largest)

    def before(self, queue: int, windows: np.ndarray) -> np.ndarray:
        """Tokens of ``queue`` in the windows before each of ``windows``."""
        exact = self.total * max(self.total, self.window * 2) < 1 << 62
        windows = windows.astype(np.int64 if exact else object)
        last = self._from(self.phases[-1], queue, np.maximum(windows, self.switch))
        if len(self.phases) == 1:
            return last.astype(np.int64)
        return np.where(windows < self.switch, self._from(self.phases[0], queue, windows), last).astype(np.int64)

    def window_of(self, queue: int, tokens: np.ndarray) -> np.ndarray:
        """The windows that hold the given tokens of ``queue``."""
        low = np.zeros(len(tokens), np.int64)
        high = np.full(len(tokens), -(-self.total // self.window))
        while (high - low > 1).any():
            middle = (low + high) // 2
            there = self.before(queue, middle) <= tokens
            low, high = np.where(there, middle, low), np.where(there, high, np.maximum(middle, low + 1))
        return low

    def pieces(self, queue: int, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pieces of runs of tokens: run number, window, offset there, begin and end in the run."""
        first, last = self.window_of(queue, starts), self.window_of(queue, starts + sizes - 1)
        counts = last - first + 1
        run = np.repeat(np.arange(len(starts)), counts)
        windows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[run]
        opened, closed = self.before(queue, windows), self.before(queue, windows + 1)
        begins, ends = np.maximum(opened, starts[run]), np.minimum(closed, (starts + sizes)[run])
        ahead = begins - opened
        for q in range(queue):
            ahead += self.before(q, windows + 1) - self.before(q, windows)
        filled = ends > begins
        return tuple(x[filled] for x in (run, windows, ahead, begins - starts[run], ends - starts[run]))


def mixed(sizes: dict[str, int], window: int, targets: dict[str, int] | None = None) -> dict[str, list[tuple[Schedule, int]]]:
    """Each source's way into the windows: the schedules that mix it, innermost first, and its queue in each.

    A window has room for ``sqrt(window)`` queues that are served without
    falling behind.  If there are more sources, the smallest are mixed into one
    queue, again and again, so a source passes few schedules even among many.
    """
    most = max(2, math.isqrt(window))
    ways = {name: [] for name in sizes}
    queues = [((targets or {}).get(name, 0), n, name, [name]) for name, n in sizes.items()]
    heapq.heapify(queues)
    take = (len(queues) - 2) % (most - 1) + 2  # so that the last schedule is full
    while queues:
        some = [heapq.heappop(queues) for _ in range(min(take, len(queues)))]
        weights, counts, names, members = zip(*some)
        schedule = Schedule(list(counts), window, list(weights) if targets else None)
        for queue, sources in enumerate(members):
            for name in sources:
                ways[name].append((schedule, queue))
        if queues:
            heapq.heappush(queues, (sum(weights), sum(counts), names[0], sum(members, [])))
        take = most
    return ways


def placed_runs(way: list[tuple[Schedule, int]], starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """As :meth:`Schedule.pieces`, through all schedules of a source."""
    runs, begins = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for schedule, queue in way:
        own, windows, offsets, opened, closed = schedule.pieces(queue, starts, sizes)
        runs, begins, sizes = runs[own], begins[own] + opened, closed - opened
        starts = windows * schedule.window + offsets
    return runs, windows, offsets, begins, begins + sizes


def pack(
    docs: DataFrame,
    ranks_path: str,
    window: int = 1024,
    targets: dict[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    with_ids: bool = False,
) -> DataFrame:
    """Cut all documents into pieces and place them in windows of ``window`` tokens.

    ``targets`` weighs the sources; without it each window has the mix of the
    whole corpus.  Every source is served all along; one too small for a token
    in each window saves up its share.  The size of each source passes through the driver.
    All windows are full but the last.  Returns
    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` and,
    with ``with_ids``, the packed 16-bit ``ids``.  A null text is empty and has
    its end token only; null sources form a source; an empty table gives an
    empty result.
    """
    tokens = tokenized(docs, read_ranks(ranks_path), id_col, text_col, source_col)
    sizes = {r["source"]: r["n"] for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    ways = docs.sparkSession.sparkContext.broadcast(mixed(sizes, window, targets))
    # Where the tokens of each task begin in the queue of their source.
    heads = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("source").orderBy("part")
    heads = stored(heads.select("source", "part", (F.sum("n").over(order) - F.col("n")).alias("head")), "queue-heads")
    placed = tokens.join(heads, ["source", "part"]).select("doc_id", (F.col("head") + F.col("start")).alias("at"), "n", "ids", "source")

    def run(batches):
        for batch in batches:
            doc, at, n = (c.to_numpy() for c in batch.columns[:3])
            source = batch.column("source").dictionary_encode()
            order = np.argsort(source.indices.to_numpy(), kind="stable")
            ends_of = np.cumsum(np.bincount(source.indices.to_numpy(), minlength=len(source.dictionary)))
            for name, rows in zip(source.dictionary.to_pylist(), np.split(order, ends_of[:-1])):
                own, windows, offsets, begins, ends = placed_runs(ways.value[name], at[rows], n[rows])
                own = rows[own]
                ids, sums, held = [], [], -1
                for row, begin, end in zip(own.tolist(), begins.tolist(), ends.tolist()):
                    if row != held:
                        held, packed = row, batch.column("ids")[row].as_py()
                        wide = np.frombuffer(packed, "<u2").astype("<u4").tobytes()
                    sums.append(zlib.crc32(wide[4 * begin : 4 * end]))
                    if with_ids:
                        ids.append(packed[2 * begin : 2 * end])
                columns = doc[own], begins, ends - begins, np.array(sums, np.int64), n[own], windows, offsets
                arrays = [pa.array(c) for c in columns] + [pa.array(ids, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(arrays, names_out)

    names_out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in names_out)
    return map_arrow(placed, run, schema)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
