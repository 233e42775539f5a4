"""Long passages that repeat across documents, found by recompression.

Each text's words are named, then runs of one word, then round by round pairs of
neighbours.  A name is a hash of what it stands for, so it means the same in
every task, and which neighbours are paired depends on their names alone.
Equal passages therefore hold equal symbols inside, whatever stands around
them.  Documents meet at shared high-level symbols instead of at every word,
and what surrounds those symbols is then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import discard, map_arrow, slices, stored

#: Rounds of pairing.  A round shortens a text by about a quarter.
ROUNDS = 6
#: Words parsed at a time.
CHUNK = 1 << 18
#: Text bytes read at a time.
SLICE = 1 << 20

_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[2]
    return x ^ (x >> np.uint64(29))


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and how many each text has; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    ends = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]
    filled = pc.not_equal(words, "")
    before = np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))]
    return words.filter(filled), np.diff(before[ends])


def names(words: pa.Array) -> np.ndarray:
    """A 64-bit name for each word; never 0, which marks the end of a text."""
    coded = words.dictionary_encode()
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    digests = np.fromiter((xxhash.xxh3_64_intdigest(x) | 1 for x in known), np.uint64, len(known))
    return digests[coded.indices.to_numpy()]


class Passages:
    """128-bit digests of any passages of a word sequence, each in constant time."""

    def __init__(self, words: np.ndarray):
        n, self.sums, self.scales = len(words), [], []
        for base, own in zip(_BASES, (words, _mixed(words))):
            powers = np.full(n + 1, base, np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * powers[:n], dtype=np.uint64)]))
            inverse = np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
            inverse[0] = 1
            self.scales.append(np.multiply.accumulate(inverse))

    def digests(self, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        return [_mixed((s[end] - s[start]) * scale[start]).view(np.int64) for s, scale in zip(self.sums, self.scales)]


def symbols(line: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Symbols of each level over a line of names, in which a 0 stands before and after each text.

    A level is ``(name, left, right)``.  ``left`` and ``right`` bound the words
    that decide that the symbol stands there; equal words give an equal symbol.
    """
    at = np.arange(len(line))
    word = line != 0
    levels = [(line[word], at[word], at[word] + 1)]
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | ~word[1:]])
    length = np.diff(np.r_[first, len(line)])
    # A run ends where its neighbours differ, so these decide as well.
    name, left, right = line[first], np.maximum(first - 1, 0), first + length + 1
    long = length > 1
    name = np.where(long, _mixed(name + length.astype(np.uint64) * _ODD[0]) | np.uint64(1), name)
    levels.append((name[long], left[long], right[long]))
    for turn in range(1, ROUNDS + 1):
        word = name != 0
        opens = word & ((name >> np.uint64(turn)) & np.uint64(1) == 1)
        closes = word & ~opens
        paired = np.flatnonzero(opens[:-1] & closes[1:])
        # A symbol that stays alone does so because of the neighbour that it could have joined.
        wide_left, wide_right = left.copy(), right.copy()
        wide_left[1:] = np.where(closes[1:], left[:-1], left[1:])
        wide_right[:-1] = np.where(opens[:-1], right[1:], right[:-1])
        wide_left[paired], wide_right[paired] = left[paired], right[paired + 1]
        new = name.copy()
        new[paired] = _mixed(name[paired] * _ODD[0] + _mixed(name[paired + 1]) * _ODD[1]) | np.uint64(1)
        levels.append((new[paired], wide_left[paired], wide_right[paired]))
        stays = np.ones(len(name), bool)
        stays[paired + 1] = False
        name, left, right = new[stays], wide_left[stays], wide_right[stays]
    return levels


def anchored(line: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Group the windows of a line by the symbol that they choose.

    Of the symbols that its own words decide, a window takes the highest level
    and there the least name, mixed anew; equal windows thus choose equal symbols,
    and neighbours mostly the same one.  Gives, for each run of neighbouring
    windows with one choice, its first window, their number and the symbol's name.
    """
    ends = np.flatnonzero(line == 0)
    at = np.arange(len(line))
    free = np.diff(np.r_[-1, ends, len(line)])
    until = np.repeat(np.r_[ends, len(line)], free)[: len(line)]
    starts = at[until - at >= window]
    choice, name = np.full(len(starts), -1), []
    todo, base = np.arange(len(starts)), 0
    for own, left, right in reversed(symbols(line)):
        fits = right - left <= window
        own, left, right = own[fits], left[fits], right[fits]
        if len(own) and len(todo):
            first = np.searchsorted(left, starts[todo])
            last = np.searchsorted(right, starts[todo] + window, "right") - 1
            found = first <= last
            first, last = first[found], last[found]
            order = _mixed(own)
            best, least = first.copy(), order[first]
            for step in range(1, int((last - first).max(initial=0)) + 1):
                at = np.minimum(first + step, last)
                less = order[at] < least
                best[less], least[less] = at[less], order[at[less]]
            choice[todo[found]] = base + best
            todo = todo[~found]
            name.append(own)
            base += len(own)
    if not len(starts):
        return starts, starts, np.empty(0, np.int64)
    first = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (np.diff(starts) > 1)])
    return starts[first], np.diff(np.r_[first, len(starts)]), np.concatenate(name)[choice[first]].view(np.int64)


def _sections(batches, window: int):
    """``(doc, tag, start, windows, symbol, a, b)`` for each run of windows."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            words, counts = split(part.column("text"))
            ends, name = np.cumsum(counts), names(words)
            for low in range(0, len(name), CHUNK):
                # Windows that begin in this chunk end in its overlap with the next.
                own = name[low : low + CHUNK + window - 1]
                cuts = np.unique(np.r_[0, ends[(ends > low) & (ends < low + len(own))] - low, len(own)])
                start, number, symbol = anchored(np.insert(own, cuts, 0), window)
                start = start - np.searchsorted(cuts + np.arange(len(cuts)), start)
                a, b = Passages(own).digests(start, start + number + window - 1)
                doc = np.searchsorted(ends, start + low, "right")
                start = start + low - (ends - counts)[doc]
                columns = [part.column(c).take(pa.array(doc)) for c in ("doc", "tag")]
                columns += [pa.array(start.astype(np.int32)), pa.array(number.astype(np.int32)), *map(pa.array, (symbol, a, b))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "tag", "start", "windows", "symbol", "a", "b"])


def _lists(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Owner, start and number of windows of every listed section."""
    flat = column.flatten()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    start, number = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return np.repeat(np.arange(len(column)), lengths), start, number


def _windows(batches, window: int):
    """``(a, b, doc, tag, start)`` for each window of the listed sections."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            words, counts = split(part.column("text"))
            owner, start, number = _lists(part.column("sections"))
            nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            owner, start = np.repeat(owner, number), np.repeat(start, number) + nth
            flat = start + (np.cumsum(counts) - counts)[owner]
            a, b = Passages(names(words)).digests(flat, flat + window)
            columns = [pa.array(a), pa.array(b), *(part.column(c).take(pa.array(owner)) for c in ("doc", "tag")), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "doc", "tag", "start"])


def _kept(batches, window: int):
    """``(doc_id, n_words, n_removed, kept)`` with the listed sections' words left out."""
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            words, counts = split(part.column("text"))
            ends = np.r_[0, np.cumsum(counts)]
            owner, start, number = _lists(part.column("sections"))
            start = start + ends[owner]
            edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + number + window - 1, minlength=len(words) + 1)
            keep = np.cumsum(edges)[:-1] == 0
            left = np.r_[0, np.cumsum(keep)][ends]
            lists = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(keep)))
            columns = [part.column("doc_id"), *map(pa.array, (counts, counts - np.diff(left))), pc.binary_join(lists, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def repeated_sections(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``window`` words or more that also stand in a document with a smaller id.

    Returns ``(doc, tag, start, windows)``: ``windows`` neighbouring passages of
    ``window`` words, the first at word ``start``.  Words are compared as they
    are.  A null id counts as larger than all others; rows with equal ids do
    not judge each other.  ``tag`` tells such rows apart.
    """
    rows = _keyed(docs, id_col, text_col)
    found = map_arrow(rows, lambda batches: _sections(batches, window), "doc bigint, tag int, start int, windows int, symbol bigint, a bigint, b bigint")
    found = stored(found, "sections")
    # One row for each distinct section, however many documents share it.
    distinct = found.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.first("symbol").alias("symbol"))
    sections = stored(distinct, "distinct-sections")
    # A symbol that stands in different sections may mark a repeat that ends within them.
    met = sections.groupBy("symbol").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    distinct = sections.join(met, "symbol", "left").select("a", "b", "first", (F.col("first") < F.col("last")).alias("shared"), F.col("most").isNotNull().alias("open"))
    judged = stored(found.drop("symbol").join(distinct.where("shared or open"), ["a", "b"]).where("first < doc or open").drop("a", "b"), "judged-sections")
    discard(found, sections)
    whole = judged.where("first < doc").select("doc", "tag", "start", "windows")
    listed = _listed(judged.where("first = doc"))
    singles = map_arrow(rows.join(listed, ["doc", "tag"]), lambda batches: _windows(batches, window), "a bigint, b bigint, doc bigint, tag int, start int")
    singles = stored(singles, "windows")
    least = singles.groupBy("a", "b").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    parts = singles.join(least.drop("most"), ["a", "b"]).where("least < doc").select("doc", "tag", "start", F.lit(1).alias("windows"))
    return whole.unionByName(parts)


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1))
    text = F.col(text_col).cast("string")
    return docs.select(doc.alias("doc"), F.hash(text).alias("tag"), text.alias("text"), *more)


def _listed(sections: DataFrame) -> DataFrame:
    """One row for each document that has sections; they are bounded by its own length."""
    return sections.groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "windows")).alias("sections"))


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that an earlier document has too.

    Returns ``(doc_id, n_words, n_removed, kept)``; ``kept`` has the remaining
    words joined by one blank.  Passages are judged on the texts as they came.
    Null, empty and short texts lose nothing; repeated rows give repeated results.
    """
    sections = _listed(repeated_sections(docs, window, id_col, text_col))
    rows = _keyed(docs, id_col, text_col, F.col(id_col).alias("doc_id")).join(sections, ["doc", "tag"], "left")
    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(rows, lambda batches: _kept(batches, window), f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
