"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ
in few bits.  To find all pairs within a bit distance, each fingerprint is
mapped to its bit counts per two-bit segment.  The Manhattan distance of two
such vectors never exceeds the bit distance, so close fingerprints lie in a
common cell of a grid over these counts.  Candidates within a cell are then
verified on the fingerprints themselves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import connected_components, map_arrow, slices, stored

#: Low bit of each of the 32 two-bit segments.
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that one task compares at a time.
CELL_BLOCK = 50_000
#: Cells up to this size are compared pair by pair, larger ones by search from member to member.
SMALL_CELL = 12


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, bits)``: the 64-bit fingerprint of each text, as a bigint.

    A-Z are lower-cased, words are runs without white space, and each run of
    ``shingle`` words counts as often as it occurs.  A shorter text is one
    shingle.  Null, empty and blank texts get fingerprint zero.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                bits = [_fingerprint(t, shingle) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits, pa.int64())], ["id", "bits"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(rows, run, "id bigint, bits bigint")


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, packed in two bits each."""
    high = F.shiftrightunsigned(bits, 1)
    one = bits.bitwiseXOR(high).bitwiseAND(F.lit(LOW_BITS))
    two = bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return one.bitwiseOR(F.shiftleft(two, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def cell_masks(max_distance: int) -> list[int]:
    """Segment groups that define the grids for a distance.

    The segments form ``2 * max_distance`` groups.  Vectors within the distance
    differ in at most ``max_distance`` groups, so they agree in one of the
    combinations of the others.
    """
    groups = max(1, min(2 * max_distance, 32))
    edges = [round(i * 32 / groups) * 2 for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, groups - max_distance if max_distance else 1)]


def _groups_of(bits: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the smallest id of each connected group to its members.

    Searches from member to member over what is not reached yet, so that a
    dense group takes few passes instead of one for each pair.
    """
    left = np.arange(len(bits))
    sources, targets = [], []
    while len(left):
        reached, todo = [left[:1]], [int(left[0])]
        left = left[1:]
        while todo and len(left):
            near = np.bitwise_count(bits[left] ^ bits[todo.pop()]) <= most
            if near.any():
                found = left[near]
                reached.append(found)
                todo.extend(found.tolist())
                left = left[~near]
        members = ids[np.concatenate(reached)]
        if len(members) > 1:
            first = members.min()
            rest = members[members != first]
            sources.append(np.full(len(rest), first))
            targets.append(rest)
    if not sources:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(sources), np.concatenate(targets)


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts."""
    low = np.uint64(LOW_BITS)
    differ = a ^ b
    one, two = differ & low, (differ >> np.uint64(1)) & low
    return np.bitwise_count(one) + 2 * np.bitwise_count(two & ~one)


def _link_cells(max_distance: int):
    """Links within cells, from rows sorted by cell."""

    def link(cells, counts, bits, ids):
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(cells)])
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        out = []
        for shift in range(1, min(SMALL_CELL, len(cells))):
            same = np.flatnonzero((cells[shift:] == cells[:-shift]) & small[shift:])
            if not len(same):
                break
            same = same[_manhattan(counts[same], counts[same + shift]) <= max_distance]
            same = same[np.bitwise_count(bits[same] ^ bits[same + shift]) <= max_distance]
            out.append((ids[same], ids[same + shift]))
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            out.append(_groups_of(bits[start : start + size], ids[start : start + size], max_distance))
        return out

    def run(batches):
        rest = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            new = [new[0], *(x.view(np.uint64) for x in new[1:3]), new[3]]
            rest = [np.concatenate(x) for x in zip(rest, new)] if rest else new
            if not len(rest[0]):
                continue
            # The last cell may go on in the next batch.
            cut = int(np.searchsorted(rest[0], rest[0][-1]))
            if cut:
                for a, b in link(*(x[:cut] for x in rest)):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                rest = [x[cut:] for x in rest]
        if rest:
            for a, b in link(*rest):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row ``(id, bits)`` for each distinct fingerprint.  The
    links span the same connected groups as all close pairs, but a group of n
    members yields in the order of n links, not n squared.  Cells of more than
    ``CELL_BLOCK`` members are dealt out in pairs of blocks, so no task holds a
    whole large cell.
    """
    masks = cell_masks(max_distance)
    counts = segment_counts(F.col("bits"))
    grids = F.array(*(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    rows = prints.select("id", "bits", counts.alias("counts"), F.explode(grids).alias("cell"))
    shared = rows.groupBy("cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / CELL_BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    rows = (
        rows.join(shared.hint("merge"), "cell")  # many times the size of its file, so not to be broadcast
        .select("cell", "counts", "bits", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "counts", "bits", "id")
    )
    rows = rows.repartition("cell").sortWithinPartitions("cell")
    return map_arrow(rows, _link_cells(max_distance), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``(doc_id, fingerprint, component_id)``: sixteen hexadecimal digits
    and the smallest document id reachable over fingerprints that differ in at
    most ``max_distance`` bits.  Texts without words share fingerprint zero and
    are linked like any others.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, max_distance))
    named = distinct.join(groups.hint("merge"), "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named.hint("merge"), "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
