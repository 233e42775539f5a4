"""Helpers shared by the operators: stored tables, tokens, connected groups."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import output_dir, ship_package

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Where each stored table lies.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The table cuts the lineage, survives the loss of executors, and its known
    size lets Spark choose the join.  What was shuffled for it is no longer
    needed then; Spark deletes such files once the driver has collected its
    garbage, which could otherwise be long after the disks are full.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote, once all that was made from them is stored too."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def map_arrow(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """Cut an Arrow batch so that a slice's texts take ``most_bytes``, or are one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of each text with A-Z lower-cased, and how many each text has.

    Words are runs without white space; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    filled = pc.not_equal(flat, "")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    keep = filled.to_numpy(zero_copy_only=False)
    return flat.filter(filled), np.bincount(owner[keep], minlength=len(texts))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: ``(id, component)``.

    ``links`` has two bigint columns ``a`` and ``b``.  Alternates large-star
    and small-star steps, which need a logarithmic number of rounds and never
    bring the links of one id together in one task: only the least neighbour
    of each id is gathered, by a partial aggregate.  Files of links are small
    for their rows, so no join may broadcast them by size.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least.hint("merge"), "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        large = large.where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").select(F.explode(F.array(a, b)).alias("a"), F.col("m").alias("b"))
        edges, old = stored(small.where(a != b).distinct(), "links"), edges
        discard(old)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(b.alias("id")).distinct()
    return edges.select(a.alias("id"), b.alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
