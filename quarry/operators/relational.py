"""Relational helpers where Spark's built-ins need a small twist."""

from __future__ import annotations

import contextlib
import itertools
import re
import subprocess
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def split_rows(df: DataFrame, predicates: Mapping[str, Column], otherwise: str = "otherwise") -> dict[str, DataFrame]:
    """Route rows to named outputs: each output keeps the rows its predicate
    holds for, and rows no predicate holds for (null included) go to
    ``otherwise``."""
    out = {name: df.filter(F.coalesce(p, F.lit(False))) for name, p in predicates.items()}
    none = F.lit(True)
    for p in predicates.values():
        none = none & ~F.coalesce(p, F.lit(False))
    out[otherwise] = df.filter(none)
    return out


def attach_group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Give each row the aggregates of its group (a window over the group)."""
    w = Window.partitionBy(*keys)
    return df.withColumns({name: agg.over(w) for name, agg in aggs.items()})


def collect_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str = "bag") -> DataFrame:
    """Each group with its rows' projection as a sorted array of structs."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(out))


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(n)


def pipe_through(df: DataFrame, command: Sequence[str], schema: str, sep: str = "\t") -> DataFrame:
    """Send each partition through an external program as ``sep``-separated
    lines and read its output lines back with ``schema``.

    The program must be installed on every executor; a non-zero exit fails
    the task.  Nulls are sent as empty fields, and separators and line feeds
    inside a value as blanks.  Empty fields come back as nulls.
    """
    spark = df.sparkSession
    cols = df.columns

    def lines(rows):
        for r in rows:
            yield sep.join("" if r[c] is None else str(r[c]).replace(sep, " ").replace("\n", " ") for c in cols)

    def run(part):
        first = next(part := lines(part), None)
        if first is None:
            return
        with subprocess.Popen(list(command), stdin=subprocess.PIPE, stdout=subprocess.PIPE) as program:

            def feed():
                with contextlib.suppress(BrokenPipeError), program.stdin as sink:
                    sink.writelines(f"{line}\n".encode() for line in itertools.chain([first], part))

            # Written from a thread while the output is read, so neither is held whole.
            feeder = threading.Thread(target=feed)
            feeder.start()
            for line in program.stdout:
                yield line.decode().removesuffix("\n")
            feeder.join()
        if program.returncode:
            raise subprocess.CalledProcessError(program.returncode, list(command))

    text = spark.createDataFrame(df.rdd.mapPartitions(run).map(lambda s: (s,)), "value string")
    fields = F.split("value", re.escape(sep))
    return text.select(*[
        F.nullif(F.get(fields, F.lit(i)), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(StructType.fromDDL(schema))
    ])
