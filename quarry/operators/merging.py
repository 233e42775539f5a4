"""User aggregates whose partial states are merged across tasks.

Each task reduces its rows to one small state.  States are then merged in three
steps, so that no task ever holds those of a whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

#: Groups of states that each merging step leaves.
STEPS = (4096, 64, 1)


def merged_aggregate(
    df: DataFrame, start: Callable[[Iterator[pa.RecordBatch]], pa.Table], merge: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Aggregate all rows of ``df`` to one state with the columns of ``schema``.

    ``start`` turns a task's batches into a state, a table of any number of
    rows; ``merge`` turns the rows of several states into one state.  ``merge``
    must not depend on their order, as tasks end in any.
    """
    ship_package(df.sparkSession)

    def begin(batches):
        state = start(batches)
        slot = pa.array([TaskContext.get().partitionId()] * state.num_rows, pa.int32())
        yield from state.append_column("slot", slot).to_batches()

    def step(key, states):
        state = merge(states.drop_columns("slot"))
        return state.append_column("slot", pa.array([key[0].as_py()] * state.num_rows, pa.int32()))

    whole = f"{schema}, slot int"
    states = df.mapInArrow(begin, whole)
    for groups in STEPS:
        states = states.withColumn("slot", F.col("slot") % groups).groupBy("slot").applyInArrow(step, whole)
    return states.drop("slot")


def _trimmed(states: pa.Table, k: int) -> pa.Table:
    """Add up counts and keep ``k`` values at most.

    The (k+1)th highest count is taken off all counts, and what is left at
    zero goes.  That removes at least k+1 rows for each one that a count falls
    short, hence shortfalls stay below ``rows / (k + 1)`` in all.
    """
    summed = states.group_by("value").aggregate([("n", "sum")])
    values, counts = summed.column("value").combine_chunks(), summed.column("n_sum").to_numpy()
    own = values.is_valid().to_numpy(zero_copy_only=False)
    missed = int(counts[~own].sum())
    values, counts = values.filter(pa.array(own)), counts[own]
    if len(counts) > k:
        cut = int(np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1])
        kept = counts > cut
        values, counts, missed = values.filter(pa.array(kept)), counts[kept] - cut, missed + cut
    return pa.table({"value": pa.concat_arrays([values, pa.nulls(1, values.type)]), "n": np.append(counts, missed)})


def frequent_values(df: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """``(value, count, max_error)`` of the most frequent values, from summaries of ``k`` values.

    Null values are left out; N is the number of the others.  A value's true
    number of rows lies between ``count`` and ``count + max_error``, and
    ``max_error`` is below N / k, so every value with more than N / k rows is
    returned.  This holds for any order and split of the rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")

    def start(batches):
        state = pa.table({"value": pa.nulls(0, pa.string()), "n": pa.array([], pa.int64())})
        for batch in batches:
            new = pc.value_counts(batch.column(0))
            new = pa.table({"value": new.field("values"), "n": new.field("counts")})
            state = pa.concat_tables([state, new])
            if state.num_rows > 8 * k:
                state = _trimmed(state, k)
        return _trimmed(state, k)

    values = df.select(F.col(column).cast("string").alias("value")).where("value is not null")
    # The row without a value tells by how much counts can fall short.
    summary = merged_aggregate(values, start, lambda states: _trimmed(states, k), "value string, n bigint")
    return summary.groupBy().agg(
        F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", F.col("n").alias("count")))).alias("found"), F.max(F.when(F.col("value").isNull(), F.col("n"))).alias("max_error")
    ).select(F.inline("found"), "max_error")


def triangular_factor(df: DataFrame, columns: list[str], shifts: list[float]) -> np.ndarray:
    """The factor R of a QR decomposition of the columns, each less its shift.

    Blocks of rows are decomposed where they lie, and only their small factors
    are stacked and decomposed again.  R keeps small singular values that the
    columns' cross products would lose.
    """
    width = len(columns)

    def factor(blocks: list[np.ndarray]) -> pa.Table:
        r = np.linalg.qr(np.vstack([*blocks, np.zeros((width, width))]), mode="r")
        return pa.table({"r": pa.array([r.ravel().tolist()], pa.list_(pa.float64()))})

    def start(batches):
        r = np.zeros((0, width))
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shifts
            r = np.linalg.qr(np.vstack([r, rows]), mode="r")
        return factor([r])

    def merge(states):
        return factor([np.reshape(r, (width, width)) for r in states.column("r").to_pylist()])

    found = merged_aggregate(df.select(*(F.col(c).cast("double") for c in columns)), start, merge, "r array<double>").first()
    return np.reshape(found["r"], (width, width)) if found else np.zeros((width, width))
