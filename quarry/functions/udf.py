"""User functions on Arrow batches: element-wise, per group and per row
expanding to several rows.

Each wrapper turns a plain Python function into a vectorised Spark function
so a user's parameterised logic runs in tasks on batches, never per row
through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def scalar_udf(fn: Callable, return_type):
    """A column function applying ``fn`` to each non-null value of a batch;
    null stays null."""
    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return apply


def aggregate_udf(fn: Callable[[pd.Series], object], return_type):
    """A grouped aggregate: ``fn`` receives the group's values as a pandas
    Series and returns one value (use with ``groupBy().agg``)."""
    @F.pandas_udf(return_type)
    def aggregate(values: pd.Series) -> Any:
        return fn(values)

    return aggregate


def table_udf(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Expand every row into the rows ``fn`` returns for it (a bag flattened
    into rows), computed per partition on Arrow batches."""
    ship_package(df.sparkSession)
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]

    def expand(batches):
        for pdf in batches:
            out = [tuple(r) for rec in pdf.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.mapInPandas(expand, schema)
