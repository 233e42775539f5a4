"""Session helpers: table loading and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set by the operator (it has to be visible
    to every executor).  In local mode, where every task runs on this machine,
    a fresh temporary folder is taken when nothing is configured.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "spark.checkpoint.dir must name a shared folder for job outputs"
                )
            base = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python in tasks (pandas UDFs, ``mapInPandas``) call
    this, so workers never depend on the driver's working directory.  The
    package is zipped in memory, written to the shared folder and handed to
    ``addPyFile``, which distributes it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("quarry", os.path.relpath(full, root)))
    target = f"{output_dir(spark, 'package')}/quarry.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    stream = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        stream.write(bytearray(buf.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
