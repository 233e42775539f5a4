"""A data source that writes each row as one file, all or nothing.

Tasks write below a temporary folder inside the target.  Once every task has
ended, the files that the successful attempts reported are moved to their names;
if the job fails, nothing but the temporary folder was touched, and it is removed.
Paths go through Arrow's file systems: plain paths and ``file``, ``hdfs``, ``s3``
and ``gs`` addresses work, given that system's client and credentials.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from quarry.session import ship_package

SCHEMA = "name string, content binary"
#: A file name that stays inside its folder: no separator, no ``..``.
SAFE_NAME = r"(?s)^(?!\.$)(?!.*\.\.)[^/\\\x00]+$"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """The files that a task has written: ``(temporary path, name)``."""

    files: list[tuple[str, str]]


class BlobWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.scratch = f"_temporary-{uuid.uuid4().hex}"

    def write(self, rows) -> Written:
        system, folder = located(self.folder)
        # Each attempt has a folder of its own, so a repeated task never meets its first try.
        own = posixpath.join(folder, self.scratch, uuid.uuid4().hex)
        system.create_dir(own, recursive=True)
        files = []
        for row in rows:
            if not re.match(SAFE_NAME, row["name"] or ""):
                raise ValueError(f"{row['name']!r} is not a file name")
            path = posixpath.join(own, str(len(files)))
            with system.open_output_stream(path) as out:
                out.write(bytes(row["content"] or b""))
            files.append((path, row["name"]))
        return Written(files)

    def commit(self, messages) -> None:
        system, folder = located(self.folder)
        for message in messages:
            for path, name in message.files if message else []:
                system.move(path, posixpath.join(folder, name))
        self._clear(system, folder)

    def abort(self, messages) -> None:
        self._clear(*located(self.folder))

    def _clear(self, system: fs.FileSystem, folder: str) -> None:
        scratch = posixpath.join(folder, self.scratch)
        if system.get_file_info(scratch).type == fs.FileType.Directory:
            system.delete_dir(scratch)


class BlobSource(DataSource):
    """``df.write.format("blobs").mode("append").save(folder)`` for rows ``(name, content)``."""

    @classmethod
    def name(cls) -> str:
        return "blobs"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> BlobWriter:
        return BlobWriter(self.options["path"])


def write_blobs(df: DataFrame, folder: str) -> None:
    """Write each ``(name, content)`` row as ``<folder>/<name>``; null content is an empty file.

    Every name must match ``SAFE_NAME``, else the job fails and no file appears.
    Of rows with one name, one is kept.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.dataSource.register(BlobSource)
    df.select("name", "content").write.format("blobs").mode("append").save(folder)


def unpack_blobs(df: DataFrame, folder: str) -> DataFrame:
    """Write the pairs whose name stays inside ``folder`` and report on all of them.

    Returns ``(name, written, size)`` for each pair; others are rejected, not written.
    """
    written = F.coalesce(F.col("name").rlike(SAFE_NAME), F.lit(False))
    write_blobs(df.where(written), folder)
    return df.select("name", written.alias("written"), F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("size"))
