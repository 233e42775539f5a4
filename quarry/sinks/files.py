"""File sinks: delimited text, JSON lines, report text, XML, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> str:
    """Delimited text, one line per row, fields in column order.

    Null is written as an empty field, nothing is quoted or trimmed.  Values
    holding the separator or a line break are outside the format.
    """
    (df.write.mode("errorifexists")
     .option("sep", sep).option("quote", "\u0000").option("escape", "\u0000")
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    """One JSON object per row; every column is present, null as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def write_lines(df: DataFrame, path: str, line: str = "line", order: str | None = "line_no") -> str:
    """Write report lines as a text file, in ``order`` when given.

    Reports are a few dozen lines, so they go to one file.
    """
    out = df.orderBy(order) if order else df
    out.select(F.col(line).cast("string")).coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_xml(df: DataFrame, path: str, root_tag: str = "transactions", row_tag: str = "transaction",
              null_value: str | None = "null", rows_per_file: int = 50_000) -> str:
    """Rows as XML documents: a root element, one row element per row and one
    child element per field holding its escaped text (null written as
    ``null_value``; ``None`` leaves null fields out).  ``root_tag`` may carry
    attributes (``root a="1"``).  Each task writes its own documents, so large
    tables are written in parallel.  A document is read by one task and
    therefore holds at most ``rows_per_file`` rows."""
    writer = (df.write.mode("errorifexists").format("xml").option("rootTag", root_tag).option("rowTag", row_tag)
              .option("maxRecordsPerFile", rows_per_file))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.save(path)
    return path


def write_documents(df: DataFrame, path: str, numbers_as_text: bool = True) -> str:
    """One importable JSON document per row (a document-store export).

    With ``numbers_as_text`` every scalar value is stored as a JSON string.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if numbers_as_text and not isinstance(field.dataType, (StructType, ArrayType, MapType)):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    df.select(F.to_json(F.struct(*cols)).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path
