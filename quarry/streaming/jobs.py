"""Structured Streaming jobs with restartable, exactly-once outputs.

Each job reads a file stream, keeps its progress (and any state) in a
checkpoint folder, and writes every micro-batch with ``foreachBatch`` into a
folder named by the batch id, replacing that folder if the batch is run
again after a failure.  A stopped job restarted from its checkpoint
therefore neither loses nor repeats rows.  Tables are read back by
:func:`read_batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.validation import REASON
from quarry.sources.logs import COMMON_LOG_PATTERN, parse_common_log, utc_day

BATCH = "batch_id"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``path``; a
    micro-batch takes all new files unless a number is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema, keep_batch: bool = False) -> DataFrame:
    """All batches written to ``table`` so far (empty if none)."""
    try:
        out = spark.read.schema(schema).parquet(table)
        return out if keep_batch else out.drop(BATCH)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_logs(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Parse streamed ``(line_id, line)`` rows into the access table.

    Lines whose start is a Common Log Format line are parsed and appended to
    ``table``; all others go to ``quarantine`` with their id and text.  Late
    lines are kept: no watermark drops anything.
    """
    anchored = "^" + COMMON_LOG_PATTERN

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The lines are read twice from their source, which takes less than keeping them in memory.
        _write_batch(parse_common_log(batch), table, batch_id)
        bad = batch.filter(~F.coalesce(F.col("line").rlike(anchored), F.lit(False)))
        _write_batch(bad.select("line_id", "line"), quarantine, batch_id)

    return _run(lines.select("line_id", "line"), handle, checkpoint, available_now)


def daily_visitors(lines: DataFrame, pairs_table: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the distinct (UTC day, host) pairs of streamed access lines.

    Lines are parsed as Common Log Format.  The pairs seen so far are the
    job's state, kept as a table partitioned by batch and day: each batch
    adds only pairs absent from earlier batches, reading just the days it
    touches.  No watermark is used, so a line counts for its own day however
    late or early it arrives, and a replayed batch, which only looks at
    earlier batches, writes the same pairs again.
    """
    parsed = parse_common_log(lines.select("line_id", "line"))
    days = parsed.select(utc_day("time").alias("day"), F.col("addr")).where(F.col("day").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.distinct().persist()
        touched = [r.day for r in pairs.select("day").distinct().collect()]  # calendar days: a short list
        seen = read_batches(spark, pairs_table, f"day date, addr string, {BATCH} bigint", keep_batch=True)
        seen = seen.filter((F.col(BATCH) < batch_id) & F.col("day").isin(touched)).select("day", "addr")
        fresh = pairs.join(seen, ["day", "addr"], "left_anti")
        # Days are brought together, or each task would write a file for every day.
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{pairs_table}/{BATCH}={batch_id}")
        pairs.unpersist()

    return _run(days, handle, checkpoint, available_now)


def visitors_per_day(spark: SparkSession, pairs_table: str) -> DataFrame:
    """``(day, visitors)`` from the pairs written by :func:`daily_visitors`."""
    pairs = read_batches(spark, pairs_table, "day date, addr string")
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))


def validate_stream(rows: DataFrame, tagger, valid_table: str, quarantine: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Tag streamed rows with ``tagger`` (a function adding ``reason``);
    valid rows are appended to ``valid_table`` and rejected rows, with their
    reason, to ``quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = tagger(batch).persist()
        _write_batch(tagged.filter(F.col(REASON).isNull()), valid_table, batch_id)
        _write_batch(tagged.filter(F.col(REASON).isNotNull()), quarantine, batch_id)
        tagged.unpersist()

    return _run(rows, handle, checkpoint, available_now)
