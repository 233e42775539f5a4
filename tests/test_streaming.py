"""Streaming jobs stopped and restarted from their checkpoints."""

import os
import tempfile


from quarry.operators.validation import validate_patterns
from quarry.streaming import jobs

SCHEMA = "line_id long, line string"


def _line(i, host, day, hour="10"):
    # Made-up access line for the tests.
    return (i, f'{host} - - [{day}/Jul/2023:{hour}:00:00 +0000] "GET /p{i} HTTP/1.0" 200 {i}')


def _waves(spark, waves, start):
    src = tempfile.mkdtemp(prefix="quarry-stream-src-")
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start(src).awaitTermination()


def test_log_ingest_restart_has_no_loss_or_copies(spark):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    table, quarantine, ck = (os.path.join(out, n) for n in ("t", "q", "ck"))
    waves = [[_line(1, "a", "01"), (2, "junk")], [_line(3, "b", "05"), _line(4, "c", "01"), (5, "")]]

    def start(src):
        return jobs.ingest_logs(jobs.file_stream(spark, src, SCHEMA), table, quarantine, ck)

    _waves(spark, waves, start)
    parsed = jobs.read_batches(spark, table, "line_id long, addr string")
    assert sorted(r.line_id for r in parsed.collect()) == [1, 3, 4]
    bad = jobs.read_batches(spark, quarantine, "line_id long, line string")
    assert sorted(r.line_id for r in bad.collect()) == [2, 5]


def test_log_ingest_keeps_no_lines_in_memory(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    table, quarantine, ck = (os.path.join(out, n) for n in ("t", "q", "ck"))
    write, kept = jobs._write_batch, []

    def watched(df, *args):
        write(df, *args)
        kept.append("InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString())

    monkeypatch.setattr(jobs, "_write_batch", watched)
    _waves(spark, [[_line(1, "a", "01"), (2, "junk")]],
           lambda src: jobs.ingest_logs(jobs.file_stream(spark, src, SCHEMA), table, quarantine, ck))
    assert kept == [False, False]


def test_daily_visitors_count_late_and_repeated_lines(spark):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    pairs, ck = os.path.join(out, "pairs"), os.path.join(out, "ck")
    waves = [
        [_line(1, "a", "10"), _line(2, "b", "10"), _line(3, "a", "10")],
        [_line(4, "a", "14"), _line(5, "c", "07"), _line(6, "b", "10"), _line(7, "a", "30")],
        [_line(8, "d", "10"), _line(9, "a", "14")],
    ]

    def start(src):
        return jobs.daily_visitors(jobs.file_stream(spark, src, SCHEMA), pairs, ck)

    _waves(spark, waves, start)
    got = {str(r.day): r.visitors for r in jobs.visitors_per_day(spark, pairs).collect()}
    assert got == {"2023-07-10": 3, "2023-07-14": 1, "2023-07-07": 1, "2023-07-30": 1}


def test_visitor_pairs_of_a_day_are_written_together(spark):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    pairs, ck = os.path.join(out, "pairs"), os.path.join(out, "ck")
    # Made-up lines: a hundred hosts on each of three days.
    lines = [_line(k, f"h{k}", f"1{k % 3}") for k in range(300)]
    _waves(spark, [lines], lambda src: jobs.daily_visitors(jobs.file_stream(spark, src, SCHEMA), pairs, ck))
    assert {r.visitors for r in jobs.visitors_per_day(spark, pairs).collect()} == {100}
    assert len(spark.read.parquet(pairs).inputFiles()) == 3


def test_validation_stream_quarantines_rejects(spark):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    valid, quarantine, ck = (os.path.join(out, n) for n in ("v", "q", "ck"))
    schema = "id long, code string"
    rules = [("code", "[A-Z][0-9]{3}", "bad code")]

    def start(src):
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        return jobs.validate_stream(rows, lambda b: validate_patterns(b, rules), valid, quarantine, ck)

    src = tempfile.mkdtemp(prefix="quarry-stream-src-")
    for rows in ([(1, "A123"), (2, "a123")], [(3, None), (4, "B999"), (4, "B999")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        start(src).awaitTermination()
    v = sorted(r.id for r in jobs.read_batches(spark, valid, schema + ", reason string").collect())
    q = {r.id: r.reason for r in jobs.read_batches(spark, quarantine, schema + ", reason string").collect()}
    assert v == [1, 4, 4] and q == {2: "bad code", 3: "bad code"}
