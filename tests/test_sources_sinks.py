"""Readers and writers on literal files and round trips."""

import bz2
import os

import pytest
import tempfile

from pyspark.sql import functions as F

from quarry.sinks.files import  write_xml
from quarry.sinks.blobs import unpack_blobs, write_blobs
from quarry.sources import logs


def _folder():
    return tempfile.mkdtemp(prefix="quarry-io-")


def _write(path, text, mode="w"):
    with open(path, mode) as fh:
        fh.write(text)


# Made-up log lines: a Common line, a Combined line, junk and a truncated line.
LOG_LINES = [
    '10.0.0.1 - - [01/Jul/2023:23:30:00 -0400] "GET /a.html HTTP/1.0" 200 512',
    'h2 - bob [02/Jul/2023:01:00:00 +0200] "get /b" 404 - "http://r.example" "agent x"',
    "junk line",
    '10.0.0.1 - - [01/Jul/2023:23:30:00 -04',
    "",
]


def test_common_log_parsing(spark):
    df = spark.createDataFrame(list(enumerate(LOG_LINES)), "line_id long, line string")
    rows = {r.line_id: r for r in logs.parse_common_log(df).collect()}
    assert set(rows) == {0, 1}
    assert rows[0].bytes == 512 and rows[0].proto == "HTTP/1.0"
    assert rows[1].bytes is None and rows[1].method == "get" and rows[1].proto is None
    days = df.select(logs.utc_day(F.try_to_timestamp(F.lit("01/Jul/2023:23:30:00 -0400"),
                                                     F.lit(logs.LOG_TIME_FORMAT)))).first()[0]
    assert str(days) == "2023-07-02"
    combined = logs.parse_combined_log(df).collect()
    assert [(r.line_id, r.referer, r.useragent) for r in combined] == [(1, "http://r.example", "agent x")]


def test_read_lines_full_match(spark):
    d = _folder()
    _write(f"{d}/log.txt", "Request Login 12 x\nxRequest Login 12 x\n\n")
    assert spark.read.text(d).count() == 3
    got = [r.line for r in logs.read_lines(spark, d, r"Request \w+ \d+ .*").collect()]
    assert got == ["Request Login 12 x"]


def test_xml_round_trip_with_null_text(spark):
    df = spark.createDataFrame([("1", "a<b"), ("2", None)], "id string, v string")
    path = os.path.join(_folder(), "x")
    write_xml(df, path, "rows", "row")
    back = spark.read.format("xml").option("rowTag", "row").schema("id string, v string").load(path)
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a<b"), ("2", "null")]


def test_failed_write_of_files_leaves_nothing(spark):
    out = os.path.join(_folder(), "files")
    rows = spark.createDataFrame([(f"{i}.bin", b"x") for i in range(50)] + [("a/b", b"y")], "name string, content binary")
    with pytest.raises(Exception, match="is not a file name"):
        write_blobs(rows.repartition(4), out)
    assert os.listdir(out) == []
    unsafe = ["..", ".", "", "a/b", "a\\b", "a..b", None]
    names = spark.createDataFrame([(n, None) for n in [*unsafe, "a.b", "x y"]], "name string, content binary")
    assert {r.name for r in unpack_blobs(names, "file://" + out).collect() if r.written} == {"a.b", "x y"} == set(os.listdir(out))


def test_xml_documents_hold_a_limited_number_of_rows(spark):
    path = f"{_folder()}/xml"
    write_xml(spark.range(120_000).coalesce(1).selectExpr("cast(id as string) id"), path, "rows", "row")
    back = spark.read.format("xml").option("rowTag", "row").schema("id string").load(path)
    assert back.distinct().count() == 120_000
    assert len(back.inputFiles()) == 3
