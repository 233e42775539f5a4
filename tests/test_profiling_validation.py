"""Profiles and checks on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import profiling as prof
from quarry.operators import validation as val


def test_numeric_profile_of_empty_input_is_one_row(spark):
    df = spark.createDataFrame([], "x int")
    row = prof.profile_numeric(df, "x").collect()
    assert len(row) == 1 and row[0].row_count == 0 and row[0].modes == []


def test_numeric_profile_counts(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, None, 4]], "x int")
    r = prof.profile_numeric(df, "x").first()
    assert (r.row_count, r.null_count, r.distinct_count, r.max, r.min, r.sum) == (5, 1, 3, 4.0, 1.0, 8.0)
    assert r.mean == 2.0 and r.variance == pytest.approx(1.5) and r.modes == [1.0]


def test_numeric_report_lines(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2]], "x int")
    lines = [r.line for r in prof.numeric_report(prof.profile_numeric(df, "x")).orderBy("line_no").collect()]
    assert lines[0] == "Column Name: x" and lines[4] == "Highest Value: 2"
    assert lines[7] == "Mean Value: 1.333333" and lines[-1] == "Mode: 1"


def test_string_profile_words_and_values(spark):
    df = spark.createDataFrame([("a b",), ("a",), ("b-c",), (None,), ("",)], "s string")
    r = prof.profile_string(df, "s").first()
    assert (r.row_count, r.null_count, r.total_chars, r.max_chars, r.min_chars) == (5, 1, 7, 3, 0)
    assert (r.word_count, r.max_words, r.min_words) == (3, 2, 1)
    assert [(v.value, v["count"]) for v in r["values"]] == [("", 1), ("a", 1), ("a b", 1), ("b-c", 1), (None, 0)]


def test_string_profile_without_words(spark):
    df = spark.createDataFrame([("--",), (None,)], "s string")
    r = prof.profile_string(df, "s").first()
    assert (r.word_count, r.max_words, r.min_words) == (0, 0, 0)


def test_type_report(spark):
    df = spark.createDataFrame([("1",), ("2",), ("x",), (None,)], "v string")
    lines = [r.line for r in prof.type_report(prof.profile_types(df, "v"), "v", "int").collect()]
    assert lines == ["Column Name : v", "Defined Datatype : int", "Null Count: 1", "Inferred Dominant Datatype(s):",
                     "int, Count: 2 Percentage: 50%", "Inferred Other Datatype(s):",
                     "chararray, Count: 1 Percentage: 25%"]


def test_split_patterns_null_mask_invalid(spark):
    df = spark.createDataFrame([("555-123-4567",), ("5551234567",), ("12",), (None,)], "p string")
    got = {r.pattern: r.valid for r in prof.split_patterns(prof.profile_patterns(df, "p"),
                                                            ["9{3}-9{3}-9{4}", "9{10}"]).collect()}
    assert got == {"999-999-9999": True, "9999999999": True, "99": False, None: False}


def test_unknown_type_is_an_error(spark):
    df = spark.createDataFrame([("1",)], "v string")
    with pytest.raises(ValueError):
        val.check_type(df, "v", "decimal")


def test_rules_keep_first_reason_and_partition_rows(spark):
    df = spark.createDataFrame([("x", 5.0), ("1", 5.0), ("2", 50.0), ("3", None), ("4", 10.0)], "k string, v double")
    tagged = val.check_type(df, "k", "int")
    tagged = val.check_range(tagged, "v", F.lit(5.0), F.lit(10.0))
    reasons = {r.k: r.reason for r in tagged.collect()}
    assert reasons == {"x": "Invalid Datatype for k", "1": None, "2": "v not within range",
                       "3": "v not within range", "4": None}
    valid, rejected = val.split_valid(tagged)
    assert valid.count() + rejected.count() == df.count()


def test_reference_check_never_multiplies_rows(spark):
    rows = spark.createDataFrame([("A1",), ("A1",), ("a1",), (None,)], "k string")
    master = spark.createDataFrame([("A1",), ("A1",)], "k string")
    got = sorted((r.k or "", r.reason or "") for r in val.check_reference(rows, master, "k").collect())
    assert got == [("", "Referential check Failed for k"), ("A1", ""), ("A1", ""),
                   ("a1", "Referential check Failed for k")]


def test_impute_median_floors_and_skips_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert sorted(r.x for r in val.impute_median(df, "x").collect()) == [1, 1, 2]
    empty = spark.createDataFrame([(None,)], "x int")
    assert val.impute_median(empty, "x").first().x is None


def _brute_smooth(values, bins):
    xs = sorted(values)
    n = len(xs)
    groups = {}
    for rank, v in enumerate(xs, 1):
        groups.setdefault((rank - 1) * bins // n, []).append(v)
    out = []
    for b, vs in groups.items():
        lo, hi = min(vs), max(vs)
        out += [lo if v - lo <= hi - v else hi for v in vs]
    return sorted(out)


def test_smoothing_matches_brute_force(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4, 6]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "age int")
    got = sorted(r.age for r in val.smooth_by_bin_boundaries(df, "age", 4).collect() if r.age is not None)
    assert got == _brute_smooth(values, 4)


def test_outlier_bounds_are_valid(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    flagged = {r.x: r.reason for r in val.check_outliers(df, "x").collect()}
    assert flagged[100.0] == "x identified as Outlier" and flagged[None] == "x identified as Outlier"
    assert flagged[1.0] is None and flagged[4.0] is None


def test_smoothing_of_repeated_values_matches_brute_force(spark):
    values = [(i * 7919) % 97 for i in range(600)] + [50] * 300
    df = spark.createDataFrame([(v,) for v in values], "age int")
    got = sorted(r.age for r in val.smooth_by_bin_boundaries(df, "age", 10).collect())
    assert got == _brute_smooth(values, 10)


def test_reference_check_with_a_hot_key(spark):
    rows = spark.createDataFrame([("HOT",)] * 500 + [(f"K{i}",) for i in range(1000)], "k string")
    master = spark.createDataFrame([("HOT",)] + [(f"K{i}",) for i in range(0, 1000, 2)], "k string")
    tagged = val.check_reference(rows, master, "k")
    assert tagged.count() == 1500
    assert tagged.filter(F.col("reason").isNotNull()).count() == 500
