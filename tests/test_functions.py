"""Column functions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from quarry.functions import (classify_type, full_match, int_text_to_int, is_double_text, java_trim,
                              lenient_cast, round_half_up, shape_mask, tokenize)
from quarry.functions.stemming import stem


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_full_match_needs_whole_value(spark):
    got = _values(spark, ["abc", "abc\n", "xabc", None], lambda c: full_match(c, "abc"))
    assert got == [True, False, False, None]


def test_java_trim_removes_control_characters(spark):
    got = _values(spark, ["\t x \n", "\x01y\x1f", "  ", None], java_trim)
    assert got == ["x", "y", "", None]


def test_classify_type_first_match_wins(spark):
    values = [None, "", "  ", "12", "+7", " 12", "2147483648", "99999999999999999999", "3.4e1", "1d",
              "0x1p3", "NaN", "Infinity", "inf", "TRUE", " false ", "yes", "12a"]
    expected = ["nulls", "nulls", "nulls", "int", "int", "double", "long", "double", "double", "double",
                "double", "double", "double", "chararray", "boolean", "boolean", "chararray", "chararray"]
    assert _values(spark, values, classify_type) == expected


def test_double_text_rejects_words(spark):
    got = _values(spark, ["1.5", ".5", "5.", "1e", "e1", "--1", "1.5f"], is_double_text)
    assert got == [True, True, True, False, False, False, True]


def test_int_text_to_int_only_plain_integers(spark):
    got = _values(spark, ["34", "-3", " 34", "34.0", "NA", "2147483648", None], int_text_to_int)
    assert got == [34, -3, None, None, None, None, None]


def test_lenient_cast_truncates_numbers_for_integers(spark):
    got = _values(spark, ["34", "34.0", "3.4e1", "-2.7", "NA", ""], lambda c: lenient_cast(c, "int"))
    assert got == [34, 34, 34, -2, None, None]


def test_round_half_up_goes_towards_positive_infinity(spark):
    got = _values(spark, [2.5, -2.5, 1.49, None], round_half_up, "double")
    assert got == [3, -2, 1, None]


def test_tokenize_drops_empty_pieces(spark):
    got = _values(spark, ['a, b(c)*"d"\te\r\nf  g.', None, ""], tokenize)
    assert got == [["a", "b", "c", "d", "e", "f", "g."], None, []]


def test_shape_mask(spark):
    got = _values(spark, ["555-010-1234", "555 010 1234", "(555) 010-1234", "ab 9", None], shape_mask)
    assert got == ["999-999-9999", "9999999999", "(999)999-9999", "aa9", None]


def test_porter_stemmer_known_words():
    pairs = {"caresses": "caress", "ponies": "poni", "meetings": "meet", "relational": "relat",
             "conformabli": "conform", "archaeology": "archaeolog", "generalizations": "gener",
             "hopping": "hop", "filing": "file", "sky": "sky", "is": "is", "a": "a", "x1s": "x1"}
    assert {w: stem(w) for w in pairs} == pairs
    assert stem(None) is None
