"""Scalar column functions: matching, trimming, type tests, tokens, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Default word delimiters of the tokenizer: space, double quote, comma,
# parentheses and asterisk, plus tab, CR and LF so that text after a tab or a
# line break is never lost.
TOKEN_DELIMITERS = ' \t\r\n",()*'

_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
_HEX_FLOAT = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
# Texts a Java double parser accepts once trimmed.
DOUBLE_PATTERN = rf"[+-]?(?:NaN|Infinity|{_DECIMAL}|{_HEX_FLOAT})"
INTEGER_PATTERN = r"[+-]?[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(col, pattern: str) -> Column:
    """True when the Java regex ``pattern`` covers the whole value.

    ``rlike`` searches, and ``$`` also matches before a final line break, so
    the pattern is anchored with ``\\A`` and ``\\z``.  Null gives null.
    """
    return _col(col).rlike(rf"\A(?:{pattern})\z")


def java_trim(col) -> Column:
    """Trim every character up to U+0020 (tabs and control characters too)."""
    return F.btrim(_col(col), F.lit(CONTROL_AND_SPACE))


def is_int_text(col) -> Column:
    """Optional sign and ASCII digits, no spaces, within 32 bits."""
    c = _col(col)
    return full_match(c, INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_long_text(col) -> Column:
    """Optional sign and ASCII digits, no spaces, within 64 bits."""
    c = _col(col)
    return full_match(c, INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_double_text(col) -> Column:
    """Decimal, exponent, NaN, Infinity or hex float after a Java-style trim."""
    return full_match(java_trim(col), DOUBLE_PATTERN)


def is_boolean_text(col) -> Column:
    """``true`` or ``false`` in any case once trimmed."""
    return F.lower(java_trim(col)).isin("true", "false")


def is_text_with_letter(col) -> Column:
    """Text is valid when it holds at least one ASCII letter."""
    return _col(col).rlike("[A-Za-z]")


def int_text_to_int(col) -> Column:
    """Integer value of a text that is an optional sign and digits, else null."""
    c = _col(col)
    return F.when(full_match(c, INTEGER_PATTERN), c.try_cast("int"))


def classify_type(col) -> Column:
    """Name the data type a text value looks like; the first match wins.

    ``nulls`` (null or blank), ``int``, ``long``, ``double``, ``boolean``,
    then ``chararray`` for everything else.
    """
    c = _col(col)
    return (
        F.when(c.isNull() | (java_trim(c) == ""), F.lit("nulls"))
        .when(is_int_text(c), F.lit("int"))
        .when(is_long_text(c), F.lit("long"))
        .when(is_double_text(c), F.lit("double"))
        .when(is_boolean_text(c), F.lit("boolean"))
        .otherwise(F.lit("chararray"))
    )


def tokenize(col, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Split text on any of ``delimiters``; empty pieces are dropped."""
    escaped = "".join("\\" + ch if ch in "\\[]^-" else ch for ch in delimiters)
    return F.array_remove(F.split(_col(col), f"[{escaped}]"), "")


def shape_mask(col) -> Column:
    """Reduce a value to its shape: digits to ``9``, ASCII letters to ``a``,
    whitespace removed, every other character kept."""
    c = F.regexp_replace(_col(col), "[0-9]", "9")
    c = F.regexp_replace(c, "[A-Za-z]", "a")
    return F.regexp_replace(c, r"\s", "")


def replace_regex(col, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regex."""
    return F.regexp_replace(_col(col), pattern, replacement)


def round_half_up(col) -> Column:
    """``floor(x + 0.5)``: halves round towards positive infinity (-2.5 -> -2)."""
    return F.floor(_col(col) + F.lit(0.5))


def conditional(cond: Column, if_true, if_false) -> Column:
    """``cond ? a : b`` where a null condition gives null."""
    return F.when(cond, if_true).when(~cond, if_false)


_INTEGRAL = {"int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte"}


def lenient_cast(col, data_type: str | DataType) -> Column:
    """Cast that yields null instead of failing on bad input.

    Text bound for an integer type that is not an integer literal but reads
    as a number (``34.0``, ``3.4e1``) is truncated towards zero.
    """
    c = _col(col)
    name = data_type if isinstance(data_type, str) else data_type.simpleString()
    if name.lower() in _INTEGRAL:
        return F.coalesce(c.try_cast(data_type), c.try_cast("double").try_cast(data_type))
    return c.try_cast(data_type)


def reformat_date(col, in_format: str, out_format: str) -> Column:
    """Parse a date text with ``in_format`` and print it with ``out_format``."""
    return F.date_format(F.try_to_timestamp(_col(col), F.lit(in_format)), out_format)


def month_of(col) -> Column:
    return F.month(_col(col))


def nest(*cols, as_array: bool = False) -> Column:
    """Pack columns into a struct (a tuple) or an array (a bag of scalars)."""
    return F.array(*cols) if as_array else F.struct(*cols)
