"""Web-server and service log readers.

Each parser takes a DataFrame holding raw lines (for example the output of
:func:`read_lines`) and returns one typed row per matching line; lines that
do not match are skipped.  Parsing is a projection of native regex
expressions, so it runs where the lines are read and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import full_match

# host ident user [dd/MMM/yyyy:HH:mm:ss Z] "request" status bytes
COMMON_LOG_PATTERN = (
    r'(\S+) (\S+) (\S+) '
    r'\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)'
)
# The Combined form adds the quoted referer and user agent.
COMBINED_LOG_PATTERN = COMMON_LOG_PATTERN + r' "([^"]*)" "([^"]*)"'
# Type word, service name, request id and a MM/dd/yy HH:mm:ss:SSS TZ time.
SERVICE_LOG_PATTERN = (
    r"(\s*[A-Za-z]+) ([A-Za-z]+) ([0-9]+) "
    r"([0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3} [A-Za-z]+)"
)
#: Hours from UTC of the zones in service lines.
SERVICE_ZONES = {"UTC": 0, "CST": -6, "EST": -5}
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# English month abbreviations in calendar order, as they appear in log times.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

COMMON_COLUMNS = ["addr", "logname", "user", "time", "method", "uri", "proto", "status", "bytes"]


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``line``).

    With ``pattern``, keep only lines the regex covers in full.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return filter_matching_lines(df, pattern)


def filter_matching_lines(df: DataFrame, pattern: str | None, line: str = "line") -> DataFrame:
    """Keep rows whose ``line`` the regex covers in full; no pattern keeps all."""
    if pattern is None:
        return df
    return df.filter(full_match(line, pattern))


def _group(line: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(line, pattern, idx)


# Separator for the one-pass field split: a space followed by a double
# quote.  No captured field can hold it (host, ident, user, time, status and
# bytes have no spaces; request, referer and agent have no quotes).
_SEP = ' "'


_MARK = "\u0001"


def _capture(df: DataFrame, kept: list[Column], line: Column, pattern: str, groups: int) -> DataFrame:
    """Rows whose line matches ``pattern`` (anchored at the start), with all
    capture groups in ``__parts``.

    The match is rewritten to a marker and its groups joined by the
    separator, so one regex evaluation both tests and captures a line: a
    line the rewrite changed has matched, and only lines left unchanged (no
    match, or a match that happens to rewrite to the same text) are tested
    again.  The rewritten text sits behind a generator, so filters on later
    columns (a day, a status) cannot be pushed below it with the regex
    inlined once per reference.
    """
    rewritten = F.regexp_replace(line, f"(?s){pattern}.*",
                                 _MARK + _SEP.join(f"${i}" for i in range(1, groups + 1)))
    staged = df.select(*kept, line.alias("__line"), F.explode(F.array(rewritten)).alias("__out"))
    matched = (F.col("__out") != F.col("__line")) | F.col("__line").rlike(pattern)
    parts = F.split(F.substring(F.col("__out"), 2, 1 << 30), _SEP)
    return staged.filter(matched).select(*kept, parts.alias("__parts"))


def _materialised(df: DataFrame, kept: list[Column], fields: list[Column]) -> DataFrame:
    """The typed fields, also produced by a generator so that later filters
    on them (a time range, say) reuse the parsed values."""
    return df.select(*kept, F.inline(F.array(F.struct(*fields))))


def _common_fields(parts: Column, offset: int = 0) -> list[Column]:
    def g(i: int) -> Column:
        return parts.getItem(offset + i - 1)

    request = F.split(g(5), " ")
    bytes_text = g(7)
    return [
        g(1).alias("addr"),
        g(2).alias("logname"),
        g(3).alias("user"),
        parse_log_time(g(4)).alias("time"),
        F.try_element_at(request, F.lit(1)).alias("method"),
        F.try_element_at(request, F.lit(2)).alias("uri"),
        F.try_element_at(request, F.lit(3)).alias("proto"),
        g(6).try_cast("int").alias("status"),
        F.when(bytes_text != "-", bytes_text.try_cast("bigint")).alias("bytes"),
    ]


def parse_common_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
                     whole_line: bool = False) -> DataFrame:
    """Parse Common Log Format lines into nine columns.

    A line qualifies when its start matches the Common form, so Combined lines
    are parsed too and their trailing fields ignored; ``whole_line=True``
    instead requires the Common or the Combined form to cover the whole line.
    ``time`` is the bracketed time as an instant; ``method``, ``uri`` and
    ``proto`` come from splitting the request on single spaces (missing parts
    are null); ``bytes`` is null for ``-``.  Columns named in ``keep`` are
    carried through in front.  A matching line is matched once, to test it
    and capture all fields.
    """
    c = F.col(line)
    if whole_line:
        # Common, optionally followed by the Combined tail, to the end.
        pattern = "^" + COMMON_LOG_PATTERN + r'(?: "[^"]*" "[^"]*")?\z'
    else:
        pattern = "^" + COMMON_LOG_PATTERN
    kept = [F.col(k) for k in keep if k in df.columns]
    staged = _capture(df.where(c.isNotNull()), kept, c, pattern, 7)
    return _materialised(staged, kept, _common_fields(F.col("__parts")))


def parse_combined_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse lines that match the Combined Log Format in full into eleven
    columns: the Common ones plus ``referer`` and ``useragent`` as written."""
    c = F.col(line)
    anchored = "^" + COMBINED_LOG_PATTERN + r"\z"
    kept = [F.col(k) for k in keep if k in df.columns]
    staged = _capture(df.where(c.isNotNull()), kept, c, anchored, 9)
    return _materialised(staged, kept, [
        *_common_fields(F.col("__parts")),
        F.col("__parts").getItem(7).alias("referer"),
        F.col("__parts").getItem(8).alias("useragent"),
    ])


def parse_regex(df: DataFrame, pattern: str, columns: list[str], line: str = "line",
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One text column per capture group of ``pattern``.

    The regex is searched for anywhere in the line; lines without a match are
    skipped.  Captures are returned exactly, leading spaces included.
    """
    c = F.col(line)
    kept = [F.col(k) for k in keep if k in df.columns]
    return df.filter(c.rlike(pattern)).select(
        *kept, *[_group(c, pattern, i + 1).alias(name) for i, name in enumerate(columns)]
    )


def parse_service_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Service lines: ``type``, ``service_name``, ``req_id`` and ``datetime`` text."""
    return parse_regex(df, SERVICE_LOG_PATTERN, ["type", "service_name", "req_id", "datetime"], line, keep)


def parse_log_time(text: Column) -> Column:
    """The instant of a ``dd/MMM/yyyy:HH:mm:ss Z`` log time, or null when the
    text is not a valid time.

    The text has fixed width, so its fields are cut out by position and the
    instant is computed from the validated local time minus the offset; this
    gives the same result as ``try_to_timestamp`` with :data:`LOG_TIME_FORMAT`
    (months in any case) at a fraction of the cost per line.
    """
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(i))])
    day, month, year = num(1, 2), F.element_at(months, F.lower(F.substring(text, 4, 3))), num(8, 4)
    hour, minute, second = num(13, 2), num(16, 2), num(19, 2)
    off_h, off_m = num(23, 2), num(25, 2)
    sign = F.when(F.substring(text, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    offset = sign * (off_h * 3600 + off_m * 60)
    epoch = (F.unix_date(F.to_date(local)).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second - offset)
    valid = (F.length(text) == 26) & local.isNotNull() & (second < 60) & (off_m < 60) & (off_h * 60 + off_m <= 18 * 60)
    return F.when(valid, F.timestamp_seconds(epoch))


def parse_service_time(text: Column) -> Column:
    """The instant of a ``MM/dd/yy HH:mm:ss:SSS TZ`` time of the years 2000 to 2099, or null.

    Zones are UTC, CST (six hours behind it) and EST (five hours behind it), all year round.
    """
    def num(pos: int, length: int = 2) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    hours = F.element_at(F.create_map(*(F.lit(x) for pair in SERVICE_ZONES.items() for x in pair)), F.substring(text, 23, 9))
    local = F.try_make_timestamp_ntz(2000 + num(7), num(1), num(4), num(10), num(13), num(16))
    seconds = F.unix_date(F.to_date(local)).cast("bigint") * 86400 + (num(10) - hours) * 3600 + num(13) * 60 + num(16)
    return F.when(local.isNotNull() & (num(16) < 60), F.timestamp_millis(seconds * 1000 + num(19, 3)))


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_timestamp(col) / 86400).cast("int"))
