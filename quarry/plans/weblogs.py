"""Log analytics jobs over the ``access_log`` table of raw log lines.

``access_log`` holds one row per raw line: ``line_id``, ``log_file`` (the
source file name) and ``line``.  Access files hold Common and Combined Log
Format lines mixed with junk; service files hold service-call lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import weblogs as ops
from quarry.operators.calls import call_outcomes
from quarry.operators.merging import frequent_values
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_delimited
from quarry.sources import logs

# Service-call lines: type word, service, request id and a time text.
SERVICE_LINE_PATTERN = r"\s*(Request|Response|Error) \w+ \d+ .*"


def _lines(spark: SparkSession, base_dir: str, prefix: str | None) -> DataFrame:
    df = read_table(spark, base_dir, "access_log")
    if prefix is not None:
        df = df.filter(F.col("log_file").startswith(prefix))
    return df.select("line_id", "line")


def parse_common_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access-log line whose start is a Common Log Format line, parsed
    into nine typed columns; other lines are skipped."""
    return logs.parse_common_log(_lines(spark, base_dir, None))


def parse_combined_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are Combined Log Format in full, with referer and agent."""
    return logs.parse_combined_log(_lines(spark, base_dir, None))


def parse_service_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, service, request id and time text of service-file lines."""
    return logs.parse_service_log(_lines(spark, base_dir, "service"))


def service_call_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every service request with the response or error that answered it and the time it waited."""
    lines = parse_service_log(spark, base_dir)
    moment = logs.parse_service_time(F.col("datetime")).alias("moment")
    return call_outcomes(lines.select(F.regexp_replace("type", r"^\s+", "").alias("type"), "service_name", "req_id", moment))


def frequent_uris(spark: SparkSession, base_dir: str, k: int = 1000) -> DataFrame:
    """The most requested URIs from summaries of ``k`` URIs, with the most by which each count can fall short."""
    found = frequent_values(parse_common_log(spark, base_dir), "uri", k)
    return found.select(F.col("value").alias("uri"), F.col("count").alias("requests"), "max_error")


def filter_matching_lines(spark: SparkSession, base_dir: str,
                          pattern: str | None = SERVICE_LINE_PATTERN) -> DataFrame:
    """Raw lines that the pattern covers in full (all lines without one)."""
    return logs.filter_matching_lines(_lines(spark, base_dir, None), pattern)


def daily_unique_visitors(spark: SparkSession, base_dir: str, threshold: int = 2600,
                          limit: int | None = 5, out_dir: str | None = None) -> DataFrame:
    """Distinct hosts per UTC day of July 2023 against August 2023.

    Access lines that are Common or Combined in full are parsed; the visitor
    is the host as written and the day is the UTC date of the request time,
    whatever file the line came from.  Day pairs with the same day of month
    where both counts exceed ``threshold`` are kept, the first ``limit`` by
    July day.  The result is written as tab-separated text and read back.
    """
    parsed = logs.parse_common_log(_lines(spark, base_dir, "access_log"), whole_line=True)
    visits = parsed.select(F.col("addr").alias("host"), logs.utc_day("time").alias("day"))
    result = ops.compare_daily_uniques(visits, "host", "day", ("2023-07-01", "2023-07-31"),
                                       ("2023-08-01", "2023-08-31"), threshold, limit)
    path = out_dir or output_dir(spark, "daily_unique_visitors")
    write_delimited(result.coalesce(1), path, "\t")
    return (spark.read.schema(result.schema).option("sep", "\t").csv(path)
            .orderBy("date_a"))


def visitor_turnover(spark: SparkSession, base_dir: str, period_a: tuple[str, str] = ("2023-07-01", "2023-07-31"),
                     period_b: tuple[str, str] = ("2023-08-01", "2023-08-31")) -> DataFrame:
    """Hosts that returned, stayed away or are new, for each day of month of two periods."""
    parsed = logs.parse_common_log(_lines(spark, base_dir, "access_log"), whole_line=True)
    return ops.compare_visitors(parsed.select("addr", logs.utc_day("time").alias("day")), "addr", "day", period_a, period_b)


def visitor_sessions(spark: SparkSession, base_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Visits of each host: requests without a pause of more than 30 minutes between them."""
    return ops.sessions(logs.parse_common_log(_lines(spark, base_dir, None)), "addr", "time", "bytes", pause_minutes)


def weblog_bytes_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile of response bytes and status over parsed access lines."""
    parsed = logs.parse_common_log(_lines(spark, base_dir, None))
    return ops.profile_measures(parsed, ["bytes", "status"])


_COMMON = (r"^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
           r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)')
_COMBINED = _COMMON + r' "([^"]*)" "([^"]*)"$'


def _fields_sql(p: str) -> str:
    return f"""
  regexp_extract(line, '{p}', 1) AS addr,
  regexp_extract(line, '{p}', 2) AS logname,
  regexp_extract(line, '{p}', 3) AS "user",
  make_timestamp(epoch_us(strptime(regexp_extract(line, '{p}', 4), '%d/%b/%Y:%H:%M:%S %z'))) AS time,
  string_split(regexp_extract(line, '{p}', 5), ' ')[1] AS method,
  string_split(regexp_extract(line, '{p}', 5), ' ')[2] AS uri,
  string_split(regexp_extract(line, '{p}', 5), ' ')[3] AS proto,
  CAST(regexp_extract(line, '{p}', 6) AS INTEGER) AS status,
  TRY_CAST(NULLIF(regexp_extract(line, '{p}', 7), '-') AS BIGINT) AS bytes"""


# The parsers' results stated in SQL (DuckDB dialect), for tests.
PARSE_COMMON_LOG_SQL = f"""
SELECT line_id, {_fields_sql(_COMMON)}
FROM access_log WHERE regexp_matches(line, '{_COMMON}')
"""

PARSE_COMBINED_LOG_SQL = f"""
SELECT line_id, {_fields_sql(_COMBINED)},
  regexp_extract(line, '{_COMBINED}', 8) AS referer,
  regexp_extract(line, '{_COMBINED}', 9) AS useragent
FROM access_log WHERE regexp_matches(line, '{_COMBINED}')
"""

_SERVICE = (r"(\s*[A-Za-z]+) ([A-Za-z]+) ([0-9]+) "
            r"([0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3} [A-Za-z]+)")
PARSE_SERVICE_LOG_SQL = f"""
SELECT line_id,
  regexp_extract(line, '{_SERVICE}', 1) AS type,
  regexp_extract(line, '{_SERVICE}', 2) AS service_name,
  regexp_extract(line, '{_SERVICE}', 3) AS req_id,
  regexp_extract(line, '{_SERVICE}', 4) AS datetime
FROM access_log WHERE log_file LIKE 'service%' AND regexp_matches(line, '{_SERVICE}')
"""

FILTER_MATCHING_LINES_SQL = r"""
SELECT line_id, line FROM access_log
WHERE regexp_full_match(line, '\s*(Request|Response|Error) \w+ \d+ .*')
"""

_COMMON_FULL = _COMMON + "$"
DAILY_UNIQUE_VISITORS_SQL = f"""
WITH parsed AS (
  SELECT regexp_extract(line, '{_COMMON}', 1) AS host,
         DATE '1970-01-01' + CAST(floor(epoch(strptime(regexp_extract(line, '{_COMMON}', 4),
                                  '%d/%b/%Y:%H:%M:%S %z')) / 86400) AS INTEGER) AS day
  FROM access_log
  WHERE log_file LIKE 'access_log%'
    AND (regexp_matches(line, '{_COMMON_FULL}') OR regexp_matches(line, '{_COMBINED}'))
), a AS (
  SELECT day, count(DISTINCT host) AS c FROM parsed
  WHERE day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31' GROUP BY day
), b AS (
  SELECT day, count(DISTINCT host) AS c FROM parsed
  WHERE day BETWEEN DATE '2023-08-01' AND DATE '2023-08-31' GROUP BY day
)
SELECT strftime(a.day, '%d-%b') AS date_a, a.c AS count_a, strftime(b.day, '%d-%b') AS date_b, b.c AS count_b
FROM a JOIN b ON day(a.day) = day(b.day)
WHERE a.c > 2600 AND b.c > 2600
ORDER BY a.day LIMIT 5
"""

WEBLOG_BYTES_PROFILE_SQL = f"""
WITH p AS (
  SELECT CAST(TRY_CAST(NULLIF(regexp_extract(line, '{_COMMON}', 7), '-') AS BIGINT) AS DOUBLE) AS bytes,
         CAST(regexp_extract(line, '{_COMMON}', 6) AS DOUBLE) AS status
  FROM access_log WHERE regexp_matches(line, '{_COMMON}')
)
SELECT 'bytes' AS measure, count(*) AS row_count, count(*) - count(bytes) AS null_count,
       count(DISTINCT bytes) AS distinct_count, min(bytes) AS min, max(bytes) AS max,
       avg(bytes) AS mean, var_pop(bytes) AS variance FROM p
UNION ALL
SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status), min(status), max(status),
       avg(status), var_pop(status) FROM p
"""
