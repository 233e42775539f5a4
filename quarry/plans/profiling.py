"""Profiling jobs over ``retail_txns`` (store transactions) and ``claims``.

``retail_txns`` arrives raw: ages and dates as free text, heavy-tailed
prices with nulls, phone numbers in several shapes.  These jobs report what
the columns hold before anyone cleans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import profiling as prof
from quarry.operators.sampling import bernoulli_sample
from quarry.operators.stats import quantiles_frame, value_frequencies as value_freq
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_lines, write_parquet

# Accepted phone-number shapes: 999-999-9999 and ten digits.
PHONE_SHAPES = ["9{3}-9{3}-9{4}", "9{10}"]


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_txns")


def infer_datatypes(spark: SparkSession, base_dir: str, column: str = "age") -> DataFrame:
    """How many values of a text column look like each data type."""
    return prof.profile_types(_txns(spark, base_dir), column)


def datatype_report(spark: SparkSession, base_dir: str, column: str = "age",
                    declared_type: str = "chararray", out_dir: str | None = None) -> DataFrame:
    """The type inference of one column as a text report, written to a file."""
    report = prof.type_report(prof.profile_types(_txns(spark, base_dir), column), column, declared_type)
    write_lines(report, out_dir or output_dir(spark, "datatype_report"))
    return report


def profile_all_columns_types(spark: SparkSession, base_dir: str, table: str = "retail_txns") -> DataFrame:
    """Type inference of every text column of a table, as one long table."""
    return prof.profile_all_types(read_table(spark, base_dir, table))


def numeric_profile(spark: SparkSession, base_dir: str, column: str = "sales_price") -> DataFrame:
    """Counts, extremes, sum, mean, variance, deviation and modes of a column."""
    return prof.profile_numeric(_txns(spark, base_dir), column)


def numeric_profile_report(spark: SparkSession, base_dir: str, column: str = "sales_price",
                           out_dir: str | None = None) -> DataFrame:
    """The numeric profile as labelled report lines, written to a text file."""
    path = out_dir or output_dir(spark, "numeric_profile_report")
    write_parquet(prof.numeric_report(prof.profile_numeric(_txns(spark, base_dir), column)), path + "/lines")
    report = spark.read.parquet(path + "/lines")
    write_lines(report, path + "/report")
    return report


def numeric_profile_sampled(spark: SparkSession, base_dir: str, column: str = "sales_price",
                            fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """The numeric profile of a Bernoulli sample of the rows."""
    return prof.profile_numeric(bernoulli_sample(_txns(spark, base_dir), fraction, seed), column)


def string_profile(spark: SparkSession, base_dir: str, column: str = "area") -> DataFrame:
    """Counts, lengths, word statistics and value table of a text column."""
    return prof.profile_string(_txns(spark, base_dir), column)


def string_profile_report(spark: SparkSession, base_dir: str, column: str = "area",
                          out_dir: str | None = None) -> DataFrame:
    """The text profile as labelled lines and a value table, written to a file."""
    path = out_dir or output_dir(spark, "string_profile_report")
    write_parquet(prof.string_report(prof.profile_string(_txns(spark, base_dir), column)), path + "/lines")
    report = spark.read.parquet(path + "/lines")
    write_lines(report, path + "/report")
    return report


def pattern_profile(spark: SparkSession, base_dir: str, column: str = "phone_no") -> DataFrame:
    """Shape masks of a column and how often each occurs."""
    return prof.profile_patterns(_txns(spark, base_dir), column)


def pattern_split(spark: SparkSession, base_dir: str, column: str = "phone_no",
                  accepted: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Masks split into valid and invalid sets by accepted shapes; both sets
    are written, and the flagged table is returned."""
    flagged = prof.split_patterns(prof.profile_patterns(_txns(spark, base_dir), column),
                                  accepted if accepted is not None else PHONE_SHAPES)
    path = out_dir or output_dir(spark, "pattern_split")
    write_parquet(flagged, path + "/all")
    out = spark.read.parquet(path + "/all")
    write_parquet(out.filter("valid"), path + "/valid")
    write_parquet(out.filter("NOT valid"), path + "/invalid")
    return out


def value_frequencies(spark: SparkSession, base_dir: str, column: str = "claim_status") -> DataFrame:
    """Rows per distinct claim value with an integer percentage share."""
    return value_freq(read_table(spark, base_dir, "claims"), column, "value")


def exact_quartiles(spark: SparkSession, base_dir: str, column: str = "sales_price") -> DataFrame:
    """Exact quartiles (mean of the two straddling order statistics)."""
    return quantiles_frame(_txns(spark, base_dir), column, (0.25, 0.5, 0.75))


_TRIM = "chr(0)||chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)"
_DOUBLE = (r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|"
           r"0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)")


def type_case_sql(col: str) -> str:
    """DuckDB expression classifying a text value like :func:`classify_type`."""
    t = f"trim({col}, {_TRIM})"
    return f"""CASE
      WHEN {col} IS NULL OR {t} = '' THEN 'nulls'
      WHEN regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS INTEGER) IS NOT NULL THEN 'int'
      WHEN regexp_full_match({col}, '[+-]?[0-9]+') AND TRY_CAST({col} AS BIGINT) IS NOT NULL THEN 'long'
      WHEN regexp_full_match({t}, '{_DOUBLE}') THEN 'double'
      WHEN lower({t}) IN ('true', 'false') THEN 'boolean'
      ELSE 'chararray' END"""


# Results stated in SQL (DuckDB dialect), for tests.
INFER_DATATYPES_SQL = f"""
WITH t AS (SELECT {type_case_sql('age')} AS type FROM retail_txns),
c AS (SELECT type, count(*) AS count FROM t GROUP BY type)
SELECT type, count, CAST(floor(100.0 * count / sum(count) OVER () + 0.5) AS INTEGER) AS percent,
       CASE WHEN count = max(count) OVER () THEN 'Dominant' ELSE 'Other' END AS dominance
FROM c
"""

PROFILE_ALL_COLUMNS_TYPES_SQL = "\nUNION ALL\n".join(
    f"""(WITH t AS (SELECT {type_case_sql(c)} AS type FROM retail_txns),
c AS (SELECT type, count(*) AS count FROM t GROUP BY type)
SELECT '{c}' AS column_name, type, count,
       CAST(floor(100.0 * count / sum(count) OVER () + 0.5) AS INTEGER) AS percent,
       CASE WHEN count = max(count) OVER () THEN 'Dominant' ELSE 'Other' END AS dominance FROM c)"""
    for c in ["transaction_date", "cust_id", "age", "area", "phone_no", "country_code"])

NUMERIC_PROFILE_SQL = """
WITH v AS (SELECT CAST(sales_price AS DOUBLE) AS x FROM retail_txns),
f AS (SELECT x, count(*) AS n FROM v GROUP BY x),
m AS (SELECT list_sort(list(x) FILTER (WHERE x IS NOT NULL AND n = (SELECT max(n) FROM f)
                                       AND (SELECT max(n) FROM f) > 1)) AS modes FROM f)
SELECT 'sales_price' AS column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
       count(DISTINCT x) AS distinct_count, max(x) AS max, min(x) AS min, sum(x) AS sum,
       avg(x) AS mean, var_pop(x) AS variance, stddev_pop(x) AS std_dev,
       coalesce((SELECT modes FROM m), []) AS modes
FROM v
"""

PATTERN_PROFILE_SQL = r"""
WITH m AS (SELECT regexp_replace(regexp_replace(regexp_replace(phone_no, '[0-9]', '9', 'g'),
                 '[A-Za-z]', 'a', 'g'), '[\t\n\x0B\f\r ]', '', 'g') AS pattern FROM retail_txns),
c AS (SELECT pattern, CASE WHEN pattern IS NULL THEN 0 ELSE count(*) END AS count FROM m GROUP BY pattern)
SELECT pattern, count, CAST(floor(100.0 * count / sum(count) OVER () + 0.5) AS INTEGER) AS percent FROM c
"""

PATTERN_SPLIT_SQL = r"""
WITH m AS (SELECT regexp_replace(regexp_replace(regexp_replace(phone_no, '[0-9]', '9', 'g'),
                 '[A-Za-z]', 'a', 'g'), '[\t\n\x0B\f\r ]', '', 'g') AS pattern FROM retail_txns),
c AS (SELECT pattern, CASE WHEN pattern IS NULL THEN 0 ELSE count(*) END AS count FROM m GROUP BY pattern)
SELECT pattern, count, CAST(floor(100.0 * count / sum(count) OVER () + 0.5) AS INTEGER) AS percent,
       coalesce(regexp_full_match(pattern, '9{3}-9{3}-9{4}') OR regexp_full_match(pattern, '9{10}'), false) AS valid
FROM c
"""

VALUE_FREQUENCIES_SQL = """
WITH c AS (SELECT claim_status AS value, CASE WHEN claim_status IS NULL THEN 0 ELSE count(*) END AS count
           FROM claims GROUP BY claim_status)
SELECT value, count, CAST(floor(100.0 * count / sum(count) OVER () + 0.5) AS INTEGER) AS percent FROM c
"""

EXACT_QUARTILES_SQL = """
WITH v AS (SELECT CAST(sales_price AS DOUBLE) AS x, row_number() OVER (ORDER BY sales_price) AS rn,
                  count(*) OVER () AS n
           FROM retail_txns WHERE sales_price IS NOT NULL),
p AS (SELECT unnest([0.25, 0.5, 0.75]) AS p)
SELECT CAST(p.p AS DOUBLE) AS p,
       (max(x) FILTER (WHERE rn = least(greatest(ceil(n * p.p), 1), n))
        + max(x) FILTER (WHERE rn = least(greatest(floor(n * p.p) + 1, 1), n))) / 2 AS q
FROM p CROSS JOIN v GROUP BY p.p
"""
