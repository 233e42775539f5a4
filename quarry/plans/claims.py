"""Cleansing jobs for motor insurance ``claims`` against ``policy_master``.

Claims arrive with repeated rows, malformed or unknown policy ids, several
date formats, amounts typed as free text and impossible ages.  Each job tags
every row with the first rule it breaks (``reason``), writes the valid and
the rejected rows to separate folders, and returns the tagged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import is_double_text
from quarry.operators import validation as val
from quarry.operators.groups import linked_groups, shared_value_links
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet

# A policy id is one character from 'A' to 'z' and three digits; a claim date
# is month/day/four-digit year with optional leading zeros.
CLAIM_PATTERN_RULES = [
    ("policy_master_id", r"[A-z][0-9]{3}", "Invalid length or pattern for policy_master_id"),
    ("claim_date", r"(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{4}", "Invalid date format for claim_date"),
]
PRICE_SHARE_LOW = 0.07
PRICE_SHARE_HIGH = 0.65


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claims")


def _policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "policy_master")


def amount_as_double(df: DataFrame, col: str = "claim_amount") -> DataFrame:
    """Read a text amount as a double; text that is not a number gives null."""
    if dict(df.dtypes)[col] == "string":
        return df.withColumn(col, F.when(is_double_text(col), F.col(col).try_cast("double")))
    return df.withColumn(col, F.col(col).cast("double"))


def write_outcome(spark: SparkSession, tagged: DataFrame, path: str, flag: str = "reason",
                  valid_name: str = "valid", rejected_name: str = "rejected",
                  drop_from_valid: tuple[str, ...] = ()) -> DataFrame:
    """Write the valid rows (without ``flag``) and the rejected rows to two
    folders and return both read back as one tagged table.

    The tagged rows come from projections over checkpointed or scanned data
    and broadcast lookups, so producing them for each folder costs less than
    storing a third copy.
    """
    schema = tagged.schema
    dropped = (flag, *drop_from_valid)
    write_parquet(tagged.filter(F.col(flag).isNull()).drop(*dropped), f"{path}/{valid_name}")
    write_parquet(tagged.filter(F.col(flag).isNotNull()), f"{path}/{rejected_name}")
    valid_schema = StructType([f for f in schema.fields if f.name not in dropped])
    valid = spark.read.schema(valid_schema).parquet(f"{path}/{valid_name}")
    for f in schema.fields:
        if f.name in dropped:
            valid = valid.withColumn(f.name, F.lit(None).cast(f.dataType))
    rejected = spark.read.schema(schema).parquet(f"{path}/{rejected_name}")
    return valid.select(schema.fieldNames()).unionByName(rejected)


def pattern_cleanse(claims: DataFrame) -> DataFrame:
    """Tag claims breaking the policy-id or the claim-date pattern."""
    return val.validate_patterns(claims, CLAIM_PATTERN_RULES)


def constraint_cleanse(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Deduplicate, then apply in order: the amount must be a number; missing
    age gets the floored median age and missing city ``XXXXX``; the policy
    must exist; the amount must lie within 7% to 65% of the policy price.

    Rows rejected for their amount type keep their nulls; the amount is
    returned as a double.  The de-duplicated rows are checkpointed so the
    median and the checks do not repeat the shuffle.
    """
    rows = claims.distinct().checkpoint()
    tagged = val.check_type(rows, "claim_amount", "double")
    ok = F.col(val.REASON).isNull()
    tagged = val.impute_median(tagged, "age", source=tagged.filter(ok), where=ok)
    tagged = val.impute_constant(tagged, "city", "XXXXX", where=ok)
    # One lookup per policy id serves the reference and the range check; it
    # has one row per id, so no claim is multiplied.
    prices = (policies.where(F.col("policy_master_id").isNotNull())
                             .groupBy(F.col("policy_master_id").alias("__pid"))
                             .agg(F.max("price").alias("__price")))
    tagged = tagged.join(prices, F.col("policy_master_id") == F.col("__pid"), "left")
    tagged = val.add_reason(tagged, F.col("__pid").isNull(), "Referential check Failed for policy_master_id")
    tagged = val.check_range(amount_as_double(tagged), "claim_amount", F.col("__price") * PRICE_SHARE_LOW,
                             F.col("__price") * PRICE_SHARE_HIGH)
    return tagged.drop("__pid", "__price")


def smoothing_outlier_cleanse(claims: DataFrame, bins: int = 10, k: float = 1.5) -> DataFrame:
    """Smooth age by bin boundaries, then reject amounts outside the
    interquartile fences.  Every input row is kept."""
    smoothed = val.smooth_by_bin_boundaries(claims, "age", bins)
    return val.check_outliers(amount_as_double(smoothed), "claim_amount", k, source=amount_as_double(claims))


def claims_regex_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every claim tagged by the policy-id and claim-date patterns."""
    tagged = pattern_cleanse(_claims(spark, base_dir))
    return write_outcome(spark, tagged, out_dir or output_dir(spark, "claims_regex_validation"))


def claims_constraint_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct claims tagged by type, reference and range constraints."""
    tagged = constraint_cleanse(_claims(spark, base_dir), _policies(spark, base_dir))
    return write_outcome(spark, tagged, out_dir or output_dir(spark, "claims_constraint_validation"))


def claims_smoothing_outliers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Claims with smoothed age, tagged when the amount is an outlier."""
    tagged = smoothing_outlier_cleanse(_claims(spark, base_dir))
    return write_outcome(spark, tagged, out_dir or output_dir(spark, "claims_smoothing_outliers"))


def claims_full_cleansing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pattern, constraint and outlier cleansing chained.

    Rows rejected by the patterns keep their original values; the others are
    de-duplicated and carry their final values.  ``stage`` names the stage
    that rejected a row (``regex``, ``constraint``, ``outlier``), null when
    the row is clean.  The clean and the reject tables are written.
    """
    return _cleansed(spark, _claims(spark, base_dir), base_dir, out_dir or output_dir(spark, "claims_full_cleansing"))


def _cleansed(spark: SparkSession, claims: DataFrame, base_dir: str, path: str) -> DataFrame:
    cols = claims.columns
    regex = pattern_cleanse(claims)
    regex_rejected = amount_as_double(regex.filter(F.col(val.REASON).isNotNull())).withColumn("stage", F.lit("regex"))
    # Materialised once: the outlier stage ranks and counts it several times.
    constraint = constraint_cleanse(regex.filter(F.col(val.REASON).isNull()).drop(val.REASON),
                                    _policies(spark, base_dir)).checkpoint()
    constraint_rejected = constraint.filter(F.col(val.REASON).isNotNull()).withColumn("stage", F.lit("constraint"))
    outliers = smoothing_outlier_cleanse(constraint.filter(F.col(val.REASON).isNull()).drop(val.REASON))
    outliers = outliers.withColumn("stage", F.when(F.col(val.REASON).isNotNull(), F.lit("outlier")))
    order = cols + ["stage", val.REASON]
    tagged = (regex_rejected.select(order).unionByName(constraint_rejected.select(order))
              .unionByName(outliers.select(order)))
    return write_outcome(spark, tagged, path, flag=val.REASON, valid_name="clean", rejected_name="rejects",
                         drop_from_valid=("stage",))


def policies_with_rejected_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies with at least one claim that the full cleansing rejects, as a worklist for review."""
    rejected = claims_full_cleansing(spark, base_dir).where(F.col("stage").isNotNull())
    return _policies(spark, base_dir).join(rejected.select("policy_master_id"), "policy_master_id", "left_semi")


def policy_claims_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, clean and rejected ones, and the clean amount of every policy; zeros for policies without claims."""
    claims = _cleansed(spark, _claims(spark, base_dir).distinct(), base_dir, output_dir(spark, "policy_claims_summary"))
    clean = F.col("stage").isNull()
    sums = claims.groupBy("policy_master_id").agg(
        F.count("*").alias("claims"), F.count_if(clean).alias("clean_claims"), F.count_if(~clean).alias("rejected_claims"),
        F.sum(F.when(clean, F.col("claim_amount"))).alias("clean_amount"))
    policies = _policies(spark, base_dir).select("policy_master_id", "make", "model")
    return policies.join(sums, "policy_master_id", "left").fillna(0, sums.columns[1:])


def smooth_age_by_position(spark: SparkSession, base_dir: str, position: str = "customer_id", bins: int = 10) -> DataFrame:
    """Claimant ages smoothed within ranges of the customer number."""
    return val.smooth_by_position(_claims(spark, base_dir).select("claim_id", "customer_id", "age"), "age", position, bins)


def check_datatype(spark: SparkSession, base_dir: str, column: str = "age", type_name: str = "int") -> DataFrame:
    """Flag transaction values that are not of the declared type."""
    txns = read_table(spark, base_dir, "retail_txns")
    tagged = val.check_type(txns.select("transaction_id", F.col(column).alias("value")), "value", type_name)
    return tagged.withColumn(val.REASON, F.when(F.col(val.REASON).isNotNull(), F.lit(f"Invalid Datatype for {column}")))


def impute_median(spark: SparkSession, base_dir: str, column: str = "age") -> DataFrame:
    """Missing claimant ages replaced by the floored median age."""
    return val.impute_median(_claims(spark, base_dir).select("claim_id", column), column)


def impute_constant(spark: SparkSession, base_dir: str, column: str = "first_name", value: str = "XXXXX") -> DataFrame:
    """Missing claimant first names replaced by a constant."""
    return val.impute_constant(_claims(spark, base_dir).select("claim_id", column), column, value)


def referential_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose policy id is not in the policy master are rejected."""
    claims = _claims(spark, base_dir).select("claim_id", "policy_master_id")
    return val.check_reference(claims, _policies(spark, base_dir), "policy_master_id")


def range_check(spark: SparkSession, base_dir: str, low: float = PRICE_SHARE_LOW,
                high: float = PRICE_SHARE_HIGH) -> DataFrame:
    """Claim amounts outside a share of the joined policy price are rejected."""
    claims = _claims(spark, base_dir).select("claim_id", "policy_master_id", "claim_amount")
    prices = (_policies(spark, base_dir).select("policy_master_id", "price"))
    joined = amount_as_double(claims.join(prices, "policy_master_id"))
    tagged = val.check_range(joined, "claim_amount", F.col("price") * low, F.col("price") * high)
    return tagged.select("claim_id", "claim_amount", "price", val.REASON)


_CLAIM_COLS = ("claim_id, policy_master_id, registration_no, engine_no, chassis_no, customer_id, age, "
               "first_name, last_name, street, address, city, zip, gender, claim_date, garage_city, bill_no, "
               "claim_amount, garage_name, claim_status")
_DOUBLE_RE = (r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|"
              r"0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)")
_TRIM = "||".join(f"chr({i})" for i in range(1, 33))
_IS_DOUBLE = f"regexp_full_match(trim(claim_amount, {_TRIM}), '{_DOUBLE_RE}')"
_AMOUNT = f"CASE WHEN {_IS_DOUBLE} THEN TRY_CAST(trim(claim_amount, {_TRIM}) AS DOUBLE) END"

# Results stated in SQL (DuckDB dialect), for tests.
CLAIMS_REGEX_VALIDATION_SQL = f"""
SELECT {_CLAIM_COLS},
  CASE WHEN NOT coalesce(regexp_full_match(policy_master_id, '[A-z][0-9]{{3}}'), false)
         THEN 'Invalid length or pattern for policy_master_id'
       WHEN NOT coalesce(regexp_full_match(claim_date, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/[0-9]{{4}}'), false)
         THEN 'Invalid date format for claim_date' END AS reason
FROM claims
"""

REFERENTIAL_CHECK_SQL = """
SELECT c.claim_id, c.policy_master_id,
  CASE WHEN c.policy_master_id IN (SELECT policy_master_id FROM policy_master) THEN NULL
       ELSE 'Referential check Failed for policy_master_id' END AS reason
FROM claims c
"""

RANGE_CHECK_SQL = f"""
SELECT claim_id, {_AMOUNT} AS claim_amount, price,
  CASE WHEN {_AMOUNT} BETWEEN price * 0.07 AND price * 0.65 THEN NULL
       ELSE 'claim_amount not within range' END AS reason
FROM claims JOIN policy_master USING (policy_master_id)
"""

IMPUTE_CONSTANT_SQL = "SELECT claim_id, coalesce(first_name, 'XXXXX') AS first_name FROM claims"

IMPUTE_MEDIAN_SQL = """
WITH v AS (SELECT age, row_number() OVER (ORDER BY age) AS rn, count(*) OVER () AS n FROM claims WHERE age IS NOT NULL),
m AS (SELECT floor((max(age) FILTER (WHERE rn = ceil(n / 2.0)) + max(age) FILTER (WHERE rn = floor(n / 2.0) + 1)) / 2.0) AS med FROM v)
SELECT claim_id, CAST(coalesce(age, (SELECT med FROM m)) AS INTEGER) AS age FROM claims
"""

CHECK_DATATYPE_SQL = """
SELECT transaction_id, age AS value,
  CASE WHEN age IS NULL OR (regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL)
       THEN NULL ELSE 'Invalid Datatype for age' END AS reason
FROM retail_txns
"""

CLAIMS_CONSTRAINT_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT {_CLAIM_COLS} FROM claims),
t AS (SELECT *, claim_amount IS NULL OR {_IS_DOUBLE} AS type_ok FROM d),
ages AS (SELECT age, row_number() OVER (ORDER BY age) AS rn, count(*) OVER () AS n FROM t WHERE type_ok AND age IS NOT NULL),
med AS (SELECT floor((max(age) FILTER (WHERE rn = ceil(n / 2.0)) + max(age) FILTER (WHERE rn = floor(n / 2.0) + 1)) / 2.0) AS m FROM ages),
i AS (SELECT * REPLACE (CASE WHEN type_ok THEN CAST(coalesce(age, (SELECT m FROM med)) AS INTEGER) ELSE age END AS age,
                        CASE WHEN type_ok THEN coalesce(city, 'XXXXX') ELSE city END AS city,
                        {_AMOUNT} AS claim_amount)
      FROM t),
j AS (SELECT i.*, p.price, p.policy_master_id AS pid FROM i LEFT JOIN policy_master p ON i.policy_master_id = p.policy_master_id)
SELECT {_CLAIM_COLS},
  CASE WHEN NOT type_ok THEN 'Invalid Datatype for claim_amount'
       WHEN pid IS NULL THEN 'Referential check Failed for policy_master_id'
       WHEN claim_amount IS NULL OR NOT (claim_amount BETWEEN price * 0.07 AND price * 0.65) THEN 'claim_amount not within range'
  END AS reason
FROM j
"""

CLAIMS_SMOOTHING_OUTLIERS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY age) AS rk, count(age) OVER () AS n FROM claims WHERE age IS NOT NULL),
b AS (SELECT *, CAST(floor((rk - 1) * 10 / n) AS INTEGER) AS bin FROM r),
bb AS (SELECT bin, min(age) AS lo, max(age) AS hi FROM b GROUP BY bin),
s AS (SELECT b.* REPLACE (CASE WHEN age - lo <= hi - age THEN lo ELSE hi END AS age) FROM b JOIN bb USING (bin)
      UNION ALL SELECT *, NULL, NULL, NULL FROM claims WHERE age IS NULL),
a AS (SELECT {_CLAIM_COLS.replace('claim_amount', _AMOUNT + ' AS claim_amount')} FROM s),
v AS (SELECT claim_amount AS x, row_number() OVER (ORDER BY claim_amount) AS rn, count(*) OVER () AS n FROM a WHERE claim_amount IS NOT NULL),
q AS (SELECT (max(x) FILTER (WHERE rn = greatest(ceil(n * 0.25), 1)) + max(x) FILTER (WHERE rn = least(floor(n * 0.25) + 1, n))) / 2 AS q1,
             (max(x) FILTER (WHERE rn = greatest(ceil(n * 0.75), 1)) + max(x) FILTER (WHERE rn = least(floor(n * 0.75) + 1, n))) / 2 AS q3 FROM v)
SELECT a.*, CASE WHEN claim_amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN NULL
                 ELSE 'claim_amount identified as Outlier' END AS reason
FROM a, q
"""


def linked_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims that share a customer or a vehicle, directly or through others, as groups for fraud review."""
    claims = _claims(spark, base_dir)
    columns = ["customer_id", "registration_no", "engine_no", "chassis_no"]
    groups = linked_groups(shared_value_links(claims, "claim_id", columns)).select(F.col("key").alias("claim_id"), "group")
    found = claims.select("claim_id").distinct().join(groups, "claim_id", "left")
    found = found.select("claim_id", F.coalesce("group", "claim_id").alias("group_id"))
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_claims"))
    return found.join(sizes, "group_id").select("claim_id", "group_id", "group_claims")
