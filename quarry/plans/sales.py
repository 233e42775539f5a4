"""Store transactions: cleansing, and what customers buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import validation as val
from quarry.operators.reduction import sparse_vectors
from quarry.operators.stats import assign_row_ids
from quarry.plans.claims import write_outcome
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet


def day_of(text: str) -> Column:
    """An existing day written as ``MM/dd/yyyy``, ``yyyy-MM-dd`` or ``dd-MM-yy`` (20yy), else null."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    iso = F.regexp_replace(iso, r"\A([0-9]{2})-([0-9]{2})-([0-9]{2})\z", "20$3-$2-$1")
    return F.when(iso.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def whole_number(text: str) -> Column:
    """The int that a decimal or exponent number stands for, outer spaces ignored, else null.

    Decided by the digits themselves, so no rounding makes a number whole.
    """
    part = lambda i: F.regexp_extract(F.trim(text), r"\A([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", i)
    digits = F.concat(part(2), part(3))
    kept = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int"))
    zeros = exponent - F.length(part(3)) + F.length(digits) - F.length(kept)
    number = F.concat(part(1), kept, F.repeat(F.lit("0"), zeros)).try_cast("int")
    return F.when(digits == "", None).when(kept == "", 0).when(zeros.between(0, 10), number)


def phone_number(text: str) -> Column:
    """``999-999-9999`` of a text with ten digits among spaces, hyphens and parentheses, else null."""
    digits = F.translate(text, " ()-", "")
    parts = F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4))
    return F.when(F.col(text).rlike(r"\A[ ()-]*([0-9][ ()-]*){10}\z"), parts)


def cleanse(txns: DataFrame) -> DataFrame:
    """Distinct transactions in standard form with a ``reason`` where one is to be rejected.

    Different rows under one transaction id are all rejected, as none of them
    can be told to be the right one; then rows without a valid date.
    """
    rows = txns.distinct()
    shared = rows.groupBy(F.col("transaction_id").alias("__id")).count().where("count > 1").select("__id")
    rows = rows.join(shared, F.col("transaction_id") == F.col("__id"), "left")
    rows = rows.withColumns({
        "transaction_date": day_of("transaction_date"),
        "age": whole_number("age"),
        "phone_no": phone_number("phone_no"),
        "country_code": F.upper(F.trim("country_code")),
    })
    rows = val.add_reason(rows, F.col("__id").isNotNull(), "Conflicting rows for transaction_id")
    rows = val.add_reason(rows, F.col("transaction_date").isNull(), "Invalid date format for transaction_date")
    return rows.select(*txns.columns, val.REASON)


def pairs_bought(sales: DataFrame) -> DataFrame:
    """Product subclasses bought by one customer on one day, with their lift.

    A basket holds each subclass once, so its size is bounded by the number of
    subclasses.  Sales without a customer belong to no basket.
    """
    baskets = (sales.where(F.col("cust_id").isNotNull() & F.col("prod_subclass").isNotNull())
               .groupBy("cust_id", "transaction_date").agg(F.collect_set("prod_subclass").alias("items")))
    # A pair of one subclass with itself counts its baskets, and a pair of nulls counts all baskets.
    pairs = (baskets.select(F.explode("items").alias("subclass_a"), "items")
             .select("subclass_a", F.explode(F.filter("items", lambda b: b >= F.col("subclass_a"))).alias("subclass_b"))
             .unionByName(baskets.select(F.lit(None).cast("int").alias("subclass_a"), F.lit(None).cast("int").alias("subclass_b"))))
    counts = pairs.groupBy("subclass_a", "subclass_b").agg(F.count("*").alias("baskets")).checkpoint()
    total = counts.where(F.col("subclass_a").isNull()).agg(F.max("baskets")).first()[0] or 0
    own = counts.where(F.col("subclass_a") == F.col("subclass_b"))
    a = own.select("subclass_a", F.col("baskets").alias("baskets_a"))
    b = own.select("subclass_b", F.col("baskets").alias("baskets_b"))
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (counts.where(F.col("subclass_a") < F.col("subclass_b")).join(a, "subclass_a").join(b, "subclass_b")
            .select("subclass_a", "subclass_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")))


def clean_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store transactions without repeats and in standard form; clean and rejected rows are written apart."""
    tagged = cleanse(read_table(spark, base_dir, "retail_txns"))
    return write_outcome(spark, tagged, out_dir or output_dir(spark, "clean_transactions"), valid_name="clean")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product subclasses that customers buy on one day; returned goods do not count."""
    rows = cleanse(read_table(spark, base_dir, "retail_txns"))
    return pairs_bought(rows.where(F.col(val.REASON).isNull() & (F.col("amt") > 0)))


def customer_purchase_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's bought amounts as one sparse vector over the product subclasses, stored as a table.

    Returns and rejected transactions are left out.  A subclass's index is its
    place among all that were bought, in ascending order.
    """
    sales = cleanse(read_table(spark, base_dir, "retail_txns")).where(F.col(val.REASON).isNull() & (F.col("amt") > 0))
    sales = sales.where(F.col("cust_id").isNotNull() & F.col("prod_subclass").isNotNull())
    cells = sales.groupBy("cust_id", "prod_subclass").agg(F.sum("amt").alias("amt"))
    places = assign_row_ids(cells.select("prod_subclass").distinct(), ["prod_subclass"], start=0, out="place")
    vectors = sparse_vectors(cells.join(places, "prod_subclass"), "cust_id", "place", "amt", places.count())
    path = out_dir or output_dir(spark, "customer_purchase_vectors")
    write_parquet(vectors, path)
    return spark.read.parquet(path)
