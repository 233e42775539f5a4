"""Round trips through the supported sinks: each job writes a table in a
format and reads it back, returning what was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import output_dir, read_table
from quarry.sinks.files import write_delimited, write_documents, write_json, write_parquet, write_xml
from quarry.sinks.formats import to_cells
from quarry.sources.delimited import read_delimited
from quarry.sources.formats import read_documents, read_json, read_wide_column

# Families of the transaction cell table and the columns stored in each.
TRANSACTION_FAMILIES = {
    "transaction_details": ["transaction_date"],
    "customer_details": ["cust_id", "age", "area"],
    "product_details": ["prod_subclass", "prod_id", "amt", "asset", "sales_price"],
}
# Columns loaded back from the cell table: name -> (family:qualifier, type).
TRANSACTION_CELL_COLUMNS = {
    "transaction_date": ("transaction_details:transaction_date", "string"),
    "cust_id": ("customer_details:cust_id", "string"),
    "age": ("customer_details:age", "int"),
    "amt": ("product_details:amt", "int"),
    "sales_price": ("product_details:sales_price", "int"),
}
DOCUMENT_FIELDS = {"transaction_id": "bigint", "cust_id": "string", "amt": "int", "sales_price": "int",
                   "transaction_date": "string"}
DELIMITED_COLUMNS = ["transaction_id", "transaction_date", "cust_id", "age", "area", "prod_subclass", "prod_id",
                     "amt", "asset", "sales_price", "phone_no", "country_code"]


def store_delimited(spark: SparkSession, base_dir: str, sep: str = "\t", out_dir: str | None = None) -> DataFrame:
    """Transactions written as delimited text and read back by schema."""
    txns = read_table(spark, base_dir, "retail_txns").select(*DELIMITED_COLUMNS)
    path = out_dir or output_dir(spark, "store_delimited")
    write_delimited(txns, path, sep)
    return read_delimited(spark, path, txns.schema, sep)


def store_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Claims written as JSON lines with null fields present, read back."""
    claims = read_table(spark, base_dir, "claims")
    path = out_dir or output_dir(spark, "store_json")
    write_json(claims, path)
    back = read_json(spark, path, claims.schema)
    return back.select("claim_id", "policy_master_id", "customer_id", "age", "claim_date", "claim_amount", "city")


def store_wide_column(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions stored as wide-column cells, one per non-null value."""
    txns = read_table(spark, base_dir, "retail_txns")
    path = out_dir or output_dir(spark, "store_wide_column")
    write_parquet(to_cells(txns, "transaction_id", TRANSACTION_FAMILIES), path)
    return spark.read.parquet(path)


def load_wide_column(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """The stored transaction cells turned back into typed columns."""
    cells = store_wide_column(spark, base_dir)
    return read_wide_column(cells, TRANSACTION_CELL_COLUMNS, limit=limit)


def store_load_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions exported as JSON documents with text values, loaded back
    with typed fields."""
    txns = read_table(spark, base_dir, "retail_txns")
    path = out_dir or output_dir(spark, "store_load_documents")
    write_documents(txns, path)
    return read_documents(spark, path, DOCUMENT_FIELDS)


def store_transactions_xml(spark: SparkSession, base_dir: str, root_tag: str = "transactions",
                           row_tag: str = "transaction", out_dir: str | None = None) -> DataFrame:
    """Transactions written as XML documents, read back as text columns."""
    txns = read_table(spark, base_dir, "retail_txns")
    flat = txns.select(*[F.col(c).cast("string").alias(c) for c in txns.columns])
    path = out_dir or output_dir(spark, "store_transactions_xml")
    write_xml(flat, path, root_tag, row_tag)
    cols = ["transaction_id", "transaction_date", "cust_id", "age", "sales_price"]
    schema = ", ".join(f"{c} string" for c in cols)
    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
            .schema(schema).load(path))


# Results stated in SQL (DuckDB dialect), for tests.
STORE_DELIMITED_SQL = """
SELECT transaction_id, NULLIF(transaction_date, '') AS transaction_date, NULLIF(cust_id, '') AS cust_id,
       NULLIF(age, '') AS age, NULLIF(area, '') AS area, prod_subclass, prod_id, amt, asset, sales_price,
       NULLIF(phone_no, '') AS phone_no, NULLIF(country_code, '') AS country_code
FROM retail_txns
"""

STORE_JSON_SQL = """
SELECT claim_id, policy_master_id, customer_id, age, claim_date, claim_amount, city FROM claims
"""

_CELLS_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rn FROM retail_txns),
c AS (
  SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'transaction_details' AS family, 'transaction_date' AS qualifier, CAST(transaction_date AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'customer_details' AS family, 'cust_id' AS qualifier, CAST(cust_id AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'customer_details' AS family, 'age' AS qualifier, CAST(age AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'customer_details' AS family, 'area' AS qualifier, CAST(area AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'product_details' AS family, 'prod_subclass' AS qualifier, CAST(prod_subclass AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'product_details' AS family, 'prod_id' AS qualifier, CAST(prod_id AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'product_details' AS family, 'amt' AS qualifier, CAST(amt AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'product_details' AS family, 'asset' AS qualifier, CAST(asset AS VARCHAR) AS value, rn FROM t
  UNION ALL SELECT CAST(transaction_id AS VARCHAR) AS row_key, 'product_details' AS family, 'sales_price' AS qualifier, CAST(sales_price AS VARCHAR) AS value, rn FROM t)
SELECT row_key, family, qualifier, arg_max(value, rn) AS value FROM c WHERE value IS NOT NULL GROUP BY ALL
"""

STORE_WIDE_COLUMN_SQL = _CELLS_SQL

LOAD_WIDE_COLUMN_SQL = f"""
WITH cells AS ({_CELLS_SQL})
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'transaction_date') AS transaction_date,
       max(value) FILTER (WHERE qualifier = 'cust_id') AS cust_id,
       CAST(coalesce(TRY_CAST(max(value) FILTER (WHERE qualifier = 'age') AS INTEGER),
                     TRY_CAST(TRY_CAST(max(value) FILTER (WHERE qualifier = 'age') AS DOUBLE) AS INTEGER)) AS INTEGER) AS age,
       TRY_CAST(max(value) FILTER (WHERE qualifier = 'amt') AS INTEGER) AS amt,
       TRY_CAST(max(value) FILTER (WHERE qualifier = 'sales_price') AS INTEGER) AS sales_price
FROM cells GROUP BY row_key
"""

STORE_LOAD_DOCUMENTS_SQL = "SELECT transaction_id, cust_id, amt, sales_price, transaction_date FROM retail_txns"

STORE_TRANSACTIONS_XML_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, coalesce(transaction_date, 'null') AS transaction_date,
       coalesce(cust_id, 'null') AS cust_id, coalesce(age, 'null') AS age,
       coalesce(CAST(sales_price AS VARCHAR), 'null') AS sales_price
FROM retail_txns
"""
