"""Address-book jobs over ``contacts``: normalise job titles, find similar
titles and cluster contacts by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import similarity as sim
from quarry.operators.relational import pipe_through
from quarry.operators.text import expand_abbreviations
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet

# Job-title abbreviations and their expansions, applied in this order,
# case-sensitive and anywhere in the title.
TITLE_ABBREVIATIONS = [
    ("Sr", "Senior"),
    ("Jr", "Junior"),
    ("SE", "Software Engineer"),
    ("SSE", "Senior Software Engineer"),
    ("MD", "Managing Director"),
    ("CS", "Company Secretary"),
    ("CEO", "Chief Executive Officer"),
    ("COO", "Chief Operations Officer"),
    ("CTO", "Chief Technology Officer"),
    ("CFO", "Chief Finance Officer"),
    ("VP", "Vice President"),
]
TITLE_DISTANCE_THRESHOLD = 0.5


def _expanded(spark: SparkSession, base_dir: str) -> DataFrame:
    contacts = read_table(spark, base_dir, "contacts")
    return contacts.select("contact_id", "name",
                           expand_abbreviations("job_title", TITLE_ABBREVIATIONS).alias("job_title"))


def expand_title_abbreviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts with abbreviations in their job titles expanded."""
    return _expanded(spark, base_dir)


def similar_title_pairs(spark: SparkSession, base_dir: str, threshold: float = TITLE_DISTANCE_THRESHOLD,
                        metric: str = sim.OVERLAP) -> DataFrame:
    """Pairs of distinct expanded titles whose word sets are close."""
    return sim.similar_pairs(_expanded(spark, base_dir), "job_title", threshold, metric)


def contact_title_clusters(spark: SparkSession, base_dir: str, threshold: float = TITLE_DISTANCE_THRESHOLD,
                           out_dir: str | None = None, metric: str = sim.OVERLAP) -> DataFrame:
    """Overlapping clusters of similar titles with the sorted names of the
    contacts holding them, written to a folder."""
    contacts = _expanded(spark, base_dir)
    pairs = sim.similar_pairs(contacts, "job_title", threshold, metric)
    stars = output_dir(spark, "title_stars")
    write_parquet(sim.star_clusters(pairs), stars)
    clusters = spark.read.parquet(stars).withColumn("first", F.col("titles")[0])
    holders = contacts.where(F.col("name").isNotNull()).groupBy("job_title").agg(F.collect_set("name").alias("held"))
    # Each title starts one cluster at most, so it stands for the whole list of titles.
    names = (clusters.select("first", F.explode("titles").alias("job_title")).join(holders.hint("merge"), "job_title")
             .groupBy("first").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("held")))).alias("names")))
    named = (clusters.join(names.hint("merge"), "first", "left")
             .select("titles", F.coalesce("names", F.array().cast("array<string>")).alias("names")))
    path = out_dir or output_dir(spark, "contact_title_clusters")
    write_parquet(named, path)
    return spark.read.parquet(path)


def title_clusters_masi(spark: SparkSession, base_dir: str) -> DataFrame:
    """The title clusters by the MASI distance, which is stricter where neither title contains the other."""
    return contact_title_clusters(spark, base_dir, metric=sim.MASI)


def pipe_through_program(spark: SparkSession, base_dir: str, command: tuple[str, ...] = ("tr", "a-z", "A-Z"),
                         schema: str = "contact_id bigint, name string, job_title string") -> DataFrame:
    """Contacts sent through an external program on the workers, by default one that turns a-z into capitals."""
    contacts = read_table(spark, base_dir, "contacts").select("contact_id", "name", "job_title")
    return pipe_through(contacts, command, schema)


_EXPAND = "job_title"
for _short, _full in TITLE_ABBREVIATIONS:
    _EXPAND = f"replace({_EXPAND}, '{_short}', '{_full}')"
_TRIM = "||".join(f"chr({i})" for i in range(1, 33))

# Results stated in SQL (DuckDB dialect), for tests.
EXPAND_TITLE_ABBREVIATIONS_SQL = f"SELECT contact_id, name, trim({_EXPAND}, {_TRIM}) AS job_title FROM contacts"

SIMILAR_TITLE_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT trim({_EXPAND}, {_TRIM}) AS title FROM contacts),
s AS (SELECT title, list_distinct(list_filter(regexp_split_to_array(title, '\\s+'), lambda x: x <> '')) AS toks
      FROM t WHERE title IS NOT NULL AND title <> '')
SELECT a.title AS title_a, b.title AS title_b,
       1 - len(list_intersect(a.toks, b.toks)) / greatest(len(a.toks), len(b.toks)) AS distance
FROM s a JOIN s b ON a.title < b.title
WHERE 1 - len(list_intersect(a.toks, b.toks)) / greatest(len(a.toks), len(b.toks)) < 0.5
"""
