"""Jobs over nested ``health_topics`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table
from quarry.sinks.formats import write_avro
from quarry.sources.formats import read_avro, read_xml


def topic_related_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per related-topic link of each topic, in list order."""
    topics = read_table(spark, base_dir, "health_topics")
    return topics.select("topic_id", F.posexplode("related_topic").alias("pos", "r")).select(
        "topic_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("r.id").alias("related_id"),
        F.col("r.value").alias("related_title"), F.col("r.url").alias("related_url"))


# Results stated in SQL (DuckDB dialect), for tests.
TOPIC_RELATED_LINKS_SQL = """
SELECT topic_id, CAST(generate_subscripts(related_topic, 1) AS INTEGER) AS position,
       unnest(related_topic).id AS related_id, unnest(related_topic).value AS related_title,
       unnest(related_topic).url AS related_url
FROM health_topics
"""


# Nested schema of a health-topic XML element: attributes carry the ``_``
# prefix and element text is ``_VALUE``; child names are hyphenated.
_ATTR_VALUE = "_VALUE string, _url string, _id int"
TOPIC_XML_SCHEMA = (
    "`_id` bigint, `_title` string, `_url` string, `_language` string, `_date-created` string, "
    "`also-called` array<string>, `full-summary` string, "
    f"`group` array<struct<{_ATTR_VALUE}>>, "
    "`language-mapped-topic` struct<_VALUE string, _url string, _id int, _language string>, "
    "`mesh-heading` array<struct<descriptor: struct<_VALUE string, _id string>, "
    "qualifier: struct<_VALUE string, _id string>>>, "
    "`other-language` array<struct<_VALUE string, `_vernacular-name` string, _url string>>, "
    "`primary-institute` struct<_VALUE string, _url string>, "
    f"`related-topic` array<struct<{_ATTR_VALUE}>>, "
    "`see-reference` array<string>"
)
TOPIC_ROW_TAG = "health-topic"
TOPIC_ROOT_TAG = "health-topics"


def _arr(name: str) -> F.Column:
    return F.coalesce(F.col(f"`{name}`"), F.array())


def topics_from_xml(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map rows read with :data:`TOPIC_XML_SCHEMA` to the flat-named topic
    layout: absent repeated children become empty arrays."""
    def avi(e):
        return F.struct(e["_VALUE"].alias("value"), e["_url"].alias("url"), e["_id"].alias("id"))

    lmt = F.col("`language-mapped-topic`")
    pi = F.col("`primary-institute`")
    return raw.select(
        F.col("_id").alias("topic_id"), F.col("_title").alias("title"), F.col("_url").alias("url"),
        F.col("_language").alias("language"), F.col("`_date-created`").alias("date_created"),
        _arr("also-called").alias("also_called"), F.col("`full-summary`").alias("full_summary"),
        F.transform(_arr("group"), avi).alias("groups"),
        F.when(lmt.isNotNull(), F.struct(lmt["_VALUE"].alias("value"), lmt["_url"].alias("url"),
                                          lmt["_id"].alias("id"), lmt["_language"].alias("language")))
        .alias("language_mapped_topic"),
        F.transform(_arr("mesh-heading"), lambda m: F.struct(
            F.when(m["descriptor"].isNotNull(), F.struct(m["descriptor"]["_VALUE"].alias("value"),
                                                         m["descriptor"]["_id"].alias("id"))).alias("descriptor"),
            F.when(m["qualifier"].isNotNull(), F.struct(m["qualifier"]["_VALUE"].alias("value"),
                                                        m["qualifier"]["_id"].alias("id"))).alias("qualifier"),
        )).alias("mesh_heading"),
        F.transform(_arr("other-language"), lambda o: F.struct(
            o["_VALUE"].alias("value"), o["_vernacular-name"].alias("vernacular_name"), o["_url"].alias("url")))
        .alias("other_language"),
        F.when(pi.isNotNull(), F.struct(pi["_VALUE"].alias("value"), pi["_url"].alias("url")))
        .alias("primary_institute"),
        F.transform(_arr("related-topic"), avi).alias("related_topic"),
        _arr("see-reference").alias("see_reference"),
        *keep,
    )


def load_topics_xml(spark: SparkSession, path: str) -> DataFrame:
    """Health-topic XML files as typed nested rows, one per topic element."""
    return topics_from_xml(read_xml(spark, path, TOPIC_ROW_TAG, TOPIC_XML_SCHEMA))


def root_attributes(spark: SparkSession, path: str, root_tag: str = TOPIC_ROOT_TAG) -> DataFrame:
    """``(file_path, total, date_generated)`` from each file's root opening tag.

    Only the lines holding the root tag are kept, one per file, so this is a
    narrow scan; the result has one row per file.
    """
    lines = spark.read.text(path).select(F.col("value"), F.col("_metadata.file_path").alias("file_path"))
    opening = lines.filter(F.col("value").contains(f"<{root_tag}"))
    return opening.select(
        "file_path",
        F.regexp_extract("value", r'\btotal="([^"]*)"', 1).try_cast("int").alias("total"),
        F.nullif(F.regexp_extract("value", r'\bdate-generated="([^"]*)"', 1), F.lit("")).alias("date_generated"),
    ).dropDuplicates(["file_path"])


def topics_xml_to_avro(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert health-topic XML files to Avro, one record per topic with all
    nested fields and ids, plus the ``total`` and ``date_generated``
    attributes of the root element of the topic's file.  Returns the Avro
    read back."""
    raw = read_xml(spark, src, TOPIC_ROW_TAG, TOPIC_XML_SCHEMA).withColumn(
        "__file", F.col("_metadata.file_path"))
    topics = topics_from_xml(raw, keep=("__file",))
    roots = (root_attributes(spark, src))
    out = topics.join(roots, topics["__file"] == roots["file_path"], "left").drop("__file", "file_path")
    write_avro(out, dst)
    return read_avro(spark, dst)
