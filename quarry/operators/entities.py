"""Sentence splitting, part-of-speech tagging and entity mentions.

The default tagger is rule-based (closed-class word lists, capitalisation,
digits and suffixes) and written as native column expressions, so it runs
inside the scan with no Python.  It is far less accurate than a trained
model; any function from (token, position) columns to a tag column can be
passed instead.  Entity mentions are the known names of a gazetteer, found by
longest match, and the runs of proper nouns around them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Closed-class English words and their Penn Treebank tags.
DETERMINERS = ["a", "an", "the", "this", "that", "these", "those", "each", "every", "some", "any", "no", "all",
               "both", "either", "neither"]
PREPOSITIONS = ["of", "in", "on", "at", "by", "for", "with", "about", "against", "between", "into", "through",
                "during", "before", "after", "above", "below", "from", "up", "down", "out", "off", "over",
                "under", "until", "while", "since", "than", "as", "because", "if", "whether"]
CONJUNCTIONS = ["and", "or", "but", "nor", "so", "yet"]
PRONOUNS = ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them", "who", "whom",
            "which", "what"]
POSSESSIVES = ["my", "your", "his", "its", "our", "their", "hers"]
MODALS = ["can", "could", "may", "might", "must", "shall", "should", "will", "would"]
BE_FORMS = ["is", "are", "was", "were", "be", "been", "being", "am", "do", "does", "did", "have", "has", "had",
            "having"]

SENTENCE_SPLIT = r"(?<=[.!?])\s+"
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+(?:['’][\p{L}]+)?|[^\s\p{L}\p{Nd}]"


def rule_tag(token: Column, position: Column) -> Column:
    """Penn-style tag of a token from word lists, shape and suffix rules."""
    low = F.lower(token)
    first_upper = token.rlike(r"^\p{Lu}")
    return (
        F.when(token.rlike(r"^[.!?]$"), F.lit("."))
        .when(token == ",", F.lit(","))
        .when(token.rlike(r"^[^\p{L}\p{Nd}]$"), F.lit(":"))
        .when(token.rlike(r"^\p{Nd}+$"), F.lit("CD"))
        .when(low.isin(DETERMINERS), F.lit("DT"))
        .when(low == "to", F.lit("TO"))
        .when(low.isin(PREPOSITIONS), F.lit("IN"))
        .when(low.isin(CONJUNCTIONS), F.lit("CC"))
        .when(low.isin(PRONOUNS), F.lit("PRP"))
        .when(low.isin(POSSESSIVES), F.lit("PRP$"))
        .when(low.isin(MODALS), F.lit("MD"))
        .when(low.isin(BE_FORMS), F.lit("VB"))
        .when(first_upper & (position > 1), F.lit("NNP"))
        .when(low.endswith("ing"), F.lit("VBG"))
        .when(low.endswith("ed"), F.lit("VBD"))
        .when(low.endswith("ly"), F.lit("RB"))
        .when(low.rlike("[^s]s$"), F.lit("NNS"))
        .otherwise(F.lit("NN"))
    )


def tag_tokens(docs: DataFrame, tagger: Callable[[Column, Column], Column] = rule_tag,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, sentence, position, token, tag)`` for every token of every
    sentence; sentences and positions are 1-based."""
    sentences = docs.select(doc_id, F.posexplode(F.split(text, SENTENCE_SPLIT)).alias("s", "sentence_text"))
    toks = sentences.select(doc_id, (F.col("s") + 1).cast("int").alias("sentence"),
                            F.posexplode(F.regexp_extract_all("sentence_text", F.lit(TOKEN_PATTERN), 0))
                            .alias("p", "token"))
    toks = toks.select(doc_id, "sentence", (F.col("p") + 1).cast("int").alias("position"), "token")
    return toks.withColumn("tag", tagger(F.col("token"), F.col("position")))


def known_names(tagged: DataFrame, gazetteer: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Names of the gazetteer in running text: ``(doc_id, sentence, start, words, entity, label)``.

    From left to right, the longest name that begins at a token is taken and its
    tokens are used up.  The gazetteer's first words tell at which tokens, and
    for how many words, a lookup is worth while; the lookup itself compares whole
    names, so a first word that many names share costs no more than a rare one.
    A name with several labels keeps the first one in order.
    """
    words = F.regexp_extract_all("name", F.lit(TOKEN_PATTERN), 0)
    names = gazetteer.select(words.alias("words"), "label").where(F.size("words") > 0)
    names = names.groupBy(F.array_join("words", " ").alias("entity"), F.element_at("words", 1).alias("token"), F.size("words").alias("words")).agg(F.min("label").alias("label"))
    longest = names.agg(F.max("words")).first()[0] or 1
    firsts = names.groupBy("token").agg(F.collect_set("words").alias("lengths"))
    ahead = Window.partitionBy(doc_id, "sentence").orderBy("position").rowsBetween(0, longest - 1)
    starts = tagged.withColumn("ahead", F.collect_list("token").over(ahead)).join(firsts, "token")
    tried = starts.select(doc_id, "sentence", F.col("position").alias("start"), "ahead", F.explode("lengths").alias("words"))
    tried = tried.where(F.size("ahead") >= F.col("words")).withColumn("entity", F.array_join(F.slice("ahead", 1, F.col("words")), " "))
    found = tried.drop("ahead").join(names.select("entity", "words", "label"), ["entity", "words"])
    # A sentence's candidates in order, longest first; each is taken if it begins after the last one taken.
    ordered = found.groupBy(doc_id, "sentence").agg(F.sort_array(F.collect_list(F.struct("start", (-F.col("words")).alias("shorter"), "entity", "label"))).alias("found"))
    none = F.filter("found", lambda _: F.lit(False))
    end = lambda taken: F.when(F.size(taken) == 0, 0).otherwise(F.element_at(taken, -1)["start"] - F.element_at(taken, -1)["shorter"])
    taken = F.aggregate("found", none, lambda taken, each: F.when(each["start"] >= end(taken), F.concat(taken, F.array(each))).otherwise(taken))
    return ordered.select(doc_id, "sentence", F.inline(taken)).select(doc_id, "sentence", "start", (-F.col("shorter")).alias("words"), "entity", "label")


def extract_entities(tagged: DataFrame, gazetteer: DataFrame, default_label: str = "ENTITY",
                     doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, sentence, entity, label)`` for every mention in running text.

    Names of the gazetteer ``(name, label)`` are mentions wherever they stand,
    also inside a longer run of capitalised words.  The proper nouns
    (``NNP``) around them form mentions of their own, run by run, with
    ``default_label``.
    """
    known = known_names(tagged, gazetteer, doc_id)
    used = known.select(doc_id, "sentence", F.explode(F.sequence("start", F.col("start") + F.col("words") - 1)).alias("position"))
    rest = tagged.where(F.col("tag") == "NNP").join(used, [doc_id, "sentence", "position"], "left_anti")
    w = Window.partitionBy(doc_id, "sentence").orderBy("position")
    runs = rest.withColumn("run", F.col("position") - F.row_number().over(w)).groupBy(doc_id, "sentence", "run").agg(
        F.sort_array(F.collect_list(F.struct("position", "token"))).alias("tokens"))
    others = runs.select(doc_id, "sentence", F.array_join("tokens.token", " ").alias("entity"), F.lit(default_label).alias("label"))
    return known.select(doc_id, "sentence", "entity", "label").unionByName(others)
