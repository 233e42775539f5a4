"""Corpus processing: tokens, stop words, stems, TF-IDF, vocabularies.

A corpus is a DataFrame ``(doc_id, text)``.  Tokens are produced by native
split and explode, so documents are processed where they are read; only the
distinct vocabulary passes through Python (the stemmer), and it is joined
back by word.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions import tokenize
from quarry.functions.stemming import stem
from quarry.operators.stats import assign_row_ids, scalars
from quarry.session import shared_dir, ship_package

# ASCII punctuation, ASCII whitespace and ASCII digits.
CLEAN_PATTERN = r"[!-/:-@\[-`{-~ \t\n\x0B\f\r0-9]"
PLACEHOLDER = "dummy string"
# Terms for topic modelling: maximal runs of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


@F.pandas_udf(StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    """Vectorised Porter stemmer (Arrow batches, one Python call per batch)."""
    return words.map(stem, na_action="ignore")


def stop_words(lexicon: DataFrame, list_name: str = "stop", word: str = "word", exact: bool = False) -> DataFrame:
    """Distinct stop words ``(stop)`` from a word list: its entries split like
    text, or with ``exact`` the entries as they are, blanks included."""
    entries = lexicon.filter(F.col("list_name") == list_name)
    stop = F.col(word) if exact else F.explode(tokenize(word))
    return entries.select(stop.alias("stop")).distinct()


def dictionary_words(lexicon: DataFrame, list_name: str = "dictionary", word: str = "word") -> DataFrame:
    """Distinct dictionary entries ``(word)``, exact text."""
    return lexicon.filter(F.col("list_name") == list_name).select(F.col(word).alias("word")).distinct()


def tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, position, token)``: every token with its 1-based position."""
    return docs.select(doc_id, F.posexplode(tokenize(text)).alias("pos", "token")).select(
        doc_id, (F.col("pos") + 1).cast("int").alias("position"), "token")


def remove_stopwords(docs: DataFrame, stops: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, position, word)`` for every token whose lower-case form is
    not a stop word; positions count all tokens before removal."""
    toks = tokens(docs, doc_id, text).withColumn("word", F.lower("token"))
    kept = toks.join((stops), F.col("word") == F.col("stop"), "left_anti")
    return kept.select(doc_id, "position", "word")


def stem_words(words: DataFrame, word: str = "word", out: str = "stem") -> DataFrame:
    """Attach the Porter stem of ``word``.

    The stemmer runs once per distinct word; the (word, stem) table is
    joined back, broadcast when a bounded count shows it small.
    """
    ship_package(words.sparkSession)
    shared_dir(words.sparkSession)
    # Materialised once, so the stemmer runs once per word and the size
    # check reads the stored table.
    vocab = words.select(word).distinct().withColumn(out, porter_stem(F.col(word))).checkpoint()
    return words.join((vocab), word)


def stem_counts(kept: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, stem, count)`` from stop-word-free tokens.

    Tokens are counted per document and word first, so the stem join sees
    one row per distinct word of a document.
    """
    per_word = kept.groupBy(doc_id, "word").agg(F.count(F.lit(1)).alias("n"))
    stemmed = stem_words(per_word)
    return stemmed.groupBy(doc_id, "stem").agg(F.sum("n").cast("bigint").alias("count"))


def tf_idf(kept: DataFrame, use_stems: bool = True, doc_id: str = "doc_id") -> DataFrame:
    """``(word, doc_id, tfidf)`` from stop-word-free tokens.

    ``tf = count / surviving tokens of the document``, ``idf = ln(N / df)``
    with N the documents that have a surviving token.  Zero scores are kept.
    Sorted by word, then score descending.
    """
    if use_stems:
        counts = stem_counts(kept, doc_id).withColumnRenamed("stem", "term")
    else:
        counts = kept.groupBy(doc_id, F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("count"))
    doc_len = counts.groupBy(doc_id).agg(F.sum("count").alias("doc_tokens"))
    n_docs = float(scalars(doc_len.agg(F.count(F.lit(1)).alias("n")))["n"])
    df_ = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    joined = counts.join(doc_len, doc_id).join(df_, "term")
    scored = joined.select(F.col("term").alias("word"), doc_id,
                           ((F.col("count") / F.col("doc_tokens")) * F.log(F.lit(n_docs) / F.col("df"))).alias("tfidf"))
    return scored.orderBy("word", F.col("tfidf").desc(), doc_id)


def clean_vocabulary(kept: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Distinct cleaned words: ASCII punctuation, whitespace and digits are
    stripped from each stop-word-free token; an emptied token becomes the
    placeholder."""
    cleaned = F.regexp_replace("word", CLEAN_PATTERN, "")
    return kept.select(F.when(cleaned == "", F.lit(placeholder)).otherwise(cleaned).alias("word")).distinct()


def check_spelling(vocab: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(word, misspelt)``: a word is misspelt when the dictionary lacks it."""
    known = dictionary.select(F.col("word").alias("__known")).distinct().withColumn("__hit", F.lit(True))
    joined = vocab.join((known), F.col("word") == F.col("__known"), "left")
    return joined.select("word", F.col("__hit").isNull().alias("misspelt"))


def terms(docs: DataFrame, stops: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, term)`` occurrences: lower-cased runs of letters or digits
    that are not stop words."""
    found = docs.select(doc_id, F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias("t"))
    found = found.select(doc_id, F.lower("t").alias("term"))
    return found.join((stops), F.col("term") == F.col("stop"), "left_anti")


def term_vectors(docs: DataFrame, stops: DataFrame, doc_id: str = "doc_id", text: str = "text"):
    """Term dictionary and per-document term counts.

    Returns ``(dictionary, counts)``: ``(term, term_index)`` with indices
    0..V-1 in term order, and ``(doc_id, term, term_index, count)``.
    """
    occ = terms(docs, stops, doc_id, text)
    counts = occ.groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("count"))
    dictionary = assign_row_ids(counts.select("term").distinct(), ["term"], start=0, out="term_index")
    dictionary = dictionary.withColumn("term_index", F.col("term_index").cast("int"))
    vectors = counts.join((dictionary), "term").select(doc_id, "term", "term_index", "count")
    return dictionary, vectors


def expand_abbreviations(col, rules, whole_word: bool = False) -> Column:
    """Apply literal, case-sensitive replacements in order, then trim
    characters up to U+0020 from both ends.

    By default a short form is replaced wherever it occurs, even inside a
    longer word (``AVP`` becomes ``AVice President``); ``whole_word=True``
    replaces it only between word boundaries.
    """
    import re

    from quarry.functions import java_trim

    c = F.col(col) if isinstance(col, str) else col
    for short, full in rules:
        if whole_word:
            c = F.regexp_replace(c, rf"\b{re.escape(short)}\b", full.replace("\\", "\\\\").replace("$", "\\$"))
        else:
            c = F.replace(c, F.lit(short), F.lit(full))
    return java_trim(c)
