"""Text jobs over the ``articles`` corpus and the ``lexicon`` word lists.

``articles`` holds one text file per row (``doc_id``, ``file_name``,
``text``); ``lexicon`` holds stop words (``list_name = 'stop'``) and known
dictionary words (``'dictionary'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bloom, entities, reduction, text, topics
from quarry.operators.suggestions import suggestions
from quarry.session import output_dir, read_table
from quarry.sinks.files import write_parquet

BLOOM_ENTRIES = 75_000
BLOOM_FALSE_POSITIVE_RATE = 0.1


def _corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "articles").select("doc_id", "text")


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.remove_stopwords(_corpus(spark, base_dir), text.stop_words(_lexicon(spark, base_dir)))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token whose lower-case form is not a stop word, with position."""
    return _kept(spark, base_dir)


def stem_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Porter stems of the stop-word-free tokens, counted per document."""
    return text.stem_counts(_kept(spark, base_dir))


def text_tfidf(spark: SparkSession, base_dir: str, stem: bool = True, out_dir: str | None = None) -> DataFrame:
    """TF-IDF of each stemmed term in each document, written in order."""
    scored = text.tf_idf(_kept(spark, base_dir), use_stems=stem)
    path = out_dir or output_dir(spark, "text_tfidf")
    write_parquet(scored, path)
    return spark.read.parquet(path).orderBy("word", F.col("tfidf").desc(), "doc_id")


def text_vocabulary_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct cleaned vocabulary of the corpus."""
    return text.clean_vocabulary(_kept(spark, base_dir))


def _vocab_and_dictionary(spark: SparkSession, base_dir: str):
    return text.clean_vocabulary(_kept(spark, base_dir)), text.dictionary_words(_lexicon(spark, base_dir))


def _write_spelling(spark: SparkSession, flagged: DataFrame, path: str) -> DataFrame:
    write_parquet(flagged, path + "/all")
    out = spark.read.parquet(path + "/all")
    write_parquet(out.filter(~F.col("misspelt")).select("word"), path + "/valid")
    write_parquet(out.filter(F.col("misspelt")).select("word"), path + "/misspelt")
    return out


def spelling_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vocabulary words split into known and misspelt against the dictionary."""
    vocab, dictionary = _vocab_and_dictionary(spark, base_dir)
    return _write_spelling(spark, text.check_spelling(vocab, dictionary),
                           out_dir or output_dir(spark, "spelling_check"))


def spelling_suggestions(spark: SparkSession, base_dir: str, most: int = 2) -> DataFrame:
    """The dictionary words that each misspelt word of the corpus probably stands for."""
    vocab, dictionary = _vocab_and_dictionary(spark, base_dir)
    misspelt = text.check_spelling(vocab, dictionary).where(F.col("misspelt") & (F.col("word") != text.PLACEHOLDER))
    known = dictionary.select(F.regexp_replace(F.lower("word"), r"^\s+|\s+$", "").alias("word")).where("word <> ''")
    return suggestions(misspelt, known, most)


def bloom_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bloom filter of the dictionary words, stored as a one-row table."""
    dictionary = text.dictionary_words(_lexicon(spark, base_dir))
    path = out_dir or output_dir(spark, "bloom_build")
    write_parquet(bloom.bloom_build(dictionary, "word", BLOOM_ENTRIES, BLOOM_FALSE_POSITIVE_RATE), path)
    return spark.read.parquet(path)


def bloom_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vocabulary word tested against the stored dictionary filter."""
    vocab = text.clean_vocabulary(_kept(spark, base_dir))
    return bloom.bloom_probe(vocab, "word", bloom_build(spark, base_dir))


def spelling_check_bloom(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Misspelt words flagged with the Bloom filter instead of the dictionary."""
    probed = bloom_probe(spark, base_dir)
    flagged = probed.select("word", (~F.col("maybe_member")).alias("misspelt"))
    return _write_spelling(spark, flagged, out_dir or output_dir(spark, "spelling_check_bloom"))


def _term_vectors(spark: SparkSession, base_dir: str):
    stops = text.stop_words(_lexicon(spark, base_dir), exact=True)
    return text.term_vectors(_corpus(spark, base_dir), stops)


def term_vectors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term dictionary and per-document term counts, both stored."""
    dictionary, vectors = _term_vectors(spark, base_dir)
    path = out_dir or output_dir(spark, "term_vectors")
    write_parquet(dictionary, path + "/dictionary")
    write_parquet(vectors, path + "/vectors")
    return spark.read.parquet(path + "/vectors")


def fit_topics(spark: SparkSession, base_dir: str, k: int = 2, max_iter: int = 5, seed: int = 13,
               out_dir: str | None = None):
    """Fit and save an LDA topic model; returns (model, vectors, dictionary)."""
    path = out_dir or output_dir(spark, "topic_model")
    dictionary, counts = _term_vectors(spark, base_dir)
    write_parquet(dictionary, path + "/dictionary")
    dictionary = spark.read.parquet(path + "/dictionary")
    sparse = reduction.sparse_vectors(counts, "doc_id", "term_index", "count", dictionary.count())
    vectors = reduction.store_vectors(sparse, "doc_id", path + "/vectors")
    model = topics.fit_lda(vectors, k, max_iter, seed)
    model.save(path + "/model")
    return model, vectors, dictionary


def topic_model(spark: SparkSession, base_dir: str, k: int = 2, max_iter: int = 5, seed: int = 13) -> DataFrame:
    """Topic mixture of each document under a fitted LDA model."""
    model, vectors, _ = fit_topics(spark, base_dir, k, max_iter, seed)
    return topics.topic_mixture(model, vectors)


def topic_terms(spark: SparkSession, base_dir: str, n: int = 10, k: int = 2, max_iter: int = 5,
                seed: int = 13) -> DataFrame:
    """The most probable terms of each fitted topic."""
    model, _, dictionary = fit_topics(spark, base_dir, k, max_iter, seed)
    return topics.topic_terms(model, dictionary, n)


_TOKENS = r"""
WITH s AS (SELECT DISTINCT unnest(regexp_split_to_array(word, '[ \t\r\n",()*]')) AS stop
           FROM lexicon WHERE list_name = 'stop'),
t AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \t\r\n",()*]')) AS token,
             generate_subscripts(regexp_split_to_array(text, '[ \t\r\n",()*]'), 1) AS raw_pos
      FROM articles WHERE text IS NOT NULL),
ne AS (SELECT doc_id, token, row_number() OVER (PARTITION BY doc_id ORDER BY raw_pos) AS position
       FROM t WHERE token <> ''),
k AS (SELECT doc_id, CAST(position AS INTEGER) AS position, lower(token) AS word FROM ne
      WHERE lower(token) NOT IN (SELECT stop FROM s WHERE stop <> ''))
"""

# Results stated in SQL (DuckDB dialect), for tests.
REMOVE_STOPWORDS_SQL = _TOKENS + "SELECT doc_id, position, word FROM k"

TEXT_TFIDF_UNSTEMMED_SQL = _TOKENS + """
, c AS (SELECT doc_id, word, count(*) AS n FROM k GROUP BY ALL),
d AS (SELECT doc_id, sum(n) AS len FROM c GROUP BY doc_id),
f AS (SELECT word, count(*) AS df FROM c GROUP BY word)
SELECT c.word, c.doc_id, (c.n / d.len) * ln((SELECT count(*) FROM d) / f.df) AS tfidf
FROM c JOIN d USING (doc_id) JOIN f USING (word)
"""

TEXT_VOCABULARY_CLEANSE_SQL = _TOKENS + r"""
SELECT DISTINCT CASE WHEN w = '' THEN 'dummy string' ELSE w END AS word
FROM (SELECT regexp_replace(word, '[!-/:-@\[-`{-~ \t\n\x0B\f\r0-9]', '', 'g') AS w FROM k)
"""

SPELLING_CHECK_SQL = _TOKENS + r"""
, v AS (SELECT DISTINCT CASE WHEN w = '' THEN 'dummy string' ELSE w END AS word
        FROM (SELECT regexp_replace(word, '[!-/:-@\[-`{-~ \t\n\x0B\f\r0-9]', '', 'g') AS w FROM k))
SELECT word, word NOT IN (SELECT word FROM lexicon WHERE list_name = 'dictionary') AS misspelt FROM v
"""


def _gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known person names: the names of the address book's contacts."""
    contacts = read_table(spark, base_dir, "contacts")
    return contacts.where(F.col("name").isNotNull()).select(F.col("name"), F.lit("PERSON").alias("label"))


def article_pos_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every sentence of the corpus with a rule-based tag."""
    return entities.tag_tokens(_corpus(spark, base_dir))


def article_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proper-noun mentions per sentence, labelled PERSON when they are a
    contact's name."""
    return entities.extract_entities(entities.tag_tokens(_corpus(spark, base_dir)), _gazetteer(spark, base_dir))
