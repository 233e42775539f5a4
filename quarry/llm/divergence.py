"""Quality rules: how far a text's histograms lie from those of its language.

Natural text uses character classes and common words in steady shares.  Each
document's histograms are compared with references learned from the corpus,
one for each language, by Jensen-Shannon distance.  Everything is a Spark
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD_BREAK, stored

#: Very common words of some languages; those of others are learned from their texts.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "that", "is", "was", "for", "with"),
    "de": ("der", "die", "und", "das", "von", "zu", "den", "mit", "ist", "nicht", "ein"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "las", "con", "por", "para"),
    "fr": ("de", "la", "le", "et", "les", "des", "que", "dans", "pour", "est", "sur"),
}
#: So many common words are learned for a language, if it has this many texts.
LEARNED_WORDS, LEAST_TEXTS = 11, 30
#: Words compared to find repeats.
WINDOW = 5


def _repeated_words(order: Column) -> Column:
    """Words inside windows that occur more than once, each counted once.

    ``order`` is a column of (hash ``h``, position ``i``) of all windows, sorted.
    """
    twice = F.filter(
        F.transform(
            order,
            lambda x, j: F.when(
                (F.get(order, j - 1)["h"] == x["h"]) | (F.get(order, j + 1)["h"] == x["h"]), x["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("sum"))
    return F.aggregate(
        F.array_sort(twice),
        zero,
        lambda acc, i: F.struct(
            (i + WINDOW).cast("bigint").alias("end"),
            (acc["sum"] + i + WINDOW - F.greatest(acc["end"], i.cast("bigint"))).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )


def learned_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """The most frequent words of each language that ``COMMON_WORDS`` lacks and that has enough texts."""
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.lower(F.col(text_col).cast("string")).alias("text"))
    texts = texts.where(~F.col("lang").isin(list(COMMON_WORDS)) & (F.col("text") != ""))
    known = [r["lang"] for r in texts.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).select("lang").collect()]
    if not known:
        return {}
    words = texts.where(F.col("lang").isin(known)).select("lang", F.explode(F.split("text", WORD_BREAK)).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.where("word != ''").groupBy("lang", "word").count().withColumn("at", F.row_number().over(order)).where(F.col("at") <= LEARNED_WORDS)
    found: dict[str, list[str]] = {}
    for r in top.orderBy("lang", "at").collect():
        found.setdefault(r["lang"], []).append(r["word"])
    return found


def measures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", learned: dict[str, list[str]] | None = None
) -> DataFrame:
    """Counts and histograms of every text: words, symbols, repeats, classes, common words.

    A null text counts as empty.  ``classes`` holds upper-case letters, digits,
    white space, sentence marks, symbols and all others; ``common`` the common
    words in the order of :func:`vocabulary`, or those that are ``learned`` for
    the text's language, then all other words as one.
    """
    learned = learned or {}
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    left = lambda pattern, value=F.col("text"): F.length(F.regexp_replace(value, pattern, "")).cast("bigint")
    words = F.filter(F.split("text", WORD_BREAK), lambda w: w != "")
    listed = vocabulary()
    df = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), text.alias("text"))
    df = df.select("*", words.alias("words"))
    n = F.size("words")
    hashes = F.when(
        n >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(WINDOW)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hits = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(sorted({*listed, *(w for own in learned.values() for w in own)})))
    df = df.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length("text").cast("bigint").alias("n_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        left(r"[^\p{Lu}]+").alias("upper"),
        left(r"[^0-9]+").alias("digits"),
        left(r"[^.,;:!?'\x22()-]+").alias("marks"),
        lines.alias("lines"),
        hashes.alias("hashes"),
        F.concat(F.lit(" "), F.array_join(hits, "  "), F.lit(" ")).alias("hits"),
    )
    spaces = F.col("n_chars") - F.col("word_chars")
    others = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    times = lambda w: ((F.length("hits") - F.length(F.replace("hits", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("bigint")
    found = F.array(*map(times, listed))
    for lang, own in learned.items():
        found = F.when(F.col("lang") == lang, F.array(*map(times, own))).otherwise(found)
    order = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("order", F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), order))
    df = df.withColumn("common", found)
    other_words = F.col("n_words") - F.aggregate("common", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return df.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("order").isNotNull(), _repeated_words(F.col("order"))).otherwise(F.lit(0).cast("bigint")).alias("n_repeat_words"),
        F.array(F.col("upper"), F.col("digits"), spaces, F.col("marks"), F.col("n_symbols"), others).alias("classes"),
        F.concat("common", F.array(other_words)).alias("common"),
        "n_chars",
    )


def vocabulary() -> list[str]:
    """The common words of all languages, each once."""
    return sorted({w for words in COMMON_WORDS.values() for w in words})


def distance(histogram: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of an array of counts from a reference; null for no counts."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(
        histogram,
        F.lit(reference),
        lambda x, q: part(x / total, (x / total + q) / 2) + part(q, (x / total + q) / 2),
    )
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0))))


def references(measured: DataFrame, learned: dict[str, list[str]] | None = None) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of the classes and common words in each language whose common words are known.

    Taken over all documents that pass the base rules: the median share of each
    class, which junk hardly moves, and the sum of each common word.  One row
    for each language reaches the driver.
    """
    words = dict.fromkeys(COMMON_WORDS, vocabulary()) | (learned or {})
    sums = [F.percentile_approx(F.col("classes")[i] / F.col("n_chars"), 0.5, 1000).alias(f"classes{i}") for i in range(6)]
    sums += [F.sum(F.get("common", F.lit(i))).alias(f"common{i}") for i in range(max(map(len, words.values())) + 1)]
    rows = measured.where(~F.col("base_failed") & F.col("lang").isin(list(words))).groupBy("lang").agg(*sums)
    shares = lambda row, name, n: [row[f"{name}{i}"] / max(1, sum(row[f"{name}{k}"] for k in range(n))) for i in range(n)]
    return {r["lang"]: (shares(r, "classes", 6), shares(r, "common", len(words[r["lang"]]) + 1)) for r in rows.collect()}


def quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_class_distance: float = 0.22,
    max_word_distance: float = 0.22,
    min_chars: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts of fewer than ten words, or with over a fifth
    of their words in repeated five-word windows.  Of the others, those are
    kept whose histograms lie near the reference of some language in
    ``COMMON_WORDS``, or of their own language if that is another one.  Character
    classes are judged from ``min_chars`` characters on and common words from
    ``min_words`` words on, since short texts scatter.
    A word distance of 0.22 best parts good from bad among texts labelled by
    quality.  Where the corpus gives no reference (an empty table, a language
    with few texts), only the base rules decide.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    learned = learned_words(docs, text_col, lang_col)
    measured = stored(measures(docs, id_col, text_col, lang_col, learned).withColumn("base_failed", failed), "text-measures")
    known = references(measured, learned)
    listed = [lang for lang in known if lang in COMMON_WORDS]

    def near(column: str, total: str, k: int) -> Column:
        """Distance from the nearest listed language, or from the text's own; 0 without a reference."""
        apart = lambda lang: distance(F.col(column), F.col(total), known[lang][k])
        own = F.lit(0.0)
        for lang in learned.keys() & known.keys():
            own = F.when(F.col("lang") == lang, apart(lang)).otherwise(own)
        nearest = F.least(*map(apart, listed), F.lit(1.0)) if listed else F.lit(0.0)
        return F.when(F.col("lang").isNull() | F.col("lang").isin(list(COMMON_WORDS)), nearest).otherwise(own)

    result = measured.select("*", near("classes", "n_chars", 0).alias("class_distance"), near("common", "n_words", 1).alias("word_distance"))
    odd = ((F.col("n_chars") >= min_chars) & (F.col("class_distance") > max_class_distance)) | (
        (F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)
    )
    return result.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~odd).alias("kept"), "class_distance", "word_distance",
    )
