"""Text operators on small made-up corpora, checked against brute force."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import bloom, similarity, text, topics
from quarry.plans import contacts
from quarry.plans import text as text_jobs


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_stop_words_and_positions(spark):
    # Made-up stop list: one entry in upper case never matches.
    stops = text.stop_words(spark.createDataFrame([("the", "stop"), ("AND", "stop"), ("of ", "stop")],
                                                  "word string, list_name string"))
    docs = _docs(spark, [(1, "The cat, and THE dog\tof Rome"), (2, None), (3, "the.")])
    got = sorted(tuple(r) for r in text.remove_stopwords(docs, stops).collect())
    assert got == [(1, 2, "cat"), (1, 3, "and"), (1, 5, "dog"), (1, 7, "rome"), (3, 1, "the.")]


def test_tfidf_example(spark):
    stops = spark.createDataFrame([], "stop string")
    kept = text.remove_stopwords(_docs(spark, [(1, "cat cat dog"), (2, "dog")]), stops)
    got = {(r.word, r.doc_id): r.tfidf for r in text.tf_idf(kept, use_stems=False).collect()}
    assert got[("cat", 1)] == pytest.approx(2 / 3 * math.log(2))
    assert got[("dog", 1)] == 0.0 and got[("dog", 2)] == 0.0


def test_clean_vocabulary_placeholder(spark):
    stops = spark.createDataFrame([("the",)], "stop string")
    kept = text.remove_stopwords(_docs(spark, [(1, "the. 42 it's (x) --")]), stops)
    assert sorted(r.word for r in text.clean_vocabulary(kept).collect()) == ["dummy string", "its", "the", "x"]


def test_stems_are_counted_per_document(spark):
    stops = spark.createDataFrame([], "stop string")
    kept = text.remove_stopwords(_docs(spark, [(1, "ponies pony caresses"), (2, "meetings meeting")]), stops)
    got = sorted(tuple(r) for r in text.stem_counts(kept).collect())
    assert got == [(1, "caress", 1), (1, "poni", 2), (2, "meet", 2)]


def test_bloom_filter_has_no_false_negatives(spark):
    rng = random.Random(1)
    members = [f"w{rng.getrandbits(40)}" for _ in range(2000)]
    others = [f"x{rng.getrandbits(40)}" for _ in range(4000)]
    mdf = spark.createDataFrame([(w,) for w in members], "word string")
    f = bloom.bloom_build(mdf, "word", n=2000, p=0.1)
    row = f.first()
    m, k = bloom.filter_size(2000, 0.1)
    assert (row.n_bits, row.n_hashes, len(row.bits)) == (m, k, math.ceil(m / 8))
    probed = bloom.bloom_probe(spark.createDataFrame([(w,) for w in members + others], "word string"), "word", f)
    hits = {r.word: r.maybe_member for r in probed.collect()}
    assert all(hits[w] for w in members)
    assert sum(hits[w] for w in others) / len(others) <= 0.12


def _brute_pairs(titles, threshold, metric):
    out = {}
    for a, b in itertools.combinations(sorted(set(titles)), 2):
        sa, sb = set(a.split()), set(b.split())
        inter = len(sa & sb)
        if metric == "overlap":
            d = 1 - inter / max(len(sa), len(sb))
        else:
            m = 1 if sa == sb else 2 / 3 if (sa <= sb or sb <= sa) else 1 / 3 if inter else 0
            d = 1 - inter / len(sa | sb) * m
        if d < threshold:
            out[(a, b)] = d
    return out


@pytest.mark.parametrize("metric", ["overlap", "masi"])
def test_similar_pairs_equal_brute_force(spark, metric):
    rng = random.Random(7)
    words = ["Senior", "Junior", "Software", "Engineer", "Manager", "Sales", "Vice", "President", "Lead", "Data"]
    titles = [" ".join(rng.sample(words, rng.randint(1, 4))) for _ in range(150)] + ["a b", "a b c"]
    df = spark.createDataFrame([(t,) for t in titles] + [(None,), ("",)], "title string")
    got = {(r.title_a, r.title_b): r.distance for r in similarity.similar_pairs(df, "title", 0.5, metric).collect()}
    expected = _brute_pairs(titles, 0.5, metric)
    assert got.keys() == expected.keys()
    for key, d in expected.items():
        assert got[key] == pytest.approx(d)


@pytest.mark.parametrize("metric", ["overlap", "masi"])
def test_texts_with_a_frequent_word_are_compared_in_several_tasks(spark, monkeypatch, metric):
    monkeypatch.setattr(similarity, "TOKEN_BLOCK", 7)
    titles = [f"Head w{k % 20}" for k in range(40)] + [f"w{k} Head" for k in range(20)] + ["Head"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    rows = similarity.similar_pairs(df, "title", 0.6, metric).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.title_a, r.title_b) for r in rows) == sorted(_brute_pairs(titles, 0.6, metric))
    assert len({r.task for r in rows}) > 1


def test_star_clusters_overlap(spark):
    pairs = spark.createDataFrame([("a b c", "b c d"), ("b c d", "c d e")], "title_a string, title_b string")
    got = sorted(r.titles for r in similarity.star_clusters(pairs).collect())
    assert got == [["a b c", "b c d"], ["b c d", "c d e"]]


@pytest.mark.parametrize("job,expected", [
    (contacts.contact_title_clusters,
     [(["a b", "a b c", "b a"], ["Al", "Bo"]), (["a b c", "b a"], ["Al", "Bo"]), (["x y", "y x"], [])]),
    (contacts.title_clusters_masi, [(["a b", "b a"], ["Bo"]), (["x y", "y x"], [])]),
])
def test_names_of_title_clusters_are_gathered_by_one_title(spark, tmp_path, job, expected):
    # Made-up contacts.
    rows = [(1, "Bo", "a b"), (2, "Al", "a b c"), (3, None, "b a"), (4, "Bo", "a b c"), (5, None, "x y"), (6, None, "y x")]
    spark.createDataFrame(rows, "contact_id bigint, name string, job_title string").write.parquet(f"{tmp_path}/contacts.parquet")
    plans = []
    write = contacts.write_parquet

    def noted(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(contacts, "write_parquet", noted)
        got = sorted((r.titles, r.names) for r in job(spark, str(tmp_path)).collect())
    assert got == expected
    assert not any("Aggregate [titles#" in plan for plan in plans)


def test_term_vectors_indices_are_dense(spark):
    stops = spark.createDataFrame([("the",)], "stop string")
    dictionary, vectors = text.term_vectors(_docs(spark, [(1, "The Café, café! x2 the"), (2, None)]), stops)
    d = {r.term: r.term_index for r in dictionary.collect()}
    assert sorted(d.values()) == list(range(len(d))) and set(d) == {"café", "x2"}
    assert sorted((r.term, r["count"]) for r in vectors.collect()) == [("café", 2), ("x2", 1)]


def test_topic_mixtures_sum_to_one_and_subjects_separate(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model, vectors, dictionary = text_jobs.fit_topics(spark, base, k=4, max_iter=5, seed=13)
    mix = topics.topic_mixture(model, vectors)
    sums = mix.groupBy("doc_id").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in sums)
    arts = spark.read.parquet(os.path.join(base, "articles.parquet")).select(
        "doc_id", F.regexp_extract("file_name", r"^([a-z]+)_", 1).alias("subject"))
    sizes = text_jobs._term_vectors(spark, base)[1].groupBy("doc_id").agg(F.sum("count").alias("n"))
    top = mix.groupBy("doc_id").agg(F.max_by("topic", "weight").alias("topic"))
    rows = top.join(arts, "doc_id").join(sizes, "doc_id").where("n >= 50").collect()
    dominant = {}
    for subject in {r.subject for r in rows}:
        ts = [r.topic for r in rows if r.subject == subject]
        best = max(set(ts), key=ts.count)
        assert ts.count(best) / len(ts) >= 0.7, subject
        dominant[subject] = best
    assert len(set(dominant.values())) == len(dominant)
    terms = topics.topic_terms(model, dictionary, 10).collect()
    for t in range(4):
        ws = [r.weight for r in sorted((r for r in terms if r.topic == t), key=lambda r: r.rank)]
        assert ws == sorted(ws, reverse=True) and len(ws) == 10


def test_expand_abbreviations_in_order(spark):
    from quarry.plans.contacts import TITLE_ABBREVIATIONS

    # Made-up job titles.
    df = spark.createDataFrame([("AVP Sales ",), ("SSE",), ("Sr VP",), (None,)], "t string")
    plain = [r[0] for r in df.select(text.expand_abbreviations("t", TITLE_ABBREVIATIONS)).collect()]
    assert plain == ["AVice President Sales", "SSoftware Engineer", "Senior Vice President", None]
    words = [r[0] for r in df.select(text.expand_abbreviations("t", TITLE_ABBREVIATIONS, whole_word=True)).collect()]
    assert words == ["AVP Sales", "Senior Software Engineer", "Senior Vice President", None]


def test_tags_and_entity_runs(spark):
    from quarry.operators import entities

    # Made-up sentences and names.
    docs = _docs(spark, [(1, "The report by Dalia Pendry was ready. Then Corrigan & Pell Labs agreed, quickly!"),
                         (2, None)])
    tagged = entities.tag_tokens(docs)
    tags = {(r.sentence, r.token): r.tag for r in tagged.collect()}
    assert tags[(1, "The")] == "DT" and tags[(1, "Dalia")] == "NNP" and tags[(1, "was")] == "VB"
    assert tags[(2, "agreed")] == "VBD" and tags[(2, "quickly")] == "RB" and tags[(2, "!")] == "."
    gaz = spark.createDataFrame([("Dalia Pendry", "PERSON")], "name string, label string")
    got = sorted(tuple(r) for r in entities.extract_entities(tagged, gaz).collect())
    assert got == [(1, 1, "Dalia Pendry", "PERSON"), (1, 2, "Corrigan", "ENTITY"), (1, 2, "Pell Labs", "ENTITY")]


def test_known_names_are_found_inside_longer_runs(spark):
    from quarry.operators import entities

    # Made-up sentences and names.
    docs = _docs(spark, [(1, "We met Ann Lee Friday. Lee Ann Lee Smith came. Old Ann Lee-Smith and O'Hara left"), (2, "Ann Lee " * 300)])
    names = ["Ann Lee", "Ann Lee Smith", "Lee Ann", "Lee Smith", "O'Hara", "Ann Lee Smith Jones", " "]
    gaz = spark.createDataFrame([(n, "PERSON") for n in names] + [("Ann Lee", "ZED"), (None, "PERSON")], "name string, label string")
    got = entities.extract_entities(entities.tag_tokens(docs), gaz).collect()
    assert sorted(tuple(r)[1:] for r in got if r.doc_id == 1) == [
        (1, "Ann Lee", "PERSON"), (1, "Friday", "ENTITY"), (2, "Lee Ann", "PERSON"), (2, "Lee Smith", "PERSON"),
        (3, "Ann Lee", "PERSON"), (3, "O'Hara", "PERSON"), (3, "Smith", "ENTITY"),
    ]
    assert [tuple(r)[2:] for r in got if r.doc_id == 2] == [("Ann Lee", "PERSON")] * 300
