import sentencepiece
from pyspark.sql import functions as F

from quarry.llm import jobs, pieces

TEXTS = [
    None,
    "",
    " ",
    "Hello world",
    "two  blanks and   three ",
    "naïve café 日本語 😀 \u0001",
    "line\nbreak\tand tab",
    "x" * 500,
    "Hello world",
]


def best_score(word, scores, longest):
    """Brute force: the best sum over all ways to cut the word."""
    best = [0.0] + [None] * len(word)
    for end in range(1, len(word) + 1):
        options = [best[s] + scores[word[s:end]] for s in range(max(0, end - longest), end) if word[s:end] in scores and best[s] is not None]
        best[end] = max(options, default=None)
    return best[-1]


def test_round_trip_and_best_path(spark, documents):
    path = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    table = pieces.piece_table(spark, path)
    df = documents(list(enumerate(TEXTS))).withColumn("word", F.lit("x"))
    got = {r["doc_id"]: r["ids"] for r in pieces.encode(df, table).collect()}
    for i, text in enumerate(TEXTS):
        assert library.decode(got[i]) == (text or "")
    back = pieces.encode(df, table).select("doc_id", pieces.decoded(F.col("ids"), table).alias("t")).collect()
    assert {r["doc_id"]: r["t"] for r in back} == {i: " " + t if t else "" for i, t in enumerate(TEXTS)}
    scores = {r["piece"]: r["score"] for r in table.collect() if not r["is_byte"]}
    by_id = {r["id"]: r["score"] for r in table.collect()}
    longest = max(map(len, scores))
    for r in pieces.encoded_vocabulary(df, table).collect():
        want = best_score(r["word"], scores, longest)
        if want is not None:
            assert abs(sum(by_id[i] for i in r["ids"]) - want) < 1e-6


def test_frequent_words_stay_whole_and_long_ones_lose_no_piece(spark, documents):
    """The long word is invented: its pieces reach over any fixed cut."""
    text = "the river and its banks were part of this country for the people"
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    table = pieces.piece_table(spark, pieces.default_model())
    got = {r["doc_id"]: r["ids"] for r in pieces.encode(documents([(1, text), (2, "information" * 40)]), table).collect()}
    assert got[1] == library.encode(text)
    assert library.decode(got[2]) == "information" * 40 and len(got[2]) <= len(library.encode("information" * 40))


def test_words_outside_the_common_map_are_joined(spark, documents, monkeypatch):
    table = pieces.piece_table(spark, pieces.default_model())
    rows = lambda: {(r["doc_id"], tuple(r["ids"])) for r in pieces.encode(documents(list(enumerate(TEXTS))), table).collect()}
    want = rows()
    for size in (0, 2):
        monkeypatch.setattr(pieces, "COMMON_WORDS", size)
        assert rows() == want


def test_texts_are_encoded_without_a_shuffle(spark, documents):
    coded = pieces.encode(documents(list(enumerate(TEXTS))), pieces.piece_table(spark, pieces.default_model()))
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Scan parquet" not in plan


def test_empty_table(spark, documents):
    assert pieces.encoded_vocabulary(documents([]), pieces.piece_table(spark, pieces.default_model())).collect() == []


def test_job_encodes_and_decodes_every_document(spark, documents, tmp_path):
    documents(list(enumerate(TEXTS))).write.parquet(str(tmp_path / "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = {r["doc_id"]: r for r in jobs.encoded_documents(spark, str(tmp_path)).collect()}
    assert {i: r["decoded"] for i, r in rows.items()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert all(library.decode(r["ids"]) == r["decoded"] for r in rows.values())
