import math
import random

from pyspark.sql import functions as F

from quarry.llm import divergence


def texts():
    """Invented English-like texts, symbol junk, repeats and odd rows."""
    rng = random.Random(2)
    words = ["the", "of", "and", "to", "a", "in", "that", "is", *(f"{a}{b}en" for a in "bdfglmnrst" for b in "aeiou")]
    rows = [(1, None, "en"), (2, "", None), (3, "one two", "xx"), (4, "a b c d e f " * 40, "en"), (5, "a\na b\n\na\n", "en")]
    for i in range(10, 120):
        text = " ".join(rng.choice(words) for _ in range(150)) + "."
        rows.append((i, text, "en") if i % 10 else (i, " ".join(f"{w}&&& #{n}$" for n, w in enumerate(text.split())), "en"))
    return rows


def measured(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_long_text_without_common_words_is_dropped(spark):
    """Document 500 is invented: 300 different words, none of them common."""
    rows = [r for r in texts() if r[0] >= 10] + [(500, " ".join(f"{a}{b}{c}ov" for a in "bdfglm" for b in "aeiou" for c in "bdfglmnrst"), "en")]
    got = {r["doc_id"]: r for r in divergence.quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert not got[500]["base_failed"] and not got[500]["kept"]
    assert got[11]["kept"]


def test_measures_and_verdicts(spark):
    rows = texts()
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in divergence.quality(df).collect()}
    for i, text, _ in rows:
        want = measured(text)
        assert tuple(got[i][1:6]) == want
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert got[i]["base_failed"] == failed
        assert got[i]["kept"] == (not failed and i % 10 > 0)
    assert divergence.quality(df.limit(0)).collect() == []


def test_other_languages_have_references_of_their_own(spark):
    """Invented texts in a language without a word list are kept, but for symbol junk; so is one of a language with few texts."""
    rng = random.Random(3)
    words = ["и", "в", "не", "на", "что", "он", "как", "это", "по", "но", "из", *(f"{a}{b}р" for a in "бвгдкмн" for b in "аеиоу")]
    plain = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(60)]
    rows = texts() + [(1000 + i, text, "ru") for i, text in enumerate(plain)]
    rows += [(2000, " ".join(f"{w}&&& #{n}$" for n, w in enumerate(plain[0].split())), "ru"), (2001, plain[1].upper(), "few")]
    got = {r["doc_id"]: r["kept"] for r in divergence.quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[1000 + i] for i in range(60)) and not got[2000] and got[2001]


def test_distance_equals_plain_sums(spark):
    def plain(p, q):
        part = lambda x, m: x * math.log2(x / m) if x else 0.0
        return math.sqrt(sum(part(x, (x + y) / 2) + part(y, (x + y) / 2) for x, y in zip(p, q)) / 2)

    for counts, reference in [([1, 2, 5], [0.2, 0.3, 0.5]), ([0, 0, 4], [1.0, 0.0, 0.0]), ([3, 0, 1], [0.75, 0.0, 0.25])]:
        row = spark.range(1).select(divergence.distance(F.lit(counts), F.lit(sum(counts)), reference).alias("d")).first()
        assert abs(row["d"] - plain([c / sum(counts) for c in counts], reference)) < 1e-9
