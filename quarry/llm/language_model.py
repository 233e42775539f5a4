"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

Each word of the training texts is a context with a restaurant of its own,
where the words that followed it sit at tables.  Every table sends one customer
to the parent restaurant, which all contexts share.

Seating is sampled by Gibbs sweeps in blocks.  Given the parent's distribution
and one auxiliary number for each context, the tables of all (context, word)
pairs are independent, so a sweep draws each pair's tables exactly, wherever its
row lies, and then sums them up by context and by word.  With a discount of 1/2
the distribution of the tables has a closed form, and a pair that was met
millions of times costs no more than the spread of its tables.  A pair met once
has one table.

Random numbers are hashes of the words, so results don't depend on how Spark
deals out the rows.  All tables about words and pairs stay in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import discard, map_arrow, slices, stored, words_of

#: Strength of the context restaurants; their discount is 1/2.
STRENGTH = 5.0
#: Discount and strength of the parent, where every word has one table.
TOP_DISCOUNT, TOP_STRENGTH = 0.5, 10.0
#: Texts are scored for one share of the contexts after another, so that only a share is on disk.
ROUNDS = 4
#: Words that make up at least this share of the training tokens are looked up from a broadcast table, which so has at most 2 ** 19 rows.
FREQUENT = 2.0**-19
#: Hash of the token that ends each text and stands before the next.
END = xxhash.xxh64_intdigest(b"") - (1 << 63)


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Numbers between 0 and 1, exclusive, that depend on key and salt alone."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def gamma(shape: np.ndarray, keys: np.ndarray, salt: int) -> np.ndarray:
    """Gamma variates by Marsaglia and Tsang's method; shapes must be positive."""
    a = shape + 1 - 1 / 3
    found, open_ = np.zeros(len(shape)), np.arange(len(shape))
    for attempt in range(salt * 1000, salt * 1000 + 999, 3):
        u, v, w = (uniform(keys[open_], attempt + i) for i in range(3))
        normal = np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v)
        cube = (1 + normal / np.sqrt(9 * a[open_])) ** 3
        with np.errstate(invalid="ignore", divide="ignore"):
            good = np.log(w) < normal**2 / 2 + a[open_] * (1 - cube + np.log(cube))
        found[open_[good]] = a[open_[good]] * cube[good]
        open_ = open_[~good]
        if not len(open_):
            break
    return found * uniform(keys, salt * 1000 + 999) ** (1 / shape)


def draw_tables(customers: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Number of tables of each dish, where ``chance`` lies in its distribution.

    The probability of t tables for n customers is proportional to
    ``weight ** t * 4 ** t * (2n - t - 1)! / ((t - 1)! (n - t)!)``.  It has one
    peak; values further away than twelve deviations are left out.
    """
    n, z = customers.astype(float), np.maximum(weight, 1e-300)
    b = 2 * n - 1 + 4 * z
    peak = np.clip(np.floor(8 * z * n / (b + np.sqrt(np.maximum(b * b - 16 * z * n, 0)))) + 1, 1, n)
    spread = 12 / np.sqrt(1 / peak + 1 / (n - peak + 1) - 1 / (2 * n - peak)) + 20
    low, high = np.maximum(1, np.floor(peak - spread)), np.minimum(n, np.ceil(peak + spread))
    sizes = (high - low + 1).astype(np.int64)
    tables = np.empty(len(n), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(n):  # a few million values at a time
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 4_000_000, "right")))
        part, size = slice(start, end), sizes[start:end]
        first = np.cumsum(size) - size
        row = np.repeat(np.arange(end - start), size)
        t = low[part][row] + np.arange(len(row)) - first[row]
        before = np.maximum(t - 1, 1)
        many = n[part][row]
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.log(4 * z[part][row] * (many - before) / (before * (2 * many - before - 1)))
        step[first] = 0
        logs = np.cumsum(step)
        logs -= logs[first + (peak - low)[part].astype(np.int64)][row]
        total = np.cumsum(np.exp(logs))
        below = np.r_[0.0, total][first]
        aim = below + chance[part] * (total[first + size - 1] - below)
        tables[part] = low[part] + np.clip(np.searchsorted(total, aim) - first, 0, size - 1)
        start = end
    return tables


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, and for each token its number there and its text.

    Each text is followed by one end token, number 0, which also stands before it.
    """
    words, counts = words_of(texts)
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) - (1 << 63) for w in coded.dictionary.to_pylist()], np.int64)
    owners = np.repeat(np.arange(len(texts)), counts + 1)
    codes = np.zeros(len(owners), np.int64)
    plain = np.ones(len(owners), bool)
    plain[np.cumsum(counts + 1) - 1] = False
    codes[plain] = coded.indices.to_numpy() + 1
    return np.r_[np.int64(END), hashes], codes, owners


def _pairs(docs: DataFrame, part: int, with_texts: bool) -> DataFrame:
    """Pairs of neighbouring tokens whose context is in ``part``, one row for each slice of texts.

    ``n`` counts a pair in training texts.  ``with_texts`` gives instead the key
    of the text of each occurrence.
    """

    def run(batches):
        for batch in batches:
            for some in slices(batch, "text", 16 << 20):
                hashes, codes, owners = _tokens(some.column("text"))
                before = np.r_[0, codes[:-1]]
                mine = (hashes % ROUNDS == part)[before]
                pairs, owners = (before * len(hashes) + codes)[mine], owners[mine]
                if with_texts:
                    order = np.argsort(pairs, kind="stable")
                    pairs, starts = np.unique(pairs[order], return_index=True)
                    keys = some.column("key").to_numpy()[owners[order]]
                    last = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(keys)].astype(np.int32)), pa.array(keys))
                else:
                    pairs, back = np.unique(pairs, return_inverse=True)
                    learned = some.column("learned").to_numpy(zero_copy_only=False)[owners]
                    last = pa.array(np.bincount(back, learned, len(pairs)).astype(np.int64))
                columns = [pa.array(hashes[pairs // len(hashes)]), pa.array(hashes[pairs % len(hashes)]), last]
                yield pa.RecordBatch.from_arrays(columns, ["context", "word", "texts" if with_texts else "n"])

    return map_arrow(docs, run, "context bigint, word bigint, " + ("texts array<bigint>" if with_texts else "n bigint"))


def _numbers(batch: pa.RecordBatch, name: str, missing: float = 0.0) -> np.ndarray:
    return pc.fill_null(batch.column(name).cast(pa.float64()), missing).to_numpy(zero_copy_only=False)


def _pair_keys(batch: pa.RecordBatch) -> np.ndarray:
    context, word = (batch.column(c).to_numpy().astype(np.uint64) for c in ("context", "word"))
    return context * np.uint64(0xD6E8FEB86659FD93) + word


def _draw_levels(levels: DataFrame, sweep: int) -> DataFrame:
    """Draw each context's auxiliary number and each word's mass in the parent, given the tables."""
    names = levels.columns

    def run(batches):
        for batch in batches:
            keys = batch.column("word").to_numpy()
            rate = gamma(2 * STRENGTH + _numbers(batch, "tables"), keys, 2 * sweep)
            mass = gamma(_numbers(batch, "guests") - TOP_DISCOUNT, keys, 2 * sweep + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate), pa.array(mass)], [*names, "rate", "mass"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in levels.schema)
    return map_arrow(levels, run, schema + ", rate double, mass double")


def _look_up(rows: DataFrame, key: str, words: DataFrame, tokens: int, *columns: Column) -> DataFrame:
    """Left join of ``columns`` of the word that ``key`` names.

    Rows of frequent words stay in place, so no task gets all rows of a word
    that stands everywhere; only the others are shuffled.
    """
    often = F.col("visits") >= max(1.0, tokens * FREQUENT)
    frequent = F.broadcast(words.where(often).select(F.col("word").alias(key), *columns))
    seldom = words.where(~often).select(F.col("word").alias(key), *columns)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(seldom, key, "left")
    return rows.join(frequent, key).unionByName(others)


def _sweep(repeated: DataFrame, levels: DataFrame, tokens: int, sweep: int) -> DataFrame:
    """Draw the tables of all pairs and sum them up: ``(word, after, above)``.

    ``after`` counts tables in the word's own restaurant, ``above`` those that
    serve it anywhere.
    """

    def run(batches):
        for batch in batches:
            weight = _numbers(batch, "rate") * _numbers(batch, "share") / 2
            tables = draw_tables(_numbers(batch, "n"), weight, uniform(_pair_keys(batch), sweep))
            none = np.zeros(len(tables), np.int64)
            keys = pa.concat_arrays([batch.column("context"), batch.column("word")])
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.r_[tables, none]), pa.array(np.r_[none, tables])], ["word", "after", "above"])

    rows = _look_up(_look_up(repeated, "context", levels, tokens, F.col("rate")), "word", levels, tokens, F.col("share"))
    return map_arrow(rows, run, "word bigint, after bigint, above bigint").groupBy("word").agg(F.sum("after").alias("after"), F.sum("above").alias("above"))


@dataclass
class Seatings:
    """Sampled seatings of all restaurants.

    ``words`` has a row for each training word: its count ``visits``, and for
    sample i its tables ``tables{i}`` in its own restaurant and ``guests{i}`` in
    the others.  ``rate{i}`` and ``share{i}`` are what the tables of repeated
    pairs were drawn from.
    """

    words: DataFrame
    tokens: int
    #: Weight of all unseen words together in the parent, and of everything there for each sample.
    unseen: float
    totals: list[float]
    burn_in: int


def sample_seatings(pairs: DataFrame, burn_in: int, samples: int) -> Seatings:
    """Sample seatings for ``(context, word, n)``.

    Only words in repeated pairs take part in the sweeps.  The tables of all
    others are fixed, and their masses in the parent are drawn as one sum.
    """
    seen = pairs.where("n > 0")
    once = F.count_if(F.col("n") == 1)
    after = seen.groupBy(F.col("context").alias("word")).agg(F.count("*").alias("tables"), once.alias("once_after"))
    above = seen.groupBy("word").agg(F.sum("n").alias("visits"), F.count("*").alias("guests"), once.alias("once_above"))
    everyone = stored(above.join(after, "word"), "words")
    changing = F.expr("tables > once_after or guests > once_above")
    steady = everyone.where(~changing)
    words, tokens = everyone.agg(F.count("*"), F.coalesce(F.sum("visits"), F.lit(0))).first()
    fixed, fixed_guests = steady.agg(F.count("*"), F.coalesce(F.sum("guests"), F.lit(0))).first()
    unseen = TOP_STRENGTH + TOP_DISCOUNT * words
    others = np.array([unseen + fixed_guests - TOP_DISCOUNT * fixed])
    levels = stored(_draw_levels(everyone.where(changing), 0), "seating")
    repeated = stored(pairs.where("n > 1"), "repeated-pairs")
    totals: list[float] = []
    for sweep in range(1, burn_in + samples + 1):
        mass = levels.agg(F.coalesce(F.sum("mass"), F.lit(0.0))).first()[0] + float(gamma(others, np.array([END]), 2 * sweep - 1)[0])
        shared = levels.withColumn("share", F.col("mass") / mass)
        i = sweep - burn_in - 1
        tables = F.col("once_after") + F.coalesce("after", F.lit(0))
        guests = F.col("once_above") + F.coalesce("above", F.lit(0))
        kept = [F.col(c) for c in levels.columns if c[-1].isdigit()]
        if i >= 0:
            kept += [c.alias(f"{name}{i}") for name, c in (("rate", F.col("rate")), ("share", F.col("share")), ("tables", tables), ("guests", guests))]
        fresh = shared.join(_sweep(repeated, shared, tokens, sweep), "word", "left").select(
            "word", "visits", "once_after", "once_above", *kept, tables.alias("tables"), guests.alias("guests")
        )
        old, levels = levels, stored(_draw_levels(fresh, sweep), "seating")
        discard(old)
        if i >= 0:
            totals.append(TOP_STRENGTH + fixed_guests + levels.agg(F.coalesce(F.sum("guests"), F.lit(0))).first()[0])
    discard(repeated)
    names = [f"{name}{i}" for i in range(samples) for name in ("rate", "share", "tables", "guests")]
    alike = [(F.col(c[:-1]) if c[0] in "tg" else F.lit(0.0)).alias(c) for c in names]
    whole = levels.select("word", "visits", *names).unionByName(steady.select("word", "visits", *alike))
    return Seatings(whole, tokens, unseen, totals, burn_in)


def predict(pairs: DataFrame, model: Seatings, contexts: Column | None = None) -> DataFrame:
    """Probability of each pair's word after its context, as the mean over the seatings: ``(context, word, visits, chance)``.

    ``visits`` is the word's count in training.  A context that was never seen
    predicts like the parent, where all unseen words share one probability.
    ``contexts`` may tell which rows of the model are contexts of these pairs.
    """
    samples = range(len(model.totals))
    totals, unseen, burn_in = model.totals, model.unseen, model.burn_in

    def run(batches):
        for batch in batches:
            n, visits = _numbers(batch, "n"), _numbers(batch, "context_visits")
            keys, again = _pair_keys(batch), np.flatnonzero(n > 1)
            chance = np.zeros(len(n))
            for i in samples:
                tables = np.minimum(n, 1)
                weight = _numbers(batch, f"rate{i}") * _numbers(batch, f"share{i}") / 2
                tables[again] = draw_tables(n[again], weight[again], uniform(keys[again], burn_in + 1 + i))
                parent = (_numbers(batch, f"guests{i}", unseen + TOP_DISCOUNT) - TOP_DISCOUNT) / totals[i]
                chance += (n - tables / 2 + (STRENGTH + _numbers(batch, f"tables{i}") / 2) * parent) / (STRENGTH + visits)
            columns = [batch.column("context"), batch.column("word"), pa.array(_numbers(batch, "visits")), pa.array(chance / len(totals))]
            yield pa.RecordBatch.from_arrays(columns, ["context", "word", "visits", "chance"])

    restaurant = [F.col("visits").alias("context_visits"), *(F.col(f"{c}{i}") for i in samples for c in ("rate", "tables"))]
    dish = [F.col("visits"), *(F.col(f"{c}{i}") for i in samples for c in ("share", "guests"))]
    restaurants = model.words if contexts is None else model.words.where(contexts)
    known = _look_up(_look_up(pairs, "context", restaurants, model.tokens, *restaurant), "word", model.words, model.tokens, *dish)
    return map_arrow(known, run, "context bigint, word bigint, visits double, chance double")


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", burn_in: int = 2, samples: int = 3) -> DataFrame:
    """Score every text with a model of those that aren't ``held_out``.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score,
    score)``: the text's tokens with its end, how many of them occur in the
    training texts, the size of these, and the log10 probability under smoothed
    word counts and under the model.  Null and empty texts have their end token
    only.  Repeated rows give repeated results.  Without training texts every
    token is equally likely; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(~held_out, F.lit(False)).alias("learned"), F.col(text_col).cast("string").alias("text")
    ).withColumn("key", F.xxhash64("id", "text"))
    counts = [stored(_pairs(rows.select("text", "learned"), part, False).groupBy("context", "word").agg(F.sum("n").alias("n")), "pairs") for part in range(ROUNDS)]
    pairs = counts[0]
    for more in counts[1:]:
        pairs = pairs.unionByName(more)
    model = sample_seatings(pairs, burn_in, samples)
    tokens, words = model.tokens, model.words.count()
    base = F.log10((F.col("visits") + 0.5) / (tokens + 0.5 * (words + 1)))
    sums = []
    for part, known in enumerate(counts):
        found = _pairs(rows.select("text", "key"), part, True).join(predict(known, model, F.pmod("word", F.lit(ROUNDS)) == part), ["context", "word"])
        each = found.select(
            F.explode("texts").alias("key"), (F.col("word") == END).cast("bigint").alias("ends"), (F.col("visits") > 0).cast("bigint").alias("known"),
            base.alias("base"), F.log10("chance").alias("score"),
        )
        sums.append(stored(each.groupBy("key").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in ("ends", "known", "base", "score"))), "text-sums"))
        discard(known)
    total = sums[0]
    for more in sums[1:]:
        total = total.unionByName(more)
    total = total.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("n", "ends", "known", "base", "score")))
    # Equal rows share a key; each has one end token, which tells how many there are.
    return rows.select("id", "key").join(total, "key").select(
        F.col("id").alias("doc_id"),
        (F.col("n") / F.col("ends")).cast("bigint").alias("n_tokens"),
        (F.col("known") / F.col("ends")).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") / F.col("ends")).alias("base_score"),
        (F.col("score") / F.col("ends")).alias("score"),
    )
