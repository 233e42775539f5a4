"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  The machine also learns a
small vector for each term; the product of two vectors is the weight of the
pair, so an insult can count more next to a group's name than alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import map_arrow, slices, words_of

#: Trimmed from both ends of a word to get its term.
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|~_-"
#: Lengths of the word starts that count as terms.
STEMS = (4, 5)


def _terms(texts: pa.Array, buckets: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of the terms in ``texts``, in row order.

    Terms are the words and their first ``STEMS`` characters, which inflected
    forms share.
    """
    words, counts = words_of(texts)
    coded = pc.ascii_trim(words, characters=PUNCTUATION).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    forms = [coded.dictionary.to_pylist()]
    forms += [pc.utf8_slice_codeunits(coded.dictionary, 0, n).to_pylist() for n in STEMS]
    digest = xxhash.xxh32_intdigest
    hashes = np.array([[digest(w, kind) % buckets if w else -1 for w in form] for kind, form in enumerate(forms)], np.int64)
    if wanted is not None:
        hashes[(hashes >= 0) & ~wanted[hashes]] = -1
    owners = np.repeat(np.arange(len(texts)), counts)
    codes = coded.indices.to_numpy()
    pairs = []
    for each in hashes:
        found = each[codes] if len(codes) else np.empty(0, np.int64)
        keep = found >= 0
        pairs.append(owners[keep] * buckets + found[keep])
    both = np.unique(np.concatenate(pairs))
    return both // buckets, both % buckets


@dataclass
class FactorizationMachine:
    """Weights of the hashed terms that were learned; ``used`` marks their buckets."""

    buckets: int
    bias: float
    used: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        linear = np.bincount(rows, self.weights[terms], n)
        pairs = np.zeros(n)
        for column in self.factors.T:
            each = column[terms]
            pairs += np.bincount(rows, each, n) ** 2 - np.bincount(rows, each * each, n)
        return self.bias + linear + pairs / 2

    def slots(self) -> np.ndarray:
        """The place of each used bucket among the weights."""
        return np.cumsum(self.used, dtype=np.int32) - 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(rows: list, labels: np.ndarray, buckets: int, most: int) -> np.ndarray:
    """Marks the terms whose share of rows differs most between the labels, by at least four standard errors."""
    counts = np.zeros((2, buckets), np.int64)
    for (terms, _), label in zip(rows, labels):
        counts[int(label), np.asarray(terms, np.int64)] += 1
    sizes = [max(1, (labels == k).sum()) for k in (0, 1)]
    mean = (counts[0] + counts[1]) / sum(sizes)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12) * (1 / sizes[0] + 1 / sizes[1]))
    gap = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / spread
    return (gap >= 4) & (gap >= np.sort(gap)[-min(most, buckets)])


def fit(
    rows: list[tuple[list[int], int]],
    buckets: int,
    factors: int = 4,
    most_terms: int = 4096,
    passes: int = 12,
    rate: float = 0.1,
    penalty: float = 2e-4,
    seed: int = 7,
) -> FactorizationMachine:
    """Learn from (distinct term buckets, label 0 or 1) rows by adaptive gradient steps.

    Only the ``most_terms`` terms whose presence differs most between the labels
    get weights.  Without rows of both labels every text gets the share of
    label 1 (near 0 if there are no rows).
    """
    rng = np.random.default_rng(seed)
    labels = np.array([y for _, y in rows], float)
    share = (labels.sum() + 1e-3) / (len(labels) + 1) if len(labels) else 1e-9
    used = _telling(rows, labels, buckets, most_terms)
    known = int(used.sum())
    model = FactorizationMachine(buckets, float(np.log(share / (1 - share))), used, np.zeros(known), rng.normal(0, 0.01, (known, factors)))
    if len(np.unique(labels)) < 2:
        return model
    slots = model.slots()
    kept = [slots[t][used[t]] for t, _ in rows]
    squares, bias_square = np.full((known, factors + 1), 1e-6), 1e-6
    for _ in range(passes):
        order = rng.permutation(len(kept))
        for chosen in np.array_split(order, max(1, len(order) // 256)):
            sizes = np.array([len(kept[i]) for i in chosen])
            terms = np.concatenate([kept[i] for i in chosen])
            at = np.repeat(np.arange(len(chosen)), sizes)
            error = _sigmoid(model.margins(at, terms, len(chosen))) - labels[chosen]
            distinct, back = np.unique(terms, return_inverse=True)
            each = error[at] / len(chosen)
            slopes = np.empty((len(distinct), factors + 1))
            slopes[:, 0] = np.bincount(back, each, len(distinct)) + penalty * model.weights[distinct]
            for k in range(factors):
                own = model.factors[terms, k]
                rest = np.bincount(at, own, len(chosen))[at] - own
                slopes[:, k + 1] = np.bincount(back, each * rest, len(distinct)) + penalty * model.factors[distinct, k]
            squares[distinct] += slopes**2
            steps = rate * slopes / np.sqrt(squares[distinct])
            model.weights[distinct] -= steps[:, 0]
            model.factors[distinct] -= steps[:, 1:] * 0.1
            bias_square += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(bias_square)
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000, buckets: int = 1 << 20
) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labels, chosen by the hash of their document's id.

    The bound keeps the driver's memory fixed.  Labels other than 0 and 1 are
    left out, as are those without a document.  Texts are turned into terms
    where they are read, and only the terms move.
    """
    chosen = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                at, terms = _terms(part.column("text"), buckets)
                ends = np.r_[0, np.cumsum(np.bincount(at, minlength=part.num_rows))].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, part.column("label")], ["id", "terms", "label"])

    # One document for each label, unless ids repeat.
    found = map_arrow(rows, run, "id bigint, terms array<int>, label int").limit(2 * max_rows).toArrow()
    order = pc.sort_indices(found.select(["id", "label"]), [("id", "ascending"), ("label", "ascending")]).to_pylist()
    terms, known = found.column("terms"), found.column("label").to_pylist()
    return fit([(terms[i].values.to_numpy(), known[i]) for i in order], buckets)


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every document; null and empty texts get the model's bias.

    Only distinct terms count, so repeated words and long texts need no
    special treatment.  An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = sent.value
        slots = own.slots()
        for batch in batches:
            for part in slices(batch, "text"):
                rows, terms = _terms(part.column("text"), own.buckets, own.used)
                scores = _sigmoid(own.margins(rows, slots[terms], part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(rows, run, "id bigint, score double")
