"""SentencePiece encoding and decoding.

A word's possible pieces are the edges of a lattice: all its short substrings
that the piece table holds.  The best path through it gives the word's ids.
Texts are encoded where they are read, so nothing is shuffled or stored.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from quarry.llm.common import map_arrow, slices

#: Stands for a blank in pieces.
BLANK = "▁"
#: Words of more characters are cut where no piece can reach across.
LONG_WORD = 64
#: A run of more characters without such a place is cut here, which bounds the lattice.
LONGEST_RUN = 1024
#: A task remembers the ids of so many words.
COMMON_WORDS = 200_000
#: Merge ranks are taken for frequency ranks after this many more frequent pieces.
RANK_SHIFT = 1000
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """``(piece, id, score, is_byte)`` of a model's ordinary pieces and single bytes (``<0x41>``).

    Scores are logarithms of probabilities.  A model built by merges has ranks
    instead, all whole numbers; their probabilities follow Zipf's law, by which
    a piece's frequency falls with its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [
        (model.id_to_piece(i), i, model.get_score(i), model.is_byte(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    if all(score == int(score) for _, _, score, _ in rows):
        rows = [(piece, i, -math.log(RANK_SHIFT - score), is_byte) for piece, i, score, is_byte in rows]
    return spark.createDataFrame(rows, "piece string, id int, score double, is_byte boolean")


def neighbours(pieces: DataFrame) -> set[str]:
    """All pairs of neighbouring characters inside pieces."""
    names = [r["piece"] for r in pieces.where("not is_byte").select("piece").collect()]
    return {name[k : k + 2] for name in names for k in range(len(name) - 1)}


def words_of_text(text: str | None, joined: set[str]) -> list[str]:
    """A text as words that start with their blanks; their concatenation is the text.

    A blank is put in front, as the public encoder does.  A null text has none.
    Long words are cut between characters that aren't in ``joined``.
    """
    words = _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []
    if not any(len(w) > LONG_WORD for w in words):
        return words
    return [part for w in words for part in (_parts(w, joined) if len(w) > LONG_WORD else [w])]


def _parts(word: str, joined: set[str]) -> list[str]:
    cuts = [0]
    for k in range(1, len(word)):
        if word[k - 1 : k + 1] not in joined or k - cuts[-1] == LONGEST_RUN:
            cuts.append(k)
    return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])]


def piece_tree(table: dict[str, tuple[int, float]]) -> dict:
    """Pieces by their characters: each leads to ``[next characters, score, id]``, without a score where no piece ends."""
    root: dict = {}
    for piece, (number, score) in table.items():
        following = root
        for char in piece:
            node = following.setdefault(char, [{}, None, -1])
            following = node[0]
        node[1:] = score, number
    return root


def best_path(word: str, tree: dict, unknown: float, byte_ids: list[int]) -> list[int]:
    """The piece ids of a word by the path with the highest sum of scores.

    A character without a piece becomes its UTF-8 bytes, at the score ``unknown``.
    Of equal paths to a position, the one with the longest last piece is taken.
    """
    sums, last = [0.0] + [None] * len(word), [None] * (len(word) + 1)
    for start in range(len(word)):
        before, following, end = sums[start], tree, start
        while end < len(word):
            node = following.get(word[end])
            end += 1
            if node is None and end > start + 1:
                break
            following, score, piece = node or ({}, None, -1)
            if score is None:
                if end > start + 1:
                    continue
                score = unknown
            total, best = before + score, sums[end]
            if best is None or total > best:
                sums[end], last[end] = total, (start, piece)
    ids, end = [], len(word)
    while end:
        start, piece = last[end]
        ids += [piece] if piece >= 0 else [byte_ids[b] for b in reversed(word[start:end].encode())]
        end = start
    return ids[::-1]


def _with_ids(df: DataFrame, pieces: DataFrame, column: str, words_of, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the piece ``ids`` of the words that ``words_of`` finds in a text of ``column``.

    Texts are encoded where they are read.  Each task remembers the ids of the
    words it met last, so frequent words are encoded once.
    """
    # The piece table has a fixed size, tens of thousands of rows.
    rows = pieces.collect()
    table = {r["piece"]: (r["id"], r["score"]) for r in rows if not r["is_byte"]}
    single = {r["piece"]: r["id"] for r in rows if r["is_byte"]}
    byte_ids = [single.get(f"<0x{b:02X}>", -1) for b in range(256)]
    unknown = min(score for _, score in table.values()) * 2 - 1e6
    sent = df.sparkSession.sparkContext.broadcast((piece_tree(table), unknown, byte_ids))
    remembered = COMMON_WORDS

    def encode_batches(batches):
        model = sent.value
        code = lru_cache(remembered)(lambda word: np.array(best_path(word, *model), "<i4").tobytes())
        for batch in batches:
            for part in slices(batch, column):
                codes = [b"".join(map(code, words_of(text))) for text in part.column(column).to_pylist()]
                ends = np.cumsum([0, *map(len, codes)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
                yield pa.RecordBatch.from_arrays([*map(part.column, keep), ids], [*keep, "ids"])

    return map_arrow(df, encode_batches, StructType([*(df.schema[c] for c in keep), StructField("ids", ArrayType(IntegerType()))]))


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``words`` (a column ``word`` of texts, and any others) with the piece ``ids`` of the best path."""
    return _with_ids(words, pieces, "word", lambda word: [word], words.columns)


def decoded(ids: Column, pieces: DataFrame) -> Column:
    """The text of an array of piece ids, blanks restored."""
    rows = pieces.collect()
    names = [""] * (max(r["id"] for r in rows) + 1)
    for r in rows:
        names[r["id"]] = r["piece"][3:5] if r["is_byte"] else r["piece"].encode().hex()
    table = F.split(F.lit(",".join(names)), ",")  # one literal; an array of them takes long to plan
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.replace(text, F.lit(BLANK), F.lit(" "))


def encoded_vocabulary(docs: DataFrame, pieces: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, uses, ids)``: every distinct word of the texts, how often it occurs, and its pieces."""
    joined = neighbours(pieces)

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                uses = Counter(w for text in part.column("text").to_pylist() for w in words_of_text(text, joined))
                yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "uses"])

    words = map_arrow(docs.select(F.col(text_col).cast("string").alias("text")), count, "word string, uses bigint")
    return encode_words(words.groupBy("word").agg(F.sum("uses").alias("uses")), pieces)


def encode(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the piece ids of every text; null and empty texts have none."""
    joined = neighbours(pieces)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return _with_ids(texts, pieces, "text", lambda text: words_of_text(text, joined), ["doc_id"])


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
