"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, payment card
numbers and international phone numbers.  A linear-chain conditional random
field over the shapes of words adds other spellings, such as phone numbers
without a country code or card numbers with a typing error.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import map_arrow, slices

KINDS = ("email", "ip", "card", "phone")

#: Made-up training lines; ``[kind:text]`` marks personal data.
LABELLED_LINES = """
please write to [email:anna.b(at)mail.example.com] for details
her address is [email:tom(at)example.org] since May
mail [email:office[at]example.net] or come by
reach [email:sam(at)my.example.edu] by noon
contact [email:jo_lee(at)post.example.com] today
the server at [ip:10.20.30.40:8080] was down
connect to [ip:192.0.2.14:443] first
log in from [ip:198.51.100.7/24] only
the card [card:4104 3214 7085 6401] was declined
pay with [card:4556-1234-9876-5430] now
number [card:4929103857264018] is blocked and
card [card:5500000000000005] expired
the card of [card:4000123412341230] ends here
and [card:0629481730556274] anonea of that
call [phone:(040) 555-0631] after six
call [phone:040-555-0631] or write
her phone is [phone:848-555-1373] at home
ring [phone:555-0142] in the evening
phone [phone:(212) 555-0199] for help
tel [phone:0049 40 5550631] on weekdays
his number [phone:040/5550631] has changed
in 2019 there were 1234 people
chapter 12 starts on page 345
version 1.2.3 came out on 12.05.2020
it costs 3.14 or 1,234,567 at most
we met at 10:30 on 2021-04-30 in room 204
the key is 7a19c0e45d2bf8836e01a94c5b7d20f3e8c6419b here
set token = "e5b20c7f91a84d36" before the start
order 20210430 has 12 parts and 7 screws
from 1990 to 1995 and 2001-2005 again
about 50% of 300 g or 2 x 4 m
a plain line of words without any number
Another Line with Names and, marks; here!
invoice 100234 of 1 March lists 48 items
he ran 100 m in 11.2 s and 200 m in 23.5 s
see section 4.2.1.3 and table 7 for more
ISBN 978-3-16-148410-0 is a book
the score was 3-2 after 90 minutes
@someone wrote this @ noon
""".strip()

#: Characters taken off the ends of a word before its shape is read.
_EDGES = ".,;:!?\"'"
_MAIL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Every span of the random field has one of these.
_MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the well-formed data, sorted."""
    found = []
    end, low, at = 0, 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_MAIL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        low = max(at + 1, end)  # a name cannot reach back over another @
        at = text.find("@", low)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(word: str) -> str:
    """Letters as ``a`` and digits as ``0``; runs of letters shortened to one, long words cut."""
    core = word.strip(_EDGES)[:40]
    return re.sub(r"a+", "a", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "0", core)))


def _features(words: list[str]) -> list[list[str]]:
    shapes = [_shape(w) for w in words]
    coarse = [re.sub("0+", "0", s) for s in shapes]
    around = ["<", *coarse, ">"]
    return [
        [f"s{s}", f"c{c}", f"d{min(s.count('0'), 17)}", f"p{around[i]} {c}", f"n{around[i + 2]} {c}", f"q{'(a)' in c or '[a]' in c}"]
        for i, (s, c) in enumerate(zip(shapes, coarse))
    ]


#: Words of a line whose scores are held at once.
STEPS = 400


@dataclass
class RandomField:
    """Weights of a linear chain over tags: outside, then first and later words of each kind."""

    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def rows(self, lines: list[list[str]]) -> np.ndarray:
        """Feature numbers (line, word, feature); unknown features and padding are 0."""
        found = [[[self.index.get(f, 0) for f in word] for word in _features(words)] for words in lines]
        out = np.zeros((len(lines), max(map(len, found)), 6), np.int64)
        for k, line in enumerate(found):
            if line:
                out[k, : len(line)] = line
        return out

    def scores(self, lines: list[list[str]], start: int) -> np.ndarray:
        """Scores of the tags of the next ``STEPS`` words from ``start`` on, which see their neighbours on both sides."""
        before = min(start, 1)
        rows = self.rows([line[start - before : start + STEPS + 1] for line in lines])
        return self.emit[rows[:, before : before + STEPS]].sum(axis=2)

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each line, by the Viterbi algorithm over all lines at once."""
        ends = np.array([len(line) for line in lines])
        n, steps = len(lines), ends.max()
        back = np.zeros((n, steps, len(self.move)), np.int8)
        scores = self.scores(lines, 0)
        best = scores[:, 0] + self.move[0]
        last = np.where((ends == 1)[:, None], best, 0)
        for t in range(1, steps):
            if t % STEPS == 0:
                scores = self.scores(lines, t)
            each = best[:, :, None] + self.move
            back[:, t] = each.argmax(axis=1)
            best = each.max(axis=1) + scores[:, t % STEPS]
            last = np.where((ends == t + 1)[:, None], best, last)
        tag = last.argmax(axis=1)
        out = np.zeros((n, steps), np.int8)
        for t in range(steps - 1, -1, -1):
            inside = t < ends
            out[inside, t] = tag[inside]
            tag = np.where(inside & (t > 0), back[np.arange(n), t, tag], tag)
        return [row[:end] for row, end in zip(out, ends)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def read_labelled(lines: str) -> list[tuple[list[str], list[int]]]:
    """Words and tags of lines with ``[kind:text]`` marks."""
    out = []
    for line in lines.splitlines():
        words, tags = [], []
        for kind, marked, plain in re.findall(rf"\[({'|'.join(KINDS)}):((?:[^\[\]]|\[at\])+)\]|(\S+)", line):
            part = marked.split() if kind else [plain]
            words += part
            tags += [1 + 2 * KINDS.index(kind) + (k > 0) for k in range(len(part))] if kind else [0]
        out.append((words, tags))
    return out


def train(labelled: list[tuple[list[str], list[int]]], passes: int = 150, rate: float = 0.3, penalty: float = 2e-3) -> RandomField:
    """Maximum likelihood by adaptive gradient steps with forward and backward sums."""
    tags = 1 + 2 * len(KINDS)
    names = sorted({f for words, _ in labelled for word in _features(words) for f in word})
    model = RandomField({f: i + 1 for i, f in enumerate(names)}, np.zeros((len(names) + 1, tags)), np.zeros((tags, tags)))
    # A later word follows a word of its kind only.
    for k in range(2, tags, 2):
        model.move[[j for j in range(tags) if j not in (k, k - 1)], k] = -1e4
    features = [model.rows([words])[0] for words, _ in labelled]
    squares = [np.full_like(model.emit, 1e-6), np.full_like(model.move, 1e-6)]
    for _ in range(passes):
        emit, move = penalty * model.emit, penalty * np.where(model.move > -1e3, model.move, 0)
        for rows, (_, truth) in zip(features, labelled):
            scores = model.emit[rows].sum(axis=1)
            n = len(scores)
            ahead, behind = np.empty_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0] + model.move[0]
            for t in range(1, n):
                ahead[t] = _log_sum(ahead[t - 1][:, None] + model.move, 0) + scores[t]
            for t in range(n - 2, -1, -1):
                behind[t] = _log_sum(model.move + scores[t + 1] + behind[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            wrong = np.exp(ahead + behind - total)
            wrong[np.arange(n), truth] -= 1
            np.add.at(emit, rows, np.repeat(wrong[:, None], rows.shape[1], axis=1))
            move[0] += wrong[0]
            for t in range(1, n):
                move += np.exp(ahead[t - 1][:, None] + model.move + scores[t] + behind[t] - total)
                move[truth[t - 1], truth[t]] -= 1
        emit[0] = 0
        for weights, slope, square in ((model.emit, emit, squares[0]), (model.move, move, squares[1])):
            square += slope**2
            weights -= rate * slope / np.sqrt(square)
    return model


def _field_spans(texts: list[str], model: RandomField) -> list[list[tuple[int, int, int]]]:
    """Spans by the random field.

    Only lines with a digit, ``@`` or its spelling are decoded: every kind has
    one, and a span without is dropped.  Lines are decoded whole, long ones fewer at a time.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = []
    for k, text in enumerate(texts):
        if not _MARK.search(text):
            continue
        offset = 0
        for line in text.split("\n"):
            if _MARK.search(line):
                words = [(offset + m.start(), m[0]) for m in _WORD.finditer(line)]
                runs.append((k, words))
            offset += len(line) + 1
    runs.sort(key=lambda run: len(run[1]))
    start = 0
    while start < len(runs):
        end = start + 1
        while end < min(len(runs), start + 256) and (end + 1 - start) * len(runs[end][1]) <= 256 * STEPS:
            end += 1
        part, start = runs[start:end], end
        for (k, words), tags in zip(part, model.decode([[w for _, w in words] for _, words in part])):
            for i in np.flatnonzero(tags % 2).tolist():
                j = i
                while j + 1 < len(tags) and tags[j + 1] == tags[i] + 1:
                    j += 1
                first = words[i][0] + len(words[i][1]) - len(words[i][1].lstrip(_EDGES))
                last = words[j][0] + len(words[j][1].rstrip(_EDGES))
                if first < last and _MARK.search(texts[k], first, last):
                    found[k].append((first, int(tags[i] - 1) // 2, last))
    return found


def all_spans(texts: list[str], model: RandomField) -> list[tuple[list, list]]:
    """For each text its pattern spans, and these with the field's spans that touch none of them."""
    out = []
    for text, more in zip(texts, _field_spans(texts, model)):
        base = pattern_spans(text)
        extra = [s for s in more if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
        out.append((base, sorted(base + extra)))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: str = LABELLED_LINES) -> DataFrame:
    """Personal data of every document, as text positions.

    ``n_email`` to ``n_phone`` count the pattern spans and ``base_sha256`` is the
    digest of their list; ``spans`` lists all spans as ``kind:start:end`` in code
    points.  Null and empty texts have none; an empty table gives an empty result.
    """
    model = train(read_labelled(labelled))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = all_spans([t or "" for t in part.column("text").to_pylist()], model)
                counts = [pa.array([sum(s[1] == k for s in base) for base, _ in rows], pa.int64()) for k in range(4)]
                digests = pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in rows])
                spans = pa.array([_joined(spans) for _, spans in rows], pa.string())
                names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([part.column("id"), *counts, digests, spans], names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return map_arrow(rows, run, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def masked(docs: DataFrame, text_col: str = "text", labelled: str = LABELLED_LINES) -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind, such as ``[email]``.

    Null texts stay null; all other columns stay as they are.
    """
    model = train(read_labelled(labelled))

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                at = part.schema.get_field_index(text_col)
                texts = part.column(at).to_pylist()
                new = []
                for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], model)):
                    pieces, end = [], 0
                    for start, kind, stop in spans:
                        if start >= end:
                            pieces += [text[end:start], f"[{KINDS[kind]}]"]
                        end = max(end, stop)
                    new.append(text if text is None or not spans else "".join([*pieces, text[end:]]))
                yield part.set_column(at, part.schema.field(at), pa.array(new, part.schema.field(at).type))

    return map_arrow(docs, run, docs.schema)
