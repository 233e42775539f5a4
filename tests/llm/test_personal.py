import hashlib
import random
import re

from quarry.llm import personal

#: Invented numbers and addresses.
TEXTS = [
    None,
    "",
    "no data here",
    "a.b@mail.example.com and x@y, also a@b.c%d@e.f or @z.com",
    "10.0.0.255 10.0.0.256 1.2.3 1.2.3.4.5 0001.2.3.4",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (040) 555-0631 Und",
    "é" * 30 + " +1 (848) 555-1373\n4111111111111111",
    "9" * 5000 + " " + "a" * 50_000,
]


def by_patterns(text):
    """The plain patterns, applied one by one."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19:
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if sum(x // 10 + x % 10 for x in doubled) % 10 == 0:
                found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_equal_plain_search():
    rng = random.Random(4)
    texts = [t for t in TEXTS[1:-1]] + ["".join(rng.choice("ab@.. +-()0123456789é") for _ in range(60)) for _ in range(3000)]
    for text in texts:
        assert personal.pattern_spans(text) == by_patterns(text)


def test_documents(spark, documents):
    rows = list(enumerate(TEXTS))
    got = {r["doc_id"]: r for r in personal.find(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:-1]:
        base = by_patterns(text or "")
        names = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in base)
        assert got[i]["base_sha256"] == hashlib.sha256(names.encode()).hexdigest()
        assert set(names.split(",")) - {""} <= set(got[i]["spans"].split(","))
    clean = {r["doc_id"]: r["text"] for r in personal.masked(documents(rows)).collect()}
    assert clean[0] is None and clean[2] == "no data here"
    assert clean[6].startswith("é" * 30 + " [phone]\n[card]")
    assert personal.find(documents([])).collect() == []


def test_field_on_held_out_lines():
    """The field marks new numbers of learned shapes and leaves plain text alone."""
    model = personal.train(personal.read_labelled(personal.LABELLED_LINES))
    held_out = {
        "please ring (031) 555-0177 tonight": "(031) 555-0177",
        "use card 4929 0000 1111 2223 there": "4929 0000 1111 2223",
        "write to mia(at)web.example.org soon": "mia(at)web.example.org",
        "the year 1987 had 365 days": None,
        "words and more words, only words.": None,
        "page 17 of 230 is empty": None,
    }
    for text, want in held_out.items():
        (_, spans), = personal.all_spans([text], model)
        assert [text[a:b] for a, _, b in spans] == ([want] if want else [])


def test_field_finds_spans_anywhere_in_long_lines():
    """The numbers are invented."""
    model = personal.train(personal.read_labelled(personal.LABELLED_LINES))
    for wanted, ahead in (("(031) 555-0177", "please ring"), ("4929 0000 1111 2223", "use card")):
        for n in (*range(393, 401), 798):
            text = "word " * n + f"{ahead} {wanted} tonight" + " word" * 500
            (_, spans), = personal.all_spans([text], model)
            assert [text[a:b] for a, _, b in spans] == [wanted]
