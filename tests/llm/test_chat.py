import hashlib
import json
import random

from quarry.llm import chat

#: Made-up records in the layouts that the mappings know, and one that they don't.
RECORDS = [
    ({"prompt": "hi", "response": "ho"}, [("user", "hi"), ("assistant", "ho")]),
    ({"response": None, "prompt": "hi"}, [("user", "hi"), ("assistant", "")]),
    ({"instruction": "do", "input": "it", "output": "done"}, [("system", "do"), ("user", "it"), ("assistant", "done")]),
    ({"messages": [{"role": "user", "content": "a\n"}, {"content": "b", "role": "assistant"}]}, [("user", "a\n"), ("assistant", "b")]),
    ({"conversations": [{"from": "human", "value": "x"}, {"from": "gpt", "value": "y"}]}, [("user", "x"), ("assistant", "y")]),
    ({"other": 1}, None),
]


def test_layouts_give_canonical_turns(spark):
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(90, None), (91, "no json"), (92, "{}")]
    df = spark.createDataFrame(rows, "id int, record string")
    got = {r["id"]: r["turns"] for r in chat.canonical_turns(df).collect()}
    for i, (_, want) in enumerate(RECORDS):
        assert (got[i] and [tuple(t) for t in got[i]]) == want
    assert got[90] is got[91] is got[92] is None


def test_round_trip(spark):
    """Invented turns with control strings, backslashes and nulls come back unchanged."""
    rng = random.Random(8)
    parts = [*chat.CONTROL, chat.OPEN, chat.MIDDLE, chat.CLOSE, "\\", "|", "<", "é😀", "\n", " ok "]
    rows = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, None, None), (1, 0, None, None)]
    for conv in range(2, 80):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "<|odd\\"]), "".join(rng.choices(parts, k=rng.randrange(9)))))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    done = chat.formatted(chat.canonical_turns(chat.records_of_turns(df)))
    texts = {r["conv_id"]: r["formatted"] for r in done.collect()}
    got = {r["conv_id"]: r for r in chat.digests(done).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((n, role or "", text or "") for c, n, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert texts[conv].count(chat.CLOSE) == len(turns) and got[conv]["formatted_chars"] == len(texts[conv])
        assert not any(mark in texts[conv] for mark in chat.CONTROL[1:])
    assert chat.digests(chat.formatted(chat.canonical_turns(chat.records_of_turns(df.limit(0))))).collect() == []


def test_struct_records_and_very_long_turns(spark):
    """An invented turn longer than what Spark parses as JSON is kept."""
    df = spark.sql("SELECT 1L AS conv_id, 0L AS turn, 'assistant' AS role, repeat('long text ', 2100000) AS text")
    got = chat.digests(chat.formatted(chat.canonical_turns(chat.records_of_turns(df)))).first()
    assert (got["n_turns"], got["loss_chars"]) == (1, 21_000_000)
    typed = spark.sql("SELECT struct('hi' AS prompt, NULL AS response) AS record UNION ALL SELECT NULL")
    assert [r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.canonical_turns(typed).collect()] == [[("user", "hi"), ("assistant", "")], None]
    assert chat.canonical_turns(spark.sql("SELECT struct(1 AS other) AS record")).first()["turns"] is None
