"""Chat records of any known layout as one canonical text with a loss mask.

Records come as prompt and response, instruction and output, message lists or
single turns.  The field paths of a record are its fingerprint; the fingerprint
selects a declarative mapping to turns.  Turns are then written with marks
around them, and the characters of assistant turns are listed for the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Strings that chat templates use as marks; inside texts they are escaped.
CONTROL = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, path) pairs of single texts.  For a list of messages,
    ``items`` is its path, and ``role`` and ``text`` the fields of each message.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""


LAYOUTS = (
    Layout(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Layout(("completion", "prompt"), (("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(("messages[].content", "messages[].role"), items="messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), items="conversations", role="from", text="value"),
    Layout(("turns[].role", "turns[].text"), items="turns", role="role", text="text"),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(record: Column) -> Column:
    """Sorted field paths, up to the fields of a list's members, of a JSON object."""
    fields = F.json_object_keys(record)

    def below(name: Column) -> Column:
        first = F.call_function("get_json_object", record, F.concat(F.lit("$['"), name, F.lit("'][0]")))
        inner = F.coalesce(F.json_object_keys(first), F.array())
        return F.when(F.size(inner) > 0, F.transform(inner, lambda k: F.concat(name, F.lit("[]."), k))).otherwise(F.array(name))

    return F.array_sort(F.flatten(F.transform(fields, below)))


def _typed_paths(kind: StructType) -> list[str]:
    """As :func:`_paths`, of a struct column."""
    inner = lambda f: f.dataType.elementType if isinstance(f.dataType, ArrayType) else None
    below = lambda f: [f"{f.name}[].{g.name}" for g in inner(f)] if isinstance(inner(f), StructType) else [f.name]
    return sorted(path for field in kind for path in below(field))


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a JSON record; null if it isn't an object."""
    return F.xxhash64(F.array_join(_paths(record), "\n"))


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with an array ``turns`` of (role, text).

    A record is a JSON text or a struct column.  Records without a known layout
    get null, and so do JSON texts with a string of over 20 million characters,
    which Spark does not parse; a struct has no such limit.  Null texts become empty.
    """
    record = F.col(record_col)
    kind = records.schema[record_col].dataType
    if isinstance(kind, StructType):
        paths = _typed_paths(kind)
        mark = F.when(record.isNotNull(), F.xxhash64(F.lit("\n".join(paths))))
        layouts = tuple(x for x in layouts if sorted(x.paths) == paths)
        value, messages = (lambda path: record[path].cast("string")), (lambda layout: record[layout.items])
    else:
        mark = fingerprint(record)
        value = lambda path: F.get_json_object(record, f"$.{path}")
        messages = lambda layout: F.from_json(value(layout.items), f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
    found = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if layout.items:
            turns = _messages(messages(layout), layout)
        else:
            turns = F.array(
                *(
                    F.struct(F.lit(role).alias("role"), F.coalesce(value(path), F.lit("")).alias("text"))
                    for role, path in layout.turns
                )
            )
        known = F.xxhash64(F.lit("\n".join(sorted(layout.paths))))
        found = F.when(F.col("__fingerprint") == known, turns).otherwise(found)
    return records.withColumn("__fingerprint", mark).withColumn("turns", found).drop("__fingerprint")


def _messages(items: Column, layout: Layout) -> Column:
    text = lambda m: F.coalesce(m[layout.text], F.lit(""))
    return F.transform(items, lambda m: F.struct(_role(m[layout.role]).alias("role"), text(m).alias("text")))


def _role(name: Column) -> Column:
    name = F.coalesce(name, F.lit(""))
    return F.coalesce(*(F.when(name == old, F.lit(new)) for old, new in ROLES.items()), name)


def records_of_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One ``record`` with a list ``turns`` for each conversation stored as a row per turn.

    Rows go by turn number; equal numbers by role, then text.  A null text is
    empty.  A conversation is one training example and must fit into memory.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    row = F.struct(F.col(turn_col).alias("n"), text(role_col).alias("role"), text(text_col).alias("text"))
    rows = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    parts = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return rows.select("conv_id", F.struct(parts.alias("turns")).alias("record"))


def escape(text: Column) -> Column:
    """Control strings broken up by a backslash after their first character; backslashes doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``turns`` written as one text, with its loss mask.

    Adds ``formatted`` and ``loss``: (begin, length) in code points of the
    escaped texts of ``loss_role``.  Rows with null ``turns`` get nulls.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == loss_role).alias("learn"),
            F.concat(F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE)).alias("head"),
            escape(t["text"]).alias("text"),
        ),
    )
    df = conversations.withColumn("__pieces", pieces)
    whole = F.array_join(F.transform("__pieces", lambda p: F.concat(p["head"], p["text"], F.lit(CLOSE))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))

    def step(done: Column, p: Column) -> Column:
        begin, length = done["at"] + F.length(p["head"]), F.length(p["text"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        spans = F.when(p["learn"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + length + len(CLOSE)).alias("at"), spans.alias("spans"))

    loss = F.aggregate("__pieces", start, step, lambda done: done["spans"])
    return df.withColumn("formatted", whole).withColumn("loss", loss).drop("__pieces")


def parsed(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    turns = F.filter(F.split(text, r"\Q" + CLOSE + r"\E"), lambda t: t != "")
    cut = F.length(F.lit(OPEN)) + 1
    role = lambda t: F.substring_index(t, MIDDLE, 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring(role(t), cut, F.length(t))).alias("role"),
            unescape(F.substring(t, F.length(role(t)) + len(MIDDLE) + 1, F.length(t))).alias("text"),
        ),
    )


def digests(done: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from ``formatted`` and ``loss``."""
    turns = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss", lambda s: F.col("formatted").substr(s["begin"] + 1, s["length"]))
    df = done.withColumn("back", parsed(F.col("formatted"))).withColumn("learned", unescape(F.array_join(masked, "")))
    return df.select(
        "conv_id",
        F.size("back").cast("bigint").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
