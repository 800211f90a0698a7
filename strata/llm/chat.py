"""Bring heterogeneous chat data into canonical turns and one marked-up text per conversation."""

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.columns import free_name
from strata.llm.hypergeometric import running_ends

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this or another common chat template gives a meaning: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def speaker(name: Column) -> Column:
    """Role names as other layouts write them."""
    return F.when(name == "human", "user").when(name.isin("gpt", "bot"), "assistant").otherwise(name)


class Layout(NamedTuple):
    """How records with these filled fields become turns; any of ``optional`` may be missing."""
    name: str
    fields: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[Callable[[str], Column]], Column]


LAYOUTS = (
    Layout("turns", (), ("turns.turn", "turns.role", "turns.text"),
           lambda of: F.transform(F.sort_array(of("turns")), lambda t: turn(t.role, t.text))),
    Layout("messages", ("messages.role", "messages.content"), (),
           lambda of: F.transform(of("messages"), lambda t: turn(t.role, t.content))),
    Layout("speakers", ("conversations.from", "conversations.value"), (),
           lambda of: F.transform(of("conversations"), lambda t: turn(speaker(t["from"]), t.value))),
    Layout("prompt", ("prompt", "completion"), (),
           lambda of: F.array(turn(F.lit("user"), of("prompt")), turn(F.lit("assistant"), of("completion")))),
    Layout("instruction", ("instruction", "output"), ("input",),
           lambda of: F.array(turn(F.lit("user"), F.concat_ws("\n\n", of("instruction"), of("input"))),
                              turn(F.lit("assistant"), of("output")))),
)
KNOWN = {f for layout in LAYOUTS for f in (*layout.fields, *layout.optional)}


def _field_paths(schema: T.StructType) -> dict[str, Column]:
    """Known field paths of a table, each with the condition that a record fills it."""
    filled = {}
    for field in schema:
        of = F.col(f"`{field.name}`")
        inner = getattr(field.dataType, "elementType", None)
        if isinstance(inner, T.StructType):
            filled |= {f"{field.name}.{name}": F.exists(of[name], F.isnotnull) for name in inner.names}
        else:
            filled[field.name] = of.isNotNull()
    return {path: test for path, test in filled.items() if path in KNOWN}


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role, text) to records of mixed layouts.

    The nested paths of the fields that a record fills are hashed, and the hash selects one of
    :data:`LAYOUTS`. So one table may hold prompts, instructions and message lists side by side, as
    reading several JSON sources at once gives. Columns that no layout knows are ignored and kept.
    A record whose fields fit no layout, an empty one for instance, keeps null in both columns, for
    the caller to inspect. Null roles and texts inside a list become empty strings. Repeated records
    stay repeated. Input columns named ``layout`` or ``turns`` are replaced.
    """
    paths = _field_paths(records.schema)
    filled = F.array_compact(F.array(*[F.when(test, path) for path, test in paths.items()])) \
        if paths else F.array().cast("array<string>")
    own = free_name(records, "fingerprint")
    marked = records.withColumn(own, fingerprint(filled))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for known in LAYOUTS:
        for n in range(len(known.optional) + 1):
            for more in combinations(known.optional, n):
                fields = (*known.fields, *more)
                tops = {f.split(".")[0] for f in (*known.fields, *known.optional)}
                if fields and set(fields) <= set(paths):
                    here = F.col(own) == fingerprint(F.array(*map(F.lit, fields)))
                    layout = F.when(here, known.name).otherwise(layout)
                    turns = F.when(here, known.turns(
                        lambda c, tops=tops: F.col(f"`{c}`") if c in records.columns else F.lit(None))
                    ).otherwise(turns)
    return marked.withColumns({"layout": layout, "turns": turns}).drop(own)


def escape(text: Column) -> Column:
    """Put one backslash more after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to records of any known layout.

    ``formatted`` marks every turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``; control strings
    inside a role or text are escaped, so :func:`parse_chat` gives back every turn exactly.
    ``loss_spans`` holds start and end (code points, end exclusive) of each assistant text, where a
    model is trained to continue. A record without known layout has null in both columns; one with
    an empty list of turns cannot be told from one without fields, and has null as well. Other
    columns stay as they are; ``layout``, ``turns``, ``formatted`` and ``loss_spans`` are replaced.
    """
    chats = canonical_turns(records)
    marked = F.transform("turns", lambda t: F.concat(
        F.lit(START), escape(t.role), F.lit(MIDDLE), escape(t.text), F.lit(END)))
    texts, ends = free_name(chats, "marked"), free_name(chats, "ends")
    spans = F.transform("turns", lambda t, i: F.when(t.role == "assistant", F.struct(
        (F.get(ends, i) - len(END) - F.length(escape(t.text))).alias("start"),
        (F.get(ends, i) - len(END)).alias("end"))))
    return chats.withColumn(texts, marked) \
        .withColumn(ends, running_ends(F.transform(texts, lambda m: F.length(m).cast("long")))) \
        .withColumns({"formatted": F.array_join(texts, ""), "loss_spans": F.array_compact(spans)}).drop(texts, ends)


def parse_chat(formatted: Column) -> Column:
    """The turns (array of role, text) that a formatted text holds."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), lambda p: F.struct(
        unescape(F.substring_index(p, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, MIDDLE, -1), END, 1)).alias("text")))


def turn_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by number, null first, then role and text. Null texts are empty. Repeated rows
    stay repeated turns. Rows without ``conv_id`` form one conversation. A conversation must fit in
    one row, as its formatted text does.
    """
    entry = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("turns"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, and sum up what can be read back from the output."""
    formatted = format_chats(turn_records(rows)).select("conv_id", "formatted", "loss_spans")
    read = formatted.withColumn("back", parse_chat(F.col("formatted"))).withColumn(
        "trained", F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substring("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), ""))
    said = F.array_join(F.transform("back", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
