"""Bring conversations of many layouts into one training format.

Sources store dialogue in different ways: a prompt with a response, an instruction
with an optional input, a list of messages. A record's layout is the set of its
nested field paths, whatever the values. The hash of these paths selects a mapping,
and a mapping only declares where the turns are. So a new source needs one more entry
in ``LAYOUTS`` and no code.

The canonical turns are then written as one text. Control strings mark the turns,
and strings in the texts that look like control strings, of this template or of
other common ones, are escaped so that reading the text gives back every turn
unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm.scans import bound, running

TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """Field paths of a record, as ``{}`` for an object, ``[]`` for a list and names
    in alphabetical order, and where its turns are: either a list of messages with
    the names of its role and text, or a fixed sequence of roles and the fields that
    make up their texts."""

    paths: str
    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = [
    Layout("{messages:[{content,role}]}", ("messages", "role", "content")),
    Layout("{messages:[{role,text}]}", ("messages", "role", "text")),
    Layout("{conversations:[{from,value}]}", ("conversations", "from", "value")),
    Layout("{prompt,response}", fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("{completion,prompt}", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("{instruction,output}", fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("{input,instruction,output}", fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("{answer,question}", fields=(("user", ("question",)), ("assistant", ("answer",)))),
]

# Other names for the same roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# The first character of a control string, any backslashes, and the rest.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"


def _field_paths(record: Column) -> Column:
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)\w+(\(\d+,\s*\d+\))?", "")
    for old, new in (("OBJECT<", "{"), ("ARRAY<", "["), (" ", "")):
        shape = F.replace(shape, F.lit(old), F.lit(new))
    # Closing brackets are all ">"; the opening ones tell the layouts apart.
    return shape


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant; types and values don't count."""
    return F.xxhash64(_field_paths(record))


def _known(layout: Layout) -> Column:
    return F.xxhash64(F.lit(layout.paths.replace("}", ">").replace("]", ">")))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        field, role, text = layout.messages
        found = F.try_variant_get(record, f"$.{field}", f"array<struct<`{role}`:string,`{text}`:string>>")
        return F.transform(found, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    return F.array(
        *(
            F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(F.nullif(F.try_variant_get(record, f"$.{f}", "string"), F.lit("")) for f in fields)).alias("text"))
            for role, fields in layout.fields
        )
    )


def canonical_turns(record: Column) -> Column:
    """Turns of a variant record as (role, text) pairs, or null if its layout is not
    among ``LAYOUTS``. Missing roles and texts are empty."""
    mark = fingerprint(record)
    found = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        found = F.when(mark == _known(layout), _turns(record, layout)).otherwise(found)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(
        found,
        lambda t: F.struct(
            F.coalesce(F.try_element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )


def unknown_layouts(records: DataFrame, record_column: str = "record") -> DataFrame:
    """What ``LAYOUTS`` lacks: (fields, n_records, example) for each set of field paths that
    selects no mapping, with one such record as JSON. Their records have null turns."""
    record = F.col(record_column)
    rows = records.where(record.isNotNull()).select(record.alias("record"), _field_paths(record).alias("fields"), fingerprint(record).alias("mark"))
    other = rows.where(~F.col("mark").isin(*(_known(layout) for layout in LAYOUTS)))
    return other.groupBy("fields").agg(F.count("*").alias("n_records"), F.min(F.to_json("record")).alias("example"))


def records_of_turns(
    rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Gather a table of single turns into one record per conversation: (id, record).

    Turns are in the order of their numbers (null first), then role and text.
    Repeated rows stay repeated turns, and rows without an id are one conversation.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = rows.groupBy(F.col(id_column).alias("id")).agg(messages.alias("messages"))
    return grouped.select(F.col("id").alias(id_column), F.to_variant_object(F.struct("messages")).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def formatted(turns: Column) -> Column:
    """The training text of a conversation. Without turns it is empty; null turns, as of a
    record whose layout is unknown, give null."""
    parts = F.transform(turns, lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    return F.array_join(parts, "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, F.lit(len(START) + 1), F.length(p)), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def loss_mask(text: Column, role: str = "assistant") -> Column:
    """Where a model is trained on a formatted text: (start, length) of each text of
    ``role``, in characters from 0 and still escaped."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda p: p != "")
    head = f"{START}{role}{TEXT}"

    def spans(parts: Column) -> Column:
        stops = running(F.transform(parts, lambda p: F.length(p) + len(END)), lambda a, b: a + b)

        def span(part: Column, stop: Column) -> Column:
            length = F.length(part)
            found = F.struct((stop - len(END) - length + len(head)).alias("start"), (length - len(head)).alias("length"))
            return F.when(F.startswith(part, F.lit(head)), found)

        return F.array_compact(F.zip_with(parts, stops, span))

    return bound(parts, spans)
