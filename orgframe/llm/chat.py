"""Chat records of many layouts in one marked text format.

A record's schema fingerprint is the hash of all its field paths that any known
layout reads; further fields do not matter.  The fingerprint is looked up in a
table that names the layout.  Each layout has a declarative mapping, a SQL
expression that turns the record into canonical ``(role, text)`` turns, so
records of different layouts can stand in one column.

A formatted turn is ``<|role|>text<|end|>``.  Inside roles and texts every
``|`` is written ``\\p`` and every backslash ``\\b``, so that no text can
imitate a mark, and reading back restores it exactly.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
TURNS = "array<struct<role: string, text: string>>"

#: Field paths that each known layout reads, and its turns.  The first layout that fits a record counts.
LAYOUTS = {
    ("messages[].role", "messages[].content"):
        "transform(cast(record:messages AS array<struct<role: string, content: string>>), m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"):
        "transform(cast(record:conversations AS array<struct<from: string, value: string>>), m -> struct("
        "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ("prompt", "completion"):
        "array(struct('user' AS role, record:prompt::string AS text), struct('assistant' AS role, record:completion::string AS text))",
    ("prompt", "response"):
        "array(struct('user' AS role, record:prompt::string AS text), struct('assistant' AS role, record:response::string AS text))",
    ("instruction", "input", "output"):
        "array(struct('user' AS role, concat_ws('\\n\\n', record:instruction::string, nullif(record:input::string, '')) AS text), "
        "struct('assistant' AS role, record:output::string AS text))",
    ("instruction", "output"):
        "array(struct('user' AS role, record:instruction::string AS text), struct('assistant' AS role, record:output::string AS text))",
}


PATHS = tuple(dict.fromkeys(path for paths in LAYOUTS for path in paths))


def known_fingerprints() -> dict[int, int]:
    """The layout number for the fingerprint of every set of known paths that holds a whole layout."""
    known = {}
    for chosen in itertools.product((False, True), repeat=len(PATHS)):
        found = list(itertools.compress(PATHS, chosen))
        fits = [number for number, paths in enumerate(LAYOUTS) if set(paths) <= set(found)]
        if fits:
            known[zlib.crc32(",".join(found).encode())] = fits[0]
    return known


def fingerprint() -> Column:
    """Hash of the known paths that lead to scalars in the variant ``record``; an empty list has all paths below it."""
    def scalar(value: str) -> str:
        return f"coalesce(schema_of_variant({value}) NOT RLIKE '^(ARRAY|OBJECT)<', false)"

    found = []
    for path in PATHS:
        field, is_list, inner = path.partition("[].")
        items = f"try_variant_get(record, '$.{field}', 'array<variant>')"
        inside = scalar(f"try_variant_get(m, '$.{inner}', 'variant')")
        has = f"size({items}) = 0 OR exists({items}, m -> {inside})" if is_list else scalar(f"record:{field}")
        found.append(F.when(F.expr(has), F.lit(path)))
    return F.crc32(F.concat_ws(",", *found).cast("binary"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Adds ``turns`` to a table with a variant column ``record``; null for a null record or an unknown layout.

    Null roles and texts become empty.
    """
    known = known_fingerprints()
    layouts = F.map_from_arrays(F.lit(list(known)).cast("array<long>"), F.lit(list(known.values())))
    work = "_" * (1 + max(map(len, records.columns)))  # longer than any column of the input
    layout = F.col(work + "layout")
    turns = F.lit(None).cast(TURNS)
    for number, mapping in enumerate(LAYOUTS.values()):
        turns = F.when(layout == number, F.expr(mapping).cast(TURNS)).otherwise(turns)
    clean = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
    ))
    marked = records.withColumn(work + "layout", F.try_element_at(layouts, fingerprint()))
    return marked.withColumn("turns", clean).drop(work + "layout")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def format_turns(turns: Column) -> Column:
    """Canonical turns as one text."""
    return F.array_join(F.transform(
        turns, lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"), escape(t["text"]), F.lit(END))
    ), "")


def loss_mask(turns: Column) -> Column:
    """The formatted text's stretches in order, each with its length in characters and whether it is learned from.

    Every turn has three: the mark before its text, the text, and the end mark.
    """
    def stretch(length: Column, learned: Column) -> Column:
        return F.struct(length.alias("length"), learned.alias("learned"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        stretch(F.length(escape(t["role"])) + 4, F.lit(False)),
        stretch(F.length(escape(t["text"])), t["role"] == "assistant"),
        stretch(F.lit(len(END)), F.lit(False)),
    )))


def read_turns(formatted: Column) -> Column:
    """Turns read back from a formatted text."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(3)), "|>", 1)).alias("role"),
        unescape(F.substr(p, F.locate("|>", p) + 2)).alias("text"),
    ))


def _cut(text: Column, parts: Column, length: Callable[[Column], Column], read: Callable[[Column, Column], Column]) -> Column:
    """Cuts a text into consecutive pieces, one for each of ``parts``, and joins what ``read`` makes of them."""
    def add(done: Column, part: Column) -> Column:
        piece = F.substr(text, done["at"], length(part))
        # A one-element transform cuts the piece once, however often ``read`` uses it.
        value = F.transform(F.array(piece), lambda p: read(p, part))[0]
        return F.struct((done["at"] + length(part)).alias("at"), F.concat(done["text"], value).alias("text"))

    return F.aggregate(parts, F.struct(F.lit(1).alias("at"), F.lit("").alias("text")), add, lambda done: done["text"])


def read_learned(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, read back from a formatted text and joined without anything between.

    Finding a character means counting from the start of the text.  The text is
    therefore cut into sections first, about as many as each has stretches, so
    that long conversations do not take time with the square of their turns.
    """
    width = F.greatest(F.ceil(F.sqrt(F.size(mask))), F.lit(1)).cast("int")
    last = F.greatest(F.ceil(F.size(mask) / width) - 1, F.lit(0)).cast("int")
    sections = F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(mask, n * width + 1, width))

    def length(section: Column) -> Column:
        return F.aggregate(section, F.lit(0), lambda total, stretch: total + stretch["length"])

    def learned(section: Column, stretches: Column) -> Column:
        return _cut(section, stretches, lambda s: s["length"], lambda text, s: F.when(s["learned"], unescape(text)).otherwise(""))

    return _cut(formatted, sections, length, learned)


def format_conversations(
    rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Formats conversations that are stored one turn a row.

    Returns ``conv_id``, ``formatted`` and ``mask`` for each conversation, its
    turns by number; equal numbers go by role and text, and repeated rows stay.
    A null role or text counts as empty, and rows without a conversation id
    form one conversation.  Only assistant texts are learned from.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    gathered = rows.groupBy(F.col(id_column).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    messages = F.transform("rows", lambda r: F.struct(
        F.coalesce(r["role"], F.lit("")).alias("role"), F.coalesce(r["text"], F.lit("")).alias("content")
    ))
    records = gathered.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))
    turns = canonical_turns(records)
    return turns.select("conv_id", format_turns(F.col("turns")).alias("formatted"), loss_mask(F.col("turns")).alias("mask"))
