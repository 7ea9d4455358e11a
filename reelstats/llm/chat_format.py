"""One training format for chats that arrive in different JSON layouts.

The nested field paths of a record are its schema; their hash selects the declarative
mapping that turns the record into turns.  Turns are written between control strings,
and control strings inside texts are escaped so that reading back restores every text.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Starts and ends of control strings: this format's own and those of common instruction formats.
# A backslash goes between the two; texts that hold backslashes there get one more.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    Either ``turns`` names a list whose items hold a role and a text, or ``fields`` lists
    (role, field) pairs in the order they are spoken.  Neighbouring fields of one role are one
    turn, its parts set apart by an empty line; null and empty ones are left out there.
    ``roles`` renames the roles of a list.  Records may also have the fields in ``ignored``, on
    any level, whatever these hold.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)
    ignored: tuple[str, ...] = ()

    def schemas(self) -> tuple[str, ...]:
        """The field paths of matching records without ignored fields, as ``field_paths`` writes them."""
        if self.turns:
            items = ", ".join(sorted((self.role, self.text)))
            return f"OBJECT<{self.turns}: ARRAY<OBJECT<{items}>>>", f"OBJECT<{self.turns}: ARRAY<VOID>>"
        return (f"OBJECT<{', '.join(sorted(name for _, name in self.fields))}>",)

    def to_turns(self, record: Column) -> Column:
        """array<struct<role, text>> of a parsed record."""
        if self.turns:
            kind = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
            items = F.try_variant_get(record, f"$.{self.turns}", kind)
            return F.transform(items, lambda t: _turn(self._renamed(t[self.role]), t[self.text]))
        turns = []
        for role, fields in groupby(self.fields, key=lambda pair: pair[0]):
            parts = [F.nullif(F.try_variant_get(record, f"$.{name}", "string"), F.lit("")) for _, name in fields]
            turns.append(_turn(F.lit(role), F.concat_ws("\n\n", *parts)))
        return F.array(*turns)

    def _renamed(self, role: Column) -> Column:
        renamed = role
        for old, new in self.roles.items():
            renamed = F.when(role == old, new).otherwise(renamed)
        return renamed


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


# What records often say about themselves beside their turns.
DETAILS = ("id", "name", "source", "metadata")
LAYOUTS = (
    Layout("messages", "role", "content", ignored=DETAILS),
    Layout("conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}, ignored=DETAILS),
    Layout(fields=(("user", "prompt"), ("assistant", "response")), ignored=DETAILS),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), ignored=DETAILS),
    Layout(fields=(("user", "instruction"), ("assistant", "output")), ignored=DETAILS),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output")), ignored=DETAILS),
)

# The type of a nested value, up to eight levels deep.
_NESTED = r"[^<>]*+"
for _ in range(8):
    _NESTED = rf"(?:[^<>]|<{_NESTED}>)*+"


def field_paths(record: Column, ignored: Sequence[str] = ()) -> Column:
    """The nested fields of a parsed record in ascending order, without their values' types.

    Fields named in ``ignored`` are left out on every level, with all that is in them.
    """
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)\w+(\([0-9, ]*\))?", "")
    if not ignored:
        return paths
    names = "|".join(map(re.escape, ignored))
    paths = F.regexp_replace(paths, rf"(?<=<|, )(?:{names})(?:: (?:OBJECT|ARRAY)<{_NESTED}>)?(?:, |(?=>))", "")
    return F.regexp_replace(paths, ", >", ">")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _segments(turns: Column) -> Column:
    def written(turn: Column) -> Column:
        parts = (
            (F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(False)),
            (escape(turn["text"]), turn["role"] == "assistant"),
            (F.lit(END), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return F.flatten(F.transform(turns, written))


def format_chats(records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the training text of each chat, given as JSON in ``record_col``.

    - ``schema_id``: hash of the record's nested field paths
    - ``segments``: the text in pieces, each with ``loss`` true if a model is trained on it:
      the assistant's texts, without the control strings around them
    - ``formatted``: the segments in one string

    Null roles and texts count as empty.  A record that isn't JSON has a null ``schema_id``;
    one whose fields no layout describes keeps its ``schema_id``, so that a layout can be
    added.  Both have null ``segments`` and ``formatted``.  An empty list of turns gives an
    empty text.  All other columns and repeated rows stay; columns of the three names above
    are replaced.  An empty table gives an empty one.
    """
    parsed = records.withColumn("__record", F.try_parse_json(record_col)).withColumn(
        "schema_id", F.when(F.col("__record").isNotNull(), F.xxhash64(field_paths(F.col("__record"))))
    )
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts:
        schema_id = F.xxhash64(field_paths(F.col("__record"), layout.ignored))
        matches = schema_id.isin([F.xxhash64(F.lit(schema)) for schema in layout.schemas()])
        turns = F.when(matches, layout.to_turns(F.col("__record"))).otherwise(turns)
    return (
        parsed.withColumn("__turns", turns)
        .withColumn("segments", _segments(F.col("__turns")))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
        .drop("__record", "__turns")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as they were: array<struct<role, text>>."""

    def turn(written: Column) -> Column:
        parts = F.split(written, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    written = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(written, 2, F.greatest(F.size(written) - 1, F.lit(0))), turn)


def read_trained(segments: Column) -> Column:
    """The texts a model is trained on, as they were: array<string>."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
