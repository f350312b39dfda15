r"""Conversations as training text: a role state machine, a declarative template, and loss flags.

A template says which marks stand around a turn, which roles are learned
from, and which role may follow which.  Each turn becomes segments of text,
each flagged as counting for the loss or not; joined, they are the formatted
conversation.  Only the texts of learned roles carry the flag.

Marks that occur inside a role or text are escaped with a backslash after
their first character (``<|end|>`` becomes ``<\|end|>``, ``<\|end|>`` becomes
``<\\|end|>``), so nothing in a text can pass for a mark and ``read_back``
returns exactly what went in.

Turns are ordered by number, then role and text; repeated turns stay.  Null
roles and texts count as empty, and an unknown role breaks the turn order.
Rows without a conversation id belong to no conversation and are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROKEN = "broken"


@dataclass(frozen=True)
class Template:
    """``turn`` role ``text`` text ``end``, for every turn."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    # State (the last role, "" at the start) -> roles that may come next.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def inside_marks(self, between: str) -> str:
        """A pattern for ``between`` after the first character of a mark, whatever backslashes follow."""
        return "|".join(rf"(?<={re.escape(m[0])}){between}(?=\\*{re.escape(m[1:])})"
                        for m in (self.turn, self.text, self.end))


def escaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, template.inside_marks(""), r"\\")


def unescaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, template.inside_marks(r"\\"), "")


def last_state(roles: Column, template: Template) -> Column:
    """Runs the roles through the state machine; ``BROKEN`` once a role comes out of turn."""
    moves = [F.lit(x) for state, roles_ in template.follows.items() for r in roles_ for x in (f"{state}>{r}", r)]
    table = F.create_map(*moves)
    return F.aggregate(roles, F.lit(""), lambda state, role: F.coalesce(
        F.element_at(table, F.concat(state, F.lit(">"), role)), F.lit(BROKEN)))


def segments(turns: Column, template: Template) -> Column:
    """array<struct<text, loss>> for an array of turns with ``role`` and ``text``."""
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    plain = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(template.turn), escaped(t["role"], template), F.lit(template.text)), plain),
        part(escaped(t["text"], template), t["role"].isin(*template.learned)),
        part(F.lit(template.end), plain))))


def joined(parts: Column) -> Column:
    """The formatted conversation: the text of all segments."""
    return F.array_join(F.transform(parts, lambda s: s["text"]), "")


def read_back(formatted: Column, template: Template) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    turns = F.filter(F.split(formatted, re.escape(template.turn)), lambda _, i: i > 0)
    fields = F.transform(turns, lambda t: F.split(t, f"{re.escape(template.text)}|{re.escape(template.end)}"))
    return F.transform(fields, lambda f: F.struct(unescaped(f[0], template).alias("role"),
                                                  unescaped(f[1], template).alias("text")))


def conversations(rows: DataFrame, template: Template) -> DataFrame:
    """(conv_id, segments, in_order) for rows of conv_id, turn, role and text.

    ``in_order``: the roles follow the template's state machine to a final state.
    """
    text_or_empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", text_or_empty("role"), text_or_empty("text")))).alias("turns"))
    state = last_state(F.transform("turns", lambda t: t["role"]), template)
    return grouped.select("conv_id", segments(F.col("turns"), template).alias("segments"),
                          state.isin(*template.final).alias("in_order"))


def read_back_digests(formatted: DataFrame, template: Template) -> DataFrame:
    """What a trainer would see of each conversation, taken from its segments alone."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    both = formatted.select("conv_id", "in_order", joined(F.col("segments")).alias("formatted"),
                            F.array_join(learned, "").alias("loss_text"))
    both = both.withColumn("turns", read_back(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return both.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")
