"""Format conversations for training from a declarative template.

A finite-state machine over the roles says which turn may follow which. Each turn
becomes text segments, and each segment says whether the model is trained on it.
Control strings inside a text are escaped, so the formatted text can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm.text import let

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow each other, and whose texts are learned."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("user", "assistant")
    learned: tuple[str, ...] = ("assistant",)
    #: Control strings of other templates that must not appear in a text either.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>",
                                 "<|im_end|>", "<|endoftext|>")

    def controls(self) -> list[str]:
        return [self.turn, self.text, self.end, *self.reserved]


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and put one behind the first character of a control string."""
    starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({starts})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``valid`` and ``segments``, an array of (text, loss).

    Rows are ordered by ``turn`` (null last; ties by role and text), and all of them are
    formatted, repeated ones included. ``valid`` tells whether the roles are in an order
    that the template allows. A null text or role is written as an empty one; a null role
    is never valid. Other columns are left out. An empty table gives an empty table.
    """
    turns = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).isNull().alias("late"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))
    allowed = [f"{state}>{after}" for state, roles in template.follows.items() for after in roles]
    state = F.aggregate(
        F.transform("turns", lambda t: F.coalesce(t["role"], F.lit(""))), F.lit(START),
        lambda at, then: F.when(F.concat(at, F.lit(">"), then).isin(allowed), then).otherwise(F.lit("")))

    def segments(t: Column) -> Column:
        def part(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))
        name = F.coalesce(t["role"], F.lit(""))
        head = F.concat(F.lit(template.turn), escape(name, template), F.lit(template.text))
        return F.array(part(head, F.lit(False)), part(escape(t["text"], template), name.isin(*template.learned)),
                       part(F.lit(template.end), F.lit(False)))

    return turns.select(conversation, state.isin(*template.final).alias("valid"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    marked = F.filter(F.split(formatted, re.escape(template.turn)), lambda _, i: i > 0)

    def read(turn: Column) -> Column:
        return let(F.split(turn, re.escape(template.text)), lambda x: F.struct(
            unescape(x[0]).alias("role"), unescape(F.replace(x[1], F.lit(template.end), F.lit(""))).alias("text")))

    return F.transform(marked, read)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows`` and describe what can be read back from the formatted text."""
    out = format_conversations(rows).withColumn("formatted", formatted_text(F.col("segments")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.withColumns({"read": read_turns(F.col("formatted")), "learned": learned}).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
