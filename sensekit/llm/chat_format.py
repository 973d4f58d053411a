"""Conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns. Every turn becomes three segments (its head, its text and
its end), each with a flag that says whether the loss counts there. Control strings inside roles and texts are broken up by
an escape character, so the formatted text can be read back exactly. All of it is DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of a turn, further strings with a meaning to tokenizers, allowed orders and roles that are learned."""

    head: str = "<|start|>"
    text: str = "<|message|>"
    end: str = "<|end|>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    # For each state the roles that may follow; a role is the next state.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self):
        for s in (self.head, self.text, self.end, *self.control):
            if len(s) < 2 or ESCAPE in s:
                raise ValueError(f"control string {s!r} needs two characters or more and no {ESCAPE}")

    def escape(self, text: Column) -> Column:
        """An escape character after each one in ``text`` and after the first character of each control string."""
        strings = sorted({self.head, self.text, self.end, *self.control})
        firsts = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings)
        return F.regexp_replace(text, rf"(\\|{firsts})", r"$1\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid_order and segments (array of text and loss).

    ``rows`` holds conv_id, turn, role and text. Turns are put in order of turn, then role, then text; null roles and
    texts are empty, repeated rows stay repeated turns, and a null conv_id is a conversation too. Conversations in a wrong
    order are formatted like others and marked by ``valid_order``. A conversation is one row of the result, so its
    whole text has to fit in one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = rows.select("conv_id", F.struct("turn", role.alias("role"), template.escape(text).alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    steps = F.create_map(*[F.lit(x) for state, roles in template.order.items() for r in roles for x in (f"{state}>{r}", r)])
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.coalesce(F.try_element_at(steps, F.concat(state, F.lit(">"), t["role"])), F.lit("\0")))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.head), template.escape(t["role"]), F.lit(template.text))
        parts = ((head, F.lit(False)), (t["text"], t["role"].isin(*template.learned)), (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(s.alias("text"), loss.alias("loss")) for s, loss in parts])

    return turns.select("conv_id", (last != "\0").alias("valid_order"), F.flatten(F.transform("turns", segments)).alias("segments"))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formatted conversations read back: conv_id, turns (array of role and text) and learned, the texts under the loss mask."""
    whole = formatted.select("conv_id", "segments", F.array_join("segments.text", "").alias("body"))
    pieces = F.split("body", re.escape(template.end))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.text, 1)
        text = F.substr(piece, F.length(role) + len(template.text) + 1)
        return F.struct(template.unescape(F.substr(role, F.lit(len(template.head) + 1))).alias("role"), template.unescape(text).alias("text"))

    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return whole.select("conv_id", F.transform(F.filter(pieces, lambda p: p != ""), turn).alias("turns"), masked.alias("learned"), F.length("body").cast("long").alias("formatted_chars"))


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, write them, and describe what is read back, with digests of all turns and of the learned text."""
    back = read_conversations(stored(format_conversations(rows, template), "formatted-conversations"), template)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
