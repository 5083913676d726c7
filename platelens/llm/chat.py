"""Format conversations as training text with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that may follow each state; the state is the last role, empty before the first turn.
TURN_ORDER = {
    "": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
INVALID = "!"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``start role text_mark text end``.

    The marks must begin with one common character that no mark holds again.
    Where a text or role holds a mark, a backslash goes after that character,
    and one more where there are some already, so that a mark in the output is
    always the template's own and every text can be read back exactly.
    """

    start: str = "<|start|>"
    text_mark: str = "<|text|>"
    end: str = "<|end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    turn_order: dict[str, tuple[str, ...]] = field(default_factory=lambda: TURN_ORDER)

    def __post_init__(self):
        first = {mark[:1] for mark in self._marks}
        if len(first) != 1 or "" in first or any(mark.count(mark[0]) > 1 or "\\" in mark for mark in self._marks):
            raise ValueError("marks must begin with one common character and hold it once")

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.start, self.text_mark, self.end

    @property
    def _rest(self) -> str:
        return f"(?={'|'.join(re.escape(mark[1:]) for mark in self._marks)})"

    def escape(self, text: Column) -> Column:
        first = re.escape(self.start[0])
        return F.regexp_replace(text, F.lit(rf"({first}\\*+){self._rest}"), F.lit(r"$1\\"))

    def unescape(self, text: Column) -> Column:
        first = re.escape(self.start[0])
        return F.regexp_replace(text, F.lit(rf"({first}\\*)\\{self._rest}"), F.lit("$1"))

    def segments(self, turns: Column) -> Column:
        """``text, loss`` pieces whose texts, put together, are the formatted conversation."""
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        no = F.lit(False)
        return F.flatten(F.transform(turns, lambda t: F.array(
            piece(F.concat(F.lit(self.start), self.escape(t["role"]), F.lit(self.text_mark)), no),
            piece(self.escape(t["text"]), t["role"].isin(*self.trained_roles)),
            piece(F.lit(self.end), no))))

    def is_valid(self, turns: Column) -> Column:
        """Run the roles through the turn order, a finite-state machine that never leaves an error."""
        moves = F.create_map(*[F.lit(x) for state, roles in self.turn_order.items()
                               for role in roles for x in (f"{state}>{role}", role)])
        last = F.aggregate(turns, F.lit(""), lambda state, t: F.coalesce(
            F.element_at(moves, F.concat(state, F.lit(">"), t["role"])), F.lit(INVALID)))
        return last != INVALID

    def read(self, formatted: Column) -> Column:
        """The ``role, text`` turns of a formatted conversation."""
        turns = F.slice(F.split(formatted, re.escape(self.start), -1), 2, F.length(formatted) + 1)
        return F.transform(turns, lambda t: F.struct(
            self.unescape(F.substring_index(t, self.text_mark, 1)).alias("role"),
            self.unescape(F.substring_index(F.substring_index(t, self.text_mark, -1), self.end, 1)).alias("text")))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``conv_id, segments, formatted, valid``, one row per conversation.

    ``turns`` has ``conv_id, turn, role, text``. Turns are put in order of
    ``turn``, nulls first, and equal ones by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty. ``valid`` says
    whether the roles follow the template's order; other conversations are
    formatted all the same. An empty table gives no rows.
    """
    template = template or ChatTemplate()
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    in_order = F.sort_array(F.collect_list(F.struct("turn", empty("role").alias("role"), empty("text").alias("text"))))
    grouped = turns.groupBy("conv_id").agg(in_order.alias("turns"))
    return (grouped.select("conv_id", template.segments(F.col("turns")).alias("segments"),
                           template.is_valid(F.col("turns")).alias("valid"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def read_back(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Counts and digests of what the formatted conversations hold, read from the output alone."""
    template = template or ChatTemplate()
    together = lambda parts: F.array_join(parts, "")
    turns = template.read(F.col("formatted"))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return (formatted.select("conv_id", turns.alias("turns"), together(trained).alias("trained"),
                             F.length("formatted").cast("long").alias("formatted_chars"), "valid")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(together(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))),
                           256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    "formatted_chars", "valid"))
