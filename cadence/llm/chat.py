"""Format conversations as training text, with a loss flag for every text segment.

A :class:`ChatTemplate` declares, as data, how a turn is marked, which roles are trained on,
which control strings may never appear inside a turn, and in which order roles may follow
each other. The order is a finite-state machine: a state per role, and for each state the
roles that may come next.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` + role + ``after_role`` + text + ``closing`` for each turn.

    ``reserved`` are further strings with a meaning to tokenizers that texts must not spell.
    ``next_roles`` maps each state (``start`` or the role of the previous turn) to the roles
    that may follow; ``last_roles`` are the roles a complete conversation may end with.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        """Break every control string by a backslash after its first character, and double
        the backslashes that were there, so that :meth:`unescape` gives the text back."""
        controls = sorted({self.opening, self.closing, *self.reserved}, key=lambda c: (-len(c), c))
        broken = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls]
        return F.regexp_replace(text, "|".join([r"\\", *broken]), "$0" + r"\\")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``segments`` (array of text and loss flag; joined, they are the training
    text; only the words of trained roles are under the loss, not their marks), and
    ``valid``: whether the roles follow the template's order to an allowed end.

    Turns are ordered by number, null numbers last, ties by role and then text, so repeated
    rows stay and reruns agree. Null roles and texts count as empty; an empty role is never
    valid. Other columns are ignored; an empty table gives no rows.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        trained = t["role"].isin(*template.trained_roles)
        head = F.concat(F.lit(template.opening), template.escape(t["role"]), F.lit(template.after_role))
        parts = [
            (head, F.lit(False)),
            (template.escape(t["text"]), trained),
            (F.lit(template.closing + template.between), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    def step(state: Column, t: Column) -> Column:
        moves = F.lit(None).cast("string")
        for before, roles in template.next_roles.items():
            moves = F.when((state == before) & t["role"].isin(*roles), t["role"]).otherwise(moves)
        return moves

    ending = F.aggregate("turns", F.lit(START), step)
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(ending.isin(*template.last_roles), F.lit(False)).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """Everything under the loss mask, unescaped, with nothing between the pieces."""
    template = template or ChatTemplate()
    return template.unescape(formatted_text(F.filter(segments, lambda s: s["loss"])))


def parse_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """Read a training text back: an array of role and text, one for each turn."""
    template = template or ChatTemplate()
    ends = re.escape(template.closing + template.between)
    pieces = F.filter(F.split(formatted, ends), lambda p: p != "")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.opening) + 1), F.length(piece))
        at = F.instr(body, template.after_role)
        return F.struct(
            template.unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
            template.unescape(F.substring(body, at + len(template.after_role), F.length(body))).alias("text"),
        )

    return F.transform(pieces, turn)
