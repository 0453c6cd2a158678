"""Chat formatting with a loss mask.

A declarative template says how each role's turns are marked, which roles'
texts count towards the loss, and which role may follow which. A finite-state
machine over the roles checks the order of turns, and every conversation
becomes a list of text segments with a loss flag each. Control strings inside
texts are escaped, so the formatted text can be read back exactly.

Everything is built from DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``<|role|>``, a line break, the text, ``</s>`` and a line break.

    ``trained`` roles' texts count towards the loss. ``follows`` maps each
    state (the role of the last turn, "" at the start) to the roles that may
    come next; a conversation may end after a role in ``final``.
    """

    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


OPEN, NAMED, END = "<|", "|>\n", "</s>\n"
# Control strings start with "<|" or "</s>". Escaping puts a backslash behind
# the "<", one more than a text has there already.
_CONTROL = r"<(\\*)(\||/s>)"
_ESCAPED = r"<\\(\\*)(\||/s>)"


def escape(text: Column) -> Column:
    """Text without control strings; :func:`unescape` restores it."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2")


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles; unknown and missing roles have no way on."""
    steps = [F.lit(f"{state}>{role}") for state, after in template.follows.items() for role in after]
    allowed = F.array(*steps)
    state = F.aggregate(
        roles, F.lit(""),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise("!"),
    )
    return state.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations: one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``segments`` (``text`` and ``loss``, in order), ``formatted`` (their texts
    joined) and ``in_order``, whether the template allows this order of roles;
    conversations out of order are formatted all the same.

    Rows are ordered by ``turn``, nulls first, then by role and text, so ties
    and repeated rows always come out alike. A null text or role is empty. A
    null ``conv_id`` is a conversation of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    talks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    # Role names are written as in an address: marks and line breaks can't be part of one.
    head = lambda t: F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(NAMED))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(head(t), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.trained)),
        segment(F.lit(END), F.lit(False)),
    )))
    return talks.select(
        "conv_id", segments.alias("segments"), _in_order(F.col("turns.role"), template).alias("in_order")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    parts = F.split(formatted, END)
    named = lambda part: F.position(F.lit(NAMED), part)
    turn = lambda part: F.struct(
        F.url_decode(F.substr(part, F.lit(len(OPEN) + 1), named(part) - len(OPEN) - 1)).alias("role"),
        unescape(F.substr(part, named(part) + len(NAMED))).alias("text"),
    )
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the segments."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
