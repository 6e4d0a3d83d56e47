"""Conversations as training text with a loss mask.

A template says how the turns of each role are marked and which roles may
follow which.  A finite-state machine walks over the roles of a conversation:
its state is the role that spoke last, and a turn without a transition is
written like any other but reported as out of order.  Each turn becomes a few
segments of text, and each segment says whether a model learns from it.

Marks are made of control strings such as ``[INST]``.  Where a text holds one
itself, a backslash is put behind its first character, and one more where
there are some already.  So texts can be read back exactly and never end a
turn, and all other text stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.batches import record_batches

# The state before the first turn.
START = "start"


@dataclass(frozen=True)
class RoleFormat:
    """Marks around a role's texts, whether its texts count for the loss, and
    the roles (or ``START``) that it may follow."""

    before: str
    after: str
    follows: frozenset[str]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    Turns of roles that ``roles`` lacks are written between ``other_before``
    and ``other_after``, with the role in front of ``other_named``; they are
    always out of order.  ``controls`` are the strings that no text holds once
    it is escaped.  Their first characters stand nowhere else in them, and
    each mark in front of a text begins with one of them.
    """

    roles: Mapping[str, RoleFormat]
    controls: tuple[str, ...]
    other_before: str
    other_named: str
    other_after: str

    def __post_init__(self) -> None:
        firsts = {control[0] for control in self.controls}
        if any(len(c) < 2 or firsts & set(c[1:]) or "\\" in c for c in self.controls):
            raise ValueError("the first character of a control string may stand nowhere else in one")
        marks = [self.other_before, self.other_named, *(role.before for role in self.roles.values())]
        if not all(mark.startswith(self.controls) for mark in marks):
            raise ValueError("a mark in front of a text has to begin with a control string")
        if any(a != b and a.startswith(b) for a in marks for b in marks) or len(set(marks)) < len(marks):
            raise ValueError("marks in front of texts have to tell roles apart")

    @cached_property
    def _slashes(self) -> re.Pattern:
        """The first character of a control string with backslashes behind it."""
        return re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        return self._slashes.sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._slashes.sub(lambda found: found[0][:-1], text)

    def allows(self, state: str, role: str) -> bool:
        """Whether ``role`` may speak after ``state``."""
        return role in self.roles and state in self.roles[role].follows

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn in pieces, and whether each counts for the loss."""
        known = self.roles.get(role)
        if known:
            return [(known.before, False), (self.escape(text), known.loss), (known.after, False)]
        named = self.other_before + self.escape(role) + self.other_named
        return [(named, False), (self.escape(text), False), (self.other_after, False)]

    def read_turn(self, written: str) -> tuple[str, str]:
        """Role and text of a turn as ``segments`` writes it."""
        for role, known in self.roles.items():
            if written.startswith(known.before):
                return role, self.unescape(written[len(known.before) : len(written) - len(known.after)])
        inner = written[len(self.other_before) : len(written) - len(self.other_after)]
        role, text = inner.split(self.other_named, 1)
        return self.unescape(role), self.unescape(text)


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS] ", " [/SYS]\n", frozenset({START})),
        "user": RoleFormat("[INST] ", " [/INST]\n", frozenset({START, "system", "assistant"})),
        "assistant": RoleFormat("<s>", "</s>\n", frozenset({"user"}), loss=True),
    },
    controls=("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    other_before="[ROLE]",
    other_named="[/ROLE] ",
    other_after="</s>\n",
)


def format_turns(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Every turn of ``conversations`` (``conv_id``, ``turn``, ``role``,
    ``text``) as training text.

    Returns one row per turn: ``conv_id``, ``position`` (from 0), ``in_order``
    (whether the template lets its role speak there) and ``segments``, an array
    of ``text`` and ``loss``.  All segments of a conversation in the order of
    their positions are its text.

    Turns are ordered by ``turn``, nulls last, then by role and text; repeated
    rows are turns of their own.  A null role or text is an empty one, and rows
    without ``conv_id`` are one conversation.  Other columns are ignored.

    The rows of a conversation leave a task one after another, and the task
    holds no more than a batch of them, however long the conversation is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            current, position, state = None, 0, START
            for batch in batches:
                for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                    if position == 0 or conv_id != current:
                        current, position, state = conv_id, 0, START
                    role = role or ""
                    pieces = [{"text": text, "loss": loss} for text, loss in template.segments(role, text or "")]
                    yield conv_id, position, template.allows(state, role), pieces
                    position, state = position + 1, role

        segment = pa.struct({"text": pa.string(), "loss": pa.bool_()})
        kinds = {"conv_id": pa.int64(), "position": pa.int64(), "in_order": pa.bool_(), "segments": pa.list_(segment)}
        yield from record_batches(rows(), pa.schema(kinds), 500)

    return (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .mapInArrow(run, "conv_id long, position long, in_order boolean, segments array<struct<text: string, loss: boolean>>")
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """What can be read back from each formatted conversation.

    ``formatted`` is what ``format_turns`` returns, in the same order.  Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, a
    line break after either), ``loss_chars`` and ``loss_sha256`` (of all text
    that counts for the loss, as it was before it was escaped),
    ``formatted_chars`` and ``n_out_of_order``.
    """

    def read(rows: Iterable[tuple]) -> Iterator[tuple]:
        current, n_turns = None, 0
        for conv_id, in_order, pieces in rows:
            if n_turns and conv_id != current:
                yield current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, out_of_order
                n_turns = 0
            if not n_turns:
                current, turns, loss, loss_chars, chars, out_of_order = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            written = "".join(piece["text"] for piece in pieces)
            role, text = template.read_turn(written)
            turns.update(f"{role}\n{text}\n".encode())
            for piece in pieces:
                if piece["loss"]:
                    learnt = template.unescape(piece["text"])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
            n_turns += 1
            chars += len(written)
            out_of_order += not in_order
        if n_turns:
            yield current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, out_of_order

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[name].to_pylist() for name in ("conv_id", "in_order", "segments"))))
        yield from record_batches(read(rows), pa.schema(kinds))

    whole = pa.int64()
    kinds = {"conv_id": whole, "n_turns": whole, "turns_sha256": pa.string(), "loss_chars": whole}
    kinds |= {"loss_sha256": pa.string(), "formatted_chars": whole, "n_out_of_order": whole}
    schema = ", ".join(f"{name} {'long' if kind == whole else 'string'}" for name, kind in kinds.items())
    return formatted.mapInArrow(run, schema)
