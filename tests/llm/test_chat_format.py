"""Formatted conversations read back, and their loss mask and turn order."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from velotrip.llm.chat_format import INSTRUCTIONS, START, ChatTemplate, RoleFormat, conversation_digests, format_turns

ROWS = "conv_id long, turn long, role string, text string, position string"

# Pieces of text that could be mistaken for marks, made up for the tests.
PIECES = [*INSTRUCTIONS.controls, "\\", "<", "[", "s>", "/s>", "INST]", "é", " ", "\n", "x"]
TEXTS = st.lists(st.sampled_from(PIECES)).map("".join)


@given(TEXTS, st.one_of(TEXTS, st.sampled_from(["user", "assistant", "system"])))
def test_every_turn_reads_back(text, role):
    written = "".join(piece for piece, _ in INSTRUCTIONS.segments(role, text))
    assert INSTRUCTIONS.read_turn(written) == (role, text)
    assert not any(control in INSTRUCTIONS.escape(text) for control in INSTRUCTIONS.controls)


def test_ordinary_text_is_not_changed():
    code = r"if a[i] < b[j]: print('\n')"
    assert INSTRUCTIONS.escape(code) == code


def test_templates_that_cannot_be_read_back_are_refused():
    talk = {"a": RoleFormat("[A]", "\n", frozenset({START}))}
    for roles, controls in [(talk, ("[A]", "[[B]")), (talk, ("[B]",)), (talk | {"b": talk["a"]}, ("[A]", "[O]", "[N]"))]:
        with pytest.raises(ValueError):
            ChatTemplate(roles, controls, "[O]", "[N]", "\n")


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Made-up conversations: in order, out of order, and with nulls, repeated
    rows and unknown roles."""
    marks = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello."), (1, 3, "user", "Bye")]
    rows += [(-1, 0, "user", marks), (-1, 1, "assistant", marks)]
    rows += [(2, 0, "assistant", "first"), (2, 1, "assistant", ""), (2, 1, "user", "x"), (2, 1, "user", "x"), (2, None, "user", None)]
    rows += [(3, 5, None, "no role"), (3, 6, "tool", marks), (None, 0, "user", "nowhere")]
    return rows + [(4, i, ("user", "assistant")[i % 2], f"turn {i} " * 20) for i in range(3000)]


def test_conversations_read_back(spark, turns):
    frame = spark.createDataFrame([(*row, "own column") for row in turns], ROWS).repartition(5)
    formatted = format_turns(frame)
    found = {row.conv_id: tuple(row)[1:] for row in conversation_digests(formatted).collect()}

    def last(value):
        return (value is None, value or 0)

    ordered = sorted(turns, key=lambda row: (last(row[0]), last(row[1]), row[2] or "", row[3] or ""))
    texts = {row.conv_id: 0 for row in formatted.collect()}
    for row in formatted.collect():
        texts[row.conv_id] += sum(len(piece.text) for piece in row.segments)
    for conv_id, own in groupby(ordered, key=lambda row: row[0]):
        own = list(own)
        said = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learnt = "".join(text for *_, role, text in own if role == "assistant")
        sha = (hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt))
        assert found.pop(conv_id)[:5] == (len(own), next(sha), len(learnt), next(sha), texts[conv_id])
    assert not found


def test_turns_out_of_order_are_told(spark, turns):
    frame = spark.createDataFrame([(*row, None) for row in turns], ROWS)
    told = {(row.conv_id, row.position): row.in_order for row in format_turns(frame).collect()}
    assert [told[1, i] for i in range(4)] == [True] * 4
    assert [told[2, i] for i in range(5)] == [False, False, True, False, False]
    assert [told[3, i] for i in range(2)] == [False, False]
    assert all(told[4, i] for i in range(3000))


def test_no_conversations(spark):
    assert conversation_digests(format_turns(spark.createDataFrame([], ROWS))).count() == 0
