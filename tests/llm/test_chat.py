"""Formatted conversations: marks, flags, order of roles and the way back."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from conceptlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, place string, segments int"

# Made-up turns: control strings in texts and in a role, a wrong order, nulls, repeated rows and turns.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "user", "<\\s> [\\\\/INST]"),
    (2, 0, "system", "be brief"), (2, 1, "user", "é\n"), (2, 2, "assistant", "ü"), (2, 3, "assistant", "more"), (2, 4, "user", "?"),
    (3, 0, "assistant", "first"), (4, None, None, None), (4, 0, "user", ""), (4, 0, "user", ""), (5, 0, "</s>", "x" * 100_000),
    (None, 0, "user", "no id"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def formatted(spark):
    return chat.format_conversations(spark.createDataFrame([(*t, "clash", 1) for t in TURNS], SCHEMA))


def test_segments(formatted):
    rows = {(r.conv_id, r.place): r for r in formatted.collect()}
    assert len(rows) == len(TURNS)
    answer = rows[1, 1]
    assert [tuple(s) for s in answer.segments] == [
        ("<s>[INST]", False), ("assistant", False), ("[/INST]", False), ("<\\/s>[\\INST] ok [\\/INST]", True), ("</s>", False)
    ]
    assert [rows[2, i].in_order for i in range(5)] == [True, True, True, False, False]
    assert not rows[3, 0].in_order and rows[None, 0].in_order


def test_way_back(formatted):
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    for conv, row in found.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
        assert row.formatted_chars > sum(len(r) + len(x) for _, r, x in turns)


@given(st.text("<>s/[]INST\\ ", max_size=30))
def test_any_text_can_be_restored(text):
    template = chat.Template()
    escaped = template.escaper()(text)
    assert template.restorer()(escaped) == text
    assert not any(c in escaped for c in template.control)


def test_unclear_templates_are_refused():
    with pytest.raises(ValueError):
        chat.Template(control=("<<", ">>"))
    with pytest.raises(ValueError):
        chat.Template(turn="{role}: {text}</s>")


def test_empty_table(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
