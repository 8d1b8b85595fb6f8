"""Conversations as training text: marked turns, and flags for the parts that a model should learn.

A template states how a turn is written, which roles are learned and which role may follow which. A
small state machine walks through each conversation's turns in order and writes them as segments.
Rows stream through it, so that a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptlens.llm.tables import map_texts

START = "start"
SEGMENTS = "array<struct<text: string, loss: boolean>>"
FORMATTED = f"conv_id long, place long, in_order boolean, segments {SEGMENTS}"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class Template:
    """How turns are written.

    `turn` holds `{role}` and `{text}` between control strings. Inside roles and texts, control strings
    get a backslash after their first character, and those that have backslashes there get one more,
    so that none can be taken for a mark and all can be restored.
    """

    turn: str = "<s>[INST]{role}[/INST]{text}</s>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.control}
        if any(len(c) < 2 or c[1] == "\\" or firsts & set(c[1:]) for c in self.control):
            raise ValueError("the first character of a control string may not occur later in one")
        marks = [m for m in re.split(r"\{role\}|\{text\}", self.turn)]
        if len(marks) != 3 or any(not m or re.sub("|".join(map(re.escape, self.control)), "", m) for m in marks):
            raise ValueError("a turn is a role and a text, each between control strings")

    def parts(self) -> list[str]:
        """The turn cut into marks and the names of what is filled in."""
        return re.split(r"(\{role\}|\{text\})", self.turn)

    def escaper(self) -> Callable[[str], str]:
        place = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in self.control))
        return lambda text: place.sub(lambda _: "\\", text)

    def restorer(self) -> Callable[[str], str]:
        place = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.control))
        return lambda text: place.sub("", text)

    def reader(self) -> re.Pattern:
        """Finds the turns in formatted text."""
        names = {"{role}": "(?P<role>.*?)", "{text}": "(?P<text>.*?)"}
        return re.compile("".join(names.get(p, re.escape(p)) for p in self.parts()), re.DOTALL)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Write each turn as segments of text, each with a flag whether it is learned.

    Returns conv_id, the turn's `place` in its conversation from 0, `in_order` and `segments`. All
    segments of a conversation by place are its training text. `in_order` is false from the first turn
    on whose role may not follow the one before; such conversations are written all the same, and
    the caller decides. Turns lie by `turn` (null first), equal ones by role and text, and repeated
    rows are turns of their own. Null texts and roles count as empty. Rows without a conv_id form one
    conversation. Other columns are left out. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape, parts = template.escaper(), template.parts()
        current, place, state = object(), 0, START
        for batch in batches:
            ids, places, sound, written = [], [], [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, place, state = conv, 0, START
                # Without a state nothing can follow any more.
                state = role if role in template.follows.get(state, ()) else None
                filled = {"{role}": escape(role), "{text}": escape(text)}
                segments = [{"text": filled.get(p, p), "loss": p == "{text}" and role in template.learned} for p in parts]
                for column, value in zip((ids, places, sound, written), (conv, place, state is not None, segments)):
                    column.append(value)
                place += 1
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((ids, places, sound, written), kinds)], ["conv_id", "place", "in_order", "segments"])

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_texts(ordered, run, FORMATTED)


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations hold, read from their text alone: one row per conversation.

    `formatted` comes as `format_conversations` returns it, each conversation's turns in one partition
    and in order. Digests are of role, line end, text and line end of every turn, and of all learned text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, turns = template.restorer(), template.reader()
        held = None

        def rows() -> list[tuple]:
            return [] if held is None else [(held[0], held[1], held[2].hexdigest(), held[3], held[4].hexdigest(), held[5], held[6])]

        for batch in batches:
            done = []
            for conv, sound, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments"))):
                if held is None or held[0] != conv:
                    done += rows()
                    held = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for turn in turns.finditer(text):
                    held[1] += 1
                    held[2].update(f"{restore(turn['role'])}\n{restore(turn['text'])}\n".encode())
                for learned in (restore(s["text"]) for s in segments if s["loss"]):
                    held[3] += len(learned)
                    held[4].update(learned.encode())
                held[5] += len(text)
                held[6] = held[6] and sound
            yield record(done)
        yield record(rows())

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    record = lambda found: pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], names)
    return formatted.mapInArrow(run, DIGESTS)
