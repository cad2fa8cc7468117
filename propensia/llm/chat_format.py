"""Conversations as training text that can be read back without loss.

A turn is written as a heading with its role, the text, and a closing mark::

    ### Assistant:
    Good morning.
    </turn>

What looks like a heading or a closing mark inside a text gets a backslash, and any that has
backslashes already gets one more.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

HEADING = re.compile(r'### ([A-Z][a-z]*|null|"(?:[^"\\\n]|\\.)*"):\n')
MARK = re.compile(r"(\\*)(### [^\n:]*:|</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:### [^\n:]*:|</turn>))")
CLOSING = "\n</turn>\n"
DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """A turn as read back, and where its text lies in what was read."""

    role: str | None
    text: str
    start: int
    end: int


def role_name(role: str | None) -> str:
    """Plain lower-case roles begin with a capital, others are quoted."""
    return role.capitalize() if role and re.fullmatch("[a-z]+", role) else json.dumps(role)


def write_turn(role: str | None, content: str) -> str:
    return f"### {role_name(role)}:\n{content}{CLOSING}"


def escape(text: str) -> str:
    """Put a backslash before each mark and before the backslashes that lead up to it."""
    return MARK.sub(r"\\\g<0>", text)


def unescape(content: str) -> str:
    return ESCAPED.sub(r"\1", content)


def read_turns(formatted: str) -> list[Turn] | None:
    """Take formatted turns apart again; None if they don't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        heading = HEADING.match(formatted, at)
        mark = heading and next((m for m in MARK.finditer(formatted, heading.end()) if not m[1]), None)
        start = heading.end() if heading else 0
        end = mark.start() - 1 if mark else -1
        if end < start or formatted[end : end + len(CLOSING)] != CLOSING:
            return None
        name = heading[1]
        role = name.lower() if name[0].isupper() else json.loads(name)
        turns.append(Turn(role, unescape(formatted[start:end]), start, end))
        at = end + len(CLOSING)
    return turns


def format_turn(role: str | None, text: str) -> tuple[str, Turn]:
    """A turn as text, with its marks escaped if it can't be read back otherwise."""
    for content in (text, escape(text)):
        formatted = write_turn(role, content)
        turns = read_turns(formatted)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, turns[0]
    raise ValueError(f"A turn of {role!r} can't be read back from its formatted text")


def format_conversations(
    turns: DataFrame, learnt: tuple[str, ...] = ("assistant",), conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conversation, turn, formatted, loss_start, loss_end``: every turn as training text.

    The formatted turns of a conversation follow each other by number, then by text; together they
    are its training text, which thus may be longer than a row can hold.  The loss mask is the span
    of characters that a model shall learn to write: the texts of the ``learnt`` roles, null for
    others.  A null text is empty, and a null role is kept as such.  Each turn is read back and compared
    before it is returned.  Nothing is shuffled, so the longest conversation does no harm.
    """
    keys = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"))
    schema = T.StructType([*keys.schema, *T.StructType.fromDDL("formatted string, loss_start int, loss_end int").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            rows: list[tuple[str, int | None, int | None]] = []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                formatted, turn = format_turn(role, text or "")
                rows.append((formatted, *((turn.start, turn.end) if role in learnt else (None, None))))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, k.type) for c, k in zip(columns, list(kinds)[2:], strict=True))], schema=kinds)

    return turns.select(F.col(conv_col), F.col(turn_col), F.col(role_col), F.col(text_col)).mapInArrow(run, schema)


class Digest:
    """Counts and hashes of a conversation, taken turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for turn in read_turns(formatted) or []:
            self.turns += 1
            self.said.update(f"{turn.role or ''}\n{turn.text}\n".encode())
        if start is not None:
            text = unescape(formatted[start:end])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """``conversation`` with counts and hashes of its turns and of the text under its loss mask.

    Reads the result of ``format_conversations``.  A hash needs all turns in order, so those of one
    conversation pass through one task, but as a sorted stream of which no more than a batch is held.
    """
    schema = T.StructType([formatted.schema["conversation"], *T.StructType.fromDDL(DIGESTS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, *digest.row()))
                    current, digest = conversation, Digest()
                digest.add(*turn)
            if done:
                yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], schema=kinds)
        if digest:
            yield pa.record_batch([pa.array([v], k.type) for v, k in zip((current, *digest.row()), kinds, strict=True)], schema=kinds)

    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
    return ordered.select("conversation", "formatted", "loss_start", "loss_end").mapInArrow(run, schema)
