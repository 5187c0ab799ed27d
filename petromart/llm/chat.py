"""Conversations as training text, with a mask over what the model is to learn.

The format marks every turn with control strings.  Such strings inside roles
or texts are escaped reversibly, so no user can forge a turn and the original
texts can be read back from the formatted ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petromart.llm.templates import OnePass, compile_template

TURN_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.content | escape }}{% endgeneration %}"
    "{% else %}{{ message.content | escape }}{% endif %}<|im_end|>\n{% endfor %}")

# A part of a formatted conversation is closed once it has this many characters.
PART_CHARS = 1_000_000

_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash goes between, one more than stood there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": one_line, "trim": str.strip, "lower": str.lower, "upper": str.upper}


def format_conversations(conversations: DataFrame, template: str = TURN_TEMPLATE, **values: str | bool) -> DataFrame:
    """(conv_id, part, formatted, loss): every conversation rendered by ``template``.

    The template sees ``messages``, each with role and content, and ``values``;
    of the names that chat templates expect, ``bos_token`` and ``eos_token``
    are empty and ``add_generation_prompt`` is false unless given.  A
    conversation that the template refuses fails the job.

    ``conversations`` has a row for each turn: conv_id, turn, role, text.
    ``formatted`` is the text and ``loss`` the spans (start, length) of it under
    a generation marker; long conversations continue in further parts, which
    follow each other within a partition.  Turns go by number, those without
    one first, equal numbers by role and text; repeated rows are repeated turns.
    A NULL role or text is empty; rows without conv_id are one conversation.
    Other columns are ignored.
    """
    given = {"bos_token": "", "eos_token": "", "add_generation_prompt": False} | values
    compile_template(template, FILTERS)  # a bad template fails here, not on an executor

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        following = next(rows, None)

        def messages(conv_id: int | None) -> Iterator[dict]:
            nonlocal following
            while following and following[0] == conv_id:
                _, role, text = following
                following = next(rows, None)
                yield {"role": role or "", "content": text or ""}

        ready: list[tuple] = []
        size = 0
        while following:
            conv_id, part, texts, loss, length = following[0], 0, [], [], 0
            turns = messages(conv_id)
            for generated, text in render(messages=OnePass(turns), **given):
                if generated and text:
                    loss.append({"start": length, "length": len(text)})
                texts.append(text)
                length += len(text)
                if length >= PART_CHARS:
                    ready.append((conv_id, part, "".join(texts), loss))
                    size, part, texts, loss, length = size + length, part + 1, [], [], 0
                    if size >= 8 * PART_CHARS:
                        yield _batch(ready)
                        ready, size = [], 0
            for _ in turns:  # whatever the template left
                pass
            if texts or not part:
                ready.append((conv_id, part, "".join(texts), loss))
                size += length
            if size >= 8 * PART_CHARS:
                yield _batch(ready)
                ready, size = [], 0
        yield _batch(ready)

    ordered = (conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(run, "conv_id long, part int, formatted string, loss array<struct<start: int, length: int>>")


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_PARTS)], schema=_PARTS)


class _ReadBack:
    """Turns and learned text of one conversation, recovered from its formatted parts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.rest = conv_id, ""
        self.turns = self.loss_chars = self.chars = 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for span in loss:
            text = unescape(formatted[span["start"]:span["start"] + span["length"]])
            self.loss_chars += len(text)
            self.loss_hash.update(text.encode())
        whole, at = self.rest + formatted, 0
        while found := _TURN.match(whole, at):
            role, text = many_lines(unescape(found[1])), unescape(found[2])
            self.turn_hash.update(f"{role}\n{text}\n".encode())
            self.turns += 1
            at = found.end()
        self.rest = whole[at:]

    def row(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conv_id}: formatted text does not end with a turn")
        return (self.conv_id, self.turns, self.turn_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, to prove that formatting loses nothing.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars and loss_sha256 (the text to learn), formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, names = None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            done = []
            for conv_id, part, formatted, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if current:
                        done.append(current.row())
                    current = _ReadBack(conv_id)
                current.add(formatted, loss)
            yield batch_of(done)
        yield batch_of([current.row()] if current else [])

    return format_conversations(conversations).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
