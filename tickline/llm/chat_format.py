"""Conversations as training text, with every turn's place found by black-box rendering.

A template is any function from a list of (role, text) turns to one string.
It is called on successive prefixes of a conversation. If an output begins
with the one before, what was added is the new turn's span; if not, the
template rewrites history and its spans can't be trusted, which is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickline.session import ship_package

Turns = list[tuple[str, str]]
#: Earlier turns that are rendered with a new one by the library's own template, which renders each turn by itself.
CONTEXT = 64
TURN = re.compile(r"### (.*?): (.*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string of the template is left; ``unescape`` undoes it."""
    return re.sub(r"\\|#(?=##)|<(?=/turn>)|:(?= )", lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: Turns) -> str:
    """The library's own template: ``### role: text</turn>`` and a line break for each turn."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and text of one rendered turn."""
    role, text = TURN.fullmatch(piece).groups()
    return unescape(role), unescape(text)


class IncrementalRenderer:
    """Renders a conversation turn by turn and tells what each turn added.

    Whole prefixes are rendered and compared. ``context``, a number of earlier
    turns to keep, is only for templates that render each turn by itself.
    """

    def __init__(self, template: Callable[[Turns], str], context: int | None = None):
        self.template, self.context = template, context
        self.turns: Turns = []
        self.before = template([])

    def add(self, role: str, text: str) -> tuple[str, bool]:
        """The text that the turn added, and whether the template kept all that came before."""
        self.turns.append((role, text))
        output = self.template(self.turns)
        kept = output.startswith(self.before)
        added = output[len(self.before) :] if kept else ""
        if self.context is not None and len(self.turns) > self.context:
            del self.turns[: self.context // 2]
            output = self.template(self.turns)
        self.before = output
        return added, kept


def _render(template: Callable[[Turns], str], context: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = run  # equals no id
        for batch in batches:
            ids, out = batch.column(0), []
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    current, number, end, renderer = key, 0, 0, IncrementalRenderer(template, context)
                    end = len(renderer.before)
                added, kept = renderer.add(role or "", text or "")
                out.append((number, end, end + len(added), added, not kept))
                number, end = number + 1, end + len(added)
            if out:
                types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*out), types))], ["key", "number", "start", "end", "piece", "rewrites"])

    return run


def render_turns(turns: DataFrame, template: Callable[[Turns], str] = render, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", context: int | None = None) -> DataFrame:
    """One row per turn: the key, ``number`` from 0, ``start`` and ``end`` in the conversation's formatted text, that ``piece``, and ``rewrites``.

    Turns come in the order of ``order``, then role and text; nulls first.
    Null roles and texts are empty; repeated rows are turns of their own.
    Rows of a conversation stream through one task in order. ``rewrites``
    marks turns at which the template changed what it had written before; to
    tell, the task holds the conversation and renders it anew for each turn.
    With ``context`` it holds that many turns only, so a conversation of any
    length fits: for templates that render each turn by itself, as the
    library's own does, which always runs so.
    """
    if template is render and context is None:
        context = CONTEXT
    ship_package(turns.sparkSession)
    rows = turns.select(key, order, role, text).repartition(key).sortWithinPartitions(key, order, role, text)
    kind = turns.schema[key].dataType.simpleString()
    fields = f"`{key}` {kind}, number long, start long, end long, piece string, rewrites boolean"
    return rows.select(key, role, text).mapInArrow(_renamed(_render(template, context), key), fields)


def _renamed(run, key: str):
    def renamed(batches):
        for batch in run(batches):
            yield batch.rename_columns([key, *batch.schema.names[1:]])

    return renamed


def _digest(learned_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: object = run
        state = None

        def row():
            n, every, loss_chars, loss, chars, rewrites = state
            if rewrites:
                return current, n, None, None, None, None, True
            return current, n, every.hexdigest(), loss_chars, loss.hexdigest(), chars, False

        for batch in batches:
            done = []
            for key, piece, rewrites in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    if state:
                        done.append(row())
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                state[0] += 1
                state[5] |= rewrites
                if state[5]:
                    continue
                role, text = read_turn(piece)
                state[1].update(f"{role}\n{text}\n".encode())
                if role == learned_role:
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(piece)
            yield _digest_batch(done, batch.schema.field(0))
        if state:
            yield _digest_batch([row()], batch.schema.field(0))

    return run


def _digest_batch(rows: list[tuple], key: pa.Field) -> pa.RecordBatch:
    types = key.type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()
    columns = zip(*rows) if rows else [[]] * 7
    names = [key.name, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewrites"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def conversation_digests(turns: DataFrame, key: str = "conv_id", learned_role: str = "assistant", template: Callable[[Turns], str] = render, **columns: str) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their digest, and what the loss covers.

    The loss covers the text of ``learned_role``'s turns alone, without
    marks. Columns: the key, ``n_turns``, ``turns_sha256``, ``loss_chars``,
    ``loss_sha256``, ``formatted_chars`` and ``rewrites``. Another
    ``template`` must write turns in the same form. If it changes what it had
    written before, ``rewrites`` is true and the columns between are null.
    """
    rendered = render_turns(turns, template, key=key, **columns)
    kind = turns.schema[key].dataType.simpleString()
    fields = f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites boolean"
    return rendered.select(key, "piece", "rewrites").mapInArrow(_digest(learned_role), fields)
