"""Chat turns as marked text that a parser can read back exactly, with a loss mask.

A conversation's formatted text is its turns' formatted texts one after the
other, each ``<turn>ROLE`` + line feed + ``TEXT</turn>`` + line feed. A turn is
rendered, parsed again and compared with its source; a field that comes back
changed is escaped and the turn is rendered again until both are equal.

Escapes are backslashes before a mark. An even number ``2n`` of them stands for
``n`` backslashes and the mark itself, an odd number ``2n + 1`` for ``n``
backslashes and the mark as plain content. Anywhere else a backslash is itself,
so texts without marks stay as they are.

Every turn is formatted on its own row. A conversation of any length is thus
never held in one place; only a digest of a whole conversation has to pass its
turns one after the other, and it does so as a sorted stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<turn>", "\n", "</turn>"
SCORED_ROLE = "assistant"


def _marks(*marks: str) -> re.Pattern:
    # The look-behind lets a run of backslashes be tried once, not once per backslash.
    return re.compile(r"(?<!\\)(\\*+)(" + "|".join(map(re.escape, marks)) + r"|\Z)")


_MARKS_IN = {ROLE_END: _marks(TURN_START, ROLE_END, TURN_END), TURN_END: _marks(TURN_START, TURN_END)}


class GrammarError(ValueError):
    """The text isn't a sequence of complete turns."""


def escaped(value: str, end: str) -> str:
    """``value`` with escapes, so that it can stand before the mark ``end``."""
    return _MARKS_IN[end].sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), value)


def _read_field(text: str, start: int, end: str) -> tuple[str, int]:
    """The field that starts at ``start`` without its escapes, and where the mark after it begins."""
    parts, done = [], start
    for m in _MARKS_IN[end].finditer(text, start):
        parts += text[done:m.start()], "\\" * (len(m[1]) // 2)
        done = m.end()
        if m[2] and len(m[1]) % 2:
            parts.append(m[2])
        elif m[2] == end:
            return "".join(parts), m.start(2)
        else:
            break
    raise GrammarError(f"no {end!r} ends the field at {start}")


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and from where to where the text stands in it, escapes included."""
    turns, at = [], 0
    while at < len(text):
        if not text.startswith(TURN_START, at):
            raise GrammarError(f"no turn starts at {at}")
        role, at = _read_field(text, at + len(TURN_START), ROLE_END)
        start = at + len(ROLE_END)
        content, at = _read_field(text, start, TURN_END)
        turns.append((role, content, start, at))
        at += len(TURN_END)
        if not text.startswith("\n", at):
            raise GrammarError(f"no line feed follows the turn that ends at {at}")
        at += 1
    return turns


def _attempts(role: str, content: str) -> Iterator[tuple[str, str]]:
    yield role, content
    content = escaped(content, TURN_END)
    yield role, content
    yield escaped(role, ROLE_END), content


def render(role: str, content: str) -> tuple[str, int, int]:
    """One turn's formatted text, and from where to where its content stands in it."""
    for shown_role, shown in _attempts(role, content):
        text = f"{TURN_START}{shown_role}{ROLE_END}{shown}{TURN_END}\n"
        try:
            turns = parse(text)
        except GrammarError:
            continue
        if len(turns) == 1 and turns[0][:2] == (role, content):
            return text, *turns[0][2:]
    raise GrammarError("an escaped turn was not read back as it was")


def _format(role: pd.Series, text: pd.Series) -> pd.DataFrame:
    rows = []
    for r, t in zip(role, text):
        formatted, start, end = render(r or "", t or "")
        rows.append((formatted, start, end if r == SCORED_ROLE else start))
    return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])


def format_turn(role: Column, text: Column) -> Column:
    """A struct of the turn's ``formatted`` text and its loss mask.

    The mask covers the code points from ``loss_start`` up to ``loss_end`` of
    the formatted text: an assistant's text, and nothing of any other turn. A
    null role or text counts as empty.
    """
    return F.pandas_udf(_format, "formatted string, loss_start int, loss_end int")(role, text)


def _read(formatted: pd.Series, loss_start: pd.Series, loss_end: pd.Series) -> pd.DataFrame:
    rows = []
    for f, a, b in zip(formatted, loss_start, loss_end):
        (role, text, start, end), = parse(f)
        if a < b and (a, b) != (start, end):
            raise GrammarError("the loss mask cuts a turn's text")
        rows.append((role, text, a < b))
    return pd.DataFrame(rows, columns=["role", "text", "scored"])


def read_turn(turn: Column) -> Column:
    """What :func:`format_turn` was given, parsed from its result, and whether the loss mask covers the text."""
    read = F.pandas_udf(_read, "role string, text string, scored boolean")
    return read(turn["formatted"], turn["loss_start"], turn["loss_end"])


_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, scored: bool, formatted_chars: int) -> None:
        self.turns += 1
        self.formatted_chars += formatted_chars
        raw = text.encode()
        for part in (role.encode(), b"\n", raw, b"\n"):
            self.all.update(part)
        if scored:
            self.loss.update(raw)
            self.loss_chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of rows that arrive sorted by conversation; holds one batch and one digest."""
    names = [c.split()[0] for c in _DIGESTS.split(", ")]
    types = [pa.string() if "sha256" in n else pa.int64() for n in names]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "scored", "chars"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(*turn)
        if done:
            yield table(done)
    if current is not None:
        yield table([current.row()])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all turns, read them back, and sum up each conversation from what was read.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Turns follow each other by ``turn`` (null last), then role,
    then text; a repeated row is a turn of its own. The rows of a null
    ``conv_id`` form one conversation. ``turns_sha256`` covers every role and
    text, each followed by a line feed; ``loss_sha256`` and ``loss_chars``
    cover the text under the loss mask.
    """
    formatted = turns.select("conv_id", "turn", format_turn(F.col("role"), F.col("text")).alias("f"))
    read = formatted.select("conv_id", "turn", read_turn(F.col("f")).alias("r"),
                            F.length("f.formatted").cast("long").alias("chars"))
    return read.select("conv_id", "turn", "r.role", "r.text", "r.scored", "chars") \
        .repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text") \
        .mapInArrow(_digests, _DIGESTS)
