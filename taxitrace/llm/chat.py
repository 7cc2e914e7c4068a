r"""Conversations as training text that reads back exactly.

A turn is an opening mark, a space, its text, a space and a closing mark:

    <<SYS>> system <</SYS>>   [INST] user [/INST]   <s> assistant </s>

Any other role has the marks ``[ROLE name]`` and ``[/ROLE]``.  A mark that is
part of a text gets a backslash in front, as does one that already has some;
the parser takes one away.  Every conversation is parsed after formatting and
compared with its source; content that doesn't survive is escaped until all of
it does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
LEARNED_ROLE = "assistant"

_ROLES = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}
_MARK = r"(?:<</?SYS>>|\[/?INST\]|</?s>|\[ROLE [^\] ]*\]|\[/ROLE\])"
_IN_TEXT = re.compile(rf"\\*{_MARK}")
_ESCAPED = re.compile(rf"\\(\\*{_MARK})")
_REAL = re.compile(rf"(?<!\\){_MARK}")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _IN_TEXT.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and where its learned texts stand; only the turns in ``escaped`` are escaped."""
    out, size, learned = [], 0, []
    for i, (role, text) in enumerate(turns):
        opening, closing = MARKS.get(role) or (f"[ROLE {quote(role, safe='')}]", "[/ROLE]")
        text = escape(text) if i in escaped else text
        if role == LEARNED_ROLE:
            learned.append((size + len(opening) + 1, size + len(opening) + 1 + len(text)))
        out.append(f"{opening} {text} {closing}")
        size += len(out[-1])
    return "".join(out), learned


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it doesn't follow the grammar."""
    turns, at, marks = [], 0, _REAL.finditer(formatted)
    for opening in marks:
        closing = next(marks, None)
        role, expected = _ROLES.get(opening[0]) or (unquote(opening[0][6:-1]), "[/ROLE]")
        inside = formatted[opening.end() : closing.start()] if closing else ""
        if opening.start() != at or closing is None or closing[0] != expected or len(inside) < 2 or inside[0] + inside[-1] != "  ":
            return None
        turns.append((role, unescape(inside[1:-1])))
        at = closing.end()
    return turns if at == len(formatted) else None


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Format a conversation, escaping the turns that conflict with the marks."""
    escaped: set[int] = set()
    while True:
        formatted, learned = render(turns, escaped)
        if parse(formatted) == turns:
            return formatted, learned
        conflicts = {i for i, turn in enumerate(turns) if i not in escaped and parse(render([turn], set())[0]) != [turn]}
        if not conflicts:
            raise ValueError("a conversation cannot be read back")
        escaped |= conflicts


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
        learned = [[{"start": a, "end": b} for a, b in spots] for _, spots in done]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(learned, spans)], ["conv_id", "formatted", "learned"]
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as one text: conv_id, formatted, learned (spans of the assistant's texts, in characters).

    ``turns`` has conv_id, turn, role and text.  Turns come in the order of
    ``turn``, those without a number first; ties go by role, then text, and rows
    that repeat are formatted as often as they come.  A null text or role is
    empty.  Rows without a conv_id form one conversation.  A conversation must
    fit in memory, since it becomes one value.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    return (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInArrow(_format, "conv_id long, formatted string, learned array<struct<start: long, end: long>>")
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, texts = [], []
        for formatted, learned in zip(batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()):
            parsed = parse(formatted)
            turns.append(None if parsed is None else [{"role": r, "text": t} for r, t in parsed])
            texts.append("".join(unescape(formatted[s["start"] : s["end"]]) for s in learned))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, kind), pa.array(texts, pa.string()), batch.column("formatted")],
            ["conv_id", "turns", "learned_text", "formatted"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations: conv_id, turns (role, text), learned_text and the formatted text.

    A text that doesn't follow the grammar has null turns.
    """
    return formatted.mapInArrow(
        _read, "conv_id long, turns array<struct<role: string, text: string>>, learned_text string, formatted string"
    )
