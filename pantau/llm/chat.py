"""Conversations as training text: token-budgeted windows with a loss mask.

Running sums of turn tokens choose spans of whole turns that fit a budget. Every
window opens with the conversation's system turn and repeats a little history.
Neither is trained on again: each assistant turn is a target in exactly one
window. Control strings inside a text are broken up by escapes, so no text can
open or close a turn, and reading the output gives every text back unchanged.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
BREAK = re.compile(r"\\|(?<=<)(?=/turn>)|(?<=#)(?=##)")
TURN = re.compile(r"### (.*?)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with escapes, so that neither ``###`` nor ``</turn>`` is left in it."""
    return BREAK.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given (``\\n`` stands for a line break in a role)."""
    return re.sub(r"\\(.)", lambda m: "\n" if m.group(1) == "n" else m.group(1), text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> str:
    """One turn: a head line with its role, the escaped text and the end mark."""
    return OPEN + escape(role).replace("\n", "\\n") + "\n" + escape(text) + CLOSE


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the escaped text stands."""
    return [(unescape(m.group(1)), unescape(m.group(2)), *m.span(2)) for m in TURN.finditer(text)]


WINDOWS = "window int, text string, repeated int, loss array<struct<start: int, end: int>>"


def windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of ``conv_id, turn, role, text`` rows; other columns are ignored.

    Returns ``conv_id, window`` (from 0), ``text`` (the formatted turns), ``repeated``
    (how many turns at its head stood in an earlier window) and ``loss`` (code point
    spans of ``text`` to train on: its new assistant turns). A token is taken as four
    characters of formatted text.

    A window takes whole turns while the system turn, the history and they fit
    into ``budget``; a turn that is too long on its own gets a window to itself.
    History is what of the turns before a window fits into ``history`` tokens. Only
    a system turn at the very start is kept in all windows. Null texts and roles
    count as empty; equal turn numbers are ordered by role and text. Rows without
    a conversation id form one conversation.
    """
    clean = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = F.sum(F.ceil((F.length("role") + F.length("text") + len(OPEN + CLOSE) + 1) / 4))
    summed = clean.withColumns({
        "place": F.row_number().over(order),
        "upto": upto.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    cut = lambda batches: _cut(batches, budget, history)
    # The running sum leaves each conversation whole and in order within its partition.
    kind = turns.schema["conv_id"].dataType.simpleString()
    return summed.mapInPandas(cut, f"conv_id {kind}, {WINDOWS}")


def _cut(batches: Iterator[pd.DataFrame], budget: int, history: int) -> Iterator[pd.DataFrame]:
    """Windows of conversations that arrive turn by turn; holds one window and its history at a time."""
    system: list[str] = []
    past: deque[tuple[str, int]] = deque()
    fresh: list[tuple[str, str, int]] = []
    number, begin, last, room = 0, 0, 0, budget

    def closed(conv) -> tuple:
        nonlocal number
        head = (system if number else []) + [text for text, _ in past]
        at, loss = sum(map(len, head)), []
        for role, text, _ in fresh:
            if role == "assistant":
                loss.append({"start": at + text.index("\n") + 1, "end": at + len(text) - len(CLOSE)})
            at += len(text)
        row = (conv, number, "".join([*head, *(text for _, text, _ in fresh)]), len(head), loss)
        past.extend((text, n) for i, (_, text, n) in enumerate(fresh) if number or i >= len(system))
        while past and sum(n for _, n in past) > history:
            past.popleft()
        fresh.clear()
        number += 1
        return row

    conv = None
    for batch in batches:
        rows = []
        for conv_id, role, text, place, upto in zip(*(batch[c] for c in ("conv_id", "role", "text", "place", "upto"))):
            if place == 1:
                if fresh:
                    rows.append(closed(conv))
                past.clear()
                conv, number, begin, last = None if pd.isna(conv_id) else conv_id, 0, 0, 0
                system = [format_turn(role, text)] if role == "system" else []
                room = budget
            elif fresh and upto - begin > room:
                rows.append(closed(conv))
                begin = last
                room = budget - sum(n for _, n in past) - sum(len(s) // 4 + 1 for s in system)
            fresh.append((role, format_turn(role, text), upto - last))
            last = upto
        yield pd.DataFrame(rows, columns=["conv_id", "window", "text", "repeated", "loss"])
    if fresh:
        yield pd.DataFrame([closed(conv)], columns=["conv_id", "window", "text", "repeated", "loss"])


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns that windows hold, read back from their text.

    Returns ``conv_id, window, place, role, text, new`` (not a repetition) and
    ``learned``: the text under the loss mask, null where the mask does not cover the turn.
    """

    @F.pandas_udf("array<struct<place: int, role: string, text: string, new: boolean, learned: string>>")
    def turns(texts: pd.Series, repeated: pd.Series, loss: pd.Series) -> pd.Series:
        out = []
        for text, head, spans in zip(texts, repeated, loss):
            masked = {s["start"]: unescape(text[s["start"] : s["end"]]) for s in spans}
            out.append([
                {"place": i, "role": role, "text": said, "new": i >= head, "learned": masked.get(start)}
                for i, (role, said, start, _) in enumerate(parse(text))
            ])
        return pd.Series(out, dtype="object")

    return formatted.select("conv_id", "window", F.inline(turns("text", "repeated", "loss")))
