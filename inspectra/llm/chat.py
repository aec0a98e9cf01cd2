"""Chat logs formatted as budgeted training windows with a loss mask.

Prefix sums of the turns' token counts cut a conversation into spans of whole
turns. Every window after the first repeats the system turn and a limited
history before its span, as much as fits beside the first new turn. The loss
mask covers the assistant texts of the span only, so no target is learnt twice.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .tokens import encoder, vocabulary_path

BUDGET = 2048
HISTORY = 512
TURN = "<|im_start|>{}\n{}<|im_end|>\n"

_TURNS = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
WINDOWS = "window int, text string, new_from int, loss array<struct<start: int, end: int>>, n_tokens int"


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash goes in between, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    return TURN.format(escape_role(role), escape(text))


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Windows:
    """The windows of one conversation; holds no more than the open one and its history."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple[str, str, int] | None = None
        self.past: deque = deque()
        self.span: list = []
        self.seen = 0  # tokens of all turns so far
        self.start = 0  # and of those before the span
        self.number = 0

    def _repeated(self) -> list:
        return ([self.system] if self.system and self.number else []) + list(self.past)

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        room = self.budget - sum(t for *_, t in self._repeated())
        if self.span and self.seen + tokens - self.start > room:
            yield self.close()
        if not self.span:
            while self.past and sum(t for *_, t in self._repeated()) + tokens > self.budget:
                self.past.popleft()
        if not self.number and not self.span and role == "system":
            self.system = (role, text, tokens)
        self.span.append((role, text, tokens))
        self.seen += tokens

    def close(self) -> tuple:
        parts, loss, at = [], [], 0
        repeated = self._repeated()
        for i, (role, text, _) in enumerate(repeated + self.span):
            if i == len(repeated):
                new_from = at
            turn, body = format_turn(role, text), escape(text)
            if i >= len(repeated) and role == "assistant":
                end = at + len(turn) - len("<|im_end|>\n")
                loss.append({"start": end - len(body), "end": end})
            parts.append(turn)
            at += len(turn)
        row = (self.number, "".join(parts), new_from, loss, sum(t for *_, t in repeated + self.span))
        self.past.extend(self.span[1 if self.system and not self.number else 0:])
        while self.past and sum(t for *_, t in self.past) > self.history:
            self.past.popleft()
        self.span, self.start, self.number = [], self.seen, self.number + 1
        return row


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                 vocabulary: str | None = None) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    Returns conv_id, ``window`` (from 0), ``text``, ``new_from`` (where the turns
    not seen before begin), ``loss`` (spans of ``text`` to learn) and
    ``n_tokens``. Positions count code points. Null roles and texts are empty;
    null ids form one conversation; equal turn numbers follow role and text. A
    turn is never cut: one over the budget, alone or with the system turn, makes
    a window that exceeds it. The windows of a conversation follow each other in
    one partition, which reads its turns in order and holds one window at a time.
    """
    path = vocabulary or vocabulary_path()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        out: list[tuple] = []
        now, open_one = None, None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 6
            kinds = [key_type, pa.int32(), pa.string(), pa.int32(),
                     pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.int32()]
            names = ["conv_id", "window", "text", "new_from", "loss", "n_tokens"]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            out.clear()
            return made

        key_type = None
        for rows in batches:
            key_type = rows.schema.field(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in rows.columns)):
                tokens = len(encode(format_turn(role or "", text or ""))) // 4
                if open_one is None or conv != now:
                    if open_one is not None:
                        out.append((now, *open_one.close()))
                    now, open_one = conv, _Windows(budget, history)
                out.extend((now, *w) for w in open_one.add(role or "", text or "", tokens))
            if out:
                yield batch()
        if open_one is not None:
            out.append((now, *open_one.close()))
            yield batch()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(windows, f"conv_id {kind}, {WINDOWS}"))


def read_turns(text: str, new_from: int = 0) -> Iterable[tuple[str, str]]:
    """The turns (role, text) of a formatted window, without the repeated ones."""
    return ((unescape_role(m[1]), unescape(m[2])) for m in _TURNS.finditer(text, new_from))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its windows: turns, targets and their digests.

    ``windows`` must come as ``format_chats`` returns it, each conversation's rows in order.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, sums, key_type = None, None, None

        def batch(done: list) -> pa.RecordBatch:
            rows = [(c, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4]) for c, s in done]
            kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for rows in batches:
            key_type, done = rows.schema.field(0).type, []
            for row in rows.to_pylist():
                if row["window"] == 0:
                    if sums:
                        done.append((now, sums))
                    now, sums = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"], row["new_from"]):
                    sums[0] += 1
                    sums[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"]:span["end"]])
                    sums[2] += len(target)
                    sums[3].update(target.encode())
                sums[4] += len(row["text"])
            if done:
                yield batch(done)
        if sums:
            yield batch([(now, sums)])

    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.mapInArrow(digests, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint")
