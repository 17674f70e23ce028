"""Chat logs replayed into finished conversations and rendered for training.

A log holds what happened, not what a conversation finally says: messages are opened,
arrive in pieces, are edited, or are generated again.  Events are partitioned by
conversation and sorted by sequence number; each message is folded from its events, and
the final messages are rendered through a template together with the spans that a model
is to learn.

Texts may hold the template's own control strings.  One backslash more after the first
character of each makes them harmless, and taking it out again gives the text back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
ASSISTANT = "assistant"

# The template's marks and those of other common chat formats, with any number of
# backslashes after the first character.  Neither the first character nor a backslash
# occurs further on in a mark, so marks never overlap.
_MARK = re.compile(r"([<\[])(\\*)(\|\w+\|>|/?s>|/?SYS>|/?INST\])")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

# Longer conversations come in several rows of this many positions each, so that no
# task ever holds a whole conversation.
PART = 256


def escaped(text: str) -> str:
    return _MARK.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _MARK.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def final_message(events: Iterable[tuple[int | None, str | None, str | None, str | None]]) -> tuple[str, str]:
    """Role and text of a message from its ``(seq, kind, role, text)`` in order.

    An event with the sequence number of the one before is a second delivery and counts
    once.  ``open`` and ``edit`` replace the text, ``regenerate`` empties it first,
    ``delta`` adds to it; other kinds are passed over.  The last role given holds.
    """
    role, pieces, last = "", [], None
    for seq, kind, new_role, text in events:
        if seq is not None and seq == last:
            continue
        last = seq
        role = role if new_role is None else new_role
        if kind in (OPEN, EDIT, REGENERATE):
            pieces = []
        if kind in (OPEN, DELTA, EDIT, REGENERATE) and text:
            pieces.append(text)
    return role, "".join(pieces)


def rendered(messages: Iterable[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The text of ``(role, text)`` messages, and where the assistant's texts stand in it."""
    out, spans, length = [], [], 0
    for role, text in messages:
        head, body = f"{START}{escaped(role)}{TEXT}", escaped(text)
        if role == ASSISTANT:
            spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
        out += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(out), spans


def turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages of a rendered text."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURN.findall(text)]


_PART = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conversation, part), events in groupby(_events(batches), itemgetter(0, 1)):
        messages = [final_message(e[3:] for e in own) for _, own in groupby(events, itemgetter(2))]
        row = dict(zip(_PART.names, (conversation, part, len(messages), *rendered(messages)), strict=True))
        yield pa.RecordBatch.from_pylist([row], _PART)


def formatted_conversations(log: DataFrame, part: int = PART) -> DataFrame:
    """Every conversation of an event log as training text.

    ``log`` has ``conv_id`` (an integer), ``message`` (a number; where the message stands
    in its conversation), ``seq`` (the event's number in the log), ``kind``, ``role`` and
    ``text``.  Returns ``conv_id, part, n_turns, text`` and ``loss``, the spans of the
    assistant's texts in code points.  Texts of a conversation's parts, in order, are its
    whole text.  Events without a conversation form one of their own, those without a
    position a message at its start.  Equal events of one sequence number count once.
    """
    place = F.floor(F.col("message") / part).cast("long")
    events = log.select(F.col("conv_id").cast("long"), place.alias("part"), "message", F.col("seq").cast("long"), "kind", "role", "text")
    dealt = events.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "message", "seq", "kind", "role", "text")
    return dealt.mapInArrow(_replay, "conv_id bigint, part bigint, n_turns bigint, text string, loss array<struct<start:bigint,end:bigint>>")
