"""Conversations rebuilt from an event log and rendered for training.

A chat service logs events, not messages: a reply arrives as streamed deltas, may be
generated again, and a user may edit what was sent.  The log is partitioned by conversation
and sorted by sequence number, so one pass folds it into the final messages:

* ``message`` sets a message's role and text; ``edit`` replaces its text;
* ``delta`` appends to it; ``regenerate`` empties it for a new attempt.

Rendering marks each turn as ``<|role|>``, a line break, the text and ``</s>``.  Control
strings inside a text get a backslash after their first character (one more, if they have
some already), so no text can end its own turn and ``read_back`` restores it exactly.

Defined cases: a NULL text is empty and a NULL role is the empty role; unknown kinds of event
change nothing but count as a message; events of the same sequence number keep any order; a
NULL conversation id is one conversation; an empty log gives no conversations.  A task holds
one conversation at a time, whatever the number of events in its partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

ASSISTANT = "assistant"

# Strings with which chat templates mark turns: <|role|>, <s>, </s>, [INST], [/INST], <<SYS>>.
CONTROL_REST = r"(?=/?s>|/?INST\]|<SYS>>|</SYS>>|\||>)"
PLAIN_CONTROL = re.compile(r"([<\[|])(\\*)" + CONTROL_REST)
ESCAPED_CONTROL = re.compile(r"([<\[|])\\(\\*)" + CONTROL_REST)
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

FORMATTED = "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def escape(text: str) -> str:
    return PLAIN_CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED_CONTROL.sub(r"\1\2", text)


def fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """The final ``(role, text)`` messages of one conversation's events, in order."""
    messages: dict[int, tuple[str, list[str]]] = {}
    for event in events:
        role, parts = messages.setdefault(event["message"], (event["role"] or "", []))
        if event["kind"] in ("message", "edit", "regenerate"):
            parts.clear()
        if event["kind"] in ("message", "edit", "delta"):
            parts.append(event["text"] or "")
        if event["kind"] == "message":
            messages[event["message"]] = (event["role"] or "", parts)
    in_order = sorted(messages.items(), key=lambda m: (m[0] is None, m[0] or 0))
    return [(role, "".join(parts)) for _, (role, parts) in in_order]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The training text, and the spans of it that count for the loss: assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"<|{escape(role)}|>\n", escape(text)
        if role == ASSISTANT:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "</s>\n"]
        at += len(head) + len(body) + 5
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` messages of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from batch.slice(at, 1024).to_pylist()


def _format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ready, size = [], 0
    for conv_id, events in groupby(_rows(batches), key=lambda e: e["conv_id"]):
        formatted, spans = render(fold(events))
        ready.append({"conv_id": conv_id, "formatted": formatted, "loss_spans": spans})
        size += len(formatted)
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(ready, schema=FORMATTED_ARROW)
            ready, size = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema=FORMATTED_ARROW)


def format_conversations(events: DataFrame) -> DataFrame:
    """Each conversation of a log of ``conv_id, seq, message, kind, role, text``, rendered.

    Returns ``conv_id``, ``formatted`` and ``loss_spans`` (code points, end exclusive).
    """
    return (
        events.select("conv_id", "seq", "message", "kind", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq")
        .mapInArrow(_format_partition, FORMATTED)
    )
