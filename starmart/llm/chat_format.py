"""Rebuilding conversations from their event logs and rendering them for training.

A chat service logs events, not messages: a message opens with a role, its text
streams in as deltas, edits replace it, and a regeneration discards it before
new deltas come. The log is partitioned by conversation and sorted by sequence;
folding its events in order gives the final messages. A worker holds one
conversation at a time, however many a partition has.

A rendered turn is its role, a line break and its text between control strings.
Control strings inside roles and texts are escaped, so they can't open or close a
turn, and reading the result back gives the messages exactly. The loss mask
covers the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LEARNED_ROLE = "assistant"
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"
# Order in which events without a sequence number lose no text.
UNNUMBERED = (OPEN, REGENERATE, EDIT, DELTA)

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(TURN_START) + r"(.*?)\n(.*?)" + re.escape(TURN_END) + r"\n", re.S)


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where backslashes stand there already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``; a line break, which would end the role, becomes a sign of its own."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Conversation:
    """Messages by number, changed by one event after another."""

    def __init__(self) -> None:
        self.messages: dict[int, tuple[str, list[str]]] = {}

    def apply(self, message: int, event: str, role: str | None, text: str | None) -> None:
        """Deltas, edits and regenerations of a message that never opened give it an empty role."""
        now = self.messages.setdefault(message, ("", []))
        if event == OPEN:
            self.messages[message] = (role or "", [text or ""])
        elif event == DELTA:
            now[1].append(text or "")
        elif event == EDIT:
            now[1][:] = [text or ""]
        elif event == REGENERATE:
            now[1].clear()

    def render(self) -> tuple[str, list[dict]]:
        """The formatted conversation and its loss mask: spans of code points."""
        parts, mask, at = [], [], 0
        for _, (role, texts) in sorted(self.messages.items()):
            head, text = f"{TURN_START}{escape_role(role)}\n", escape("".join(texts))
            if role == LEARNED_ROLE:
                mask.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += [head, text, f"{TURN_END}\n"]
            at += sum(map(len, parts[-3:]))
        return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_mask) of each conversation in an event log.

    ``events`` has conv_id, seq, message (its number in the conversation), event,
    role and text. An event that was logged twice, with the same conversation and
    sequence, counts once. Events without a sequence number all count; they apply before the
    others, by message, and there in the order of ``UNNUMBERED``. NULL texts are empty; events without a conversation
    belong to one with the id NULL; an empty log has no conversations.
    """
    mask = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, last, conversation = None, None, Conversation()

        def result() -> pa.RecordBatch:
            formatted, loss = conversation.render()
            return pa.record_batch([pa.array([now[0]], pa.int64()), pa.array([formatted]), pa.array([loss], mask)],
                                   ["conv_id", "formatted", "loss_mask"])

        for batch in batches:
            for conv, seq, message, event, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conv,):
                    if now:
                        yield result()
                    now, last, conversation = (conv,), None, Conversation()
                if seq is None or (seq,) != last:
                    conversation.apply(message, event, role, text)
                last = (seq,)
        if now:
            yield result()

    place = F.array_position(F.array(*map(F.lit, UNNUMBERED)), F.col("event"))
    return (events.selectExpr("cast(conv_id as long) conv_id", "cast(seq as long) seq", "cast(message as long) message",
                              "event", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", place, "role", "text")
            .mapInArrow(fold, "conv_id long, formatted string, loss_mask array<struct<start: long, end: long>>"))


def turn_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from its text and loss mask.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)
    """
    import hashlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, mask in zip(*(c.to_pylist() for c in batch.columns)):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                found, chars = read_back(text), 0
                for role, said in found:
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in mask:
                    said = unescape(text[span["start"]:span["end"]])
                    learned.update(said.encode("utf-8", "replace"))
                    chars += len(said)
                rows.append((conv, len(found), turns.hexdigest(), chars, learned.hexdigest(), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
