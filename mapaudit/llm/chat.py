"""Chat conversations as training text, put together as columns of bytes.

A turn is written as a marker, its role, a line end, its text, and an end marker.
Control strings inside a role or text are escaped with a backslash, so a message can
neither open nor close a turn, and `parse_turns` gives every message back exactly.

For each Arrow batch the lengths of all segments (markers, roles, texts) are summed
to offsets; every segment is then copied to its place in one preallocated buffer,
which becomes the text column without another copy. A conversation is one row, or
several rows of at most `PART_TURNS` turns by turn number when it is longer, so that
an endless conversation is neither one value nor one task's work.

Defined results: null roles and texts are empty; turns of equal number are ordered by
role and text; rows without a conversation id form one conversation without id; null
turn numbers come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapaudit.llm.text import texts

PART_TURNS = 1000
#: Bytes whose places are worked out at once.
COPIED_BYTES = 1 << 22
START, BREAK, END = b"<|turn|>", b"\n", b"<|end|>\n"
#: What may not appear unescaped inside a message: our own markers, those that other
#: chat templates use, and the escape character.
_CONTROL = re.compile(rb"\\|<\||</?s>|\[/?INST\]|<</?SYS>>")
_ESCAPED = re.compile(rb"\\(.)", re.S)
_TURN = re.compile(re.escape(START) + rb"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(END), re.S)


def escape(text: bytes) -> bytes:
    """A backslash goes after the first byte of each control string, or before a backslash."""
    return _CONTROL.sub(lambda m: b"\\\\" if m[0] == b"\\" else m[0][:1] + b"\\" + m[0][1:], text)


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", text)


def _blocks(size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about `COPIED_BYTES`; a longer row is a range of its own."""
    block = np.cumsum(size) // COPIED_BYTES
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(size)]):
        if size[end - 1] > COPIED_BYTES and end - start > 1:
            yield start, end - 1
            start = end - 1
        yield start, end


def assemble(segments: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All segments of all rows in one buffer, and where each segment ends.

    `segments` has one list for each column; a list of one value holds for all rows.
    """
    rows = max(len(column) for column in segments)
    lengths = np.stack([np.broadcast_to(np.fromiter(map(len, c), np.int64, len(c)), rows)
                        for c in segments], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(rows, -1)
    buffer = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for place, column in enumerate(segments):
        size = lengths[:, place]
        start = ends[:, place] - size
        source = np.frombuffer(b"".join(column), np.uint8)
        if len(column) == 1:
            buffer[start[:, None] + np.arange(len(source))] = source
            continue
        begun = np.cumsum(size) - size
        for a, b in _blocks(size):
            part = source[begun[a]:begun[b - 1] + size[b - 1]]
            if b - a == 1:
                buffer[start[a]:start[a] + len(part)] = part
            else:
                moved = np.repeat(start[a:b] - begun[a:b], size[a:b])
                buffer[moved + np.arange(begun[a], begun[a] + len(part))] = part
    return buffer, ends


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learned_role: str = "assistant",
                         part_turns: int = PART_TURNS) -> DataFrame:
    """Formatted conversations: (conversation, part, formatted, loss_spans).

    `loss_spans` lists the byte ranges (start, end) of the texts to learn from, those
    of `learned_role`.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            whole = table.to_batches()[0] if len(table) else batch
            keys = list(zip(whole.column("conversation").to_pylist(), whole.column("part").to_pylist()))
            cut = len(keys)
            while cut and keys[cut - 1] == keys[-1]:
                cut -= 1
            held = whole.slice(cut)
            if cut:
                yield rows(whole.slice(0, cut), keys[:cut])
        if held is not None and len(held):
            yield rows(held, list(zip(held.column("conversation").to_pylist(), held.column("part").to_pylist())))

    def rows(batch: pa.RecordBatch, keys: list[tuple]) -> pa.RecordBatch:
        roles = [escape(value).replace(b"\n", b"\\\n") for value in texts(batch.column("role"))]
        messages = [escape(value) for value in texts(batch.column("text"))]
        buffer, ends = assemble([[START], roles, [BREAK], messages, [END]])
        first = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        starts = np.concatenate(([0], ends[:, -1]))[first]
        offsets = np.append(starts, len(buffer))
        learned = np.flatnonzero(np.array(batch.column("role").to_pylist(), object) == learned_role)
        owner = np.searchsorted(first, learned, side="right") - 1
        spans = np.stack([ends[learned, 2], ends[learned, 3]], axis=1) - starts[owner, None]
        formatted = pa.Array.from_buffers(pa.large_string(), len(first), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(buffer)])
        pairs = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(spans) + 1, 2), pa.int32()),
                                         pa.array(spans.ravel(), pa.int64()))
        of_row = np.searchsorted(owner, np.arange(len(first) + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[i][0] for i in first], pa.int64()), pa.array([keys[i][1] for i in first], pa.int64()),
             formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), pairs)],
            names=["conversation", "part", "formatted", "loss_spans"])

    chosen = turns.select(F.col(conversation).cast("bigint").alias("conversation"),
                          F.floor(F.coalesce(turn, F.lit(0)) / part_turns).cast("bigint").alias("part"),
                          F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (chosen.repartition("conversation", "part")
            .sortWithinPartitions("conversation", "part", "turn", "role", "text")
            .mapInArrow(formatted, "conversation bigint, part bigint, formatted string, "
                                   "loss_spans array<array<bigint>>"))


def parse_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of whole conversations, read back from formatted parts."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conversation"] != current:
                    if state is not None:
                        yield finished(current, state)
                    current, state = row["conversation"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"].encode()
                for role, message in parse_turns(text):
                    state[0] += 1
                    state[1].update(role + b"\n" + message + b"\n")
                for start, end in row["loss_spans"]:
                    learned = unescape(text[start:end])
                    state[2] += len(learned.decode())
                    state[3].update(learned)
                state[4] += len(row["formatted"])
        if state is not None:
            yield finished(current, state)

    def finished(conversation: int | None, state: list) -> pa.RecordBatch:
        values = [conversation, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(values, types)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.repartition("conversation").sortWithinPartitions("conversation", "part")
            .mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                 "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
