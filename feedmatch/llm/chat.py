"""Formatting conversations as training text, assembled by column.

An assistant's turn is ``<s>text</s>``, any other ``[INST]role``, a line break, and
``text[/INST]``. Control strings inside texts get a backslash after their first character, and
one more if they have some already, so that they can be told apart and restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored
from feedmatch.session import work_dir

ASSISTANT = "assistant"
#: A conversation goes on in another row where its text would grow over a multiple of so many bytes.
PART_BYTES = 1 << 23
#: Stands for a null id.
NO_ID = -(1 << 63)

_CONTROL = r"(/?(?:s>|INST\]))"
_TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|<s>(.*?)</s>", re.S)
FORMATTED = "conv_id long, part int, formatted string, loss_starts array<int>, loss_ends array<int>"


def escape(texts: pa.Array) -> pa.Array:
    """Marks every control string in ``texts`` as plain text."""
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def _header(role: str) -> str:
    if role == ASSISTANT:
        return "<s>"
    return "[INST]" + escape(pa.array([role.replace("%", "%25").replace("\n", "%0A")]))[0].as_py() + "\n"


def _role(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


def _copy(out: np.ndarray, to: np.ndarray, column: pa.Array, rows: np.ndarray | None = None) -> None:
    """Copies the strings of ``column`` (picked by ``rows``) to places ``to`` of ``out``."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    begin, size = offsets[:-1], np.diff(offsets)
    if rows is not None:
        begin, size = begin[rows], size[rows]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    if len(within):
        out[np.repeat(to, size) + within] = np.frombuffer(data, np.uint8)[np.repeat(begin, size) + within]


def assemble(turns: pa.Table, first_part: int = 0) -> pa.RecordBatch:
    """One row per run of ``turns`` with equal ``conv_id``; only the first may be a later part.

    All headers, texts and ends are copied into one buffer, which becomes the column
    ``formatted``. Loss spans are in characters and hold the assistant's texts.
    """
    texts = escape(turns["text"].combine_chunks().cast(pa.large_string()).fill_null(""))
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    roles = turns["role"].combine_chunks().cast(pa.string()).fill_null("").dictionary_encode()
    roles = roles.combine_chunks() if isinstance(roles, pa.ChunkedArray) else roles
    which, names = roles.indices.to_numpy(), roles.dictionary.to_pylist()
    headers = pa.array([_header(x) for x in names], pa.large_string())
    closers = pa.array(["</s>" if x == ASSISTANT else "[/INST]" for x in names], pa.large_string())
    size = lambda f, column: f(column).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = [(headers, which), (texts, None), (closers, which)]
    sizes = {f: [size(f, c) if rows is None else size(f, c)[rows] for c, rows in parts]
             for f in (pc.binary_length, pc.utf8_length)}
    ends = np.cumsum(sum(sizes[pc.binary_length]))
    out = np.empty(int(ends[-1]), np.uint8)
    at = ends - sum(sizes[pc.binary_length])
    for (column, rows), length in zip(parts, sizes[pc.binary_length]):
        _copy(out, at, column, rows)
        at = at + length

    conv = turns["conv_id"].combine_chunks()
    conv = conv.to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    head, body, tail = sizes[pc.utf8_length]
    before = np.cumsum(head + body + tail) - (head + body + tail)
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(conv))))
    loss = np.flatnonzero(which == (names.index(ASSISTANT) if ASSISTANT in names else -1))
    begin = (before + head - before[starts][of])[loss]
    lists = np.searchsorted(loss, np.append(starts, len(conv))).astype(np.int32)
    spans = lambda x: pa.ListArray.from_arrays(pa.array(lists), pa.array(x.astype(np.int32)))
    offsets = np.append(0, ends)[np.append(starts, len(conv))]
    formatted = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out))
    part = np.zeros(len(starts), np.int32)
    part[0] = first_part
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[starts], pa.int64()), pa.array(part), formatted.cast(pa.string()), spans(begin), spans(begin + body[loss])],
        ["conv_id", "part", "formatted", "loss_starts", "loss_ends"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assembles sorted turns, holding back the last part of a conversation until it is complete.

    A turn whose text would fill ``PART_BYTES`` once more starts a further part, however turns arrive.
    """
    held, part, sent = None, 0, 0
    for batch in batches:
        turns = pa.Table.from_batches([batch])
        turns = turns if held is None else pa.concat_tables([held, turns])
        ids = turns["conv_id"].to_numpy()
        if not len(ids):
            continue
        size = pc.fill_null(pc.binary_length(turns["text"]), 0).to_numpy().astype(np.int64)
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        before = np.cumsum(size) - size
        before -= np.repeat(before[first], np.diff(np.append(first, len(ids))))
        before[ids == ids[0]] += sent
        full = (before + size) // PART_BYTES
        further = 1 + np.flatnonzero((ids[1:] == ids[:-1]) & (full[1:] > full[:-1]))
        at = 0
        for to in further:
            yield assemble(turns.slice(at, to - at), part)
            part, at = part + 1 if ids[at] == ids[to] else 1, to
        if first[-1] > at:
            yield assemble(turns.slice(at, first[-1] - at), part)
            part, at = 0, first[-1]
        held, sent = turns.slice(at), before[at]
    if held is not None:
        yield assemble(held, part)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Training text of ``conversations`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, formatted, loss_starts, loss_ends``: a conversation's text, which
    goes on in a further part every ``PART_BYTES``, and the spans of characters to learn
    from. Turns are in order of ``turn``, then role and text, nulls first; a null role or text
    counts as empty. Turns with a null ``conv_id`` form one conversation, whose id is null.
    Repeated rows are repeated turns. Other columns are ignored.
    """
    return (conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)
            .withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID))))


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a formatted conversation."""
    for match in _TURN.finditer(formatted):
        role, text, answer = match.groups()
        yield (ASSISTANT, unescape(answer)) if answer is not None else (_role(role), unescape(text))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    row = lambda c, n, turns, chars, loss, size: (c, n, turns.hexdigest(), chars, loss.hexdigest(), size)
    pack = lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, row(*x))) for x in rows], schema)
    state: list = []
    for batch in batches:
        done = []
        for conv, text, starts, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_starts", "loss_ends"))):
            if state and state[0] != conv:
                done.append(state)
                state = []
            state = state or [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in parse(text):
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
            for a, b in zip(starts, ends):
                learnt = unescape(text[a:b])
                state[3] += len(learnt)
                state[4].update(learnt.encode())
            state[5] += len(text)
        if done:
            yield pack(done)
    if state:
        yield pack([state])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats and stores ``conversations``, then sums up each from what was stored.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    formatted = stored(formatted_conversations(conversations), work_dir(conversations.sparkSession, "chat"), "formatted")
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
