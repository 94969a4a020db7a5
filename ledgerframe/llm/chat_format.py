r"""Formats conversations as training text, with a loss mask.

A turn becomes ``### role:``, a new line, the text, ``</turn>`` and a new line.
A backslash before each backslash and each control string inside a text keeps
the template reversible.  Many conversations are assembled at once: lengths of
all parts give their places in one preallocated buffer, and a single gather
copies headers and contents there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerframe.llm.text_arrays import buffers

HEAD, MIDDLE, TAIL = b"### ", b":\n", b"</turn>\n"
TRAINED_ROLE = "assistant"


def _escaped(texts: pa.Array, control: str) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), rf"(\\|{control})", r"\\\1")


def assemble(conv: np.ndarray, role: pa.Array, text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(formatted, start, end): one string per run of equal ``conv`` numbers,
    and the character range of every turn's text within its string."""
    role, text = _escaped(role, ":"), _escaped(text, "###|</turn>")
    role_bytes, role_at = buffers(role)
    text_bytes, text_at = buffers(text)
    fixed = np.frombuffer(HEAD + MIDDLE + TAIL, dtype=np.uint8)
    source = np.concatenate((fixed, role_bytes, text_bytes))
    turns = len(conv)
    begin, size = np.empty((turns, 5), dtype=np.int64), np.empty((turns, 5), dtype=np.int64)
    begin[:, 0], size[:, 0] = 0, len(HEAD)
    begin[:, 1], size[:, 1] = len(fixed) + role_at[:-1], np.diff(role_at)
    begin[:, 2], size[:, 2] = len(HEAD), len(MIDDLE)
    begin[:, 3], size[:, 3] = len(fixed) + len(role_bytes) + text_at[:-1], np.diff(text_at)
    begin[:, 4], size[:, 4] = len(HEAD) + len(MIDDLE), len(TAIL)
    ends = np.cumsum(size.ravel())
    places = ends - size.ravel()
    out = np.empty(int(ends[-1]), dtype=np.uint8)
    np.take(source, np.arange(len(out)) + np.repeat(begin.ravel() - places, size.ravel()), out=out)
    first = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
    offsets = np.append(places[::5][first], len(out))
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    base = np.repeat(characters[offsets[:-1]], np.diff(np.append(first, turns)))
    return formatted, characters[places[3::5]] - base, characters[ends[3::5]] - base


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_mask``, the
    character ranges [start, end) of the assistant's texts.

    Rows are ordered by turn, then role and text, nulls first, so repeated
    turns have a fixed order and all stay.  Null texts and roles are empty.
    Rows without a conversation id form one conversation with a null id.  A
    conversation is one value, so its rows meet in one task.  Other columns
    are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def finish(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids = rows["conv"].combine_chunks()
        number = pc.fill_null(ids.dictionary_encode().indices, -1).to_numpy()
        formatted, start, end = assemble(number, rows["role"].combine_chunks(), rows["text"].combine_chunks())
        first = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
        trained = pc.fill_null(pc.equal(rows["role"], TRAINED_ROLE), False).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(trained)))[np.append(first, len(number))]
        pairs = pa.StructArray.from_arrays([pa.array(start[trained]), pa.array(end[trained])], names=["start", "end"])
        mask = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pairs).cast(spans)
        return pa.record_batch([ids.take(pa.array(first)), formatted.cast(pa.string()), mask],
                               names=["conv", "formatted", "loss_mask"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            if not b.num_rows:
                continue
            ids = b.column(0)
            number = pc.fill_null(ids.dictionary_encode().indices, -1).to_numpy()
            last = int(np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))[-1])
            same = bool(held) and held[-1].column(0)[-1].as_py() == ids[0].as_py()
            if last or (held and not same):
                done = [*held, b.slice(0, last)] if last else held
                yield finish(pa.Table.from_batches(done))
                held = []
            held.append(b.slice(last))
        if held:
            yield finish(pa.Table.from_batches(held))

    kind = dict(turns.dtypes)[conv]
    rows = turns.selectExpr(f"`{conv}` AS conv", f"`{turn}` AS turn", f"`{role}` AS role", f"`{text}` AS text")
    dealt = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").drop("turn")
    return dealt.mapInArrow(build, f"conv {kind}, formatted string, loss_mask array<struct<start:long,end:long>>"
                            ).withColumnRenamed("conv", conv)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn, as they were before formatting."""
    turns, at = [], 0
    mark = re.compile(r"\\.|:\n|</turn>\n", re.DOTALL)
    while at < len(formatted):
        found = []
        begin = at + len(HEAD)
        for end in (":\n", "</turn>\n"):
            stop = next(m for m in mark.finditer(formatted, begin) if m[0] == end)
            found.append(unescape(formatted[begin : stop.start()]))
            begin = stop.end()
        turns.append((found[0], found[1]))
        at = begin
    return turns
