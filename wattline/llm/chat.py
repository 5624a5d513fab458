"""Chat formatting by columnar byte assembly.

A conversation becomes one text of marked turns with the spans that count for
the training loss.  Segment lengths and offsets are computed for a whole batch
and every header, text and end mark is copied once into one output buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

START, MIDDLE, END = "### ", ": ", "</turn>\n"
#: Control strings get a backslash before them in texts and roles, as does a backslash itself.
IN_TEXT = r"(\\|###|</turn>)"
IN_ROLE = r"(\\|###|</turn>|:)"
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)
FORMAT_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"


def unescape(text: str) -> str:
    """The text before control strings were escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets into them."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    if not data:
        return np.empty(0, np.uint8), offsets
    return np.frombuffer(data, np.uint8), offsets


def _scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy every string to its place in the output."""
    lengths = np.diff(offsets)
    index = np.arange(offsets[0], offsets[-1])
    out[index + np.repeat(to - offsets[:-1], lengths)] = data[offsets[0]:offsets[-1]]


def assemble(turns: pa.Table, learn_role: str) -> pa.RecordBatch:
    """Format whole conversations; rows are sorted by conversation and turn."""
    role, text = (turns.column(c).combine_chunks() for c in ("role", "text"))
    learned = pc.equal(role, learn_role).to_numpy(zero_copy_only=False)
    head = pc.binary_join_element_wise(START, pc.replace_substring_regex(role, IN_ROLE, r"\\\1"), MIDDLE, "")
    heads, head_at = _bytes_of(head)
    texts, text_at = _bytes_of(pc.replace_substring_regex(text, IN_TEXT, r"\\\1"))
    ends, end_at = _bytes_of(pa.array([END]))
    n = len(role)
    head_size, text_size = np.diff(head_at), np.diff(text_at)
    close = np.cumsum(head_size + text_size + len(END))
    begin = np.concatenate(([0], close[:-1])).astype(np.int64)
    out = np.empty(int(close[-1]), np.uint8)
    _scatter(out, begin, heads, head_at)
    _scatter(out, begin + head_size, texts, text_at)
    out[(close - len(END))[:, None] + np.arange(len(END))] = ends[end_at[0]:end_at[1]]
    conv = turns.column("conv_id").combine_chunks()
    ids = pc.fill_null(conv, 0).to_numpy()
    null = pc.is_null(conv).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (null[1:] != null[:-1]))))
    text_starts = begin[first]
    formatted = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.append(text_starts, close[-1]).astype(np.int64)), pa.py_buffer(out))
    within = np.repeat(text_starts, np.diff(np.append(first, n)))
    rows = np.flatnonzero(learned)
    span = pa.StructArray.from_arrays([pa.array((begin + head_size - within)[rows]),
                                       pa.array((begin + head_size + text_size - within)[rows])], ["start", "end"])
    spans = pa.ListArray.from_arrays(np.searchsorted(rows, np.append(first, n)).astype(np.int32), span)
    return pa.RecordBatch.from_arrays([conv.take(pa.array(first)), formatted.cast(pa.string()), spans],
                                      ["conv_id", "formatted", "loss_spans"])


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation with the byte spans of the turns to learn.

    ``turns`` has conv_id, turn, role and text.  Turns stand in order of
    ``turn``, ties by role and text; repeated rows stay repeated turns.  Null
    roles and texts count as empty, and turns without a conv_id form one
    conversation.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            last = batch.column(0)[-1].as_py()
            changed = pc.fill_null(pc.not_equal(batch.column(0), last), True) if last is not None \
                else pc.is_valid(batch.column(0))
            cut = int(pc.sum(changed).as_py() or 0)  # rows before the last conversation of the batch
            if held and (cut or held[0].column(0)[0].as_py() != last):
                yield assemble(pa.Table.from_batches([*held, batch.slice(0, cut)]), learn_role)
                held = []
            elif cut:
                yield assemble(pa.Table.from_batches([batch.slice(0, cut)]), learn_role)
            held.append(batch.slice(cut))
        if held:
            yield assemble(pa.Table.from_batches(held), learn_role)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, FORMAT_SCHEMA))


def read_back(formatted: DataFrame) -> DataFrame:
    """Roles, texts and learned texts recovered from formatted conversations alone.

    Returns conv_id, turns (array of role and text), learned (array of texts
    under the loss spans) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned, chars = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py()
                data = text.encode()
                turns.append([{"role": r, "text": t} for r, t in parse_turns(text)])
                learned.append([unescape(data[s["start"]:s["end"]].decode()) for s in spans.as_py()])
                chars.append(len(text))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                pa.array(learned, pa.list_(pa.string())), pa.array(chars, pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, turns array<struct<role: string, text: string>>, "
                                     "learned array<string>, formatted_chars long")
