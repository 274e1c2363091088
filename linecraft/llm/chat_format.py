"""Conversations as one training text each, with a mask of what a model is trained on.

Columnar byte assembly: the roles, texts and marks of many turns are measured in NumPy,
cumulative lengths give each its place, and all are copied at once into one buffer that
becomes an Arrow column. No turn is handled by itself.

Control strings inside texts and roles are escaped, so that nobody can forge a turn, and
reading a formatted conversation gives back exactly what went in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from linecraft.llm.arrays import flat, ragged

#: Bytes of text that are put together at once; a longer conversation has a buffer of its own.
BLOCK_BYTES = 1 << 25


@dataclass(frozen=True)
class Template:
    """How turns are marked: ``begin``, the role, a line feed, the text, ``end``, a line feed.

    ``controls`` are all strings that a tokenizer may read as commands. Within texts and roles
    each gets a backslash after its first character, in front of those it already has there.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: str = "assistant"

    def __post_init__(self):
        if not {self.begin, self.end} <= set(self.controls) or any(len(c) < 2 or "\\" in c or "\n" in c for c in self.controls):
            raise ValueError("control strings include begin and end, have two characters or more, and neither backslash nor line feed")
        if any(self.end.startswith(self.end[i:]) for i in range(1, len(self.end))):
            raise ValueError("end must not begin as it ends")

    def _patterns(self) -> Iterator[tuple[str, str]]:
        for first in sorted({c[0] for c in self.controls}):
            yield re.escape(first), r"\\*(?:" + "|".join(re.escape(c[1:]) for c in self.controls if c[0] == first) + ")"

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile("|".join(f"(?<={first})(?={rest})" for first, rest in self._patterns()))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={first})\\(?={rest})" for first, rest in self._patterns()))

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape control strings; texts without any are left alone."""
        found = pc.match_substring_regex(texts, "|".join(first + rest for first, rest in self._patterns()))
        if not pc.any(found).as_py():
            return texts
        mended = [self._plain.sub(r"\\", t) for t in texts.filter(found).to_pylist()]
        return pc.replace_with_mask(texts, found, pa.array(mended, texts.type))

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text) if "\\" in text else text

    def header(self, role: str) -> str:
        role = role.replace("\\", "\\\\").replace("\n", "\\n")
        return f"{self.begin}{self._plain.sub(lambda _: chr(92), role)}\n"

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of each turn of a formatted conversation."""
        out = []
        for turn in text.split(f"{self.end}\n")[:-1]:
            role, _, said = turn[len(self.begin) :].partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
            out.append((role, self.unescape(said)))
        return out


def _starts(ids: pa.Array) -> np.ndarray:
    """Where conversations start among rows sorted by id."""
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    number = ids.fill_null(0).to_numpy()
    return np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (missing[1:] != missing[:-1])))


def _whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by conversation, in tables that hold whole conversations of about BLOCK_BYTES."""
    held, size, limit = [], 0, BLOCK_BYTES
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            _, offsets = flat(batch.column("text"))
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            held.append(batch.slice(at, to - at))
            size, at = size + int(offsets[to] - offsets[at]), to
            if size >= limit:
                # The last conversation may go on in the next rows.
                table = pa.Table.from_batches(held).combine_chunks()
                last = int(_starts(table.column("conv_id").combine_chunks())[-1])
                if last:
                    yield table.slice(0, last)
                held = table.slice(last).to_batches()
                size = sum(int(flat(part.column("text"))[1][-1]) for part in held)
                limit = max(BLOCK_BYTES, 2 * size)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _assembled(table: pa.Table, template: Template) -> pa.RecordBatch:
    """The formatted conversations of a table of sorted turns."""
    ids = table.column("conv_id").combine_chunks()
    roles = table.column("role").combine_chunks().fill_null("").dictionary_encode()
    said, edge = flat(template.escape(table.column("text").combine_chunks().fill_null("")))
    heads, head_edge = flat(pa.array([template.header(r) for r in roles.dictionary.to_pylist()], pa.string()))
    foot = np.frombuffer(f"{template.end}\n".encode(), np.uint8)
    role = roles.indices.to_numpy()

    # Three segments for each turn, in the order in which they stand.
    length = np.stack([np.diff(head_edge)[role], np.diff(edge), np.full(len(role), len(foot))], axis=1)
    place = np.concatenate([[0], np.cumsum(length)])
    buffer = pa.allocate_buffer(int(place[-1]))
    out = np.frombuffer(buffer, np.uint8)
    head_at, said_at, foot_at = place[:-1].reshape(-1, 3).T
    out[ragged(head_at, length[:, 0])] = heads[ragged(head_edge[:-1][role], length[:, 0])]
    out[ragged(said_at, length[:, 1])] = said
    out[(foot_at[:, None] + np.arange(len(foot))).ravel()] = np.tile(foot, len(role))

    first = _starts(ids)
    text_edge = np.append(head_at[first], place[-1])
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(text_edge.astype(np.int64)), buffer)
    # The mask counts characters: bytes that don't continue one.
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.searchsorted(first, np.arange(len(role)), "right") - 1
    trained = np.flatnonzero(role == roles.dictionary.index(template.trained).as_py())
    begin = chars[text_edge[conversation[trained]]]
    spans = pa.StructArray.from_arrays([pa.array(chars[said_at[trained]] - begin), pa.array(chars[foot_at[trained]] - begin)], ["start", "end"])
    mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(conversation[trained], np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text.cast(pa.string()), mask], ["conv_id", "text", "trained"])


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One text for each conversation, and the spans of it that a model is trained on.

    Takes rows of ``conv_id, turn, role, text``; returns ``conv_id, text, trained``, where
    ``trained`` has start and end of each text by the template's trained role, in characters.
    Turns are ordered by number, missing ones first, and then by role and text. A null role or
    text counts as empty. Rows without a ``conv_id`` form one conversation. Repeated rows stay.
    Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    sorted_ = rows.repartition("conv_id").sortWithinPartitions(*order).drop("turn")

    def texts(batches):
        for table in _whole(batches):
            yield _assembled(table, template)

    return sorted_.mapInArrow(texts, "conv_id long, text string, trained array<struct<start long, end long>>")


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """The turns of formatted conversations, and the texts under their masks.

    Takes what ``format_chats`` returns; returns ``conv_id, turns, trained, formatted_chars``: role
    and text of each turn and the trained texts, all as they were before, and the formatted length.
    """

    def rows(batches):
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("trained").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in template.turns(text)] for text in texts]
            trained = [[template.unescape(text[s["start"] : s["end"]]) for s in mask] for text, mask in zip(texts, spans)]
            types = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, types[0]), pa.array(trained, types[1]), pa.array(map(len, texts), pa.int64())], ["conv_id", "turns", "trained", "formatted_chars"])

    return chats.select("conv_id", "text", "trained").mapInArrow(rows, "conv_id long, turns array<struct<role string, text string>>, trained array<string>, formatted_chars long")
