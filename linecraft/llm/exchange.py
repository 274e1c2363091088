"""Questions that packs of texts ask of the whole corpus, and the answers.

A pack asks once about each distinct key it holds, however often the key occurs there,
so a key that fills a third of the corpus reaches its bucket once per pack. The answers
come back in the order of the questions: neither carries references to texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from linecraft.llm.tables import Pack, unpacked

ASKED = "bucket int, pack long, question binary"
ANSWERED = "pack long, stage int, bucket int, answer binary"

#: Answers that a pack has so far: stage -> bucket -> bytes.
Known = dict[int, dict[int, bytes]]


def _known(answers: pa.Table) -> Known:
    out: Known = {}
    for r in answers.to_pylist():
        out.setdefault(r["stage"], {})[r["bucket"]] = r["answer"]
    return out


def _table(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def ask(packs: DataFrame, question: Callable[[Pack, Known], Iterable[tuple[int, bytes]]], answers: DataFrame | None = None) -> DataFrame:
    """What each pack asks, as (bucket, bytes), given the answers it already has."""
    names, types = ["bucket", "pack", "question"], [pa.int32(), pa.int64(), pa.binary()]
    if answers is None:

        def first(batches):
            for batch in batches:
                for number, pack in unpacked(batch):
                    yield from _table(((b, number, q) for b, q in question(pack, {})), names, types).to_batches()

        return packs.mapInArrow(first, ASKED)

    def later(left: pa.Table, right: pa.Table) -> pa.Table:
        known = _known(right)
        return _table(((b, number, q) for number, pack in unpacked(left) for b, q in question(pack, known)), names, types)

    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(later, ASKED)


def answer(asked: DataFrame, stage: int, reply: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Answer all questions of each bucket together; replies are in the questions' order."""

    def one(table: pa.Table) -> pa.Table:
        replies = reply([q.as_buffer() for q in table.column("question")])
        n = table.num_rows
        return pa.table(
            [table.column("pack"), pa.array([stage] * n, pa.int32()), table.column("bucket"), pa.array(replies, pa.binary())],
            ["pack", "stage", "bucket", "answer"],
        )

    return asked.groupBy("bucket").applyInArrow(one, ANSWERED)


def conclude(packs: DataFrame, answers: DataFrame, finish: Callable[[Pack, Known], pa.Table], schema: str) -> DataFrame:
    """Rows for the texts of each pack, given all its answers."""

    def one(left: pa.Table, right: pa.Table) -> pa.Table:
        known = _known(right)
        return pa.concat_tables([finish(pack, known) for _, pack in unpacked(left)])

    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(one, schema)
