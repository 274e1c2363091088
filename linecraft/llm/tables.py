"""Stored intermediate tables, and texts packed into rows that later steps meet again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from linecraft.llm.arrays import flat, ragged
from linecraft.session import checkpoint_root

#: Bytes of text in one packed row; a longer text has a row of its own.
PACK_BYTES = 1 << 21

#: Frees a job's shuffle files as soon as its table is written.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only the running step. The folder belongs to
    the cluster's checkpoint clean-up.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession, per_partition: int = 2) -> int:
    """Into how many parts keys are dealt: it follows the session's shuffle partitions."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PACK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of the column at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Pack:
    """Texts of one packed row: their ids (None where missing), bytes and offsets."""

    ids: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def only(self, places: np.ndarray) -> Pack:
        """The texts at some places of the pack."""
        begin, length = self.offsets[places], np.diff(self.offsets)[places]
        return Pack(self.ids.take(pa.array(places)), self.data[ragged(begin, length)], np.append(0, np.cumsum(length)))


PACKED = "pack long, ids array<long>, ends binary, body binary"


def packed(docs: DataFrame) -> DataFrame:
    """Store ``doc_id`` and ``text`` as rows of about PACK_BYTES of compressed text.

    Later steps refer to a text by its row and place, so ids may be missing or repeat.
    """

    def rows(batches):
        task, press = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        for n, part in enumerate(slices(batches)):
            data, offsets = flat(part.column("text"))
            ids = part.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task + n], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([offsets[1:].tobytes()], pa.binary()),
                    pa.array([press.compress(data.tobytes())], pa.binary()),
                ],
                ["pack", "ids", "ends", "body"],
            )

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, PACKED), "texts")


def unpacked(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Pack]]:
    """The packs of a batch of rows, by their number."""
    get = {n: batch.column(n) for n in ("pack", "ids", "ends", "body")}
    for i in range(batch.num_rows):
        ends = np.frombuffer(get["ends"][i].as_py(), dtype=np.int64)
        body = np.frombuffer(zstandard.ZstdDecompressor().decompress(get["body"][i].as_py()), dtype=np.uint8)
        yield get["pack"][i].as_py(), Pack(get["ids"][i].values, body, np.concatenate([[0], ends]).astype(np.int64))


def dealt(bucket: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that occurs, the places of its entries, in order."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), order[edges[b] : edges[b + 1]]


def bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(n)).astype(np.int64)
