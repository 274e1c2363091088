"""Finding benchmark passages in training documents.

The benchmark's n-grams form a broadcast hash set; every window of every document is
looked up in it, and each hit is verified word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from linecraft.llm.arrays import FOLD, FOLDED_HASH, covered, flat, gram_hash, holders, prefix, span_hash, words
from linecraft.llm.tables import slices, stored

#: Words are runs of letters, digits and non-ASCII bytes.
BREAKS = np.ones(256, dtype=bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    BREAKS[_first : _last + 1] = False

#: Windows broadcast at once, about 100 bytes each. A larger benchmark is searched in
#: several such blocks, one after another within the same scan of the documents.
BLOCK = 200_000


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, n: int) -> bytes:
    return b" ".join(data[starts[i] : ends[i]].tobytes() for i in range(at, at + n))


def _item_windows(benchmark: DataFrame, n: int) -> DataFrame:
    def rows(batches):
        for batch in slices(batches):
            data, offsets = flat(batch.column("text"))
            starts, ends, firsts = words(data, offsets, BREAKS)
            out, data = [], FOLD[data]
            for item, a, b in zip(batch.column("item").to_pylist(), firsts[:-1], firsts[1:]):
                size = min(n, b - a)
                out += [(item, size, _windows(data, starts, ends, i, size)) for i in range(a, b - size + 1) if size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.int32(), pa.binary()))], ["item", "size", "words"]
            )

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string"))
    return items.mapInArrow(rows, "item string, size int, words binary").groupBy("size", "words").agg(F.collect_set("item").alias("items"))


def _hashes(windows: list[bytes]) -> np.ndarray:
    data, offsets = flat(pa.array([w.decode("utf-8", "replace") for w in windows], pa.string()))
    starts, ends, firsts = words(data, offsets)
    values = span_hash(prefix(FOLDED_HASH[data]), starts, ends)
    return span_hash(prefix(values), firsts[:-1], firsts[1:])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, share: float = 0.05, columns: list[str] | None = None) -> DataFrame:
    """Measure how much of each document lies in passages of a benchmark.

    A window is ``n`` consecutive words of a benchmark item (all its words if it has
    fewer, but some). Words are runs of letters, digits and non-ASCII characters, A-Z
    taken as a-z. A document word within any occurrence of a window is hit.

    Takes documents with ``text`` and items with ``item_id, text``. Returns the documents'
    ``columns`` (all by default) with ``n_words, n_hit``, the sorted ids ``items`` whose
    windows occur, as strings, and ``contaminated``: whether at least ``share`` of the
    words, and at least one, are hit. These replace input columns of the same names.

    A null or empty text has no words and isn't contaminated. Items without text are
    ignored, and an item without an id is listed as an empty string; items that repeat
    count once. An empty benchmark leaves every document clean.
    """
    new = {"n_words": T.LongType(), "n_hit": T.LongType(), "items": T.ArrayType(T.StringType()), "contaminated": T.BooleanType()}
    kept = [f for f in docs.schema.fields if f.name not in new and (columns is None or f.name in columns)]
    windows = stored(_item_windows(benchmark, n), "windows")
    blocks = max(1, -(-windows.count() // BLOCK))
    context = docs.sparkSession.sparkContext
    found = [f.name for f in docs.schema.fields if f.name not in new]
    docs = docs.select(*[F.col(f"`{c}`") for c in found], F.lit(None).cast("binary").alias("n_hit"), F.lit(None).cast("array<string>").alias("items"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        hashes = _hashes([bytes(r["words"]) for r in part])
        order = np.argsort(hashes)
        shared = context.broadcast((hashes[order], [(r["size"], bytes(r["words"]), r["items"]) for r in (part[i] for i in order)]))
        last = block == blocks - 1
        fields = [*kept, *(T.StructField(k, t) for k, t in new.items())] if last else docs.schema.fields
        docs = docs.mapInArrow(_scan(shared, share, [f.name for f in fields], last), T.StructType(fields))
    return docs


def _scan(shared, share: float, names: list[str], last: bool):
    def rows(batches):
        keys, table = shared.value
        sizes = np.array([t[0] for t in table], np.int64)
        groups = [(int(n), holders(keys[sizes == n], 1 << 20)) for n in np.unique(sizes)]
        for batch in slices(batches):
            data, offsets = flat(batch.column("text"))
            starts, ends, firsts = words(data, offsets, BREAKS)
            sums = prefix(span_hash(prefix(FOLDED_HASH[data]), starts, ends))
            items = [set(x or ()) for x in batch.column("items").to_pylist()]
            hits, lengths = [], []
            for n, maybe in groups:
                grams = gram_hash(sums, n)
                at = np.flatnonzero(maybe[(grams >> np.uint64(44)).astype(np.int64)])
                place = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
                at, place = (x[keys[place] == grams[at]] for x in (at, place))
                doc = np.searchsorted(firsts, at, "right") - 1
                for i, k, d in zip(at.tolist(), place.tolist(), doc.tolist()):
                    if i + n <= firsts[d + 1] and table[k][1] == _windows(FOLD[data[starts[i] : ends[i + n - 1]]], starts[i : i + n] - starts[i], ends[i : i + n] - starts[i], 0, n):
                        items[d].update(table[k][2])
                        hits.append(i)
                        lengths.append(n)
            hit = covered(len(starts), np.array(hits, np.int64), np.array(lengths, np.int64))
            for i, before in enumerate(batch.column("n_hit").to_pylist()):
                if before is not None:
                    hit[firsts[i] : firsts[i + 1]] |= np.unpackbits(np.frombuffer(before, np.uint8), count=firsts[i + 1] - firsts[i]).astype(bool)
            out = {"items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            if last:
                n_words, n_hit = np.diff(firsts), np.diff(np.concatenate([[0], np.cumsum(hit)])[firsts])
                out |= {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "contaminated": pa.array((n_hit > 0) & (n_hit >= share * n_words))}
            else:
                out["n_hit"] = pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([out[c] if c in out else batch.column(c) for c in names], names)

    return rows
