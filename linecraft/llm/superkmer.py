"""Removal of word passages that occur more than once in a corpus.

Windows of consecutive words are compared exactly, as genome assemblers count k-mers:
consecutive windows that share a minimiser travel together as one packed string to the
minimiser's bucket, where the windows of all strings are sorted and counted.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linecraft.llm.arrays import BYTE_HASH, covered, gram_hash, mix, prefix, ragged, span_hash, words
from linecraft.llm.exchange import Known, answer, ask, conclude
from linecraft.llm.repeats import Runs, Strings, framed, shared_keys, unframed
from linecraft.llm.tables import Pack, buckets, packed, stored

#: Words of a minimiser.
GRAM = 5


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, firsts = words(data, offsets)
    return starts, ends, firsts, span_hash(prefix(BYTE_HASH[data]), starts, ends)


def _minimisers(pack: Pack, known: Known, window: int, parts: int):
    _, _, firsts, values = _word_hashes(pack.data, pack.offsets)
    return Runs(values, firsts, window, min(GRAM, window), parts).questions()


def _strings(pack: Pack, known: Known, window: int, parts: int):
    starts, ends, firsts, values = _word_hashes(pack.data, pack.offsets)
    found = Strings(Runs(values, firsts, window, min(GRAM, window), parts), prefix(values), known)
    for bucket, at in found.dealt():
        run = found.first[at]
        begin = starts[found.start[run]]
        length = ends[found.end[run] - 1] - begin
        yield bucket, framed(length, pack.data[ragged(begin, length)])


def _count_windows(questions: list[bytes], window: int) -> list[bytes]:
    """For each window of each string, whether it occurs again in the bucket, as bits."""
    lengths, bodies, _ = zip(*map(unframed, questions))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    _, _, firsts, values = _word_hashes(np.concatenate(bodies), offsets)
    count = np.diff(firsts) - window + 1
    starts = ragged(firsts[:-1], count)
    one = gram_hash(prefix(values), window)[starts]
    two = gram_hash(prefix(mix(values + np.uint64(1))), window)[starts]
    order = np.lexsort((two, one))
    same = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    ends = np.cumsum(count)[np.cumsum([len(x) for x in lengths]) - 1]
    return [np.packbits(x).tobytes() for x in np.split(found, ends[:-1])]


def _cleaned(pack: Pack, known: Known, window: int, parts: int) -> pa.Table:
    starts, ends, firsts, values = _word_hashes(pack.data, pack.offsets)
    found = Strings(Runs(values, firsts, window, min(GRAM, window), parts), prefix(values), known)
    count = found.windows[found.first]
    flags = {b: np.unpackbits(np.frombuffer(known[1][b], np.uint8), count=int(count[at].sum())) for b, at in found.dealt()}
    run, at, again = found.per_window(flags, np.uint8)
    gone = covered(len(starts), at[(again > 0) | (found.times[found.string_of][run] > 1)], window)
    keep = np.flatnonzero(~gone)
    length = ends[keep] - starts[keep] + 1
    text = np.append(pack.data, np.uint8(32))[ragged(starts[keep], length)]
    edge = np.cumsum(length)
    text[edge - 1] = 32
    # Each text's kept words end with a blank, which is left out of the text itself.
    kept = np.searchsorted(keep, firsts)
    upto = np.concatenate([[0], edge])[kept]
    body = text.tobytes()
    return pa.table(
        [
            pack.ids.cast(pa.int64()),
            pa.array([body[a : max(a, b - 1)].decode() for a, b in zip(upto[:-1], upto[1:])], pa.string()),
            pa.array(np.diff(firsts), pa.int64()),
            pa.array(np.diff(firsts) - np.diff(kept), pa.int64()),
        ],
        ["doc_id", "text", "n_words", "n_removed"],
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window repeats if the same words also start anywhere else, in another text or the
    same one; all its occurrences go, judged on the input. Words are runs of anything but
    ASCII white space, compared as written.

    Takes ``doc_id`` and ``text``; returns ``doc_id, text, n_words, n_removed``, one row
    per input row, where ``text`` has the kept words joined by one blank. A null or empty
    text has no words. Rows that repeat an id, or have none, are texts of their own, so
    exact copies of a long text all lose it. Other columns are ignored.
    """
    parts = buckets(docs.sparkSession)
    packs = packed(docs)
    options = {"window": window, "parts": parts}
    first = stored(answer(ask(packs, partial(_minimisers, **options)), 0, shared_keys), "minimisers")
    second = stored(answer(ask(packs, partial(_strings, **options), first), 1, partial(_count_windows, window=window)), "windows")
    return conclude(packs, first.union(second), partial(_cleaned, **options), "doc_id long, text string, n_words long, n_removed long")
