"""Removal of byte strings that an earlier document already has.

Every fixed-length string of the corpus that may occur twice is sorted like the suffixes
of a suffix array, bucket by bucket, by the deep-shallow method: multikey quicksort to a
shallow depth, then blind tries for the groups that still share their prefix.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from linecraft.llm.arrays import BYTE_HASH, covered, prefix, ragged
from linecraft.llm.exchange import Known, answer, ask, conclude
from linecraft.llm.repeats import Runs, Strings, framed, shared_keys, unframed
from linecraft.llm.tables import Pack, buckets, packed, stored

#: Bytes of a minimiser.
GRAM = 20

#: Bytes compared at once; the quicksort goes SHALLOW of these deep.
CHARACTER, SHALLOW = 8, 2

#: Stands for a missing id: later than all others.
LAST = np.iinfo(np.int64).max


def _characters(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number that sorts like them."""
    padded = np.append(data, np.zeros(CHARACTER - 1, np.uint8)).astype(np.uint64)
    for have in (1, 2, 4):
        padded = (padded[:-have] << np.uint64(8 * have)) | padded[have:]
    return padded


def _shared(cut: np.ndarray) -> np.ndarray:
    """Places in groups of several, where ``cut`` marks the first place of each group."""
    last = np.append(cut[1:], True)
    return np.flatnonzero(~(cut & last))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts``; also number the distinct ones.

    Returns the order and, in that order, a number that equal strings share.
    """
    characters = _characters(data)
    # The last character overlaps the one before, so that none reaches beyond the string.
    depths = np.array([*range(0, length - CHARACTER, CHARACTER), max(0, length - CHARACTER)])
    mask = np.uint64((~0 << 8 * max(0, CHARACTER - length)) & (2**64 - 1))

    def character(members: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        return characters[starts[members] + depths[n]] & mask

    order = np.argsort(character(np.arange(len(starts)), 0), kind="stable")
    cut = np.ones(len(order), bool)
    key = character(order, 0)
    cut[1:] = key[1:] != key[:-1]

    def branch(places: np.ndarray, key: np.ndarray) -> None:
        """Sort whole groups by a key; members with other keys get groups of their own."""
        by = np.lexsort((key, np.cumsum(cut)[places]))
        order[places], key = order[places][by], key[by]
        cut[places[1:]] |= key[1:] != key[:-1]

    # Shallow: multikey quicksort by the next character, where a group still has several.
    for n in range(1, min(SHALLOW, len(depths))):
        places = _shared(cut)
        branch(places, character(order[places], n))

    # Deep: a blind trie for each group. A node skips to the first character in which its
    # members differ, and only there do they branch; members that never differ are a leaf.
    places = _shared(cut)
    while len(places):
        head = np.flatnonzero(cut[places])
        node = np.cumsum(cut[places]) - 1
        members, leader = order[places], order[places[head]][node]
        differs = np.full(len(places), len(depths))
        for n in range(len(depths) - 1, 0, -1):
            differs[character(members, n) != character(leader, n)] = n
        skip = np.minimum.reduceat(differs, head)[node]
        inner = skip < len(depths)
        places = places[inner]
        branch(places, character(members[inner], skip[inner]))
        places = places[np.isin(places, _shared(cut), assume_unique=True)]
    return order, np.cumsum(cut) - 1


def _earliest(questions: list[bytes], window: int) -> list[bytes]:
    """For each window of each string, the least id of a document that has it."""
    lengths, bodies, ids = zip(*(unframed(q, extra=True) for q in questions))
    length, body = np.concatenate(lengths), np.concatenate(bodies)
    offsets = np.concatenate([[0], np.cumsum(length)])
    # Many packs send the same string: each is sorted once, with its least id.
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    string = every.dictionary_encode().indices.to_numpy()
    _, first = np.unique(string, return_index=True)
    least = np.full(len(first), LAST)
    np.minimum.at(least, string, np.concatenate(ids))

    count = length[first] - window + 1
    order, label = sort_suffixes(body, ragged(offsets[first], count), window)
    owner = np.repeat(least, count)
    earliest = np.minimum.reduceat(owner[order], np.flatnonzero(np.diff(label, prepend=-1)))
    value = np.empty(len(order), np.int64)
    value[order] = earliest[label]

    begin = (np.cumsum(count) - count)[string]
    windows, press, out, at = length - window + 1, zstandard.ZstdCompressor(level=1), [], 0
    for n in map(len, lengths):
        out.append(press.compress(value[ragged(begin[at : at + n], windows[at : at + n])].tobytes()))
        at += n
    return out


def _minimisers(pack: Pack, known: Known, window: int, parts: int):
    return Runs(BYTE_HASH[pack.data], pack.offsets, window, min(GRAM, window), parts).questions()


def _found(pack: Pack, known: Known, window: int, parts: int) -> tuple[Strings, np.ndarray]:
    """The pack's repeated strings, and the id of the document of each occurrence."""
    values = BYTE_HASH[pack.data]
    found = Strings(Runs(values, pack.offsets, window, min(GRAM, window), parts), prefix(values), known)
    ids = pack.ids.fill_null(LAST).to_numpy(zero_copy_only=False)
    return found, ids[np.searchsorted(pack.offsets, found.start, "right") - 1]


def _strings(pack: Pack, known: Known, window: int, parts: int):
    found, owner = _found(pack, known, window, parts)
    least = np.full(len(found.first), LAST)
    np.minimum.at(least, found.string_of, owner)
    for bucket, at in found.dealt():
        run = found.first[at]
        begin, length = found.start[run], found.end[run] - found.start[run]
        yield bucket, framed(length, pack.data[ragged(begin, length)], least[at])


def _cleaned(pack: Pack, known: Known, window: int, parts: int) -> pa.Table:
    found, owner = _found(pack, known, window, parts)
    press = zstandard.ZstdDecompressor()
    answers = {b: np.frombuffer(press.decompress(a), np.int64) for b, a in known.get(1, {}).items()}
    run, at, earliest = found.per_window(answers, np.int64)
    gone = covered(len(pack.data), at[earliest < owner[run]], window)
    first = gone.copy()
    first[1:] &= ~gone[:-1]
    inner = pack.offsets[:-1][pack.offsets[:-1] < len(gone)]
    first[inner] = gone[inner]
    body = pack.data[~gone].tobytes()
    removed = np.concatenate([[0], np.cumsum(gone)])[pack.offsets]
    spans = np.concatenate([[0], np.cumsum(first)])[pack.offsets]
    edge = pack.offsets - removed
    return pa.table(
        [
            pack.ids.cast(pa.int64()),
            pa.array([body[a:b] for a, b in zip(edge[:-1], edge[1:])], pa.binary()),
            *(pa.array(np.diff(x), pa.int64()) for x in (pack.offsets, removed, spans)),
        ],
        ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
    )


def remove_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string that a document with a smaller id also has.

    Strings are ``length`` consecutive UTF-8 bytes of one text, overlaps included, judged
    on the input. So the first document that has a passage keeps it.

    Takes ``doc_id`` and ``text``; returns ``doc_id, kept, n_bytes, n_removed, n_spans``,
    one row per input row: the remaining bytes joined, and how many bytes went in how many
    runs. A null or empty text has no bytes. A row without an id counts as later than all
    others; rows that share an id never remove from each other. Other columns are ignored.
    """
    parts = buckets(docs.sparkSession, 4)
    packs = packed(docs)
    options = {"window": length, "parts": parts}
    first = stored(answer(ask(packs, partial(_minimisers, **options)), 0, shared_keys), "minimisers")
    second = stored(answer(ask(packs, partial(_strings, **options), first), 1, partial(_earliest, window=length)), "strings")
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return conclude(packs, first.union(second), partial(_cleaned, **options), schema)
