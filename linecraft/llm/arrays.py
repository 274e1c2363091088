"""NumPy primitives over the UTF-8 bytes of many texts at once.

A batch of texts is one byte array plus the offsets of each text, so splitting into
words and hashing every word, shingle or window are a few vectorised passes.

Hashes are 64-bit polynomials over the byte (or word) values, computed from prefix
sums: the hash of any span costs one subtraction and one multiplication.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: One hash value for each byte, as it is and with A-Z taken as a-z.
BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLDED_HASH = BYTE_HASH[FOLD]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, dtype=np.uint64), np.full(size, _BACK, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash's multiplier, and of its inverse."""
    return _powers(1 << max(16, (n - 1).bit_length()))


def prefix(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which span_hash and gram_hash read any span."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each span [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def gram_hash(sums: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k values, by start; empty if there are fewer."""
    n = len(sums) - k
    return mix((sums[k:] - sums[:-k]) * powers(len(sums))[1][:n]) if n > 0 else np.empty(0, dtype=np.uint64)


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offset of each and of the end; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and the first word of each text (and the end).

    A word is a longest run of bytes not in ``breaks`` within one text.
    """
    inside = ~breaks[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    edge = new_text[1:-1] | (inside[1:] != inside[:-1])
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= edge
    ends[:-1] &= edge
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count, end to end."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones, by start."""
    n, out, have = len(x) - width + 1, x, 1
    if n <= 0:
        return x[:0]
    while 2 * have <= width:
        out, have = np.minimum(out[:-have], out[have:]), 2 * have
    return np.minimum(out[:n], out[width - have : width - have + n]) if have < width else out


#: Positions searched for minimisers at once, in bits.
_BLOCK = 20


def minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of every ``width`` consecutive hashes, the leftmost of equals."""
    low, out = np.uint64((2 << _BLOCK) - 1), []
    for base in range(0, len(grams) - width + 1, 1 << _BLOCK):
        part = grams[base : base + (1 << _BLOCK) + width - 1]
        least = sliding_min((part & ~low) | np.arange(len(part), dtype=np.uint64), width)
        out.append((least & low).astype(np.int64) + base)
    return np.concatenate(out) if out else np.empty(0, np.int64)


def runs_by_minimiser(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of one text that share a minimiser.

    A window is ``window`` consecutive values; its minimiser is the least hash among the
    runs of ``gram`` values in it. Equal windows have equal minimisers wherever they stand,
    and never lie in the same run. Returns each run's minimiser, its first window's start
    and its windows.
    """
    grams = gram_hash(prefix(values), gram)
    place = minimisers(grams, window - gram + 1)
    starts = ragged(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    if not len(starts):
        return grams[:0], starts, starts
    place = place[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return grams[place[first]], starts[first], np.diff(np.append(first, len(starts)))


def covered(n: int, starts: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Which of n positions lie in any span of ``counts`` positions from a start."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts, -1)
    return np.cumsum(change[:-1]) > 0


def holders(found: np.ndarray, size: int) -> np.ndarray:
    """A table of flags over the top bits of hashes: a quick test before an exact look-up."""
    table = np.zeros(size, dtype=bool)
    table[(found >> np.uint64(64 - (size.bit_length() - 1))).astype(np.int64)] = True
    return table
