"""Finding the windows worth comparing: those whose minimiser occurs elsewhere.

Equal windows share a minimiser, so a run of windows whose minimiser occurs once in the
corpus holds no repeat, and its text never leaves its pack.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from linecraft.llm.arrays import ragged, runs_by_minimiser, span_hash
from linecraft.llm.exchange import Known
from linecraft.llm.tables import bucket_of, dealt


class Runs:
    """The runs of one pack's windows, and which of their minimisers occur more than once."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray, window: int, gram: int, parts: int):
        self.window, self.parts = window, parts
        self.minimiser, self.start, self.windows = runs_by_minimiser(values, offsets, window, gram)
        self.keys, self.key_of, self.times = np.unique(self.minimiser, return_inverse=True, return_counts=True)

    def questions(self) -> Iterable[tuple[int, bytes]]:
        """Each distinct minimiser, once."""
        for bucket, at in dealt(bucket_of(self.keys, self.parts), self.parts):
            yield bucket, self.keys[at].tobytes()

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """Places of the runs whose minimiser also occurs elsewhere."""
        found = self.times > 1
        for bucket, at in dealt(bucket_of(self.keys, self.parts), self.parts):
            found[at] |= np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(at)).astype(bool)
        return np.flatnonzero(found[self.key_of])


class Strings:
    """The distinct packed strings of a pack's repeated runs, dealt to buckets by minimiser."""

    def __init__(self, runs: Runs, sums: np.ndarray, known: Known):
        at = runs.repeated(known.get(0, {}))
        self.start, self.windows = runs.start[at], runs.windows[at]
        self.end = self.start + self.windows + runs.window - 1
        _, self.first, self.string_of, self.times = np.unique(
            span_hash(sums, self.start, self.end), return_index=True, return_inverse=True, return_counts=True
        )
        self.parts, self.bucket = runs.parts, bucket_of(runs.minimiser[at][self.first], runs.parts)

    def dealt(self) -> Iterable[tuple[int, np.ndarray]]:
        """For each bucket, the places of its strings."""
        return dealt(self.bucket, self.parts)

    def per_window(self, answers: dict[int, np.ndarray], dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every window of every repeated run: its run, its start and the answer for it."""
        count = self.windows[self.first]
        offset, total = np.zeros(len(count), np.int64), 0
        values = []
        for bucket, at in self.dealt():
            offset[at] = total + np.cumsum(count[at]) - count[at]
            total += int(count[at].sum())
            values.append(answers[bucket])
        value = np.concatenate(values) if values else np.empty(0, dtype)
        run = np.repeat(np.arange(len(self.start)), self.windows)
        return run, ragged(self.start, self.windows), value[ragged(offset[self.string_of], self.windows)]


def shared_keys(questions: list[bytes]) -> list[bytes]:
    """For each key of each question, whether another question has it too, as packed bits."""
    keys = [np.frombuffer(q, np.uint64) for q in questions]
    every = np.concatenate(keys)
    order = np.argsort(every)
    same = every[order[1:]] == every[order[:-1]]
    found = np.zeros(len(every), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(k) for k in keys])[:-1])]


def framed(lengths: np.ndarray, body: np.ndarray, extra: np.ndarray | None = None) -> bytes:
    """Strings of these lengths as one value, with a 64-bit number for each if given."""
    head = np.array([len(lengths)], np.int64).tobytes() + lengths.astype(np.int32).tobytes()
    return head + (b"" if extra is None else extra.astype(np.int64).tobytes()) + body.tobytes()


def unframed(value: bytes, extra: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    n = int(np.frombuffer(value, np.int64, 1)[0])
    at = 8 + 4 * n
    lengths = np.frombuffer(value, np.int32, n, 8).astype(np.int64)
    numbers = np.frombuffer(value, np.int64, n, at) if extra else None
    return lengths, np.frombuffer(value, np.uint8, offset=at + 8 * n * extra), numbers
