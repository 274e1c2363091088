"""Spelling variants: words one letter apart, found by their letter counts.

A frequency-vector trie: words are arranged by how often letters of one group after
another occur in them. One inserted letter is a surplus of one in some group, one deleted
letter a deficit of one, and a replaced letter at most one of each. A depth-first search
carries a whole block of words down the trie and spends these two budgets; the words in
the leaves it reaches are verified letter by letter.

The trie's upper levels, length and the first groups, are the key by which Spark deals its
branches to tasks. A word is looked up in every branch that its budgets reach. Branches
with many words are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from linecraft.llm.arrays import flat
from linecraft.llm.tables import stored

#: Letters by the level of the trie that counts them, frequent ones first; all others form a last group.
GROUPS = ["e", "a", "i", "n", "t", "s", "r", "o", "u", "l", "dc", "hm", "gp", "bfv", "wyk", "éèêëàâ", "äöüß"]

#: Letter groups counted above the branches, besides the length.
UPPER = 2

#: Words of a branch in one block.
BLOCK = 50_000

#: Distinct words that a task counts before it hands them on.
HELD = 200_000

#: A-Z, a-z and U+00C0 to U+00FF in UTF-8, after A-Z were made a-z.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts; A-Z count as a-z. Returns ``word, n``."""

    def rows(batches):
        held = Counter()

        def out():
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                held.update(WORD.findall((text.as_py() or "").encode().lower()))
                if len(held) > HELD:
                    yield out()
                    held.clear()
        yield out()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _count(group: str) -> F.Column:
    return F.length("word") - F.length(F.translate("word", group, ""))


def _reached() -> list[tuple[int, ...]]:
    """Changes of length and upper counts that one edit can make."""
    one = lambda at, by: tuple(by * (i == at) for i in range(UPPER + 1))
    add = lambda *changes: tuple(map(sum, zip(*changes)))
    # The last place stands for all letters of lower groups, which aren't counted here.
    letters = [*range(UPPER), None]
    count = lambda g, by: (0,) * (UPPER + 1) if g is None else one(g + 1, by)
    edits = [add(one(0, by), count(g, by)) for by in (1, -1) for g in letters]
    edits += [add(count(g, 1), count(h, -1)) for g in letters for h in letters]
    return sorted(set(edits))


class Branch:
    """Words below one node of the trie's upper levels, sorted by their other letter counts."""

    def __init__(self, words: pa.Array):
        data, edge = flat(words)
        # One code point of these words is one byte of Latin-1: 0xC3 0x80-0xBF become 0xC0-0xFF.
        lead = data == 0xC3
        letter = np.where(np.append(False, lead[:-1]), data + 64, data)[~lead] if len(data) else data
        self.length = np.diff(edge - np.concatenate([[0], np.cumsum(lead)])[edge])
        at = np.concatenate([[0], np.cumsum(self.length)])
        level = np.full(256, len(GROUPS))
        for i, group in enumerate(GROUPS):
            level[list(group.encode("latin-1"))] = i
        owner = np.repeat(np.arange(len(words)), self.length)
        self.counts = np.bincount(owner * (len(GROUPS) + 1) + level[letter], minlength=len(words) * (len(GROUPS) + 1)).reshape(len(words), -1)[:, UPPER:]
        # Letters from the left and from the right, filled up with zeros.
        width, inside = int(self.length.max(initial=0)) + 1, np.arange(len(letter)) - at[owner]
        self.left, self.right = np.zeros((2, len(words), width), np.uint8)
        self.left[owner, inside] = letter
        self.right[owner, self.length[owner] - 1 - inside] = letter


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two words share from one end, row by row."""
    width = min(a.shape[1], b.shape[1])
    differ = np.column_stack([a[:, :width] != b[:, :width], np.ones(len(a), bool)])
    return differ.argmax(axis=1)


def _leaves(trie: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Depth-first search: the searched words and the range of sorted words of each leaf reached."""
    every = np.arange(len(asked))
    stack = [(0, len(trie), 0, every, np.ones(len(asked), np.int8), np.ones(len(asked), np.int8))]
    while stack:
        low, high, level, who, surplus, deficit = stack.pop()
        if level == trie.shape[1]:
            yield who, slice(low, high)
            continue
        column = trie[low:high, level]
        edges = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1, [high - low]])
        more = column[edges[:-1], None] - asked[who, level]
        for child, change in enumerate(more):
            go = (change <= surplus) & (-change <= deficit)
            if go.any():
                by = change[go]
                stack.append((low + edges[child], low + edges[child + 1], level + 1, who[go], surplus[go] - (by > 0), deficit[go] - (by < 0)))


#: Pairs of words that are verified at once.
PAIRS = 1 << 18


def _near(words: pa.Table, asked: pa.Table) -> pa.Table:
    """For each searched word, its near words in a branch: how many, and the most frequent one."""
    names = ["word", "n_near", "best"]
    found_type = pa.struct([("less", pa.int64()), ("word", pa.string())])
    if not words.num_rows or not asked.num_rows:
        return pa.table([pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], found_type)], names)
    word, n = words.column("word").combine_chunks(), words.column("n").to_numpy()
    branch = Branch(word)
    order = np.lexsort(branch.counts.T[::-1])
    seek = Branch(asked.column("word").combine_chunks())
    hits, held, size = [], [], 0

    def verify():
        a, b = (np.concatenate(x) for x in zip(*held))
        both = _same(seek.left[a], branch.left[b]) + _same(seek.right[a], branch.right[b])
        longer = np.maximum(seek.length[a], branch.length[b])
        equal = (seek.length[a] == branch.length[b]) & (both >= 2 * longer)
        near = (both >= longer - 1) & ~equal
        hits.append((a[near], b[near]))

    for who, leaf in _leaves(branch.counts[order], seek.counts):
        stored_ = order[leaf]
        # A leaf's words meet the searched ones in parts, however many there are.
        for at in range(0, len(who), step := max(1, PAIRS // len(stored_))):
            some = who[at : at + step]
            held.append((np.repeat(some, len(stored_)), np.tile(stored_, len(some))))
            size += len(held[-1][0])
            if size >= PAIRS:
                verify()
                held, size = [], 0
    if held:
        verify()
    a, b = (np.concatenate(x) for x in zip(*hits)) if hits else (np.empty(0, np.int64),) * 2
    rank = np.empty(len(word), np.int64)
    rank[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
    by = np.lexsort((rank[b], -n[b], a))
    a, b = a[by], b[by]
    who, first, times = np.unique(a, return_index=True, return_counts=True)
    best = pa.StructArray.from_arrays([pa.array(-n[b[first]]), word.take(pa.array(b[first]))], ["less", "word"])
    return pa.table([asked.column("word").take(pa.array(who)), pa.array(times, pa.int64()), best], names)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word, how many others are one letter away, and the most frequent of them.

    Takes distinct ``word`` and ``n``. Returns ``word, n_near, near, near_n`` for words that
    have any; of equally frequent ones the first by code point counts.
    """
    place = [F.length("word").alias("b0"), *[_count(g).alias(f"b{i}") for i, g in enumerate(GROUPS[:UPPER], start=1)]]
    keys = [f"b{i}" for i in range(UPPER + 1)]
    placed = vocabulary.select("word", "n", *place)
    sizes = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    shifts = F.array(*[F.struct(*[F.lit(v).alias(f"d{i}") for i, v in enumerate(d)]) for d in _reached()])
    asked = placed.select("word", *keys, F.inline(shifts)).select("word", *[(F.col(f"b{i}") + F.col(f"d{i}")).alias(f"b{i}") for i in range(UPPER + 1)])
    # Both the words of a branch and those looked up there are dealt to its blocks.
    span = lambda: F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    mine = F.pmod(F.xxhash64("word"), F.col("blocks"))
    words = placed.join(sizes, keys).withColumns({"block": mine, "other": span()})
    asked = asked.join(sizes, keys).withColumns({"other": mine, "block": span()})
    keys += ["block", "other"]
    schema = "word string, n_near long, best struct<less: long, word: string>"
    words, asked = (side.toDF(*side.columns) for side in (words, asked))
    found = words.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_near, schema)
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: each round doubles the steps taken."""
    at = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = at.select(F.col("word").alias("via"), F.col("root").alias("next"))
        step = at.join(further, at["root"] == further["via"], "left")
        step = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        at = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            return at


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Group words with the more frequent word that they probably misspell.

    Words are longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z taken as a-z; those of
    ``letters`` characters or more that occur ``least`` times or more count. Two are near if one
    inserted, deleted or replaced character makes them equal. A word's form is its most frequent
    near word if that occurs at least ``times`` as often; its root is the last one reached by forms.

    Takes ``text``; returns ``word, form, root, n, n_near, form_n``, one row for each word.
    A null or empty text has no words. Repeated rows count again. Other columns are ignored.
    """
    counted = count_words(docs).where((F.length("word") >= letters) & (F.col("n") >= least))
    vocabulary = stored(counted, "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    found = stored(near.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
