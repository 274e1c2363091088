"""Spelling variants against a comparison of all words with each other. All words are made up."""

import random
import re
from collections import Counter

import pytest

from linecraft.llm import spelling
from linecraft.llm.spelling import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, letters=6):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(fold)))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= 5}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def variants(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect())


def misspelt(seed, count):
    draw = random.Random(seed)
    letters = "eainrtsolucdéüßÿ÷"
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(5, 9))) for _ in range(count)]
    out = []
    for w in words:
        out += [w] * draw.choice([5, 30, 200])
        for _ in range(4):
            at = draw.randrange(len(w))
            v = draw.choice([w[:at] + w[at + 1 :], w[:at] + draw.choice(letters) + w[at:], w[:at] + draw.choice(letters) + w[at + 1 :]])
            out += [v.upper() if v.isascii() else v] * draw.choice([4, 5, 7, 40])
    draw.shuffle(out)
    return [" ".join(out[i : i + 50]) for i in range(0, len(out), 50)]


@pytest.mark.parametrize("block", [50_000, 3])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = misspelt(5, 60)
    assert variants(spark, texts) == brute_force(texts)


def test_chains_long_words_and_missing_texts(spark):
    chain = ["abcdefg"] * 5 + ["abcdefgh"] * 25 + ["abcdefghi"] * 125 + ["abcdefghij"] * 625 + ["abcdefghijk"] * 3125
    texts = [" ".join(chain), None, "", "x" * 70_000 + " " + "x" * 69_999, *["ÀÉÎÕÜÝ àéîõüý"] * 5, *[("x" * 70_000 + " ") + "x" * 69_999] * 4]
    assert variants(spark, texts) == brute_force(texts)
    assert variants(spark, []) == []
