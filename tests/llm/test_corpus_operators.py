"""Corpus operators against brute force, on small rows that are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.llm import (
    decontaminate, lattice, mixing, near_copies, quality, secret_scan, suffix_array, superkmer, surrogates, url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 2**63 - 1


def texts() -> list[tuple]:
    """Invented texts with copies, shared passages, repeats, nulls and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = write(60), write(150).split()
    rows = [(i, write(rng.randint(0, 120))) for i in range(30)]
    rows += [(i, f"{write(20)} {passage}\n{write(15)}") for i in range(30, 36)]
    for i in range(36, 44):
        edited = base.copy()
        edited[rng.randrange(150)] = "changed"
        rows.append((i, " ".join(edited)))
    rows += [(44, None), (45, ""), (46, " \n "), (None, passage), (None, None), (47, "ab " * 90), (48, "two words"), (49, "Two  WORDS")]
    return rows + [rows[3], rows[31], rows[44]]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(texts(), "doc_id long, text string")
    return frame.withColumns({"n_words": F.lit("other"), "size": F.lit(None).cast("string")}).repartition(3)


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_repeated_passages(docs):
    count, split = Counter(), [(i, (t or "").encode().split()) for i, t in texts()]
    windows = lambda w, k=35: [tuple(w[j : j + k]) for j in range(len(w) - k + 1)]
    for _, w in split:
        count.update(windows(w))
    expected = []
    for i, w in split:
        gone = np.zeros(len(w), bool)
        for j, x in enumerate(windows(w)):
            if count[x] > 1:
                gone[j : j + 35] = True
        expected.append((i, b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), int(gone.sum())))
    assert ordered(superkmer.remove_repeated_passages(docs).collect()) == ordered(expected)


def test_earlier_strings(docs):
    first, data = {}, [(i, LAST if i is None else i, (t or "").encode()) for i, t in texts()]
    for _, owner, b in data:
        for j in range(len(b) - 49):
            first[b[j : j + 50]] = min(first.get(b[j : j + 50], owner), owner)
    expected = []
    for i, owner, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - 49):
            if first[b[j : j + 50]] < owner:
                gone[j : j + 50] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])[: len(b)]).sum()) if b else 0
        expected.append((i, bytes(x for x, g in zip(b, gone) if not g), len(b), int(gone.sum()), spans))
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in suffix_array.remove_earlier_strings(docs).collect()]
    assert ordered(found) == ordered(expected)


@pytest.mark.parametrize("length", [5, 8, 50])
def test_suffix_order(length):
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 400, dtype=np.uint8), np.full(200, 97, np.uint8)])
    starts = np.arange(len(data) - length + 1)
    order, label = suffix_array.sort_suffixes(data, starts, length)
    strings = [data[s : s + length].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (label[1:] == label[:-1]).tolist()


@pytest.mark.parametrize("block", [near_copies.BLOCK, 3])
def test_near_copies(docs, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows, sets = texts(), []
    for _, t in rows:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min((i for (i, _), q in zip(rows, root) if q == r and i is not None), default=None) for r in root}
    expected = [(i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root)]
    assert ordered(near_copies.near_copies(docs).collect()) == ordered(expected)


def test_very_long_near_copies(spark):
    words = [f"w{i}" for i in range(320_000)]
    rows = [(1, " ".join(words)), (2, " ".join(["changed", *words[1:]])), (3, " ".join(words[:200_000]))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert ordered(found) == [(1, 319_996, 1), (2, 319_996, 1), (3, 199_996, 3)]


def test_contamination_in_one_block_and_in_several(spark, docs, monkeypatch):
    passage = WORD.findall(texts()[31][1])[22:52]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "TWO, words!"), (3, None), (None, "")], "item_id int, text string")
    found = {r.doc_id: r for r in decontaminate.mark_contamination(docs, items).collect() if r.doc_id is not None}
    assert found[31].n_hit == 30 and found[31].items == ["1"] and found[31].contaminated
    assert found[48].n_hit == 2 and found[49].items == ["2"] and not found[44].contaminated
    whole = ordered(decontaminate.mark_contamination(docs, items).collect())
    monkeypatch.setattr(decontaminate, "BLOCK", 5)
    assert ordered(decontaminate.mark_contamination(docs, items).collect()) == whole


def test_likelihood_is_a_distribution_and_counts_words(docs):
    rows = lattice.score_texts(docs).collect()
    assert len(rows) == len(texts())
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    words = {i: len(WORD.findall(t or "")) for i, t in texts() if i is not None}
    assert all(r.n_tokens == words[r.doc_id] + 1 for r in rows if r.doc_id is not None)


def test_lattice_sums_over_all_cuts():
    pieces = {b" a": 0.2, b"b": 0.3, b"ab": 0.1, b" ": 0.15, b"a": 0.25}
    joined, ends = b"".join(pieces), np.cumsum([len(p) for p in pieces])
    offsets = np.concatenate([[0], ends])
    from linecraft.llm.arrays import BYTE_HASH, prefix, span_hash

    hashes = span_hash(prefix(BYTE_HASH[np.frombuffer(joined, np.uint8)]), offsets[:-1], offsets[1:])
    by = np.argsort(hashes)
    table = hashes[by], np.diff(offsets)[by], np.log(np.array(list(pieces.values())))[by]
    cuts = lattice.Lattice(np.frombuffer(b" ab", np.uint8), np.array([0, 3]), table)
    assert math.isclose(np.exp(cuts.forward()[cuts.last[0]]), 0.2 * 0.3 + 0.15 * 0.1 + 0.15 * 0.25 * 0.3)


def test_long_pieces_are_kept():
    _, lengths, _ = lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert lengths.max() >= len(" international")


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, i % 40) for i in range(900)] + [(None, "s1", None)]
    sized = spark.createDataFrame(rows, "doc_id int, source string, size int")
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 2.0)], "source string, weight double")
    found = mixing.schedule(sized, weights).toPandas()
    assert len(found) == len(rows) and found.copies.max() <= 2
    by = found.assign(taken=found["size"] * found.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "max", "source_size": "max"})
    assert (abs(by.taken - by.target) <= 20).all()
    assert math.isclose(by.target.sum(), 1.5 * by.source_size.sum())


def test_most_specific_url_rule_wins(spark):
    urls = [(1, "https://WWW.example.com/en/x?q"), (2, "http://m.example.com/en/"), (3, "http://a.net/es/1"), (4, None), (5, "no address"), (5, "http://b.org")]
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(spark.createDataFrame(urls, "page_id int, url string"), rules).collect()
    assert ordered((r.page_id, r.host, r.rule, r.verdict) for r in found) == ordered([
        (1, "www.example.com", "www.example.com/en/", "allow"), (2, "m.example.com", "example.com/en/", "block"),
        (3, "a.net", "net/es", "block"), (4, "", None, "allow"), (5, "", None, "allow"), (5, "b.org", None, "allow"),
    ])


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials, invented for this test.
    rows = [("password = hunter2hunter; name = x", 1), ("auth header xK9vQ2mPz7RtLw4NbHc8 here", 1), ("the secret authorization_header_name", 0), ("token: abc", 0), (None, 0)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "text string, n int"))
    masked = found.select("text", "n", F.size("secrets").alias("found"), secret_scan.masked(F.col("text"), F.col("secrets")).alias("masked")).collect()
    assert all(r.n == r.found for r in masked)
    assert masked[0].masked == "password = [secret]; name = x" and masked[4].masked is None


def test_every_string_in_a_sensitive_context_is_measured():
    # Made-up credentials, invented for this test.
    first, second, third = "xK9vQ2mPz7RtLw4NbHc8", "Jd5WqYt3ZsGf6BnVe1Ua", "Mh2XkRp8CvLo9TgSi4Ey"
    text = f"secret authorization_header_name {first}\n{first[::-1]}\nbearer {second} {third}"
    found = secret_scan.spans(text, secret_scan.Novelty(), 0.6)
    assert [text[start:end] for _, start, end, _ in found] == [first, second, third]


def test_names_paths_and_long_words_are_no_secrets():
    # Sentences and keys made up for the test.
    novelty = secret_scan.Novelty()
    found = lambda value: [s[0] for s in secret_scan.spans(f"The secret {value} is on the third floor.\nSee there.", novelty, 0.6)]
    for harmless in ("getCredentialManagerInstanceForUser", "secret/path/to/some/ordinary/document", "Datenschutzgrundverordnung"):
        assert found(harmless) == []
    draw = random.Random(4)
    for length in (16, 24, 40):
        for _ in range(200):
            key = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=length))
            assert found(key) == ["novel"], key


def test_repeated_secrets_are_found_each_time():
    # A made-up credential, invented for this test.
    value = "xK9vQ2mPz7RtLw4NbHc8Jd5WqYt3ZsGf6BnVe1Ua"
    text = f"GET /status Authorization: Bearer {value}\n" * 12
    found = secret_scan.spans(text, secret_scan.Novelty(), 0.6)
    assert [text[start:end] for _, start, end, _ in found] == [value] * 12


def test_quality_counts_and_verdicts(spark):
    good = "It was a fine day in the old town by the sea.\nPeople walked along the shore and talked."
    rows = [good, "a | b | c | d | e | f\n" * 3 + "g h", "one two three four five " * 6, None, ""]
    found = quality.judge_quality(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    assert [r.kept for r in found] == [True, False, False, False, False]
    assert found[0].cleaned == good and found[1].n_dup_lines == 2 and found[2].n_repeat_words == 30


def test_long_line_may_mention_boilerplate(spark):
    article = (
        "The town council met on Monday to discuss how shops handle the data of their customers. One member had read "
        "the privacy policy of a large chain and found that it ran to forty pages. Others wondered who would ever do so."
    )
    footer = "All rights reserved. Terms of use and privacy policy."
    rows = spark.createDataFrame([(1, article), (2, f"{article}\n{footer}"), (3, footer * 9)], "n int, text string")
    found = quality.judge_quality(rows, most_repeated=1.0).orderBy("n").collect()
    assert [r.cleaned for r in found] == [article, article, ""] and [r.kept for r in found] == [True, True, False]


@pytest.mark.parametrize("article, footer", [
    ("Le conseil de la ville a parlé lundi du commerce, et tous les membres étaient présents.", "Tous droits réservés. Cliquez ici."),
    ("Der Rat der Stadt sprach am Montag über den Handel, und alle Mitglieder waren da.", "Alle Rechte vorbehalten. Datenschutzerklärung"),
    ("El consejo de la ciudad habló el lunes del comercio, y todos los miembros estaban allí.", "TODOS LOS DERECHOS RESERVADOS. Política de privacidad"),
])
def test_boilerplate_in_other_languages_goes(spark, article, footer):
    row = quality.judge_quality(spark.createDataFrame([(f"{article}\n{footer}",)], "text string")).first()
    assert row.cleaned == article and row.kept


def test_menus_with_an_entry_per_line_go(spark):
    article = "The town council met on Monday, and all members came.\nIt spoke about trade."
    menu = ["Home", "About us", "  Our new team", "Shop", "Contact"]
    verse = "\n".join(["Red sun,", "cold sea,", "white gulls,", "one boat,", "and me."])
    texts = ["\n".join([*menu, article]), "\n".join([article, *menu]), "\n".join([*menu[1:], article]), f"{verse}\n{article}", "x" * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = [r.cleaned for r in quality.judge_quality(rows).orderBy("n").collect()]
    assert found == [article, article, *texts[2:]]


def test_no_name_stays_as_it_is(spark):
    # Made-up names, invented for this test.
    short = [a + b for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "aeiouymn"]
    names = ["Peña", "Pine", "Can", "Cay", "Ñúñez", "Groß", "Øre", *short, *[f"{a}{b}" for a in short for b in ("ne", "ß", "rt")]]
    frame = spark.createDataFrame([(f"Mr. {n}",) for n in names], "entity string")
    for key in ("key", "other"):
        found = frame.select("entity", surrogates.surrogate(F.col("entity"), key).alias("new")).collect()
        assert not [r for r in found if r.entity == r.new]
        assert len({r.new for r in found}) == len(set(names)) and all(len(r.entity) == len(r.new) for r in found)


def test_surrogates_keep_format_and_identity(spark):
    # Made-up personal data, invented for this test.
    rows = [("Mail ann.lee@mail.example.com from 10.0.0.7.",), ("ann.lee@mail.example.com, +1 (212) 555-0100",), (None,), ("none",)]
    found = surrogates.replace_entities(spark.createDataFrame(rows, "text string"), "key").collect()
    mail = re.compile(r"[a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com")
    assert mail.search(found[0].text)[0] == mail.search(found[1].text)[0] != "ann.lee@mail.example.com"
    assert [r.n_entities for r in found] == [2, 2, 0, 0] and found[3].text == "none"
    entities = spark.range(3000).select(F.format_string("555-010-%04d", "id").alias("entity"))
    assert surrogates.collisions(entities, "key").count() == 0


def test_spellings_of_an_entity_share_a_surrogate(spark):
    # Made-up personal data, invented for this test.
    rows = ["(212) 555-0100", "212-555-0100", "+1 212 555 0100", "Mr. John Smith", "Mr. Smith", "Mr. Li"]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "n int, entity string")
    found = [r[0] for r in frame.orderBy("n").select(surrogates.surrogate(F.col("entity"), "key")).collect()]
    plain = [re.sub("[^0-9]", "", x)[-10:] for x in found[:3]]
    assert plain[0] == plain[1] == plain[2] != "2125550100" and found[2].startswith("+1 ")
    assert found[3].split()[-1] == found[4].split()[-1] != "Smith"
    assert [re.sub(r"\w", "x", x) for x in found] == [re.sub(r"\w", "x", x) for x in rows]


def test_usual_forms_of_personal_data_are_replaced(spark):
    # Made-up personal data, invented for this test.
    phones = [
        "+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "5551234567", "01 23 45 67 89", "020 7946 0958",
        "+49 30 12345678", "0171 1234567", "612 34 56 78", "+34 612 345 678",
    ]
    names = "Dr. Jane Smith met Prof. Dr. García. Smith left; SMITH and Jane's smithy stayed. Frau von Berg too."
    plain = "On 01.02.2020 12:30, 1 500 000 people paid $5000000000 or 3.1415926535 in 2019-2020."
    rows = spark.createDataFrame([(i, f"Call {t}, please.") for i, t in enumerate(phones)] + [(50, names), (51, plain)], "n int, text string")
    found = {r.n: r for r in surrogates.replace_entities(rows, "key").collect()}
    for i, phone in enumerate(phones):
        assert found[i].n_entities == 1 and phone not in found[i].text, phone
        assert re.sub("[0-9]", "0", found[i].text) == re.sub("[0-9]", "0", f"Call {phone}, please.")
    first, later = re.fullmatch(r"Dr\. \w+ (\w+) met Prof\. Dr\. \w+\. (\w+) left; .* and \w+'s smithy stayed\. Frau von \w+ too\.", found[50].text).groups()
    assert first == later != "Smith" and first.upper() in found[50].text and found[50].n_entities == 6
    assert not re.search("Smith|SMITH|Jane|García|Berg", found[50].text)
    assert found[51].text == plain


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, item_id long")
    for operator in (superkmer.remove_repeated_passages, suffix_array.remove_earlier_strings, near_copies.near_copies, lattice.score_texts):
        assert operator(empty).count() == 0
    assert decontaminate.mark_contamination(empty, empty).count() == 0
