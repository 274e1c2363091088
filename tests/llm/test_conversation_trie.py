"""The trie of conversation beginnings against one built with dictionaries."""

import hashlib
from collections import defaultdict

import pytest

from linecraft.llm.conversation_trie import prefix_trie, turn_sequences


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)

    def below(node):
        parts = [below(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, m in list(members.items())
    ) if conversations else []


def trie(spark, conversations):
    """The same from sequences; conversations without turns have no rows, so they are added."""
    rows = [(c, d, role, text, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    made = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    empty = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id long").selectExpr("conv_id", "slice(array(named_struct('key', X'00', 'size', 0)), 1, 0) as turns")
    return sorted(map(tuple, prefix_trie(made.union(empty)).collect()), key=lambda r: (r[0], r[1]))


# Turns made up for the test: few different ones, so that beginnings are shared.
SAID = [("user", "Hi"), ("assistant", "Hello ê"), ("user", ""), ("", "Hi")]

CASES = {
    "shared": {c: [SAID[(c * k * k) % 4] for k in range(1, 2 + c % 9)] for c in range(60)},
    "copies": {c: [SAID[0]] * 3 for c in range(990, 1300)} | {5: [SAID[0]] * 4, 7: []},
    "long": {1: [SAID[0]] * 70, 2: [SAID[0]] * 69 + [SAID[1]], 3: [SAID[1]]},
    "one turn": {4: [SAID[1]]},
    "no turns": {4: [], 2: []},
    "no conversations": {},
}


@pytest.mark.parametrize("name", CASES)
def test_equals_dictionaries(spark, name):
    assert trie(spark, CASES[name]) == brute_force(CASES[name])


def test_missing_values_come_first_or_count_as_empty(spark):
    # Turns made up for the test.
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "user", "b"), (3, 0, "", "a"), (3, 1, "user", None)]
    found = prefix_trie(turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {(r.conv_id, r.depth, r.n_convs) for r in found.collect()} == {(1, 0, 3), (1, 1, 3), (1, 2, 2), (3, 2, 1)}
