"""Connected components, and how many links a family of near copies takes."""

from __future__ import annotations

import random

from linecraft.llm import near_copies
from linecraft.llm.components import connected


def least_of_component(edges) -> dict:
    label = {node: node for edge in edges for node in edge}
    while True:
        lower = dict(label)
        for a, b in edges:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == label:
            return label
        label = lower


def test_chains_stars_and_later_edges(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(80, 100)] + [(100, 100), (90, 100)]
    loose = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    later = [(40, 85), (299, 400), (500, 501), (7, 3)]
    frame = lambda edges: spark.createDataFrame(edges, "a long, b long")
    first = connected(frame(chain + star + loose))
    assert {r.node: r.label for r in first.collect()} == least_of_component(chain + star + loose)
    both = connected(frame(later), first).collect()
    assert len(both) == len({r.node for r in both})
    assert {r.node: r.label for r in both} == least_of_component(chain + star + loose + later)


def test_links_of_a_family_follow_its_size(spark, monkeypatch):
    """Copies that are about as similar to each other as the limit asks for need few links each."""
    # Invented texts: one original, and copies with changed words.
    rng = random.Random(2)
    original, rows = [f"w{i}" for i in range(200)], []
    for i in range(400):
        copy = original.copy()
        for at in rng.sample(range(200), 3):
            copy[at] = f"changed{rng.random()}"
        rows.append((i, " ".join(copy)))
    links = []
    real = near_copies.connected

    def counted(edges, *known):
        links.append(edges.count())
        return real(edges, *known)

    monkeypatch.setattr(near_copies, "connected", counted)
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(links) <= 6 * len(rows)
