"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from linecraft.llm.tables import stored


def _between(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each pair of labels that an edge links, the lesser one first. A node without a label is its own."""
    of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"of_{end}"))
    named = edges.join(of("a"), "a", "left").join(of("b"), "b", "left")
    a, b = F.coalesce("of_a", "a"), F.coalesce("of_b", "b")
    return named.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()


def _followed(labels: DataFrame, further: DataFrame) -> DataFrame:
    """Labels replaced by those that they have in ``further``."""
    jump = further.select(F.col("node").alias("via"), F.col("label").alias("further"))
    return labels.join(jump, labels["label"] == jump["via"], "left").select("node", F.coalesce("further", "label").alias("label"), "further")


def connected(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Label each node of the edges ``a, b`` with the least node of its component.

    Every round joins each node to its least neighbour, if that is less, and goes on with
    the edges between the groups that arise, so the edges soon dwindle. Rounds are stored;
    no more than sums reach the driver. ``labels`` has the components by other edges, which
    these edges then join together. Returns ``node, label``; without edges there are no nodes.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    known = nodes.limit(0) if labels is None else labels
    labels = stored(known.union(nodes.join(known, "node", "left_anti")), "labels")
    links = stored(_between(edges, known), "edges")
    while links.limit(1).count():
        up = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label")), "joined")
        # A node may have joined one that joined another; each pass halves such chains.
        while True:
            passed = stored(_followed(up, up), "joined")
            up = passed.select("node", "label")
            if not passed.where("further is not null").limit(1).count():
                break
        labels = stored(_followed(labels, up).select("node", "label"), "labels")
        links = stored(_between(links, up), "edges")
    return labels
