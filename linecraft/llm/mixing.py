"""Mixing sources to target shares by weighted fair queueing.

Each source is a queue of documents in shuffled order. A document's virtual finish time
is the source's words up to and including it, divided by the source's target; serving
documents by that time keeps every source at its share all along the mix, and the total
budget is reached at time 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from linecraft.llm.tables import stored

#: Each source's shuffled queue is cut into so many pieces, summed on their own.
PIECES = 4096


def targets(sizes: DataFrame, budget: float, most: float) -> DataFrame:
    """Share ``budget`` words of all by weight; no source above ``most`` times its size.

    Takes ``source, weight, source_size``; adds ``target``. What a full source can't take
    is shared among the others by weight, until none is above its limit.
    """
    limit = F.col("source_size") * most
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= limit
        row = sizes.agg(
            F.sum(F.when(~above, F.col("weight"))), F.sum(F.when(above, limit)), F.count(F.when(above, 1))
        ).first()
        if not row[0] or row[2] == full:
            break
        full, level = row[2], (total * budget - (row[1] or 0)) / row[0]
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), limit).cast("double"))


def schedule(docs: DataFrame, weights: DataFrame, budget: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often, and when, the mix takes each document.

    Takes documents with ``source`` and ``size`` (words), and ``source, weight``. The mix
    holds ``budget`` times all words; a source repeats its queue up to ``most`` times,
    a whole number or more. Adds ``source_size, target, copies`` and ``finish``, the virtual
    finish time of the first copy; input columns of these names are replaced.

    A document is taken if more than half of it falls before its source's target, so each
    source ends within half a document of it. A null source is a source like any other; one without a
    weight is left out. A null size counts as 0. The order follows a hash of ``doc_id`` and
    the size, so reruns agree; rows equal in both share their copies in any order.
    """
    new = ("source_size", "target", "copies", "finish")
    docs = docs.drop(*new).withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0))).withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id", "size"))
    docs = docs.withColumn("_piece", F.pmod(F.shiftright("_turn", 32), F.lit(PIECES)))
    pieces = stored(docs.groupBy("source", "_piece").agg(F.sum("size").alias("_words")), "pieces")
    sizes = pieces.groupBy("source").agg(F.sum("_words").alias("source_size")).alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left"
    ).select("s.source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    before = Window.partitionBy("source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    shared = targets(stored(sizes, "sources"), budget, most)
    pieces = pieces.alias("p").join(shared.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("_source"), F.col("_piece").alias("_of"), "_before", "source_size", "target"
    )
    within = Window.partitionBy("source", "_piece").orderBy("_turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    done = F.col("_before") + F.sum("size").over(within)
    middle = F.col("_done") - F.col("size") / 2
    rounds = F.ceil((F.col("target") - middle) / F.col("source_size"))
    return (
        docs.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_piece") == F.col("_of")))
        .withColumn("_done", done)
        .withColumn("copies", F.when(F.col("target") > 0, F.greatest(F.lit(0), F.least(rounds, F.lit(int(most))))).otherwise(0).cast("int"))
        .withColumn("finish", F.when(F.col("target") > 0, F.col("_done") / F.col("target")))
        .drop("_turn", "_piece", "_source", "_of", "_before", "_done")
    )


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, in the order of their virtual finish times.

    Returns the columns of ``docs`` except ``size``; a document taken twice has two rows.
    See ``schedule`` for the arguments.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "size"]
    # Stored, so that sorting neither plans twice nor keeps the plan's shuffle files.
    planned = stored(schedule(docs, weights, **options).where("copies > 0"), "planned")
    turns = planned.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    turns = turns.withColumn("finish", F.col("finish") + F.col("_turn") * F.col("source_size") / F.col("target"))
    return turns.orderBy("finish", "doc_id").select(*columns)
