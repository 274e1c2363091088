"""Exact nearest neighbours among earlier rows, by squared distance over a few columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.sequence import ordered_prefix

# Rows compared at a time: one slice of distances takes SLICE x block rows x 8 bytes.
SLICE = 256


def _distances(asked: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances from slices of ``asked`` to all ``others``; infinite unless the other's time is earlier."""
    a, b = (np.stack(df["_at"].to_list()).astype(float) for df in (asked, others))
    when, then = asked["_time"].to_numpy(), others["_time"].to_numpy()
    for i in range(0, len(a), SLICE):
        part = slice(i, i + SLICE)
        d = np.zeros((len(a[part]), len(b)))
        for j in range(a.shape[1]):
            d += (a[part, j, None] - b[None, :, j]) ** 2
        d[then[None, :] >= when[part, None]] = np.inf
        yield part, d


def nearest_earlier(rows: DataFrame, key: str, time: str, columns: list[str], k: int, block_rows: int = 4096) -> DataFrame:
    """For each row the ``k`` nearest rows of an earlier ``time``: ``key``, ``position``, ``near_key``, ``distance``.

    Equal distances go by ``key``. ``columns`` hold no NULL. Rows are cut into blocks along the sum
    of their columns. The best k in a row's own block bound how far off its neighbours can be, and
    two rows are at least as far apart as their sums allow; only blocks within that reach are
    compared. Every task compares two blocks, whatever the number of rows. The driver sees one
    number per block.
    """
    points = rows.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.array(*[F.col(c).cast("double") for c in columns]).alias("_at"),
        sum(F.col(c).cast("double") for c in columns).alias("_sum"),
    )
    placed = ordered_prefix(points, [], [F.col("_sum"), F.col("_key")])
    placed = placed.withColumn("_block", F.floor(F.col("_before") / block_rows)).drop("_before").checkpoint(eager=True)
    ends = placed.groupBy("_block").agg(F.min("_sum").alias("low"), F.max("_sum").alias("high")).orderBy("_block").toPandas()
    low, high = ends["low"].to_numpy(), ends["high"].to_numpy()

    def reach(block: pd.DataFrame) -> pd.DataFrame:
        bound = np.full(len(block), np.inf)
        if len(block) >= k:
            for part, d in _distances(block, block):
                bound[part] = np.partition(d, k - 1, axis=1)[:, k - 1]
        # A little more than the bound, for rounding.
        off = np.sqrt(bound * len(columns)) * (1 + 1e-9) + 1e-9
        at = block["_sum"].to_numpy()
        first, last = np.searchsorted(high, at - off), np.searchsorted(low, at + off, side="right") - 1
        return block.assign(_first=first, _last=last)

    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("_key", ignore_index=True)
        found = []
        if len(asked) and len(others):
            for part, d in _distances(asked, others):
                best = np.argsort(d, axis=1, kind="stable")[:, :k]
                distance = np.take_along_axis(d, best, axis=1)
                i, j = np.nonzero(np.isfinite(distance))
                found.append(pd.DataFrame({
                    "_key": asked["_key"].to_numpy()[part][i], "near_key": others["_key"].to_numpy()[best[i, j]], "distance": distance[i, j],
                }))
        return pd.concat(found) if found else pd.DataFrame({"_key": [], "near_key": [], "distance": []})

    kind = dict(placed.dtypes)
    shape = ", ".join(f"{c} {kind[c]}" for c in placed.columns)
    asked = placed.groupBy("_block").applyInPandas(reach, f"{shape}, _first bigint, _last bigint")
    asked = asked.withColumn("_other", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last").checkpoint(eager=True)
    pairs = asked.select(F.col("_block").alias("_asking"), F.col("_other").alias("_answering")).distinct()
    others = placed.withColumnRenamed("_block", "_answering").join(pairs, "_answering")
    near = asked.groupBy("_block", "_other").cogroup(others.groupBy("_asking", "_answering")).applyInPandas(
        compare, f"_key {kind['_key']}, near_key {kind['_key']}, distance double",
    )
    order = Window.partitionBy("_key").orderBy("distance", "near_key")
    best = near.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.select(F.col("_key").alias(key), "position", "near_key", "distance")
