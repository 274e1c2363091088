"""Ordered prefixes within groups, without sending a whole group to one task.

A window partitioned by a group key sorts each group in a single task, which
stalls when one key (a franchise, a week) holds a large share of the rows.
Here the rows are range-partitioned on (group, order), so a large group is cut
into contiguous pieces across partitions. Each piece is numbered locally, and
the totals of the earlier pieces of its group (a small table: one row per
partition and group) are added as offsets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_prefix(df: DataFrame, group: list[str], order: list[Column], weight: str | None = None,
                   parts: int | None = None) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` (1 per row when None) over rows earlier in group order.

    ``order`` must be a total order within each group for the result to be
    deterministic. ``parts`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight) if weight else F.lit(1)
    # The piece id must be identical wherever it is read, so the range-partitioned
    # rows are checkpointed once (to the shared checkpoint folder) before use.
    ranged = (
        df.repartitionByRange(parts, *[F.col(g) for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_w", w.cast("long"))
        .checkpoint(eager=True)
    )
    pieces = ranged.groupBy("_pid", *group).agg(F.sum("_w").alias("_piece"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", *group, F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    return (
        local.join(offsets, ["_pid", *group])
        .withColumn("_before", (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_w", "_off", "_local")
    )


def shifted_sums(indexed: DataFrame, group: list[str], values: list[str], shifts: list[int]) -> DataFrame:
    """For each row, sums of ``values`` over the rows ``shifts`` positions earlier in its group.

    ``indexed`` carries ``_idx`` (1-based position in the group). Each row is
    sent to the positions it contributes to and summed there; the key of that
    aggregation includes the position, so no group lands in one task.
    Adds ``_rows`` (contributing rows) and ``_sum_<value>`` columns.
    """
    contrib = indexed.select(
        *group, "_idx", *values, F.explode(F.array(*[F.lit(k) for k in shifts])).alias("_k")
    ).withColumn("_target", F.col("_idx") + F.col("_k"))
    # Added oldest first, as a window frame does: floating-point sums then agree to the last bit.
    at = lambda v, k: F.max(F.when(F.col("_k") == k, F.col(v)))
    in_order = lambda v: reduce(lambda a, b: a + b, [F.coalesce(at(v, k), F.lit(0)) for k in sorted(shifts, reverse=True)])
    sums = contrib.groupBy(*group, "_target").agg(
        F.count(F.lit(1)).alias("_rows"), *[in_order(v).alias(f"_sum_{v}") for v in values]
    ).withColumnRenamed("_target", "_idx")
    return indexed.join(sums, [*group, "_idx"], "left")


def exact_quantiles(df: DataFrame, column: str, quantiles: list[float]) -> list[float | None]:
    """Quantiles of ``column`` interpolated at position ``(n - 1) * q``, without sorting in one task.

    Values get their global rank from range partitions; only those next to a quantile reach
    the driver. NULL values are left out; without others every quantile is None.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_value"))
    ranked = ordered_prefix(values, [], [F.col("_value")])
    n = ranked.count()
    if not n:
        return [None] * len(quantiles)
    places = [(n - 1) * q for q in quantiles]
    wanted = sorted({k for p in places for k in (math.floor(p), math.ceil(p))})
    at = {r["_before"]: r["_value"] for r in ranked.where(F.col("_before").isin(wanted)).collect()}
    return [at[math.floor(p)] + (p - math.floor(p)) * (at[math.ceil(p)] - at[math.floor(p)]) for p in places]
