"""Runs of equal outcomes in an ordered sequence (streaks).

A run is a maximal stretch of consecutive rows in a group that share one
state. Two positions give each row its run: its place in the group and its
place among the group's rows of the same state. Their difference is constant
along a run and changes whenever a row of another state intervenes, so a
grouped count over (group, state, difference) yields every run's length.
No row ever needs to see its neighbours directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.sequence import ordered_prefix


def _position(df: DataFrame, group: list[str], order: list[Column], out: str, split_groups: bool) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within ``group``."""
    if split_groups:
        return ordered_prefix(df, group, order).withColumnRenamed("_before", out)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))


def run_lengths(df: DataFrame, group: list[str], order: list[Column], state: str,
                split_groups: bool = False) -> DataFrame:
    """One row per maximal run of equal ``state`` values: the group columns, ``state`` and ``run_length``.

    ``state`` must not be NULL (label missing outcomes with a value of their
    own); rows of any other state end a run. Rows tied in ``order`` are taken
    in an arbitrary but single order: the place among same-state rows is
    numbered by the place in the group, so both numberings agree. With
    ``split_groups`` the positions come from the range-partitioned prefix, so
    no group is sorted in a single task.
    """
    placed = _position(df, group, order, "_pos", split_groups)
    placed = _position(placed, [*group, state], [F.col("_pos")], "_pos_in_state", split_groups)
    return (
        placed.withColumn("_run", F.col("_pos") - F.col("_pos_in_state"))
        .groupBy(*group, state, "_run")
        .agg(F.count(F.lit(1)).alias("run_length"))
        .drop("_run")
    )


def longest_runs(df: DataFrame, group: list[str], order: list[Column], state: str,
                 values: dict[str, str], split_groups: bool = False) -> DataFrame:
    """Per group: the row count and, for each ``state`` value, the length of its longest run.

    ``values`` maps a state value to its output column; a value that never
    occurs in a group gives 0.
    """
    runs = run_lengths(df, group, order, state, split_groups)
    longest = runs.groupBy(*group).agg(
        F.sum("run_length").alias("games"),
        *[
            F.coalesce(F.max(F.when(F.col(state) == v, F.col("run_length"))), F.lit(0)).cast("long").alias(name)
            for v, name in values.items()
        ],
    )
    return longest
