"""Turning predictions of the negated line into picks, and grading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.betting import hit_flag, pick_side


def grade_picks(scored: DataFrame, games: DataFrame, covers: DataFrame) -> DataFrame:
    """Pick a side per scored game and mark whether it covered.

    ``scored`` has ``game_id``, ``label`` (the negated line) and ``pred``;
    ``games`` supplies canonical ``away_team``/``home_team`` and ``result``;
    ``covers`` has ``(game_id, actual_cover_team)``. Games without a covering
    team (pushes, unsettled) are dropped; a prediction equal to the line
    gives no pick and a NULL hit.
    """
    g = games.select("game_id", "result", "away_team", "home_team")
    rows = scored.join(g, "game_id", "left").join(covers, "game_id", "inner")
    rows = rows.withColumn("pick", pick_side("pred", "label", "home_team", "away_team"))
    return rows.withColumn("hit", hit_flag("pick", "actual_cover_team"))


def accuracy(graded: DataFrame, group: list[str] | None = None, skip_nulls: bool = False) -> DataFrame:
    """``graded`` rows, ``hits`` and ``accuracy`` (mean hit) per group.

    By default one NULL hit makes the accuracy NULL, as a plain mean over
    missing values would; ``skip_nulls=True`` ignores NULL hits instead.
    """
    mean = F.avg(F.col("hit").cast("double"))
    if not skip_nulls:
        mean = F.when(F.count("hit") == F.count(F.lit(1)), mean)
    return graded.groupBy(*(group or [])).agg(
        F.count(F.lit(1)).alias("graded"),
        F.sum("hit").cast("bigint").alias("hits"),
        mean.alias("accuracy"),
    )
