"""Two-sided events: one row per game versus one row per team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.betting import cover_flag, negate

SIDES = ["away_team", "home_team"]


def game_sides(games: DataFrame) -> DataFrame:
    """``(game_id, type, team)``: each game's two teams as two rows."""
    return games.select("game_id", *SIDES).unpivot("game_id", SIDES, "type", "team")


def team_perspective(games: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each game from both sides: team, opponent, scores, and margin and line from the team's view.

    The away row swaps teams and scores and negates ``result`` and
    ``spread_line``. ``team_cover`` is 1 when the team's margin beats its line.
    ``carry`` names game columns kept on both rows. One pass over ``games``;
    no shuffle.
    """
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
        F.col("home_score").alias("team_score"), F.col("away_score").alias("opponent_score"),
        F.col("result").alias("result"), F.col("spread_line").alias("spread_line"),
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
        F.col("away_score").alias("team_score"), F.col("home_score").alias("opponent_score"),
        (F.lit(0) - F.col("result")).alias("result"), negate("spread_line").alias("spread_line"),
    )
    rows = games.select("game_id", *(carry or []), F.inline(F.array(home, away)))
    return rows.withColumn("team_cover", cover_flag("result", "spread_line"))


def pivot_sides(df: DataFrame, keys: list[str], side_col: str, sides: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with each value as ``<value>_<side>``.

    Input must hold at most one row per key and side. One hash aggregation.
    """
    aggs = []
    for v in values:
        for s in sides:
            aggs.append(F.max(F.when(F.col(side_col) == s, F.col(v))).alias(f"{v}_{s}"))
    return df.groupBy(*keys).agg(*aggs)
