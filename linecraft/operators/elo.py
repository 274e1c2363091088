"""Elo ratings of teams over a whole schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.session import fresh_work_path

START = 1500.0
# Points gained on the opponent that make winning ten times as likely.
SCALE = 400.0
# Sweeps end when no rating moves by more than this.
SETTLED = 1e-9


def _written(df: DataFrame) -> DataFrame:
    """``df`` written and read again, which gives it its true size.

    A checkpoint keeps the size estimated for its plan. Joins multiply estimates, so the number
    would double its digits with each sweep until it fills the driver's memory.
    """
    path = fresh_work_path(df.sparkSession, "elo")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ratings(games: DataFrame, ratings: DataFrame, home_edge: float) -> DataFrame:
    """``games`` with both teams' ratings before the week, and the home team's expected score."""
    side = lambda s: ratings.select("_slot", F.col("team").alias(f"{s}_team"), F.col("rating").alias(f"{s}_rating"))
    rated = games.join(side("away"), ["_slot", "away_team"]).join(side("home"), ["_slot", "home_team"])
    behind = F.col("away_rating") - F.col("home_rating") - F.lit(float(home_edge))
    return rated.withColumn("home_win_probability", 1 / (1 + F.pow(F.lit(10.0), behind / SCALE)))


def elo_before_games(games: DataFrame, k: float = 20.0, home_edge: float = 65.0) -> DataFrame:
    """Both teams' ratings before the week of every game, from the results of all earlier weeks.

    A team's rating moves once a week, by ``k`` times the mean surprise of its games. Ratings
    depend on the opponents' ratings, week after week. Instead of one job per week, each sweep
    rates all weeks at once from the ratings of the sweep before. Week n is final after n sweeps
    at the latest; as one game moves a rating little, a few dozen settle any number of seasons.
    A sweep groups by team and week, so a team that plays in many games is summed before its
    weeks meet in one task.
    """
    score = F.when(F.col("result") > 0, 1.0).when(F.col("result") == 0, 0.5).when(F.col("result") < 0, 0.0)
    games = _written(games.withColumns({"_slot": F.struct("season", "week"), "_score": score}))
    teams = games.select("_slot", F.explode(F.array("away_team", "home_team")).alias("team")).distinct()
    ratings = _written(teams.withColumn("rating", F.lit(START)))
    earlier = Window.partitionBy("team").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    moved = None
    while moved is None or moved > SETTLED:
        surprise = F.col("_score") - F.col("home_win_probability")
        entry = lambda s, change: F.struct(F.col(f"{s}_team").alias("team"), F.col(f"{s}_rating").alias("_last"), change.alias("_change"))
        weekly = with_ratings(games, ratings, home_edge).select(
            "_slot", F.inline(F.array(entry("home", surprise), entry("away", -surprise))),
        ).groupBy("team", "_slot").agg(F.max("_last").alias("_last"), F.avg("_change").alias("_change"))
        rating = START + k * F.coalesce(F.sum("_change").over(earlier), F.lit(0.0))
        ratings = _written(weekly.select("team", "_slot", "_last", rating.alias("rating")))
        moved = ratings.agg(F.max(F.abs(F.col("rating") - F.col("_last")))).first()[0] or 0.0
    return with_ratings(games, ratings, home_edge).drop("_slot", "_score")
