"""Team ratings that take the opponents into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.codes import canonicalize
from linecraft.functions.missing import is_number
from linecraft.operators.clean import latest_deliveries
from linecraft.operators.elo import elo_before_games
from linecraft.operators.ratings import pair_ratings
from linecraft.plans.features import canonical_games
from linecraft.sources.tables import Tables


def opponent_adjusted_efficiency(spark: SparkSession, data_dir: str, penalty: float = 100.0) -> DataFrame:
    """Rushing and passing offense and defense of each team and season, adjusted for the opponents faced.

    A play's EPA is taken as the league's mean plus a value of the offense and one of the
    defense; ``penalty`` plays' worth of average results pull each value towards 0. Plays are
    summed by pair of teams before anything is solved.
    """
    t = Tables(spark, data_dir)
    plays = latest_deliveries(t.plays.select(
        "game_id", "play_id", "season", "season_type", "posteam", "defteam", "rush", "pass", "epa", "ingested_at"))
    used = plays.where((F.col("season_type") == "REG") & is_number("epa") & F.col("posteam").isNotNull() & F.col("defteam").isNotNull())
    kinds = F.array(*[F.when(F.col(kind) == 1, F.lit(kind)) for kind in ("rush", "pass")])
    kinds = used.select("season", "posteam", "defteam", "epa", F.explode(F.array_compact(kinds)).alias("kind"))
    # As written first, so that retired codes are looked up for pairs instead of plays.
    sums = lambda df: df.groupBy("season", "kind", "posteam", "defteam")
    written = sums(kinds).agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("total"))
    pairs = sums(canonicalize(written, ["posteam", "defteam"], t.aliases)).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    rated = pair_ratings(pairs.withColumnsRenamed({"posteam": "one", "defteam": "other"}), ["season", "kind"], penalty)
    return rated.select(
        "season", "kind", "team", F.col("n_one").alias("offense_plays"), F.col("n_other").alias("defense_plays"),
        F.col("mean").alias("league_epa"), F.col("one_value").alias("offense_epa"), F.col("other_value").alias("defense_epa"),
    )


def elo_ratings(spark: SparkSession, data_dir: str, k: float = 20.0, home_edge: float = 65.0) -> DataFrame:
    """Elo ratings of both teams before every game, and the home team's chance of winning.

    Ratings start at 1500 and carry over between seasons. ``k`` is the most a week can move a
    rating, ``home_edge`` what playing at home is worth.
    """
    t = Tables(spark, data_dir)
    games = canonical_games(t.games, t.aliases).select("game_id", "season", "week", "away_team", "home_team", "result")
    return elo_before_games(games, k, home_edge).select(
        "game_id", "season", "week", "away_team", "home_team", "away_rating", "home_rating", "home_win_probability",
    )
