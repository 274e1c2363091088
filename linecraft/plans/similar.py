"""Games like this one: what the market said and who covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.nearest import nearest_earlier
from linecraft.plans.features import FEATURE_COLUMNS, matchup_features_df, written
from linecraft.sources.tables import Tables


def similar_matchups(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every game the ``k`` matchups of earlier seasons whose eight ranks are nearest.

    Each comes with its squared distance, its line and the side that covered (NULL for a push or
    an unsettled game). Games of the first season have none.
    """
    t = Tables(spark, data_dir)
    ranks = matchup_features_df(t).select("game_id", "season", *FEATURE_COLUMNS)
    near = nearest_earlier(written(spark, ranks, "matchup_ranks"), "game_id", "season", FEATURE_COLUMNS, k)
    line, result = F.col("spread_line"), F.col("result")
    cover = F.when(result > line, "home").when(result < line, "away")
    past = t.games.select(F.col("game_id").alias("near_key"), line.alias("similar_spread_line"), cover.alias("similar_cover"))
    return near.join(past, "near_key", "left").select(
        "game_id", "position", F.col("near_key").alias("similar_game_id"), "distance", "similar_spread_line", "similar_cover",
    )
