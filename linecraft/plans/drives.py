"""Drives: runs of plays in which one team keeps the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.ingest import clean_play_table
from linecraft.sources.tables import Tables


def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's drives in order, with plays, yards, EPA, where they started and how they ended.

    A drive begins where the offense or the half changes; each overtime quarter is a half of its
    own. Rows without an offense are skipped. Runs and passes count as plays, other rows only
    mark a drive's start and end. A game's plays are numbered in one window.
    """
    t = Tables(spark, data_dir)
    half = F.when(F.col("qtr") <= 2, 2).when(F.col("qtr") <= 4, 4).otherwise(F.col("qtr"))
    plays = clean_play_table(t).where(F.col("posteam").isNotNull()).withColumn("_half", half)
    in_game = Window.partitionBy("game_id").orderBy("play_id")
    kept = (F.lag("posteam").over(in_game) == F.col("posteam")) & (F.lag("_half").over(in_game) == F.col("_half"))
    plays = plays.withColumn("_new", F.when(kept, 0).otherwise(1)).withColumn("drive", F.sum("_new").over(in_game).cast("int"))
    counts = (F.col("rush") == 1) | (F.col("pass") == 1)
    total = lambda c, zero: F.coalesce(F.sum(F.when(counts, F.col(c))), F.lit(zero)).alias(c)
    drives = plays.groupBy("game_id", "drive").agg(
        F.min("posteam").alias("team"), F.min_by("yardline_100", "play_id").alias("start_yardline_100"),
        F.count_if(counts).alias("plays"), total("yards_gained", 0), total("epa", 0.0), F.max_by("play_type", "play_id").alias("last_play_type"),
    )
    return drives.join(t.games.select("game_id", "season", "week"), "game_id").select(
        "game_id", "drive", "season", "week", "team", "start_yardline_100", "plays",
        F.col("yards_gained").cast("bigint").alias("yards"), "epa", "last_play_type",
    )
