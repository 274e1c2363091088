"""Data-quality audits of the feed, the schedule and the derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.missing import is_number
from linecraft.operators.clean import latest_deliveries
from linecraft.operators.profile import missing_profile
from linecraft.operators.reshape import SIDES
from linecraft.plans.features import RANK_COLUMNS, RATE_COLUMNS, matchup_features_df, rates_df
from linecraft.plans.models import TEST_AFTER, TRAIN_SEASONS
from linecraft.sources.tables import Tables

# Deciles reported for play EPA.
EPA_QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
QUANTILE_ACCURACY = 10_000
# Log2 of the register count of the distinct-count sketch: about 0.8% relative
# standard error at large counts; small counts are held exactly in the sketch's list mode.
SKETCH_LG_K = 14
# Columns that identify one delivery of a play; rows equal in them are copies.
DELIVERY_KEY = ["game_id", "play_id", "ingested_at"]
# A row delivered this long after its game's first delivery is late.
LATE_AFTER_SECONDS = 24 * 3600


def plays_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw feed, duplicates included."""
    return missing_profile(Tables(spark, data_dir).plays)


def rates_missing_profile(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Missing values per column of the trailing-rate table; the rates miss exactly the warm-up rows."""
    return missing_profile(rates_df(Tables(spark, data_dir), window))


def matchup_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the matchup feature table."""
    return missing_profile(matchup_features_df(Tables(spark, data_dir)))


def warmup_audit(spark: SparkSession, data_dir: str, window: int = 4) -> DataFrame:
    """Per season: team-game rows, warm-up rows without a trailing rate, what the schedule implies, rows left."""
    t = Tables(spark, data_dir)
    rates = rates_df(t, window)
    per_team = rates.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rolling_rush_epa_avg").isNull()).alias("missing"),
    )
    per_season = per_team.groupBy("season").agg(
        F.sum("n").alias("team_games"),
        F.sum("missing").alias("warmup"),
        F.sum(F.least(F.col("n"), F.lit(window))).alias("expected_warmup"),
    )
    played = (
        t.games.where((F.col("game_type") == "REG") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
        .groupBy("season").agg((F.count(F.lit(1)) * 2).alias("scheduled_team_games"))
    )
    return per_season.join(played, "season", "left").select(
        "season",
        F.col("team_games").cast("bigint").alias("team_games"),
        F.col("warmup").cast("bigint").alias("warmup"),
        F.col("expected_warmup").cast("bigint").alias("expected_warmup"),
        (F.col("warmup") * 100.0 / F.col("team_games")).alias("pct_missing"),
        (F.col("team_games") - F.col("warmup")).cast("bigint").alias("left"),
        F.coalesce(F.col("scheduled_team_games"), F.lit(0)).cast("bigint").alias("scheduled_team_games"),
    )


def schedule_play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and game type: scheduled, played and fed games; plus feed rows whose game is unscheduled."""
    t = Tables(spark, data_dir)
    fed = t.plays.groupBy("game_id", "season").agg(F.count(F.lit(1)).alias("rows"))
    games = t.games.select("game_id", "season", "game_type", "home_score", "away_score")
    fed_ids = fed.select("game_id").distinct().withColumn("_fed", F.lit(True))
    scheduled = (
        games.join(fed_ids, "game_id", "left")
        .groupBy("season", "game_type").agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count_if(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("played"),
            F.count_if(F.col("_fed").isNotNull()).alias("with_plays"),
            F.lit(0).cast("bigint").alias("orphan_plays"),
        )
    )
    orphans = (
        fed.join(games.select("game_id"), "game_id", "left_anti")
        .groupBy("season").agg(F.sum("rows").cast("bigint").alias("orphan_plays"))
        .select(
            "season", F.lit(None).cast("string").alias("game_type"),
            F.lit(0).cast("bigint").alias("scheduled"), F.lit(0).cast("bigint").alias("played"),
            F.lit(0).cast("bigint").alias("with_plays"), "orphan_plays",
        )
    )
    return scheduled.unionByName(orphans)


def feed_quality_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game in the feed: raw rows, plays, identical repeats, corrected plays and late rows.

    The feed identifies a delivery by ``(game_id, play_id, ingested_at)``: rows
    equal there are copies of one row, so distinct whole rows are counted on
    that key and the wide columns (the free-text description) never enter a
    shuffle. Each stage reduces before it shuffles: deliveries first, then
    plays, then games; the game's first delivery time is joined back to the
    deliveries (adaptive execution splits a skewed game).
    """
    p = Tables(spark, data_dir).plays.select("game_id", "play_id", "ingested_at")
    whole = p.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("copies"))
    first = p.groupBy("game_id").agg(F.min("ingested_at").alias("first_at"))
    late = F.col("ingested_at") > F.col("first_at") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    per_play = (
        whole.join(first, "game_id")
        .groupBy("game_id", "play_id").agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late"),
        )
    )
    return per_play.groupBy("game_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("plays"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("versions") >= 2).alias("corrected_plays"),
        F.sum("late").cast("bigint").alias("late_rows"),
    )


def approx_games_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and season type: a distinct-count estimate of games in the feed, and exact row counts.

    Uses a mergeable HyperLogLog sketch, built per partition and merged after
    the shuffle, so memory per group stays fixed however many games there are.
    """
    p = Tables(spark, data_dir).plays
    return p.groupBy("season", "season_type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("game_id", SKETCH_LG_K)).cast("bigint").alias("games"),
        F.count(F.lit(1)).alias("plays_rows"),
    )


def approx_epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate EPA deciles per play type over the latest delivery of each play."""
    p = Tables(spark, data_dir).plays.select("game_id", "play_id", "ingested_at", "play_type", "epa")
    used = latest_deliveries(p).where(is_number("epa") & F.col("play_type").isNotNull())
    qs = F.array(*[F.lit(q) for q in EPA_QUANTILES])
    summary = used.groupBy("play_type").agg(
        F.percentile_approx("epa", qs, QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return summary.select(
        "play_type", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))), "n"
    ).select("play_type", "q", "value", "n")


def drift_features() -> list[str]:
    """Matchup columns watched for drift: each side's trailing rates, then each side's ranks."""
    return [f"{c}_{side}" for c in RATE_COLUMNS + RANK_COLUMNS for side in SIDES]


def feature_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and feature: non-missing rows, mean, sample standard deviation, minimum and maximum.

    Covers the eight trailing rates and eight ranks of the matchup table, so
    a shift between training and test seasons shows before a model is fitted.
    ``split`` names the season's role: train, test, or other. One grouped
    aggregation per season (partial before the shuffle), then one row per
    feature from a map-side explode of the small per-season result.
    """
    m = matchup_features_df(Tables(spark, data_dir))
    features = drift_features()
    stats = []
    for i, c in enumerate(features):
        x = F.col(c)
        stats += [
            F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_sd{i}"),
            F.min(x).cast("double").alias(f"_min{i}"), F.max(x).cast("double").alias(f"_max{i}"),
        ]
    per_season = m.groupBy("season").agg(*stats)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"), F.col(f"_n{i}").alias("rows"), F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("stddev"), F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(features)
    ])
    split = (
        F.when(F.col("season").isin(list(TRAIN_SEASONS)), F.lit("train"))
        .when(F.col("season") > TEST_AFTER, F.lit("test"))
        .otherwise(F.lit("other"))
    )
    return per_season.select("season", split.alias("split"), F.inline(rows))
