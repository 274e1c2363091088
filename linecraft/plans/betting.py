"""Picks for weeks to come, and what betting on the picks would have earned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.betting import covering_team, negate, pick_side
from linecraft.operators.aggregate import MEASURE_NAMES, team_game_totals
from linecraft.operators.linear import add_sums, fit_from_sums, gram_sums, predict_by_group
from linecraft.operators.reshape import SIDES, game_sides, pivot_sides
from linecraft.operators.windows import average_rank
from linecraft.plans.features import FEATURE_COLUMNS, RANK_COLUMNS, canonical_games, matchup_features_df, written
from linecraft.plans.models import (
    LABEL, MIN_TRAIN_ROWS, TEST_AFTER, TRAIN_SEASONS, linear_graded_picks, linear_model, load_model_data, model_rows,
)
from linecraft.sources.tables import Tables

# Winnings of a successful one-unit bet at the usual price of 11 to win 10.
PAYOUT = 10 / 11
# Share of successful bets at which that price neither wins nor loses.
BREAK_EVEN = 11 / 21

# Resamples drawn by one task, and tasks: with 200,000 in all, shares are off by about 0.001.
DRAWS, DRAWING_TASKS = 10_000, 20


def walk_forward_betting(spark: SparkSession, data_dir: str, payout: float = PAYOUT) -> DataFrame:
    """Refit least squares before every week on all earlier games, bet one unit on each pick, track the balance.

    One aggregation gives the sums of products of every week; the fit for a week needs no more
    than the running total of the weeks before it, so all refits cost one pass over the games.
    """
    t = Tables(spark, data_dir, (TRAIN_SEASONS[0], None))
    games = canonical_games(t.games, t.aliases).select("game_id", "week", "result", "spread_line", *SIDES)
    rows = model_rows(matchup_features_df(t)).join(games, "game_id")
    rows = written(spark, rows, "weekly_model_rows")

    weekly = gram_sums(rows, LABEL, FEATURE_COLUMNS, ["season", "week"])
    fits, before = {}, {}
    bet_weeks = {(r["season"], r["week"]) for r in rows.where(F.col("season") > TEST_AFTER).select("season", "week").distinct().collect()}
    for at in sorted(set(weekly) | bet_weeks):
        if at in bet_weeks and before.get("xx_0_0", 0) >= MIN_TRAIN_ROWS:
            fits[at] = fit_from_sums(before, FEATURE_COLUMNS)
        before = add_sums([before, weekly.get(at, {})])

    bets = predict_by_group(rows, fits, ["season", "week"], FEATURE_COLUMNS)
    bets = bets.withColumns({
        "pick": pick_side("pred", LABEL, "home_team", "away_team"),
        "winner": covering_team("result", "spread_line", "home_team", "away_team"),
    }).where("pick is not null and result is not null and spread_line is not null")
    # One row for each week from here on.
    weeks = bets.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(F.col("pick") == F.col("winner")).alias("wins"),
        F.count_if(F.col("winner").isNull()).alias("pushes"),
    )
    trained = spark.createDataFrame([(*at, fit.n) for at, fit in fits.items()], "season int, week int, train_rows bigint")
    so_far = Window.orderBy("season", "week")
    profit = F.col("wins") * F.lit(payout) - (F.col("bets") - F.col("wins") - F.col("pushes"))
    table = weeks.join(F.broadcast(trained), ["season", "week"]).withColumn("profit", profit)
    table = table.withColumn("balance", F.sum("profit").over(so_far))
    table = table.withColumn("drawdown", F.greatest(F.max("balance").over(so_far), F.lit(0.0)) - F.col("balance"))
    return table.select(
        "season", "week", "train_rows", "bets", "wins", "pushes",
        *[F.round(c, 4).alias(c) for c in ("profit", "balance", "drawdown")],
    )


def latest_played_week(games: DataFrame) -> tuple[int, int] | None:
    """Season and week of the latest regular-season game with a result."""
    played = games.where((F.col("game_type") == "REG") & F.col("result").isNotNull())
    last = played.agg(F.max(F.struct("season", "week")).alias("at")).first()["at"]
    return (last["season"], last["week"]) if last else None


def rates_before(plays: DataFrame, aliases: DataFrame, season: int, week: int, window: int = 4) -> DataFrame:
    """Each team's EPA per play over its last ``window`` games of the season before ``week``."""
    earlier = plays.where((F.col("season") == season) & (F.col("week") < week))
    last = Window.partitionBy("team").orderBy(F.col("week").desc(), F.col("game_id").desc())
    recent = team_game_totals(earlier, aliases).withColumn("_back", F.row_number().over(last)).where(F.col("_back") <= window)
    rate = lambda m: F.try_divide(F.sum(f"total_{m}_epa"), F.sum(f"total_{m}_plays").cast("double"))
    rates = recent.groupBy("team").agg(F.count(F.lit(1)).alias("_games"), *[rate(m).alias(f"rolling_{m}_epa_avg") for m in MEASURE_NAMES])
    return rates.where(F.col("_games") == window).drop("_games")


def weekly_picks(spark: SparkSession, data_dir: str, season: int | None = None, week: int | None = None) -> DataFrame:
    """Pick a side in every regular-season game of a week from what was known before it.

    Without ``season`` and ``week``, the latest played week is taken as if it lay ahead. The
    model is the least-squares fit of the training seasons; ranks compare the week's teams.
    """
    ddl = "game_id string, season int, week int, away_team string, home_team string, label double, pred double, pick string"
    t = Tables(spark, data_dir)
    at = (season, week) if season is not None and week is not None else latest_played_week(t.games)
    fit = linear_model(load_model_data(spark, data_dir)) if at else None
    if fit is None:
        return spark.createDataFrame([], ddl)
    season, week = at
    coming = t.games.where((F.col("season") == season) & (F.col("week") == week) & (F.col("game_type") == "REG"))
    coming = canonical_games(coming, t.aliases).select("game_id", "season", "week", *SIDES, negate("spread_line").alias(LABEL))
    ranked = game_sides(coming).join(rates_before(t.plays, t.aliases, season, week), "team").withColumn("_all", F.lit(0))
    for m, rank in zip(MEASURE_NAMES, RANK_COLUMNS):
        ranked = ranked.withColumn(rank, average_rank(f"rolling_{m}_epa_avg", ["_all"], not m.endswith("_def")))
    wide = pivot_sides(ranked, ["game_id"], "type", SIDES, RANK_COLUMNS)
    both = [F.col(c).isNotNull() for c in (f"{RANK_COLUMNS[0]}_{s}" for s in SIDES)]
    found = wide.where(both[0] & both[1]).join(coming, "game_id").withColumn("pred", fit.prediction())
    return found.select(
        "game_id", "season", "week", *SIDES, LABEL, "pred", pick_side("pred", LABEL, "home_team", "away_team").alias("pick"),
    )


def hit_rate_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of the least-squares test picks that differ from the line by at least so many points.

    Picks are counted by whole points first; each count then goes to every threshold up to its own,
    so no threshold is skipped.
    """
    edge = F.floor(F.abs(F.col("pred") - F.col("label"))).cast("int")
    counts = linear_graded_picks(spark, data_dir).groupBy(edge.alias("edge")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hit").alias("hits"), F.count("hit").alias("decided"))
    reached = counts.select(F.explode(F.sequence(F.lit(0), F.col("edge"))).alias("min_edge"), "rows", "hits", "decided")
    table = reached.groupBy("min_edge").agg(*[F.sum(c).alias(c) for c in ("rows", "hits", "decided")])
    accuracy = F.when(F.col("decided") == F.col("rows"), F.col("hits") / F.col("rows"))
    return table.select("min_edge", F.col("rows").alias("graded"), "hits", accuracy.alias("accuracy"))


def rate_confidence(groups: DataFrame, break_even: float = BREAK_EVEN, seed: int = 11) -> DataFrame:
    """How far a hit rate could be luck: its spread when whole groups are drawn again with replacement.

    Takes ``graded`` and ``hits``, one row for each group of picks that succeed or fail
    together, such as a week; there are few of them. Returns one row, or none without groups:
    ``low`` and ``high`` bound the middle 95% of the rates, and ``above_break_even`` is the
    share of rates beyond ``break_even``.
    """
    spark = groups.sparkSession
    found = groups.select("graded", "hits").orderBy("graded", "hits").toPandas()
    ddl = "weeks bigint, graded bigint, hits bigint, accuracy double, low double, high double, above_break_even double"
    if found.empty:
        return spark.createDataFrame([], ddl)
    graded, hits, n = found["graded"].to_numpy(), found["hits"].to_numpy(), len(found)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task in batch["id"]:
                times = np.random.default_rng([seed, int(task)]).multinomial(n, np.full(n, 1 / n), size=DRAWS)
                yield pd.DataFrame({"rate": (times @ hits) / (times @ graded)})

    rates = spark.range(0, DRAWING_TASKS, 1, DRAWING_TASKS).mapInPandas(draw, "rate double")
    at = lambda q: F.expr(f"percentile_disc({q}) within group (order by rate)")
    total, won = int(graded.sum()), int(hits.sum())
    return rates.agg(
        F.lit(n).cast("bigint").alias("weeks"), F.lit(total).cast("bigint").alias("graded"), F.lit(won).cast("bigint").alias("hits"),
        F.lit(won / total).alias("accuracy"), at(0.025).alias("low"), at(0.975).alias("high"),
        F.avg((F.col("rate") > break_even).cast("double")).alias("above_break_even"),
    )


def hit_rate_confidence(spark: SparkSession, data_dir: str, break_even: float = BREAK_EVEN) -> DataFrame:
    """Whether the least-squares test picks beat the break-even rate by more than luck, by resampling weeks."""
    weeks = Tables(spark, data_dir).games.select("game_id", "week")
    picks = linear_graded_picks(spark, data_dir).where("hit is not null").join(weeks, "game_id")
    weekly = picks.groupBy("season", "week").agg(F.count(F.lit(1)).alias("graded"), F.sum("hit").alias("hits"))
    return rate_confidence(weekly, break_even)
