"""Properties of the feature pipeline on the test tables: no look-ahead, no dependence on row order,
and a complete modelling table."""

import math

import pytest
from pyspark.sql import functions as F

from linecraft.plans.features import FEATURE_COLUMNS, RANK_COLUMNS, RATE_COLUMNS, matchup_features_df
from linecraft.operators.reshape import SIDES
from linecraft.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]
RATE_AND_RANK = [f"{c}_{s}" for c in RATE_COLUMNS + RANK_COLUMNS for s in SIDES]


class Inputs:
    """The three inputs of the feature pipeline, with the play feed replaceable."""

    def __init__(self, tables, plays):
        self.plays = plays
        self.games = tables.games
        self.aliases = tables.aliases


def middle_week(plays):
    weeks = (
        plays.where(F.col("season_type") == "REG").groupBy("season", "week").count()
        .orderBy(F.col("season").desc(), F.col("week")).collect()
    )
    season = weeks[0]["season"]
    in_season = [r["week"] for r in weeks if r["season"] == season]
    return season, in_season[len(in_season) // 2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_changing_a_games_plays_leaves_its_rates_and_earlier_weeks(spark, folder):
    # A team can play twice in one week, and its second game's trailing rate then
    # includes the first, so a change may re-rank the game's own week; it must never
    # reach the game's own rates or any rate or rank of an earlier week.
    t = Tables(spark, data_dir(folder))
    season, week = middle_week(t.plays)
    base = matchup_features_df(Inputs(t, t.plays))
    games = t.games.select("game_id", "week")
    target = (
        base.join(games, "game_id").where((F.col("season") == season) & (F.col("week") == week))
        .orderBy("game_id").first()
    )
    assert target is not None
    gid = target["game_id"]
    hit = F.col("game_id") == gid
    perturbed = t.plays.withColumn("epa", F.when(hit, F.col("epa") * 3 + 1.5).otherwise(F.col("epa")))
    changed = matchup_features_df(Inputs(t, perturbed))
    rates = [f"{c}_{s}" for c in RATE_COLUMNS for s in SIDES]

    def own(df):
        return df.where(F.col("game_id") == gid).select("game_id", *rates).toPandas()

    assert_same_rows(own(changed), own(base))

    def earlier(df):
        return (
            df.join(games, "game_id")
            .where((F.col("season") != season) | (F.col("week") < week))
            .select("game_id", *RATE_AND_RANK)
        )

    a, b = earlier(base).toPandas(), earlier(changed).toPandas()
    assert len(a) > 0
    assert_same_rows(b, a)
    # The change is real: the game's own totals move.
    totals = [c for c in base.columns if c.startswith("total_") and "_epa_" in c]
    moved = base.where(hit).select(*totals).exceptAll(changed.where(hit).select(*totals))
    assert moved.count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_order_and_partitioning_do_not_matter(spark, folder):
    t = Tables(spark, data_dir(folder))
    shuffled = t.plays.repartition(13).orderBy(F.rand(5)).repartition(7)
    a = matchup_features_df(Inputs(t, t.plays)).toPandas()
    b = matchup_features_df(Inputs(t, shuffled)).toPandas()
    assert_same_rows(b, a)


@pytest.mark.parametrize("folder", FOLDERS)
def test_modelling_table_is_complete(spark, folder):
    m = matchup_features_df(Tables(spark, data_dir(folder))).toPandas()
    assert m["game_id"].is_unique
    for c in FEATURE_COLUMNS + RATE_AND_RANK:
        assert not m[c].isna().any(), c
        assert all(math.isfinite(v) for v in m[c]), c
