"""Picks, refits and thresholds against separate computations of each of their rows."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.plans import betting, features, models
from linecraft.plans.features import FEATURE_COLUMNS
from linecraft.sources import tables
from tests.conftest import data_dir


def least_squares(x, y):
    """Predicts from the features that aren't combinations of the intercept and the ones before them."""
    x, kept = np.column_stack([np.ones(len(x)), x]), []
    for i in range(x.shape[1]):
        if np.linalg.matrix_rank(x[:, [*kept, i]]) > len(kept):
            kept.append(i)
    b = np.linalg.lstsq(x[:, kept], y, rcond=None)[0]
    return lambda z: np.column_stack([np.ones(len(z)), z])[:, kept] @ b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_forward_equals_separate_fits(spark, folder):
    d = data_dir(folder)
    week = spark.read.parquet(f"{d}/games.parquet").select("game_id", "week", "result")
    rows = features.matchup_features(spark, d).join(week, "game_id").toPandas()
    rows = rows[rows["season"] >= 2017]
    rows["label"] = 0 - rows["spread_line"]
    balance, best, want = 0.0, 0.0, []
    for at, now in rows[rows["season"] > 2020].groupby(["season", "week"]):
        past = rows[(rows["season"] < at[0]) | ((rows["season"] == at[0]) & (rows["week"] < at[1]))].dropna(subset=["label"])
        now = now.dropna(subset=["label", "result"])
        if len(past) < 10 or now.empty:
            continue
        pred = least_squares(past[FEATURE_COLUMNS].to_numpy(), past["label"].to_numpy())(now[FEATURE_COLUMNS].to_numpy())
        margin = np.where(pred < now["label"], 1, -1) * (now["result"] - now["spread_line"])
        wins, pushes = int((margin > 0).sum()), int((margin == 0).sum())
        profit = wins * 10 / 11 - (len(now) - wins - pushes)
        balance += profit
        best = max(best, balance)
        want.append((*at, len(past), len(now), wins, pushes, profit, balance, best - balance))
    got = sorted(map(tuple, betting.walk_forward_betting(spark, d).collect()))
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert np.allclose([g[6:] for g in got], [w[6:] for w in want], atol=6e-5)


def weekly_by_hand(spark, d, season, week):
    games = features.schedules_for_seasons(spark, d, [season]).where(f"week = {week} and game_type = 'REG'").toPandas()
    totals = features.team_game_efficiency(spark, d).where(f"season = {season} and week < {week}").toPandas()
    rates = {}
    for team, rows in totals.sort_values(["week", "game_id"]).groupby("team"):
        if len(rows) >= 4:
            last = rows.tail(4)
            rates[team] = [last[f"total_{m}_epa"].sum() / last[f"total_{m}_plays"].sum() for m in features.MEASURE_NAMES]
    sides = [(g.game_id, t) for g in games.itertuples() for t in (g.away_team, g.home_team) if t in rates]
    ranks = defaultdict(list)
    for i, m in enumerate(features.MEASURE_NAMES):
        sign = 1 if m.endswith("_def") else -1
        values = np.array([sign * rates[t][i] for _, t in sides])
        for side, v in zip(sides, values):
            ranks[side].append((values < v).sum() + ((values == v).sum() + 1) / 2)
    x = {}
    for g in games.itertuples():
        away, home = ranks.get((g.game_id, g.away_team)), ranks.get((g.game_id, g.home_team))
        if away and home:
            x[g.game_id] = [r for pair in zip(away, home) for r in pair]
    train = models.load_model_data(spark, d).train.toPandas()
    fit = least_squares(train[FEATURE_COLUMNS].to_numpy(), train["label"].to_numpy())
    return {g: fit(np.array([v]))[0] for g, v in x.items()}


def test_weekly_picks_match_a_computation_by_hand(spark):
    d = data_dir("sf0.1")
    got = betting.weekly_picks(spark, d, 2022, 9).collect()
    want = weekly_by_hand(spark, d, 2022, 9)
    assert {r.game_id for r in got} == set(want) and want
    for r in got:
        assert math.isclose(r.pred, want[r.game_id], abs_tol=1e-6)
        assert r.pick == (None if r.label is None else r.home_team if r.pred < r.label else r.away_team)


def test_the_picked_week_and_later_ones_change_nothing(spark, monkeypatch):
    d = data_dir("sf0.01")
    read = tables.read_table
    before = sorted(map(tuple, betting.weekly_picks(spark, d, 2021, 9).collect()))
    late = (F.col("season") > 2021) | ((F.col("season") == 2021) & (F.col("week") >= 9))

    def changed(spark_, folder, name):
        # Other plays and scores, made up for the test.
        df = read(spark_, folder, name)
        made_up = {"plays": {"epa": 7.5}, "games": {"result": 3, "home_score": 3, "away_score": 0}}.get(name, {})
        return df.withColumns({c: F.when(late, F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in made_up.items()})

    monkeypatch.setattr(tables, "read_table", changed)
    assert before and sorted(map(tuple, betting.weekly_picks(spark, d, 2021, 9).collect())) == before


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_thresholds_count_every_pick_at_or_above(spark, folder):
    d = data_dir(folder)
    picks = models.linear_graded_picks(spark, d).toPandas()
    edge = (picks["pred"] - picks["label"]).abs()
    got = betting.hit_rate_by_edge(spark, d).orderBy("min_edge").collect()
    assert [r.min_edge for r in got] == list(range(int(edge.max()) + 1))
    for r in got:
        hits = picks.loc[edge >= r.min_edge, "hit"]
        assert (r.graded, r.hits) == (len(hits), hits.sum())
        assert math.isclose(r.accuracy, hits.mean())


@pytest.mark.parametrize("weeks", [[(3, 2)], [(4, 1), (2, 2)], [(5, 3), (1, 0), (8, 5), (2, 1), (6, 4)]])
def test_confidence_agrees_with_all_resamples(spark, weeks):
    got = betting.rate_confidence(spark.createDataFrame(weeks, "graded long, hits long")).first()
    rates = np.array([sum(h for _, h in draw) / sum(n for n, _ in draw) for draw in product(weeks, repeat=len(weeks))])
    assert (got.weeks, got.graded, got.hits) == (len(weeks), sum(n for n, _ in weeks), sum(h for _, h in weeks))
    near = 1e-12
    assert np.mean(rates < got.low - near) <= 0.03 and np.mean(rates <= got.low + near) >= 0.02
    assert np.mean(rates > got.high + near) <= 0.03 and np.mean(rates >= got.high - near) >= 0.02
    assert abs(got.above_break_even - np.mean(rates > 11 / 21)) < 0.01


def test_confidence_of_no_picks_is_no_row(spark):
    assert betting.rate_confidence(spark.createDataFrame([], "graded long, hits long")).count() == 0
