"""Ratings, the exported panel, the look-ahead audit and the window search against brute force."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from linecraft.operators.sequence import exact_quantiles
from linecraft.plans import features, panels, ratings
from linecraft.plans.features import FEATURE_COLUMNS, MEASURE_NAMES
from tests.conftest import data_dir
from tests.test_betting import least_squares


def codes(spark, d):
    alias = {r.alias.strip().upper(): r.canonical.strip().upper() for r in spark.read.parquet(f"{d}/team_aliases.parquet").collect()}
    return lambda c: None if c is None else alias.get(c.strip().upper(), c.strip().upper())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_equal_a_dense_solve(spark, folder):
    d = data_dir(folder)
    canonical = codes(spark, d)
    plays = pd.read_parquet(f"{d}/plays.parquet").sort_values("ingested_at").groupby(["game_id", "play_id"]).tail(1)
    plays = plays[(plays["season_type"] == "REG") & plays["epa"].notna() & plays["posteam"].notna() & plays["defteam"].notna()]
    got = ratings.opponent_adjusted_efficiency(spark, d).toPandas().set_index(["season", "kind", "team"]).sort_index()
    seen = 0
    for season, part in plays.groupby("season"):
        for kind in ("rush", "pass"):
            p = part[part[kind] == 1]
            one, other = ([canonical(c) for c in p[side]] for side in ("posteam", "defteam"))
            teams = sorted({*one, *other})
            k, place = len(teams), {t: i for i, t in enumerate(teams)}
            x = np.zeros((len(p), 1 + 2 * k))
            at = np.arange(len(p))
            x[:, 0] = x[at, [1 + place[t] for t in one]] = x[at, [1 + k + place[t] for t in other]] = 1
            v = np.linalg.solve(x.T @ x + np.diag([0.0] + [100.0] * 2 * k), x.T @ p["epa"].to_numpy())
            rows = got.loc[season, kind]
            seen += len(rows)
            assert list(rows.index) == teams
            want = np.column_stack([np.full(k, v[0]), v[1 : 1 + k], v[1 + k :]])
            assert np.abs(rows[["league_epa", "offense_epa", "defense_epa"]].to_numpy() - want).max() < 1e-6
            assert abs(rows["offense_epa"].sum()) < 1e-6 and abs(rows["defense_epa"].sum()) < 1e-6
            assert list(rows["offense_plays"]) == [one.count(t) for t in teams]
    assert seen == len(got)


def test_panel_files_hold_the_rows_in_order(spark, tmp_path):
    d, out = data_dir("sf0.01"), tmp_path / "panel"
    table = panels.sorted_team_panel(spark, d, str(out))
    files = sorted(out.glob("part-*.parquet"))
    assert len(files) > 1
    rows = pd.concat([pd.read_parquet(f) for f in files])
    assert list(rows["position"]) == list(range(1, len(rows) + 1))
    keys = list(rows[["season", "team", "week", "game_id"]].itertuples(index=False, name=None))
    assert keys == sorted(keys)
    rates = features.trailing_team_rates(spark, d)
    assert table.drop("position").select("game_id", "team", "total_rush_plays").exceptAll(rates.select("game_id", "team", "total_rush_plays")).count() == 0
    assert table.count() == rates.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_sees_only_what_had_arrived(spark, folder):
    d = data_dir(folder)
    canonical = codes(spark, d)
    days = dict(spark.read.parquet(f"{d}/games.parquet").select("game_id", "gameday").collect())
    deliveries = defaultdict(list)
    for r in pd.read_parquet(f"{d}/plays.parquet").rename(columns={"rush": "is_rush", "pass": "is_pass"}).itertuples():
        deliveries[r.game_id].append(r)
    rates = features.trailing_team_rates(spark, d).toPandas().sort_values(["season", "team", "week", "game_id"])
    want = {}
    for _, rows in rates.groupby(["season", "team"]):
        ids = list(rows["game_id"])
        for i, r in enumerate(rows.itertuples()):
            if math.isnan(r.rolling_rush_epa_avg) or r.game_id not in days:
                continue
            midnight = pd.Timestamp(dt.date.fromisoformat(days[r.game_id]))
            latest = {}
            for game in ids[i - 4 : i]:
                for p in deliveries[game]:
                    at = p.ingested_at.tz_localize(None) if p.ingested_at.tzinfo else p.ingested_at
                    if at < midnight and (game, p.play_id) not in latest or at < midnight and latest[game, p.play_id][0] < at:
                        latest[game, p.play_id] = (at, p)
            used = [p for _, p in latest.values() if p.season_type == "REG" and not math.isnan(p.epa)]
            known = []
            for m in MEASURE_NAMES:
                side = "defteam" if m.endswith("_def") else "posteam"
                epa = [p.epa for p in used if canonical(getattr(p, side)) == r.team and getattr(p, "is_" + m.removesuffix("_def")) == 1]
                known.append(sum(epa) / len(epa) if epa else None)
            want[r.game_id, r.team] = known
    got = {(r.game_id, r.team): [r[f"known_{m}_epa_avg"] for m in MEASURE_NAMES] for r in panels.lookahead_audit(spark, d).collect()}
    assert got.keys() == want.keys() and want
    for key, known in want.items():
        assert all(a == b if a is None or b is None else math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[key], known)), key


def test_window_search_compares_the_same_games(spark):
    d = data_dir("sf0.1")
    got = panels.rolling_window_search(spark, d, (3, 4, 6)).orderBy("window").collect()
    tables = {k: features.matchup_features(spark, d, k).toPandas().set_index("game_id") for k in (3, 4, 6)}
    assert [(r.window, r.games) for r in got] == [(k, len(t)) for k, t in tables.items()]
    line = tables[6]["spread_line"].where(tables[6]["season"].between(2017, 2020)).dropna()
    from linecraft.plans.models import assign_folds

    fold = pd.Series(dict(assign_folds(spark, d).collect())).reindex(line.index)
    for r in got:
        x, errors = tables[r.window].loc[line.index, FEATURE_COLUMNS].to_numpy(), []
        for f in sorted(fold.unique()):
            inside = (fold == f).to_numpy()
            pred = least_squares(x[~inside], -line[~inside].to_numpy())(x[inside])
            errors.append(math.sqrt(np.mean((pred + line[inside]) ** 2)))
        assert r.compared == len(line) and math.isclose(r.rmse, np.mean(errors), rel_tol=1e-6)


@pytest.mark.parametrize("values", [[], [None], [4.0], [1.0, None, 1.0, 9.0, -3.5], [float(i * 7 % 101) for i in range(101)]])
def test_quantiles_equal_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    q = [0.0, 0.25, 0.5, 0.75, 1.0]
    some = [v for v in values if v is not None]
    assert exact_quantiles(df, "v", q) == (list(np.quantile(some, q)) if some else [None] * 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elo_equals_one_week_after_another(spark, folder):
    d = data_dir(folder)
    canonical = codes(spark, d)
    games = pd.read_parquet(f"{d}/games.parquet")
    rating, want = defaultdict(lambda: 1500.0), {}
    for _, week in games.groupby(["season", "week"]):
        changes = defaultdict(list)
        for g in week.itertuples():
            away, home = canonical(g.away_team), canonical(g.home_team)
            e = 1 / (1 + 10 ** ((rating[away] - rating[home] - 65) / 400))
            want[g.game_id] = (rating[away], rating[home], e)
            if not pd.isna(g.result):
                s = 1 if g.result > 0 else 0.5 if g.result == 0 else 0
                changes[home].append(s - e)
                changes[away].append(e - s)
        for team, c in changes.items():
            rating[team] += 20 * sum(c) / len(c)
    got = {r.game_id: (r.away_rating, r.home_rating, r.home_win_probability) for r in ratings.elo_ratings(spark, d).collect()}
    assert got.keys() == want.keys()
    assert max(abs(a - b) for g in want for a, b in zip(got[g], want[g])) < 1e-7


def test_elo_size_estimates_do_not_grow_with_the_sweeps(spark):
    from linecraft.operators.elo import elo_before_games

    games = [(2020, w, "ABCD"[w % 4], "ABCD"[(w + 1 + w % 3) % 4], w % 5 - 2) for w in range(9)]
    rated = elo_before_games(spark.createDataFrame(games, "season int, week int, away_team string, home_team string, result int"))
    assert rated._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**300
