"""Operators on small hand-built rows, including odd ones (NULL, NaN, ties, byes).

All team codes, games and values here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from linecraft.functions.codes import canonicalize
from linecraft.operators.aggregate import MEASURE_NAMES, team_game_totals
from linecraft.operators.backtest import accuracy, grade_picks
from linecraft.operators.metrics import regression_metrics
from linecraft.operators.windows import average_rank, trailing_rates, trailing_totals
from linecraft.sources.schemas import PLAYS, TEAM_ALIASES


def team_games(spark, rows):
    """Team-game rows where every measure has the same EPA and play count."""
    data = []
    for season, week, epa, plays in rows:
        r = {"game_id": f"{season}_{week:02d}_A_B", "season": season, "week": week, "team": "A"}
        for m in MEASURE_NAMES:
            r[f"total_{m}_epa"] = float(epa)
            r[f"total_{m}_plays"] = plays
        data.append(Row(**r))
    return spark.createDataFrame(data)


def test_trailing_rate_is_ratio_of_sums_and_skips_byes(spark):
    df = team_games(spark, [(2020, 1, 1, 10), (2020, 2, 2, 10), (2020, 3, 3, 20), (2020, 5, 4, 40),
                            (2020, 6, 11, 10), (2020, 7, 100, 10), (2021, 1, 5, 10)])
    got = {(r.season, r.week): r.rolling_rush_epa_avg for r in trailing_rates(df).collect()}
    assert got[(2020, 1)] is None and got[(2020, 5)] is None and got[(2021, 1)] is None
    assert got[(2020, 6)] == pytest.approx(0.125)
    assert got[(2020, 7)] == pytest.approx(0.25)


def test_trailing_totals_need_four_games(spark):
    df = team_games(spark, [(2020, w, w, 10) for w in range(1, 6)])
    got = {r.game_id: (r.sum_pass_epa, r.sum_pass_plays) for r in trailing_totals(df).collect()}
    assert got["2020_03_A_B"] == (None, None)
    assert got["2020_04_A_B"] == (10.0, 40)
    assert got["2020_05_A_B"] == (14.0, 40)


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.25), (1, 0.25), (1, 0.0)], "g int, v double")
    out = df.select("v", average_rank("v", ["g"], True).alias("d"), average_rank("v", ["g"], False).alias("a"))
    got = sorted((r.v, r.d, r.a) for r in out.collect())
    assert got == [(0.0, 4.0, 1.0), (0.25, 2.5, 2.5), (0.25, 2.5, 2.5), (0.5, 1.0, 4.0)]


def test_ranks_sum_to_triangle_number(spark):
    vals = [(g, float(v % 5)) for g in range(3) for v in range(7 + g)]
    df = spark.createDataFrame(vals, "g int, v double").withColumn("r", average_rank("v", ["g"], True))
    for row in df.groupBy("g").agg(F.sum("r").alias("s"), F.count("*").alias("n")).collect():
        assert row.s == row.n * (row.n + 1) / 2


def play(game, pid, pos, dfn, rush, pas, epa, at=0, season_type="REG"):
    return (game, pid, 2020, 1, season_type, pos, dfn, 1, 1, 10, 50, "run", rush, pas, 3, epa, "made up",
            dt.datetime(2020, 9, 13, 13, 0) + dt.timedelta(minutes=at))


def aliases(spark):
    return spark.createDataFrame([("OLD0", "T0000")], TEAM_ALIASES)


def test_totals_skip_missing_epa_and_require_all_four_counts(spark):
    g = "2020_01_A_B"
    rows = [
        play(g, 1, "A", "B", 1, 0, 0.5), play(g, 2, "A", "B", 1, 0, -0.25),
        play(g, 3, "A", "B", 1, 0, None), play(g, 4, "A", "B", 1, 0, float("nan")),
        play(g, 5, "B", "A", 1, 0, 1.0), play(g, 6, "B", "A", 0, 1, 2.0),
    ]
    out = team_game_totals(spark.createDataFrame(rows, PLAYS), aliases(spark)).collect()
    # A has no pass offense and B no pass defense, so neither team-game qualifies.
    assert out == []
    rows.append(play(g, 7, "A", "B", 0, 1, 0.75))
    out = {r.team: r for r in team_game_totals(spark.createDataFrame(rows, PLAYS), aliases(spark)).collect()}
    assert out["A"].total_rush_epa == pytest.approx(0.25) and out["A"].total_rush_plays == 2
    assert out["B"].total_pass_def_epa == pytest.approx(0.75)


def test_totals_keep_latest_delivery_and_collapse_copies(spark):
    g = "2020_01_OLD0_B"
    base = [play(g, 1, "old0", "B", 1, 0, 1.0), play(g, 1, "old0", "B", 1, 0, 1.0),
            play(g, 1, " OLD0", "B", 1, 0, 3.0, at=60),
            play(g, 2, "B", "OLD0", 1, 0, 1.0), play(g, 3, "B", "OLD0", 0, 1, 1.0),
            play(g, 4, "OLD0", "B", 0, 1, 2.0)]
    out = {r.team: r for r in team_game_totals(spark.createDataFrame(base, PLAYS), aliases(spark)).collect()}
    assert set(out) == {"T0000", "B"}
    assert out["T0000"].total_rush_epa == 3.0 and out["T0000"].total_rush_plays == 1


def test_canonical_codes(spark):
    df = spark.createDataFrame([("old0",), (" zz ",), (None,), ("T0000",)], "code string")
    got = [r.code for r in canonicalize(df, ["code"], aliases(spark)).collect()]
    assert sorted(got, key=str) == sorted(["T0000", "ZZ", None, "T0000"], key=str)


def test_picks_and_grading(spark):
    # Six made-up games: raw line, result, prediction of the negated line.
    games = [("g1", 3.0, 7, -5.0), ("g2", 7.0, 3, -9.0), ("g3", -3.0, -7, 4.0),
             ("g4", 3.0, 3, -1.0), ("g5", 3.0, None, -1.0), ("g6", 0.0, 1, 0.0)]
    sched = spark.createDataFrame(
        [(g, r, "AWY", "HOM") for g, _, r, _ in games], "game_id string, result int, away_team string, home_team string")
    scored = spark.createDataFrame([(g, 0.0 - line, p) for g, line, _, p in games],
                                   "game_id string, label double, pred double")
    covers = spark.createDataFrame(
        [(g, "HOM" if r > line else "AWY") for g, line, r, _ in games if r is not None and r != line],
        "game_id string, actual_cover_team string")
    graded = grade_picks(scored, sched, covers)
    got = {r.game_id: (r.pick, r.actual_cover_team, r.hit) for r in graded.collect()}
    assert got == {"g1": ("HOM", "HOM", 1), "g2": ("HOM", "AWY", 0), "g3": ("AWY", "AWY", 1),
                   "g6": (None, "HOM", None)}
    assert accuracy(graded).first().accuracy is None
    assert accuracy(graded, skip_nulls=True).first().accuracy == pytest.approx(2 / 3)
    assert accuracy(graded).first().graded == 4


def test_regression_metrics_hand_cases(spark):
    a = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "y double, p double")
    got = {r.metric: r.value for r in regression_metrics(a, "y", "p").collect()}
    assert got["mae"] == pytest.approx(2) and got["mape"] == pytest.approx(100)
    assert got["rmse"] == pytest.approx(2.160247, rel=1e-6) and got["rsq"] == pytest.approx(1)
    b = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)], "y double, p double")
    got = {r.metric: r.value for r in regression_metrics(b, "y", "p").collect()}
    assert got["mae"] == 1 and math.isinf(got["mape"]) and got["rmse"] == 1 and got["rsq"] is None


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r[:key]))


def test_split_group_windows_equal_window_functions(spark):
    # One made-up team plays most of the games, as a hot key would.
    rows = []
    for season in (2020, 2021):
        for i in range(60):
            team = "HOT" if i % 5 else f"T{i % 7}"
            r = {"game_id": f"{season}_{i:03d}", "season": season, "week": 1 + i // 6, "team": team}
            for m in MEASURE_NAMES:
                r[f"total_{m}_epa"] = float((i * 7) % 11) / 4 - 1
                r[f"total_{m}_plays"] = 1 + i % 9
            rows.append(Row(**r))
    df = spark.createDataFrame(rows)
    assert _rows(trailing_totals(df, split_groups=True), 2) == _rows(trailing_totals(df), 2)
    plain, split = trailing_rates(df), trailing_rates(df, split_groups=True)
    assert _rows(split.select(*plain.columns), 4) == _rows(plain, 4)
    from linecraft.operators.windows import weekly_ranks
    a = weekly_ranks(plain)
    b = weekly_ranks(plain, split_groups=True).select(*a.columns)
    assert _rows(b, 4) == _rows(a, 4)


def test_split_rank_shares_ties(spark):
    from linecraft.operators.windows import split_average_rank
    df = spark.createDataFrame([(1, 0.5), (1, 0.25), (1, 0.25), (1, 0.0), (2, 1.0)], "g int, v double")
    d = split_average_rank(df, "v", ["g"], True, "d")
    got = sorted((r.g, r.v, r.d) for r in d.collect())
    assert got == [(1, 0.0, 4.0), (1, 0.25, 2.5), (1, 0.25, 2.5), (1, 0.5, 1.0), (2, 1.0, 1.0)]
