"""Longest runs of equal outcomes against a brute-force scan, on hand-built and generated rows.

All teams, games and outcomes here are made up for the tests.
"""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from linecraft.operators.streaks import longest_runs, run_lengths

VALUES = {"cover": "longest_cover_streak", "fail": "longest_fail_streak"}
def order():
    return [F.col("week"), F.col("game_id"), F.col("outcome")]


def brute_force(rows):
    """Per (season, team): game count and longest run of each outcome, by scanning in order."""
    out = {}
    keyed = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4]))
    for (season, team), grp in itertools.groupby(keyed, key=lambda r: (r[0], r[1])):
        grp = list(grp)
        best = {v: 0 for v in VALUES}
        for outcome, run in itertools.groupby(r[4] for r in grp):
            if outcome in best:
                best[outcome] = max(best[outcome], len(list(run)))
        out[(season, team)] = (len(grp), best["cover"], best["fail"])
    return out


def as_dict(df):
    return {(r.season, r.team): (r.games, r.longest_cover_streak, r.longest_fail_streak) for r in df.collect()}


HAND_ROWS = [
    # season, team, week, game_id, outcome
    (2020, "A", 1, "g01", "cover"),
    (2020, "A", 2, "g02", "cover"),
    (2020, "A", 3, "g03", "push"),        # a push ends the run
    (2020, "A", 4, "g04", "cover"),
    (2020, "A", 4, "g05", "cover"),       # two games in one week, ordered by game id
    (2020, "A", 5, "g06", "cover"),
    (2020, "A", 6, "g07", "fail"),
    (2020, "A", 7, "g08", "unsettled"),   # no line or result also ends the run
    (2020, "A", 8, "g09", "fail"),
    (2021, "A", 1, "g10", "fail"),        # seasons restart
    (2021, "A", 2, "g11", "fail"),
    (2021, "B", 1, "g12", "push"),        # no cover and no failure at all
    (2021, "C", 1, "g13", "cover"),       # the same team on both sides of one game
    (2021, "C", 1, "g13", "fail"),
    (2021, "C", 2, "g14", "cover"),
]


@pytest.mark.parametrize("split", [False, True])
def test_hand_built_runs(spark, split):
    df = spark.createDataFrame(HAND_ROWS, "season int, team string, week int, game_id string, outcome string")
    got = as_dict(longest_runs(df, ["season", "team"], order(), "outcome", VALUES, split_groups=split))
    assert got == {(2020, "A"): (9, 3, 1), (2021, "A"): (2, 0, 2), (2021, "B"): (1, 0, 0), (2021, "C"): (3, 1, 1)}
    assert got == brute_force(HAND_ROWS)


@pytest.mark.parametrize("split", [False, True])
def test_generated_runs_match_brute_force(spark, split):
    rng = random.Random(11)
    rows = []
    for season in (2019, 2020):
        # One team plays far more games than the others, as a hot group would.
        for team, games in (("HOT", 400), ("X", 17), ("Y", 3)):
            for g in range(games):
                outcome = rng.choice(["cover", "cover", "fail", "fail", "push", "unsettled"])
                rows.append((season, team, g // 3 + 1, f"{season}_{team}_{g:04d}", outcome))
    df = spark.createDataFrame(rows, "season int, team string, week int, game_id string, outcome string")
    got = as_dict(longest_runs(df.repartition(5), ["season", "team"], order(), "outcome", VALUES, split_groups=split))
    assert got == brute_force(rows)


def test_run_lengths_cover_every_row(spark):
    df = spark.createDataFrame(HAND_ROWS, "season int, team string, week int, game_id string, outcome string")
    runs = run_lengths(df, ["season", "team"], order(), "outcome")
    assert runs.agg(F.sum("run_length")).first()[0] == len(HAND_ROWS)


@pytest.mark.parametrize("split", [False, True])
def test_tied_identical_rows_stay_in_one_run(spark, split):
    # Identical rows tie in the order; they must still count as one run.
    rows = [(2020, "A", 1, "g1", "cover")] * 3 + [(2020, "A", 2, "g2", "cover"), (2020, "A", 3, "g3", "fail")]
    df = spark.createDataFrame(rows, "season int, team string, week int, game_id string, outcome string")
    got = as_dict(longest_runs(df.repartition(3), ["season", "team"], order(), "outcome", VALUES, split_groups=split))
    assert got == {(2020, "A"): (5, 4, 1)}
