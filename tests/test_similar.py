"""Nearest earlier rows against brute force."""

import numpy as np
import pandas as pd
import pytest

from linecraft.operators.nearest import nearest_earlier
from linecraft.plans import features, similar
from linecraft.plans.features import FEATURE_COLUMNS
from tests.conftest import data_dir


def brute(rows, k):
    """``rows``: (key, time, values)."""
    out = {}
    for key, time, at in rows:
        near = sorted((float(sum((x - y) ** 2 for x, y in zip(at, b))), other) for other, then, b in rows if then < time)
        out |= {(key, i + 1): (other, d) for i, (d, other) in enumerate(near[:k])}
    return out


def found(df):
    return {(r[0], r.position): (r.near_key, r.distance) for r in df.collect()}


@pytest.mark.parametrize("block_rows", [5, 64, 4096])
def test_any_block_size_finds_the_same(spark, block_rows):
    # Small whole numbers make many ties and repeated rows.
    rng = np.random.default_rng(3)
    rows = [(f"g{i:03d}", int(rng.integers(3)), [float(v) for v in rng.integers(0, 6, 2)]) for i in range(150)]
    df = spark.createDataFrame([(k, t, *at) for k, t, at in rows], "game string, season int, a double, b double")
    assert found(nearest_earlier(df, "game", "season", ["a", "b"], 4, block_rows)) == brute(rows, 4)


def test_no_rows_and_one_season_have_no_neighbours(spark):
    df = spark.createDataFrame([("x", 1, 1.0), ("y", 1, 1.0)], "game string, season int, a double")
    assert nearest_earlier(df, "game", "season", ["a"], 3).count() == 0
    assert nearest_earlier(df.limit(0), "game", "season", ["a"], 3).count() == 0


def test_similar_matchups_on_the_league(spark):
    d = data_dir("sf0.01")
    table = features.matchup_features(spark, d).toPandas()
    rows = [(r[0], r[1], r[2:]) for r in table[["game_id", "season", *FEATURE_COLUMNS]].itertuples(index=False, name=None)]
    got = similar.similar_matchups(spark, d).toPandas()
    assert {(r.game_id, r.position): (r.similar_game_id, r.distance) for r in got.itertuples()} == brute(rows, 20)
    games = pd.read_parquet(f"{d}/games.parquet").set_index("game_id")
    for r in got.itertuples():
        g = games.loc[r.similar_game_id]
        assert r.similar_spread_line == g.spread_line or pd.isna(r.similar_spread_line) and pd.isna(g.spread_line)
        want = "home" if g.result > g.spread_line else "away" if g.result < g.spread_line else None
        assert r.similar_cover == want or want is None and pd.isna(r.similar_cover)
