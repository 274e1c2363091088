"""Model jobs against brute-force NumPy versions, and properties of folds, sketches and trees."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.functions.stats import f_upper_p, t_two_sided_p
from linecraft.operators.linear import fit_ols
from linecraft.operators.ensembles import forest_block
from linecraft.plans import models, outcomes, quality
from linecraft.plans.features import FEATURE_COLUMNS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model_frames(spark):
    data = models.load_model_data(spark, data_dir("sf0.1"))
    return data, data.train.toPandas(), data.test.toPandas()


def lstsq(train):
    x = np.column_stack([np.ones(len(train)), train[FEATURE_COLUMNS].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, train["label"].to_numpy(float), rcond=None)
    return x, coef


def test_ols_matches_numpy(spark, model_frames):
    data, train, _ = model_frames
    fit_ = fit_ols(data.train, "label", FEATURE_COLUMNS)
    _, coef = lstsq(train)
    assert fit_.rank == 9
    np.testing.assert_allclose(fit_.coef, coef, rtol=1e-8, atol=1e-9)


def test_scores_and_fit_statistics_match_numpy(spark, model_frames):
    _, train, test = model_frames
    x, coef = lstsq(train)
    scored = models.linear_score_rows(spark, data_dir("sf0.1")).toPandas().set_index("game_id")
    xt = np.column_stack([np.ones(len(test)), test[FEATURE_COLUMNS].to_numpy(float)])
    expected = dict(zip(test["game_id"], xt @ coef))
    assert len(scored) == len(test)
    for gid, pred in expected.items():
        assert scored.loc[gid, "pred"] == pytest.approx(pred, rel=1e-8, abs=1e-8)
    y = train["label"].to_numpy(float)
    resid = y - x @ coef
    n, p = x.shape
    rss, tss = float(resid @ resid), float(((y - y.mean()) ** 2).sum())
    stats = models.linear_fit_statistics(spark, data_dir("sf0.1")).first()
    assert stats.n == n and stats.df_residual == n - p
    assert stats.sigma == pytest.approx(math.sqrt(rss / (n - p)), rel=1e-8)
    assert stats.r_squared == pytest.approx(1 - rss / tss, rel=1e-8)
    se = np.sqrt(np.diag(rss / (n - p) * np.linalg.inv(x.T @ x)))
    coefs = {r.term: r for r in models.linear_coefficients(spark, data_dir("sf0.1")).collect()}
    assert coefs["intercept"].std_error == pytest.approx(se[0], rel=1e-6)
    q = models.linear_residual_quantiles(spark, data_dir("sf0.1")).first()
    assert q.median == pytest.approx(float(np.quantile(resid, 0.5)), rel=1e-6, abs=1e-9)
    assert q.q1 == pytest.approx(float(np.quantile(resid, 0.25)), rel=1e-6, abs=1e-9)


def test_distribution_tails():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert f_upper_p(1.0, 8, 8) == pytest.approx(0.5, rel=1e-9)


def test_folds_follow_the_seeded_hash(spark):
    folds = models.assign_folds(spark, data_dir("sf0.1")).toPandas()
    assert folds["game_id"].is_unique
    for gid, fold in folds.head(50).itertuples(index=False):
        assert fold == 1 + int(hashlib.md5(f"234:{gid}".encode()).hexdigest()[:8], 16) % 10


def test_cv_folds_partition_the_training_rows(spark):
    rows = models.cv_linear_fold_metrics(spark, data_dir("sf0.1")).where(F.col("metric") == "rmse").collect()
    n_train = models.load_model_data(spark, data_dir("sf0.1")).train.count()
    assert sum(r.n for r in rows) == n_train
    summary = {r.metric: r for r in models.cv_linear_summary(spark, data_dir("sf0.1")).collect()}
    values = [r.value for r in rows]
    assert summary["rmse"].mean == pytest.approx(sum(values) / len(values))
    assert summary["rmse"].std_err == pytest.approx(np.std(values, ddof=1) / math.sqrt(len(values)))


def test_backtest_counts_are_consistent(spark):
    d = data_dir("sf0.01")
    picks = models.linear_graded_picks(spark, d)
    per_season = models.linear_spread_backtest(spark, d).collect()
    assert sum(r.graded for r in per_season) == picks.count()
    overall = models.accuracy_overall(spark, d).first()
    assert overall.graded == picks.count() and overall.hits == sum(r.hits for r in per_season)


def test_games_equal_covers_plus_pushes(spark):
    d = data_dir("odd")
    games = outcomes.count_distinct_games(spark, d).first().games
    assert games == outcomes.cover_outcomes(spark, d).count() + outcomes.pushed_games(spark, d).count()
    assert outcomes.count_covers(spark, d).first().covers == outcomes.cover_outcomes(spark, d).count()


def test_approximate_counts_and_quantiles(spark):
    d = data_dir("sf0.1")
    plays = spark.read.parquet(f"{d}/plays.parquet")
    exact = {(r.season, r.season_type): r.n for r in
             plays.groupBy("season", "season_type").agg(F.count_distinct("game_id").alias("n")).collect()}
    for r in quality.approx_games_per_season(spark, d).collect():
        assert abs(r.games - exact[(r.season, r.season_type)]) <= 0.05 * exact[(r.season, r.season_type)]
    games = spark.read.parquet(f"{d}/games.parquet").where("spread_line IS NOT NULL AND result IS NOT NULL")
    values = sorted(r.spread_line for r in games.select("spread_line").collect())
    n = len(values)
    for r in outcomes.approx_line_quantiles(spark, d).collect():
        assert r.n == n
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def _rmse(pred, truth):
    return math.sqrt(np.mean((pred - truth) ** 2))


def planted(spark, n=150, seed=5):
    """Made-up rows whose label follows the first feature."""
    rng = np.random.default_rng(seed)
    x = rng.integers(1, 30, size=(n, len(FEATURE_COLUMNS))).astype(float)
    y = 1.5 * x[:, 0] + rng.normal(0, 1, n)
    rows = [(f"g{i}", float(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, ["game_id", "label", *FEATURE_COLUMNS])


def best_split(x, y, least):
    """Lowest squared error of any split of the rows by one feature, by trying all of them."""
    found = np.inf
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            a, b = y[x[:, f] <= cut], y[x[:, f] > cut]
            if min(len(a), len(b)) >= least:
                found = min(found, ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum())
    return found


@pytest.mark.parametrize("least", [1, 7])
def test_first_split_is_the_best_of_all(least):
    from linecraft.operators.ensembles import Growth, grow

    rng = np.random.default_rng(least)
    for _ in range(20):
        x, y = rng.integers(0, 9, size=(40, 4)), rng.normal(size=40)
        rule = Growth(np.array([2]), np.array([least]), np.array([1]), 4)
        tree = grow(x, np.arange(40), np.zeros(40, int), np.ones(40), y, rule, rng)
        left = y - tree.leaf_values(x, np.arange(40), np.zeros(40, int))
        assert math.isclose((left**2).sum(), best_split(x, y, least), rel_tol=1e-9)


def test_unlimited_trees_fit_their_rows():
    x = np.arange(60)[:, None]
    block = forest_block(x, x[:, 0].astype(float), 200, 1, 1, [1, 0])
    row, tree = np.tile(np.arange(60), 200), np.repeat(np.arange(200), 60)
    assert np.abs(block.leaf_values(x, row, tree).reshape(200, 60).mean(axis=0) - x[:, 0]).max() < 1.5


def test_a_boosted_model_does_not_depend_on_what_grows_along():
    from linecraft.operators.ensembles import boost

    rng = np.random.default_rng(8)
    x, y = rng.integers(0, 9, size=(80, 4)), rng.integers(-20, 20, size=80) / 2
    rows, same = np.arange(80), lambda n, v: np.full(n, v)
    alone = boost(x, y, rows, same(80, 0), 50, same(1, 9), same(1, 0.1), same(1, 2))
    beside = boost(x, y, np.append(rows[5:], rows), np.repeat([0, 1], [75, 80]), 50, same(2, 9), same(2, 0.1), same(2, 2))
    assert np.allclose(alone.predict(x, rows, same(80, 0)), beside.predict(x, rows, same(80, 1)), atol=1e-9)


def test_splits_are_kept_while_targets_stay(monkeypatch):
    from linecraft.operators import ensembles

    grown, grow = [], ensembles.grow
    monkeypatch.setattr(ensembles, "grow", lambda *args: grown.append(1) or grow(*args))
    rng = np.random.default_rng(9)
    x, y, one = rng.integers(0, 9, size=(80, 4)), rng.normal(0, 9, 80), lambda v: np.array([v])
    for rate, trees in ((1e-9, 1), (0.1, 50)):
        grown.clear()
        ensembles.boost(x, y, np.arange(80), np.zeros(80, int), 50, one(4), one(rate), one(2))
        assert len(grown) == trees
